"""Document quality filtering by hashed n-gram likelihood ratio, using only DataFrame functions.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
fitted on trusted documents and one on the whole corpus (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). A document's score is the mean log ratio of its n-grams.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lendmark.llm.steps import WORD_PATTERN, let, text_or_empty, extract_words
from lendmark.scaling import ensure_parallelism, with_columns_once

N_BUCKETS = 2**14
PSEUDO_COUNT = 8.0
MIN_SCORE = -0.07

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"


def _with_word_hashes(docs: DataFrame) -> DataFrame:
    words_df = with_columns_once(
        ensure_parallelism(docs), {"words": extract_words(text_or_empty())}
    )
    return with_columns_once(
        words_df, {"hashes": transform("words", lambda word: xxhash64(word))}
    )


def _ngram_buckets(word: Column, next_word: Column, n_buckets: int) -> list[Column]:
    """Return a word's unigram and bigram buckets. ``next_word`` is null at the end of a text."""
    return [pmod(ngram, lit(n_buckets)) for ngram in (word, xxhash64(word, next_word))]


def _bucket_counts(docs: DataFrame, n_buckets: int) -> list[int]:
    word_pairs = _with_word_hashes(docs.select("text")).select(
        inline(arrays_zip("hashes", F.slice("hashes", 2, size("hashes"))))
    )
    buckets = array(*_ngram_buckets(col("word"), col("next_word"), n_buckets))
    ngrams = word_pairs.toDF("word", "next_word").select(
        explode(buckets).alias("bucket")
    )
    counts = dict(ngrams.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def compute_log_ratios(
    trusted_docs: DataFrame,
    corpus: DataFrame,
    n_buckets: int = N_BUCKETS,
    pseudo_count: float = PSEUDO_COUNT,
) -> list[float]:
    """Compute each bucket's log probability ratio between the trusted and corpus ``text``.

    Corpus counts are scaled to the trusted total before both are smoothed with ``pseudo_count``, so
    a bucket that is rare in both has little effect. If either input has no words, all ratios are 0.
    """
    trusted_counts = _bucket_counts(trusted_docs, n_buckets)
    corpus_counts = _bucket_counts(corpus, n_buckets)
    if not any(corpus_counts):
        return [0.0] * n_buckets
    scale = sum(trusted_counts) / sum(corpus_counts)
    return [
        round(
            math.log(
                (trusted_count + pseudo_count) / (corpus_count * scale + pseudo_count)
            ),
            6,
        )
        for trusted_count, corpus_count in zip(trusted_counts, corpus_counts)
    ]


def _mean_log_ratio(hashes: Column, log_ratios: list[float]) -> Column:
    lookup = from_json(lit(json.dumps(log_ratios)), "array<double>")

    def score_word(word: Column, index: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(
            word, get(hashes, index + 1), len(log_ratios)
        )
        return get(lookup, unigram_bucket) + get(lookup, bigram_bucket)

    total = aggregate(transform(hashes, score_word), lit(0.0), lambda acc, x: acc + x)
    return total / greatest(2.0 * size(hashes), lit(1.0))


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes the duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                get(sorted_entries, index + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def count_from_windows(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
            let(let(sort_array(entries), find_duplicate_starts), count_covered_words)
        )

    n_windows = size(hashes) - REPEAT_WINDOW + 1
    windows = transform(
        sequence(lit(1), n_windows),
        lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW)),
    )
    return when(n_windows > 1, let(windows, count_from_windows)).otherwise(0)


def score_document_quality(
    docs: DataFrame, log_ratios: list[float], min_score: float = MIN_SCORE
) -> DataFrame:
    """Score each ``(doc_id, text)`` row using ``log_ratios`` from :func:`compute_log_ratios`.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words`` (words in five-word windows that occur more
    than once), ``base_failed`` (too short or too repetitive), ``kept`` and ``score``. A document is
    kept if it passes the base checks and scores at least ``min_score``; no sampling is involved.

    A null or empty text has no words, scores 0 and fails. Rows are scored independently, so
    duplicate rows and rows with a null id are preserved.
    """
    text, hashes = text_or_empty(), col("hashes")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_words(hashes),
    }
    metrics = {name: count.cast("long") for name, count in counts.items()}
    scored = with_columns_once(
        _with_word_hashes(docs.select("doc_id", "text")),
        metrics | {"score": _mean_log_ratio(hashes, log_ratios)},
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    passes_filter = ~base_failed & (col("score") >= min_score)
    return scored.select(
        "doc_id",
        *metrics,
        base_failed.alias("base_failed"),
        passes_filter.alias("kept"),
        "score"
    )
