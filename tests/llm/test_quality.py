"""Test quality metrics against a pure-Python reference, and likelihood-ratio quality filtering."""

import math
import re
from collections import Counter

import pytest

from lendmark.llm import quality, queries
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    is_jvm_only_plan,
    read_sample_table,
    words,
)
from tests.support import collect_rows


def compute_quality_metrics(text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = list(filter(words, (text or "").split("\n")))
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10 or 5 * len(repeated_positions) > len(tokens),
    }


def test_metrics_match_reference_on_edge_cases(spark):
    threshold_text = " ".join(
        generate_text(1, 5) + generate_text(2, 40) + generate_text(1, 5)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        threshold_text,
        "a " * 5,
        "a " * 6,
        "<#>\n\n \n \n<#>\n<#>\r",
        "x|y " * 9,
    ]
    texts += [" ".join(generate_text(seed, 150, 3 + seed % 3)) for seed in range(30)]
    texts += [" ".join(generate_text(7, 200_000, 30))]
    docs = [*enumerate(texts), (8, threshold_text), (None, "no id")]
    docs_df = make_df(
        spark, docs, DOCS_SCHEMA, clashing=["words", "hashes", "kept", "score"]
    )
    result_df = quality.score_document_quality(docs_df, [0.0])
    assert is_jvm_only_plan(result_df)
    actual = collect_rows(result_df)
    assert len(actual) == len(docs)
    for row in actual:
        expected = compute_quality_metrics(dict(docs)[row["doc_id"]])
        assert row == {
            "doc_id": row["doc_id"],
            **expected,
            "kept": not expected["base_failed"],
            "score": 0,
        }


def test_score_is_mean_log_ratio(spark):
    # Each text has two n-grams: its only word, and that word followed by the end of the text.
    corpus_df = make_df(
        spark, [(1, "good"), (2, "bad"), (3, "bad"), (4, "bad")], DOCS_SCHEMA
    )
    log_ratios = quality.compute_log_ratios(
        corpus_df.filter("doc_id = 1"), corpus_df, pseudo_count=1.0
    )
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_rows(quality.score_document_quality(corpus_df, log_ratios))
    }
    assert scores[1] == pytest.approx(math.log(2 / 1.25), abs=1e-6)
    assert scores[2] == pytest.approx(math.log(1 / 1.75), abs=1e-6)


def test_keeps_prose_and_rejects_low_quality_text(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(sample_dir, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(sample_dir, "labels")
    }
    actual = collect_rows(queries.quality_verdicts(spark, sample_dir))
    assert len(actual) == len(texts)
    assert all(
        compute_quality_metrics(texts[row["doc_id"]]).items() <= row.items()
        for row in actual
    )

    scored_rows = [row for row in actual if not row["base_failed"]]
    low_quality_kept = [
        row["kept"] for row in scored_rows if row["n_symbols"] > row["n_words"] / 3
    ]
    unlabeled_prose_kept = [
        row["kept"]
        for row in scored_rows
        if row["doc_id"] not in labels and not row["n_symbols"]
    ]
    assert low_quality_kept and sum(low_quality_kept) <= 0.1 * len(low_quality_kept)
    assert sum(unlabeled_prose_kept) >= 0.97 * len(unlabeled_prose_kept)


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    empty_df = make_df(spark, [], DOCS_SCHEMA)
    log_ratios = quality.compute_log_ratios(empty_df, empty_df, n_buckets=4)
    assert (
        log_ratios == [0.0] * 4
        and quality.score_document_quality(empty_df, log_ratios).count() == 0
    )
