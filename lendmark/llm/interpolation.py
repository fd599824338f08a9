"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(w | h) = weight[n, bucket(c(h))] * c(h w) / c(h) + (1 - that weight) * P_(n-1)(w | h)

The base case is the uniform distribution over the vocabulary plus one unknown word. Weights are
learned by leave-one-out estimation: each training document's n-grams are subtracted from the
counts, and expectation-maximization (EM) finds the weights that maximize the held-out likelihood.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lendmark.llm.batches import lengths_to_offsets, lengths_to_run_ids
from lendmark.llm.steps import materialize
from lendmark.llm.word_blocks import (
    BLOCK_BYTES,
    Block,
    WordBlocks,
    hash_ngrams,
    lag_within_text,
)
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_ORDER = 3
MAX_EM_STEPS = 200
EM_TOLERANCE = 1e-5

_END_TOKEN = np.uint64(0)

# Each context bucket and each log2 probability bin takes one digit of a cell ID in this base.
_CELL_RADIX = 64


@dataclass(frozen=True)
class _TrainingStats:
    n_docs: int
    n_tokens: int
    n_distinct: int


def _tokenize_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the words with an end token after each document, and the token count per document."""
    n_words = block.column("n_words")
    return (
        np.insert(block.words, lengths_to_offsets(n_words)[1:], _END_TOKEN),
        n_words + 1,
    )


def _count_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens, lengths = _tokenize_block(block)
    keys, key_idx = np.unique(hash_ngrams(tokens, lengths, order), return_inverse=True)
    train_mask = np.repeat(~block.column("held_out"), lengths)
    return keys, np.bincount(key_idx[train_mask], minlength=len(keys))


def _bucket_context_counts(context_counts: np.ndarray) -> np.ndarray:
    """Map context counts to buckets: 0 if unseen, 1 if seen once, then one per factor of four."""
    return np.frexp(context_counts)[1] // 2 + (context_counts > 0)


def _aggregate_held_out_estimates(
    training: _TrainingStats, block: Block, totals: list[np.ndarray]
) -> pa.Table:
    """Sum the training tokens' leave-one-document-out probability estimates by cell.

    Tokens share a cell if they have the same context bucket and log2 probability bin at every
    order. The number of cells therefore depends only on the logarithm of the corpus size.
    """
    tokens, lengths = _tokenize_block(block)
    doc_idx = lengths_to_run_ids(lengths)
    train_mask = np.repeat(~block.column("held_out"), lengths)
    context_counts = training.n_tokens - lengths[doc_idx]
    cells = np.zeros(train_mask.sum(), np.int64)
    estimates = {}
    for order, corpus_counts in enumerate(totals, 1):
        _, key_idx = np.unique(hash_ngrams(tokens, lengths, order), return_inverse=True)
        _, doc_ngram_idx, doc_ngram_counts = np.unique(
            doc_idx * len(corpus_counts) + key_idx,
            return_inverse=True,
            return_counts=True,
        )
        counts = corpus_counts[key_idx] - doc_ngram_counts[doc_ngram_idx]
        estimate = counts[train_mask] / np.maximum(context_counts[train_mask], 1)
        bucket = _bucket_context_counts(context_counts[train_mask]) if order > 1 else 1
        log2_bin = np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0)
        cells += (bucket + _CELL_RADIX * log2_bin.astype(np.int64)) * _CELL_RADIX ** (
            2 * order - 2
        )
        estimates[f"sum_{order}"] = estimate
        context_counts = lag_within_text(counts, lengths, training.n_docs - 1)
    cells, cell_idx, sizes = np.unique(cells, return_inverse=True, return_counts=True)
    sums = {
        name: np.bincount(cell_idx, values).astype(float)
        for name, values in estimates.items()
    }
    return pa.table({"cell": cells, "n_tokens": sizes, **sums})


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Fit interpolation weights per order and bucket by running EM on groups of held-out tokens.

    ``buckets`` has one row per order. ``estimates`` has an extra leading row for the uniform
    distribution. A pseudocount of 0.5 on each side keeps every weight strictly below 1.
    """
    weights = np.full((len(buckets), _CELL_RADIX), 0.5)
    weights[:, 0] = 0
    for _ in range(MAX_EM_STEPS):
        responsibilities = estimates.copy()
        for order, weight in enumerate(np.take_along_axis(weights, buckets, axis=1), 1):
            responsibilities[:order] *= 1 - weight
            responsibilities[order] *= weight
        responsibilities *= sizes / responsibilities.sum(axis=0)
        cumulative = responsibilities.cumsum(axis=0)
        prev_weights = weights.copy()
        for order, bucket in enumerate(buckets, 1):
            numerator = np.bincount(bucket, responsibilities[order], _CELL_RADIX) + 0.5
            denominator = np.bincount(bucket, cumulative[order], _CELL_RADIX) + 1
            weights[order - 1, 1:] = (numerator / denominator)[1:]
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def _learn_weights(
    blocks: WordBlocks, counts: list[DataFrame], training: _TrainingStats
) -> np.ndarray:
    sum_cols = [f"sum_{order}" for order in range(1, len(counts) + 1)]
    schema = "cell long, n_tokens long, " + ", ".join(
        f"{name} double" for name in sum_cols
    )
    block_sums = blocks.map(
        partial(_aggregate_held_out_estimates, training), counts, schema
    )
    cell_sums = block_sums.groupBy("cell").agg(
        *[F.sum(name).alias(name) for name in ("n_tokens", *sum_cols)]
    )
    table = materialize(cell_sums).toArrow().sort_by("cell")

    cells = table["cell"].to_numpy()
    sizes = table["n_tokens"].to_numpy()
    buckets = np.array(
        [cells // _CELL_RADIX ** (2 * i) % _CELL_RADIX for i in range(len(counts))]
    )
    uniform = np.full(len(cells), 1 / (training.n_distinct + 1))
    estimates = np.array(
        [uniform, *(table[name].to_numpy() / sizes for name in sum_cols)]
    )
    return fit_weights(buckets, estimates, sizes)


def _score_block(
    training: _TrainingStats,
    weights: np.ndarray,
    block: Block,
    totals: list[np.ndarray],
) -> pa.Table:
    tokens, lengths = _tokenize_block(block)
    counts = [
        corpus_counts[
            np.unique(hash_ngrams(tokens, lengths, order), return_inverse=True)[1]
        ]
        for order, corpus_counts in enumerate(totals, 1)
    ]
    weight = weights[0, min(training.n_tokens, 1)]
    probability = weight * counts[0] / max(training.n_tokens, 1)
    probability += (1 - weight) / (training.n_distinct + 1)
    for lower_order_count, count, bucket_weights in zip(
        counts, counts[1:], weights[1:]
    ):
        context_counts = lag_within_text(lower_order_count, lengths, training.n_docs)
        weight = bucket_weights[_bucket_context_counts(context_counts)]
        probability = (
            weight * count / np.maximum(context_counts, 1) + (1 - weight) * probability
        )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])

    baseline_probability = (counts[0] + 1) / (
        training.n_tokens + training.n_distinct + 1
    )
    return pa.table(
        {
            "doc_id": block.docs["doc_id"],
            "held_out": block.docs["held_out"],
            "n_tokens": lengths,
            "n_known": sum_by_document(np.sign(counts[0])),
            "train_tokens": np.full(len(lengths), training.n_tokens),
            "base_score": sum_by_document(np.log10(baseline_probability)),
            "score": sum_by_document(np.log10(probability)),
        }
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = MAX_ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all ``(doc_id, text)`` rows that are not ``held_out``, then score every row.

    Tokens are the words, with A-Z lowercased, plus one end token. No n-gram is pruned. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram baseline), ``score`` (log10
    probability under the model) and ``perplexity``.

    Null text is treated as empty and has only an end token. A null ``held_out`` is treated as
    false. Duplicate rows and rows with a null ID are counted and scored like any other. If there
    are no training rows, all scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    flagged = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    blocks = WordBlocks(flagged, block_bytes)
    counts = [blocks.count(partial(_count_ngrams, n)) for n in range(1, order + 1)]

    train_docs = blocks.docs().filter(~col("held_out"))
    n_docs, n_words = train_docs.agg(F.count("*"), F.sum("n_words")).first()
    n_distinct = counts[0].agg(F.sum("n_counted")).first()[0]
    training = _TrainingStats(n_docs, n_docs + (n_words or 0), n_distinct or 0)

    scores = blocks.map(
        partial(_score_block, training, _learn_weights(blocks, counts, training)),
        counts,
        f"doc_id {flagged.dtypes[0][1]}, held_out boolean, n_tokens long, n_known long,"
        " train_tokens long, base_score double, score double",
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
