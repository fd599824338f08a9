"""Temperature mixing: sample each source in proportion to its token share raised to a power.

An exponent of 1 keeps the original proportions, and 0 weights all sources equally. A flatter
mixture has higher entropy and repeats small sources more often.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sign,
    struct,
    xxhash64,
)

from lendmark.llm.steps import (
    materialize,
    text_or_empty,
    with_running_totals,
    extract_words,
)
from lendmark.scaling import join_summary

TARGET_ENTROPY = 0.98
MAX_EPOCHS = 4.0
BLOCK_TOKENS = 2**18

_BISECTION_STEPS = 60
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Temperature:
    """Sampling parameters: a source with ``n`` tokens has weight ``n ** exponent / normalizer``."""

    exponent: float
    normalizer: float


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] satisfying a monotonic predicate, or 1 if none."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def find_temperature(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: float,
    target_entropy: float,
    max_epochs: float,
) -> Temperature:
    """Find the flattest mixture that stays within the target entropy and the epoch limit.

    ``counts[i]`` is the number of sources with ``sizes[i]`` tokens. ``target_entropy`` is a
    fraction of the maximum entropy.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def is_within_entropy_target(exponent: float) -> bool:
        entropy = -counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy <= target_entropy * np.log(counts.sum()) + _TOLERANCE

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            budget * compute_weights(exponent) / sizes
        ).max() <= max_epochs + _TOLERANCE

    if not len(sizes):
        return Temperature(1.0, 1.0)
    exponent = max(
        _bisect_min_exponent(is_within_entropy_target),
        _bisect_min_exponent(is_within_epoch_limit),
    )
    return Temperature(exponent, float(counts @ sizes**exponent))


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and the word count of ``text`` as ``n_tokens``."""
    return docs.select(
        "doc_id", "source", F.size(extract_words(text_or_empty())).alias("n_tokens")
    )


def mix_sources(
    docs: DataFrame,
    budget_share: float = 1.0,
    target_entropy: float = TARGET_ENTROPY,
    max_epochs: float = MAX_EPOCHS,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget_share`` times the total tokens from ``(doc_id, source, n_tokens)`` rows.

    Each source is hashed into blocks. Every epoch reads the blocks, and the documents within them,
    in a new seeded order until the source's token budget is exhausted. A document is included in
    full if its midpoint is within the budget, so a source is off by at most half a document.

    Returns one row per sample: ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based),
    ``position`` (tokens already sampled from its source) and the source's ``weight`` and
    ``budget``.

    Null is treated as a regular source, and duplicate rows and null ids as regular documents. Null
    token counts are treated as 0. A source with no tokens has zero weight, and its rows are
    included once.
    """
    if not 0 < budget_share <= max_epochs:
        raise ValueError("budget_share must be positive and at most max_epochs")
    n_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    rows = materialize(
        docs.select("doc_id", struct("source").alias("origin"), n_tokens)
    )
    sources = rows.groupBy("origin").agg(F.sum("n_tokens").alias("size"))

    # Safe to collect for any number of sources: n tokens allow fewer than sqrt(2n) distinct sizes.
    histogram = (
        sources.filter("size > 0").groupBy("size").count().toArrow().sort_by("size")
    )
    sizes, counts = (
        histogram[name].to_numpy().astype(float) for name in ("size", "count")
    )
    budget = budget_share * float(sizes @ counts)
    temperature = find_temperature(sizes, counts, budget, target_entropy, max_epochs)

    size = greatest("size", lit(1))
    weight = sign("size") * F.pow(size, temperature.exponent) / temperature.normalizer
    source_budgets = sources.withColumns(
        {"weight": weight, "budget": F.round(weight * budget).cast("long")}
    )
    last_epoch = greatest(ceil(col("budget") / size) - 1, lit(0)).cast("int")
    candidates = join_summary(rows, source_budgets, ["origin"], "inner").withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    block = pmod(xxhash64(lit(seed), "doc_id"), ceil(size / block_tokens))
    with_positions = with_running_totals(
        candidates.withColumn(
            "block_order", xxhash64(lit(seed), "origin", "epoch", block)
        ),
        {"position": col("n_tokens")},
        keys=["origin", "epoch"],
        bucket="block_order",
        order=[xxhash64("block_order", "doc_id"), "doc_id", "n_tokens"],
    ).withColumn("position", col("position") + col("epoch") * col("size"))
    return with_positions.filter("2 * position + n_tokens <= 2 * budget").select(
        "doc_id", "origin.source", "n_tokens", "epoch", "position", "weight", "budget"
    )
