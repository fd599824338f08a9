"""Best-fit-decreasing bin packing of indivisible groups into shards.

Groups of equal size are interchangeable, so the packing is computed on the size histogram, which
has fewer than ``sqrt(2n)`` rows for ``n`` bytes regardless of the number of groups. The resulting
plan specifies how many groups of each size go to each shard. Spark numbers the groups within each
size and joins them to the plan.
"""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, xxhash64

from lendmark.llm.search_tree import SearchTree
from lendmark.llm.steps import hash_bucket, materialize, with_running_totals
from lendmark.scaling import join_summary

# Groups per range join bin. Binning limits each group's comparisons to nearby assignments.
_RANGE_JOIN_BIN_SIZE = 256


class ShardAssignment(NamedTuple):
    """The shard assigned to the groups of one size whose numbers are in ``[first, end)``."""

    size: int
    first: int
    end: int
    shard: int


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[ShardAssignment]:
    """Pack ``(size, count)`` groups, largest first, each into the fullest shard that can hold it.

    That shard remains the best fit while more groups of that size fit, so they are assigned in
    bulk. Ties go to the lower shard id. A group larger than the capacity gets its own shard.
    """
    free_space_tree = SearchTree()
    assignments = []
    n_shards = 0
    for size, count in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_assigned < count:
            free_space, shard = free_space_tree.pop_ceiling((size,)) or (
                max(capacity, size),
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            n_to_assign = min(count - n_assigned, free_space // size) if size else count
            assignments.append(
                ShardAssignment(size, n_assigned, n_assigned + n_to_assign, shard)
            )
            free_space_tree.add((free_space - n_to_assign * size, shard))
            n_assigned += n_to_assign
    return assignments


def find_min_capacity(histogram: Sequence[tuple[int, int]], n_shards: int) -> int:
    """Binary search for the minimum capacity that fits in ``n_shards``, which balances the shards.

    The search starts from the mean load that is left once oversized groups have their own shards.
    """
    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = n_shards
    for size, count in sorted(histogram, reverse=True):
        if size * remaining_shards <= remaining_size or count >= remaining_shards:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count
    mean_load = max(1, -(-remaining_size // remaining_shards))

    def fits(slack: int) -> bool:
        return all(
            assignment.shard < n_shards
            for assignment in best_fit_decreasing(histogram, mean_load + slack)
        )

    max_slack = 0
    while not fits(max_slack):
        max_slack = 8 * max_slack + 1
    return mean_load + bisect_left(range(max_slack), True, key=fits)


def _shard_groups(
    groups: DataFrame, capacity: int | None, n_shards: int | None
) -> DataFrame:
    size_counts = groups.groupBy("size").count().toArrow()
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    assignments = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, n_shards)
    )
    columns = (
        np.array(assignments, np.int64).reshape(-1, len(ShardAssignment._fields)).T
    )
    plan = groups.sparkSession.createDataFrame(
        pa.table(list(columns), names=ShardAssignment._fields)
    )
    range_bins = expr(
        f"explode(sequence(first DIV {_RANGE_JOIN_BIN_SIZE}, (end - 1) DIV {_RANGE_JOIN_BIN_SIZE}))"
    )

    max_groups_per_size = max((count for _, count in histogram), default=0)
    bucketed = groups.withColumn("bucket", hash_bucket(max_groups_per_size, "group"))
    numbered = with_running_totals(
        bucketed, {"number": lit(1)}, ["size"], "bucket", ["group"]
    )
    return (
        numbered.withColumn("stretch", expr(f"number DIV {_RANGE_JOIN_BIN_SIZE}"))
        .join(plan.withColumn("stretch", range_bins), ["size", "stretch"])
        .filter("first <= number AND number < end")
        .select("group", col("shard").cast("int"))
    )


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    capacity: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Assign each row a ``shard`` by ``group_key`` and a consecutive ``slot`` within that shard.

    With ``capacity``, as few shards are used as the algorithm allows. With ``n_shards``, the
    smallest capacity that fits in that many shards is used. Slots are ordered by row hash, which
    randomizes the order within each shard.

    All input columns are returned, except that ``shard`` and ``slot`` are overwritten. Null keys
    form one group, a null or negative size counts as 0, and duplicate rows each get a slot.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("give either a positive capacity or a positive n_shards")
    items = materialize(
        df.select(
            struct("*").alias("row"),
            struct(group_key.alias("key")).alias("group"),
            greatest(size.cast("long"), lit(0)).alias("size"),
        )
    )
    groups = materialize(items.groupBy("group").agg(F.sum("size").alias("size")))
    sharded = join_summary(
        items, _shard_groups(groups, capacity, n_shards), ["group"], "inner"
    )
    bucketed = materialize(
        sharded.select(
            "row", "shard", hash_bucket(items.count(), "row").alias("bucket")
        )
    )
    with_slots = with_running_totals(
        bucketed, {"slot": lit(1)}, ["shard"], "bucket", [xxhash64("row")]
    )
    input_columns = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return with_slots.select(*input_columns, "shard", "slot")
