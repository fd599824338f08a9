"""Utilities that keep query plans efficient on large tables with skewed keys."""

import math
import operator
import threading
from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from lendmark.session import scratch_path, shared_folder

# Maximum number of keys to inline in a filter before falling back to a join.
MAX_FILTER_KEYS = 128

# Delete shuffle files when their query ends instead of waiting for the next driver GC.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Result = TypeVar("Result")

# Per session: the active config overrides and the original values to restore.
_active_session_overrides: dict[
    SparkSession, tuple[list[Mapping[str, str]], dict[str, str]]
] = {}
_session_overrides_lock = threading.Lock()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. If contexts overlap, the last to exit restores it."""
    with _session_overrides_lock:
        overrides, original_conf = _active_session_overrides.setdefault(spark, ([], {}))
        overrides.append(settings)
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _session_overrides_lock:
            overrides.remove(settings)
            for name in settings:
                spark.conf.set(
                    name, ChainMap(*reversed(overrides), original_conf)[name]
                )
            if not overrides:
                del _active_session_overrides[spark]


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so the planner has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which every join multiplies. Inflated estimates
    compound in iterative jobs and make Spark shuffle a large table to join it with a small result.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def has_few_splits(df: DataFrame) -> bool:
    """Return whether the scan is about one wave of tasks, so the largest split dominates runtime.

    Uses only the plan's source size statistics, since counting partitions would trigger shuffles.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return sum(int(str(size)) for size in sizes) < 2 * _cores(df) * split_bytes


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    return df.repartition(_cores(df), *keys) if has_few_splits(df) else df


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for compute-heavy work, using a fixed partition count to prevent AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_source_bytes(
    df: DataFrame, bytes_per_task: int, *keys: str
) -> DataFrame:
    """Repartition to one task per ``bytes_per_task`` of source data before a row fan-out.

    Smaller splits would not help, since a scan cannot split a Parquet row group. There is at least
    one task per core, so a preceding :func:`ensure_parallelism` call is unnecessary.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )
    n_tasks = math.ceil(sum(int(str(size)) for size in sizes) / bytes_per_task)
    return df.repartition(max(n_tasks, _cores(df)), *keys)


def _cores(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that a downstream filter does not re-evaluate them.

    Catalyst would inline the expressions into the filter and evaluate them twice. Wrapping them in
    a single-row generator blocks that predicate pushdown.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys so the most granular comes first, which speeds up sorting.

    Spark sorts on a prefix of the first key and compares full rows only to break ties.
    """
    return list(reversed(keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_per_value(
    spark: SparkSession, name: str, values: Iterable[object]
) -> DataFrame:
    """Return one row per value. Union it in before aggregating to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(name)
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, max_keys: int = MAX_FILTER_KEYS
) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using null-safe equality.

    A small key set becomes a literal filter, which enables partition and row group pruning. Above
    ``max_keys``, a semi join is used to avoid collecting all keys to the driver.
    """
    string_keys = keys.select(*[col(name).cast("string") for name in keys.columns])
    key_rows = string_keys.limit(max_keys + 1).collect()
    if len(key_rows) > max_keys:
        join_keys = keys.toDF(*[f"wanted_{name}" for name in keys.columns])
        conditions = [
            col(name).eqNullSafe(col(f"wanted_{name}")) for name in keys.columns
        ]
        return df.join(_hide_partitioning(join_keys), conditions, "left_semi")

    def matches_key(key: Row) -> Column:
        predicates = [
            col(name).eqNullSafe(lit(key[name]).cast(dtype))
            for name, dtype in keys.dtypes
        ]
        return reduce(operator.and_, predicates)

    return df.filter(
        reduce(operator.or_, map(matches_key, sorted(key_rows, key=repr)), lit(False))
    )


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join a DataFrame that is too expensive to shuffle against a small set of keys.

    The keys are materialized first so Spark knows their actual size and broadcasts them if small.
    """
    return df.join(checkpoint_to_parquet(keys), keys.columns, "left_anti")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join an aggregate with one row per key onto a DataFrame whose keys may be skewed.

    A window would send a hot key to one task. So would a plain join: AQE splits a skewed partition
    only if both sides come directly from a shuffle, and an aggregate is already partitioned.
    If the summary is small at runtime, it is broadcast instead.
    """
    return df.join(_hide_partitioning(summary), list(keys), how)


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Project all columns through a generator so the planner cannot infer their partitioning."""
    return df.select(inline(array(struct("*"))))
