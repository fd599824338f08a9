"""DataFrame helpers shared by the corpus operators."""

import math
import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

from lendmark.scaling import FREE_SHUFFLES, tuned
from lendmark.session import scratch_path
from lendmark.sources.paths import temporary_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The row group size sets the smallest split in which a temporary table can be read.
ROW_GROUP_BYTES = 2 * 2**20

_TEMP_WRITE_OPTIONS = {
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.enable.dictionary": False,
}

Materializer = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    **FREE_SHUFFLES,
    # Cap the Arrow batch size: several off-heap copies exist while a batch is sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


def step_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply a step's session config. If steps overlap, the last to exit restores the original."""
    return tuned(spark, _STEP_SETTINGS)


def _build_writer(rows: DataFrame, options: Mapping[str, object]) -> DataFrameWriter:
    writer = rows.write.format("parquet").option(
        "parquet.compression.codec.zstd.level", 1
    )
    return writer.options(compression="zstd", **options)


def _write_and_reload(
    rows: DataFrame, path: str, options: Mapping[str, object]
) -> DataFrame:
    spark = rows.sparkSession
    with step_settings(spark):
        _build_writer(rows, options).save(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    The upstream shuffle files are never read again, so Spark is asked to clean them up immediately.
    Peak disk usage is then that of the largest step rather than the sum of all steps.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "corpus"), {})


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as temp_dir:
        yield lambda rows: _write_and_reload(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", _TEMP_WRITE_OPTIONS
        )


@contextmanager
def bucketed_table(rows: DataFrame, key: str, n_buckets: int) -> Iterator[DataFrame]:
    """Yield a temporary table bucketed by ``key``, so that grouping by it needs no shuffle.

    Input that comes directly from a shuffle on that key produces one file per bucket. The table is
    registered in the session catalog, since only the catalog can store bucketing metadata.
    """
    spark = rows.sparkSession
    name = f"lendmark_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    table = f"spark_catalog.default.{name}"
    with temporary_folder(spark) as temp_dir:
        writer = _build_writer(rows, _TEMP_WRITE_OPTIONS).bucketBy(n_buckets, key)
        with tuned(
            spark, {**_STEP_SETTINGS, "spark.sql.shuffle.partitions": str(n_buckets)}
        ):
            writer.saveAsTable(table, path=f"{temp_dir}/{name}")
        try:
            yield spark.table(table)
        finally:
            spark.sql(f"DROP TABLE {table}")


class _CodeShippingWrapper:
    """Serializes a value and its classes with cloudpickle, and unpickles as the value itself."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from a pickle-by-value module to executors that lack the package.

    A plain broadcast pickles the class by reference, which requires each worker to import it.
    """
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column_name), lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def hash_bucket(n_rows: int, *columns: Column | str) -> Column:
    """Hash rows into buckets whose count and size both grow with the square root of ``n_rows``."""
    return pmod(xxhash64(*columns), lit(4 * math.isqrt(n_rows) + 1))


def with_running_totals(
    rows: DataFrame,
    totals: Mapping[str, Column],
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add running totals that exclude the current row, partitioned by non-null ``keys``.

    Rows are ordered by ``bucket`` and then by ``order``. One window runs within each bucket and one
    over the bucket totals, so even a heavily skewed key is distributed across all tasks.
    """
    bucket_keys = [*keys, bucket]

    def sum_preceding(
        value: Column | str,
        partition_by: Sequence[str],
        order_by: Sequence[Column | str],
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    bucket_totals = rows.groupBy(*bucket_keys).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    bucket_offsets = bucket_totals.withColumns(
        {name: sum_preceding(name, keys, [bucket]) for name in totals}
    )
    return rows.join(bucket_offsets, bucket_keys).withColumns(
        {
            name: col(name) + sum_preceding(value, bucket_keys, order)
            for name, value in totals.items()
        }
    )
