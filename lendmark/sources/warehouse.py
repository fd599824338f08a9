"""Named Parquet tables under one root directory, with idempotent writes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lendmark.scaling import checkpoint, filter_by_keys, checkpoint_to_parquet
from lendmark.session import scratch_path
from lendmark.sources.paths import HadoopPath


class Warehouse:
    """A directory of Parquet tables. Each table supports only one writer at a time.

    ``root`` defaults to a new scratch directory on shared storage, which suits trial runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or scratch_path(spark, "warehouse")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table's path exists, even if a write to it is incomplete."""
        return self._at(name).exists()

    def completed_at(self, name: str) -> int | None:
        """Return when the last :meth:`write` finished, or None if there is no _SUCCESS marker."""
        return self._at(f"{name}/_SUCCESS").modified_at()

    def buckets(
        self, name: str, requested: int | None, estimate: Callable[[], int]
    ) -> int:
        """Return the bucket count, pinned on first use to ``requested`` or else ``estimate()``."""
        metadata_dir = f"{name}.buckets"
        pinned = self._at(metadata_dir).names("[0-9]*")
        count = int(pinned[0]) if pinned else requested or estimate()
        if requested not in (None, count):
            raise ValueError(f"{name} was not written with buckets={requested}")
        if not pinned:
            self._at(f"{metadata_dir}/{count}").write_text("")
        return count

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Given a schema, use its column order and treat a missing table as empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not self.exists(name):
            return self.nothing(schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def read_complete(self, name: str) -> DataFrame:
        """Read a table published by another job, raising if it is missing or partially written."""
        if self.completed_at(name) is None:
            raise FileNotFoundError(
                f"{self.path(name)} has not been published completely"
            )
        return self.read(name)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
        options: Mapping[str, int | str] | None = None,
    ) -> DataFrame:
        """Overwrite the whole table and read it back. ``options`` are passed to the writer."""
        writer = df.write.options(**(options or {}))
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path(name), partitionBy=list(partition_by), compression=compression
        )
        return self.read(name, df.schema)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        covering: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        ``covering`` lists all partitions in scope for the write. Those with no rows in ``df`` are
        truncated explicitly, because dynamic partition overwrite would skip them.
        """
        self._refuse_unpartitioned(name)
        if covering is not None and self.exists(name):
            df = checkpoint(df)
            self._empty(name, df.schema, covering.subtract(df.select(*partition_by)))
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path(name), partitionBy=list(partition_by)
        )

    def merge(
        self,
        name: str,
        batch: DataFrame,
        partition_by: Sequence[str],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions present in the batch as ``combine(existing, batch)``.

        The batch must have the table's columns, and ``combine`` must be idempotent.
        """
        self._refuse_unpartitioned(name)
        if self.exists(name):
            batch = checkpoint(batch)
        existing = self._stored_in(name, batch.schema, batch.select(*partition_by))
        if existing.isEmpty():
            self.replace_partitions(
                name, combine(self.nothing(batch.schema), batch), partition_by
            )
        else:
            self._rewrite(name, combine(existing, batch), partition_by)

    def replace_rows(
        self, name: str, df: DataFrame, partition_by: Sequence[str], keys: DataFrame
    ) -> None:
        """Replace the existing rows that match ``keys`` with ``df``, or append if none match.

        ``keys`` holds the key and partition columns of ``df``, and should be cheaper to compute.
        """
        self._refuse_unpartitioned(name)
        existing = self._stored_in(name, df.schema, keys.select(*partition_by))
        if existing.join(keys, keys.columns, "left_semi").isEmpty():
            df.write.mode("append").parquet(
                self.path(name), partitionBy=list(partition_by)
            )
        else:
            unmatched = existing.join(keys, keys.columns, "left_anti")
            self._rewrite(name, df.unionByName(unmatched), partition_by)

    def remove_rows(
        self, name: str, partition_by: Sequence[str], keys: DataFrame
    ) -> None:
        """Delete the rows that match ``keys``, which must include the partition columns."""
        self.recover(name, partition_by)
        schema = self.read(name).schema
        partitions = keys.select(*partition_by)
        remaining = self._stored_in(name, schema, partitions).join(
            keys, keys.columns, "left_anti"
        )
        empty_partitions = checkpoint(
            partitions.subtract(remaining.select(*partition_by))
        )
        self._rewrite(name, remaining, partition_by)
        self._empty(name, schema, empty_partitions)

    def upsert(
        self,
        name: str,
        batch: DataFrame,
        partition_by: Sequence[str],
        key: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert a batch by unioning it with the existing rows and deduplicating on ``key``.

        The batch is first compared only with existing rows that share its keys. Partitions with
        no changes, as with a replay or an older vintage, are not rewritten.
        """
        if self.exists(name):
            batch = checkpoint_to_parquet(deduplicate(batch))
            existing = self._stored_in(name, batch.schema, batch.select(*partition_by))
            matched = filter_by_keys(existing, batch.select(*key), max_keys=0)
            batch = (
                deduplicate(matched.unionByName(batch))
                .select(*batch.columns)
                .subtract(matched)
            )

        def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return deduplicate(existing.unionByName(updates)).hint(
                "rebalance", *partition_by
            )

        self.merge(name, batch, partition_by, combine)

    def recover(self, name: str, partition_by: Sequence[str]) -> None:
        """Complete any partition swap left pending by an interrupted rewrite."""
        self._swap_in(name, self._last_version(name), len(partition_by))

    def nothing(self, schema: StructType) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from query plans."""
        nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
        return self.spark.range(0).select(*nulls).filter(lit(False))

    def _refuse_unpartitioned(self, name: str) -> None:
        """Raise on root-level data files, which Spark silently ignores once partitions exist."""
        if self._at(name).has_entries("*.parquet"):
            raise ValueError(
                f"{self.path(name)} has no partitions, so none can be added to it"
            )

    def _at(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, self.path(name))

    def _empty(self, name: str, schema: StructType, partitions: DataFrame) -> None:
        """Truncate partitions. Values must be dates, numbers or strings that need no escaping."""
        for row in partitions.toLocalIterator():
            folder = "/".join(
                [name, *(f"{key}={value}" for key, value in row.asDict().items())]
            )
            if self.exists(folder):
                self.write(folder, self.nothing(schema).drop(*partitions.columns))

    def _stored_in(
        self, name: str, schema: StructType, partitions: DataFrame
    ) -> DataFrame:
        """Read the given partitions after completing any pending partition swap."""
        if not self.exists(name):
            return self.nothing(schema)
        self.recover(name, partitions.columns)
        return filter_by_keys(self.read(name, schema), partitions.distinct())

    def _last_version(self, name: str) -> int:
        return max(map(int, self._at(f"{name}.versions").names("[0-9]*")), default=0)

    def _rewrite(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Replace partitions with rows derived from them, writing each row once.

        An interrupted Spark overwrite could lose existing rows, so the output is fully staged as
        a new version next to the table and then swapped in by renaming directories.
        """
        version = self._last_version(name) + 1
        self.write(f"{name}.versions/{version}/new", df, partition_by)
        self._swap_in(name, version, len(partition_by))

    def _swap_in(self, name: str, version: int, depth: int) -> None:
        """Swap in a fully written version's partitions, moving the replaced ones to ``old``."""
        version_dir = f"{name}.versions/{version}"
        if self.completed_at(f"{version_dir}/new") is None:
            return
        for partition in self._at(f"{version_dir}/new").names(
            "/".join(["*=*"] * depth)
        ):
            target = self._at(f"{name}/{partition}")
            if target.exists():
                target.move_to(self._at(f"{version_dir}/old/{partition}"))
            self._at(f"{version_dir}/new/{partition}").move_to(target)
