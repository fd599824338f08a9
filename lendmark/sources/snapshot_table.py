"""Store landed files as rows of a single Parquet table, which scales to billions of small files.

The interface matches :class:`~lendmark.sources.object_store.ObjectStore`, which stores each
snapshot as a separate file and suits snapshots of hundreds of megabytes.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from lendmark.functions.keys import extract_folder, extract_pull_date
from lendmark.sources.csv_bodies import summarize_files
from lendmark.sources.schemas import TABLE_SCHEMAS
from lendmark.sources.warehouse import Warehouse

_TABLE = "landed_files.parquet"


class SnapshotTable:
    """Reads and writes the ``landed_files`` table in a folder.

    :meth:`put` partitions the table by pull date and folder, so passing ``pulled`` or
    ``key_folders`` enables partition pruning on read. A table that was written without
    partitions is read in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pulled: Sequence[date] = (),
        key_folders: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self._folder = Warehouse(spark, folder)
        self._pulled = list(pulled)
        self._key_folders = list(key_folders)

    def put(self, snapshots_df: DataFrame) -> None:
        """Upsert (object_key, landed_at, body) rows. Keys must be unique.

        Existing rows with matching keys are replaced; all others are left unchanged.
        """
        partition_columns = {
            "pulled": extract_pull_date("object_key"),
            "folder": extract_folder("object_key"),
        }
        body = coalesce("body", lit(b"")).alias("body")
        updates_df = snapshots_df.select("object_key", "landed_at", body).withColumns(
            partition_columns
        )
        self._folder.replace_rows(
            _TABLE,
            updates_df,
            list(partition_columns),
            updates_df.select("object_key", *partition_columns),
        )

    def files(self) -> DataFrame:
        """Return object_key, landed_at and body for each file."""
        return self._rows

    def sizes(self) -> DataFrame:
        """Return object_key and n_bytes for each file."""
        return self._rows.select(
            "object_key", length("body").cast("bigint").alias("n_bytes")
        )

    def outlines(self) -> DataFrame:
        """Return object_key, n_bytes, line_feeds and first_line for each file."""
        return summarize_files(self._rows)

    def csv_pieces(self, select_files: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the files ``select_files`` selects by object_key, each as a single chunk."""
        return select_files(self._rows)

    @cached_property
    def _rows(self) -> DataFrame:
        reader = self.spark.read.schema(TABLE_SCHEMAS["landed_files"])
        files_df = reader.parquet(self._folder.path(_TABLE))
        if self._pulled and "pulled" in files_df.columns:
            files_df = files_df.filter(col("pulled").cast("date").isin(self._pulled))
        if self._key_folders and "folder" in files_df.columns:
            files_df = files_df.filter(
                col("folder").cast("string").isin(self._key_folders)
            )
        return files_df.select("object_key", "landed_at", "body")
