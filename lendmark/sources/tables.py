"""Read the input folder, which has one Parquet file or folder ``{name}.parquet`` per table."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendmark.functions.keys import KEY_FORMATS
from lendmark.sources.manifest import build_default_manifest
from lendmark.sources.object_store import ObjectStore
from lendmark.sources.paths import HadoopPath
from lendmark.sources.schemas import TABLE_SCHEMAS
from lendmark.sources.snapshot_table import SnapshotTable

LandedFileStore = ObjectStore | SnapshotTable

_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of this size, so that an interruption loses little work.
    "maxBytesPerTrigger": 64 * 2**30,
    # By default a stream would ignore files that arrive with a modification time a week old.
    "maxFileAge": "36500d",
    # A file replaced by a rerun before it was read is picked up again under its new name.
    "ignoreMissingFiles": True,
}


class Tables:
    """Reads the input tables with their declared schemas.

    Landed files come from the ``landed_files`` table, or from individual files if ``store`` is
    set to the root of a snapshot store.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.store = store

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame. It may be partitioned by any of its columns."""
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        path = self.path(name)
        if HadoopPath(self.spark, path).is_file():
            # The file stream source rejects a single file, but accepts a glob that matches one.
            escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.data_dir)
            path = f"{escaped_dir}/{{{name}}}.parquet"
        reader = self.spark.readStream.schema(schema).options(**_STREAM_OPTIONS)
        return reader.parquet(path).selectExpr(*schema.names)

    def landed_stream(self) -> DataFrame:
        """Stream the landed files. Each micro-batch must go through :meth:`with_empty_files`."""
        if not self.store:
            return self.stream("landed_files")
        return self.landed().stream(**_STREAM_OPTIONS)

    def with_empty_files(self, batch_df: DataFrame) -> DataFrame:
        """Add all of the store's empty files, which its stream skips, regardless of landed_at."""
        if not self.store:
            return batch_df
        return batch_df.unionByName(
            self.landed().empty_files().select(*batch_df.columns)
        )

    def stored_columns(self, name: str) -> list[str]:
        """Return the columns in a table's stored schema; missing declared columns read as null.

        Falls back to the declared columns if the table has no files yet.
        """
        try:
            return self.spark.read.parquet(self.path(name)).columns
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.read(name).columns

    def manifest(self) -> DataFrame:
        """Return the input folder's manifest, falling back to the default manifest."""
        if HadoopPath(self.spark, self.path("feed_manifest")).exists():
            return self.read("feed_manifest")
        return build_default_manifest(self.spark)

    def landed(
        self, pulled: Sequence[date] = (), feed: str | None = None
    ) -> LandedFileStore:
        """Return the landed file store, with best-effort pruning by ``pulled`` and ``feed``."""
        if self.store:
            return ObjectStore(self.spark, self.store, pulled)
        folders = KEY_FORMATS[feed].folders if feed else ()
        return SnapshotTable(self.spark, self.data_dir, pulled, folders)
