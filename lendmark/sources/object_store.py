"""The snapshot store: one file per object key under a root folder or bucket.

Spark has no sink for individually named files and its file sources skip empty ones, so tasks write
and list the store through Arrow's file systems (local, HDFS, S3, GCS, Azure).
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from fnmatch import fnmatchcase
from functools import cached_property
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace
from pyspark.sql.streaming import DataStreamReader

from lendmark.functions.parsing import percent_decode, to_utc_ntz
from lendmark.scaling import checkpoint, ensure_parallelism
from lendmark.shipping import register_pickle_by_value
from lendmark.sources import byte_ranges
from lendmark.sources.byte_ranges import RANGE_BYTES
from lendmark.sources.paths import HadoopPath

register_pickle_by_value(__name__)

MAX_PATH_SEGMENT_LENGTH = 250

# Longer names continue in a subfolder. Encoded names never contain "+", so this is unambiguous.
_CONTINUATION_MARKER = "+/+"

_FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = pa.schema(
    [
        ("object_key", pa.string()),
        ("path", pa.string()),
        ("landed_at", pa.timestamp("us")),
        ("n_bytes", pa.int64()),
    ]
)


def key_to_relative_path(key: str) -> str:
    """Map an object key to a relative path, preventing path traversal since keys come from data.

    A well-formed key is returned unchanged. Slashes and other special characters in a file name
    are percent-encoded, and a name too long for a file system is split across nested folders.
    """
    folder, name = re.fullmatch(r"([\w-]+/|)(.*)", key, re.DOTALL).groups()
    if not name.strip(".") or ("/" in name and not folder):
        raise ValueError(f"not a snapshot key: {key!r}")
    # Spark would skip a file whose name starts with a dot or an underscore.
    name = re.sub(
        r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe=" ()")
    )
    segment_ends = reversed(range(len(name), 0, -MAX_PATH_SEGMENT_LENGTH))
    return folder + _CONTINUATION_MARKER.join(
        name[max(end - MAX_PATH_SEGMENT_LENGTH, 0) : end] for end in segment_ends
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def _write_atomically(filesystem: fs.FileSystem, path: str, body: bytes) -> None:
    """Replace a file atomically, so that readers and retried tasks never see a partial write."""
    needs_temp_file = filesystem.type_name in ("local", "hdfs")
    write_path = (
        f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        if needs_temp_file
        else path
    )
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.write(body)
    if needs_temp_file:
        filesystem.move(write_path, path)


def _build_listing_row(info: fs.FileInfo, base_path: str) -> dict[str, object]:
    return {
        "object_key": unquote(
            info.path.removeprefix(f"{base_path}/").replace(_CONTINUATION_MARKER, "")
        ),
        "path": info.path,
        "landed_at": info.mtime_ns // 1000,
        "n_bytes": info.size,
    }


class ObjectStore:
    """Stores snapshots as individual files. The root must be reachable from every executor.

    If ``pulled`` is given, only files from those pull dates are read.
    """

    def __init__(
        self, spark: SparkSession, root: str, pulled: Sequence[date] = ()
    ) -> None:
        self.spark = spark
        self.root = root
        self._uri = HadoopPath(spark, root).uri()
        self._cores = spark.sparkContext.defaultParallelism
        self._name_globs = [f"*_{pull_date:%Y%m%d}.*" for pull_date in pulled] or ["*"]

    def put(self, snapshots_df: DataFrame) -> None:
        """Write each (object_key, body) row as a file. Keys must be unique.

        Existing files with matching keys are overwritten; all others are left unchanged.
        """
        uri = self._uri

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = _resolve_filesystem(uri)
            for batch in batches:
                paths = [
                    f"{base_path}/{key_to_relative_path(key)}"
                    for key in batch["object_key"].to_pylist()
                ]
                for folder in {path.rpartition("/")[0] for path in paths}:
                    filesystem.create_dir(folder)
                for path, body in zip(paths, batch["body"]):
                    _write_atomically(filesystem, path, body.as_py() or b"")
                yield batch.select(["object_key"])

        files_df = ensure_parallelism(
            snapshots_df.select("object_key", "body"), "object_key"
        )
        files_df.mapInArrow(write_batches, "object_key string").count()

    @cached_property
    def _listing(self) -> DataFrame:
        """Metadata-only listing, including empty files: object_key, path, landed_at, n_bytes."""
        uri, name_globs = self._uri, self._name_globs

        def is_matching_snapshot(info: fs.FileInfo) -> bool:
            is_snapshot = info.is_file and not info.base_name.startswith((".", "_"))
            return is_snapshot and any(
                fnmatchcase(info.base_name, glob) for glob in name_globs
            )

        def list_root(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = _resolve_filesystem(uri)
            entries = filesystem.get_file_info(
                fs.FileSelector(base_path, allow_not_found=True)
            )
            yield pa.record_batch(
                [pa.array([e.path for e in entries], pa.string())], ["path"]
            )

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = _resolve_filesystem(uri)
            for batch in batches:
                for entry in filesystem.get_file_info(batch["path"].to_pylist()):
                    selector = fs.FileSelector(entry.path, recursive=True)
                    infos = (
                        [entry] if entry.is_file else filesystem.get_file_info(selector)
                    )
                    rows = (
                        _build_listing_row(info, base_path)
                        for info in infos
                        if is_matching_snapshot(info)
                    )
                    while batch_rows := list(islice(rows, _FILES_PER_BATCH)):
                        yield pa.RecordBatch.from_pylist(batch_rows, _LISTING_SCHEMA)

        entries_df = self.spark.range(1, numPartitions=1).mapInArrow(
            list_root, "path string"
        )
        schema_ddl = (
            "object_key string, path string, landed_at timestamp_ntz, n_bytes bigint"
        )
        return checkpoint(
            entries_df.repartition(self._cores).mapInArrow(list_entries, schema_ddl)
        )

    def sizes(self) -> DataFrame:
        """Return object_key and n_bytes for each file, without reading its contents."""
        return self._listing.select("object_key", "n_bytes")

    def files(self) -> DataFrame:
        """Return object_key, landed_at and body for each file; key filters prune whole files."""
        if not HadoopPath(self.spark, self.root).exists():
            return self.empty_files()
        return self._read_with(self.spark.read).unionByName(self.empty_files())

    def empty_files(self) -> DataFrame:
        """Return the zero-byte files, which Spark's file sources skip."""
        empty_files_df = self._listing.filter(col("n_bytes") == 0)
        return empty_files_df.select("object_key", "landed_at", lit(b"").alias("body"))

    def stream(self, **options: object) -> DataFrame:
        """Stream files as they arrive. An empty file triggers a micro-batch but yields no row."""
        return self._read_with(
            self.spark.readStream.schema(_BINARY_FILE_SCHEMA).options(**options)
        )

    def _read_with(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        name_glob = f"{{{','.join(self._name_globs)}}}"
        reader = reader.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=name_glob
        )
        root_depth = len([part for part in self._uri.split("/") if part])
        relative_path = regexp_replace(
            "_metadata.file_path", rf"\A(?:[^/]+/+){{{root_depth}}}", ""
        )
        encoded_key = replace(
            percent_decode(relative_path), lit(_CONTINUATION_MARKER), lit("")
        )
        return reader.load(self.root).select(
            percent_decode(encoded_key).alias("object_key"),
            to_utc_ntz("modificationTime").alias("landed_at"),
            col("content").alias("body"),
        )

    def outlines(self, range_bytes: int = RANGE_BYTES) -> DataFrame:
        """Return object_key, n_bytes, line_feeds and first_line for each file."""
        return byte_ranges.outlines(
            _resolve_filesystem(self._uri)[0], self._listing, range_bytes
        )

    def csv_pieces(
        self,
        select_files: Callable[[DataFrame], DataFrame],
        range_bytes: int = RANGE_BYTES,
    ) -> DataFrame:
        """Return record-aligned chunks of the CSV files ``select_files`` selects by object_key."""
        return byte_ranges.csv_pieces(
            _resolve_filesystem(self._uri)[0], select_files(self._listing), range_bytes
        )
