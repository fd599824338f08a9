"""Read files by byte range so that no single task has to process an entire large file.

Both readers take a file listing with object_key, path and n_bytes columns.
"""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from lendmark.functions.numbers import null_to_zero, total
from lendmark.scaling import checkpoint
from lendmark.shipping import register_pickle_by_value
from lendmark.sources.csv_bodies import RECORD

register_pickle_by_value(__name__)

RANGE_BYTES = 8 * 2**20
BYTES_PER_TASK = 128 * 2**20

_BLOCK_BYTES = 2**16
_RECORD = re.compile(RECORD.encode())
_RANGE_SCAN_TYPE = pa.struct(
    [("ends_quoted", pa.int32()), ("n_records", pa.int64()), ("start", pa.int64())]
)


def _n_tasks(listing: DataFrame) -> int:
    (n_bytes,) = listing.agg(total("n_bytes")).first()
    return (
        2 * listing.sparkSession.sparkContext.defaultParallelism
        + n_bytes // BYTES_PER_TASK
    )


def _split_into_ranges(listing: DataFrame, range_bytes: int, n_tasks: int) -> DataFrame:
    offsets = sequence(lit(0).cast("bigint"), "n_bytes", lit(range_bytes))
    return listing.withColumn("offset", explode(offsets)).repartition(n_tasks)


def _read_rest_of_line(stream: pa.NativeFile, offset: int) -> bytes | None:
    """Return the bytes from ``offset`` up to the next line feed, or None if there is none."""
    stream.seek(offset)
    parts = []
    while block := stream.read(_BLOCK_BYTES):
        line, line_feed, _ = block.partition(b"\n")
        parts.append(line)
        if line_feed:
            return b"".join(parts)
    return None


def outlines(fs: FileSystem, listing: DataFrame, range_bytes: int) -> DataFrame:
    """Return one row per file with its object_key, n_bytes, line_feeds and first_line."""

    @arrow_udf("struct<line_feeds: bigint, first_line: binary>")
    def scan_ranges(paths: pa.Array, offsets: pa.Array) -> pa.Array:
        results = []
        for path, offset in zip(paths.to_pylist(), offsets.to_pylist()):
            with fs.open_input_file(path) as stream:
                first_line = _read_rest_of_line(stream, 0) if offset == 0 else None
                content = stream.read_at(
                    min(range_bytes, stream.size() - offset), offset
                )
            results.append((content.count(b"\n"), first_line))
        return pa.array(
            results,
            pa.struct([("line_feeds", pa.int64()), ("first_line", pa.binary())]),
        )

    return (
        _split_into_ranges(listing, range_bytes, _n_tasks(listing))
        .withColumn("found", scan_ranges("path", "offset"))
        .groupBy("object_key", "n_bytes")
        .agg(
            F.sum("found.line_feeds").alias("line_feeds"),
            F.max("found.first_line").alias("first_line"),
        )
    )


def _find_line_start(stream: pa.NativeFile, offset: int) -> int:
    """Return the start of the first line at or after ``offset``, skipping any leading BOM."""
    if offset == 0:
        bom = codecs.BOM_UTF8
        return len(bom) if stream.read_at(len(bom), 0) == bom else 0
    rest = _read_rest_of_line(stream, offset - 1) if offset < stream.size() else None
    return stream.size() if rest is None else offset + len(rest)


def _scan_both_quote_states(
    stream: pa.NativeFile, offset: int, n_bytes: int
) -> Iterator[tuple]:
    """Scan the lines that start in a range for both initial states: unquoted, then quoted.

    An appended sentinel byte detects the end state: it starts a new record only if no quote is open.
    """
    start = _find_line_start(stream, offset)
    end = _find_line_start(stream, offset + n_bytes)
    lines = stream.read_at(end - start, start)
    for quote in (b"", b'"'):
        positions = [
            start - len(quote) + match.start()
            for match in _RECORD.finditer(quote + lines + b"x")
        ]
        record_starts = [pos for pos in positions if start <= pos < end]
        yield int(positions[-1] != end), len(record_starts), min(
            record_starts, default=None
        )


def _resolve_quote_states(ranges: DataFrame) -> DataFrame:
    """Select each range's scan result based on the quote state at the end of the previous range.

    A range preserves the state, flips it, or resets it to a fixed value. The state is therefore
    determined by the most recent reset and the number of flips since.
    """
    window = Window.partitionBy("path").orderBy("offset")
    end_if_unquoted, end_if_quoted = (
        col("readings")[state]["ends_quoted"] for state in (0, 1)
    )
    flips = col("flips")
    last_reset = last(
        when(end_if_unquoted == end_if_quoted, end_if_unquoted + flips),
        ignorenulls=True,
    )
    return (
        ranges.withColumn(
            "flips", count_if(end_if_unquoted > end_if_quoted).over(window)
        )
        .withColumn(
            "ends_quoted",
            ((null_to_zero(last_reset.over(window)) + flips) % 2).cast("int"),
        )
        .withColumn(
            "reading", get("readings", lag("ends_quoted", default=0).over(window))
        )
    )


def _split_bounds(ranges: DataFrame) -> DataFrame:
    """Compute each split's byte offsets. The first covers the header and at least one record."""
    window = Window.partitionBy("path").orderBy("offset")
    is_first = col("offset") == 0
    n_records = col("reading.n_records")
    bounds = {
        "start": when(is_first, 0).otherwise(col("reading.start")),
        "records_before": greatest(
            F.sum(n_records).over(window) - n_records - 1, lit(0)
        ),
    }
    return (
        ranges.withColumns(bounds)
        .filter(is_first | ((n_records > 0) & (col("records_before") > 0)))
        .withColumn("end", coalesce(lead("start").over(window), "n_bytes"))
        .select("object_key", "path", "start", "end", "records_before")
    )


def _read_header(stream: pa.NativeFile) -> bytes:
    """Read the header record. The file must have at least one record after it."""
    start = _find_line_start(stream, 0)
    n_bytes = _BLOCK_BYTES
    while True:
        records = _RECORD.finditer(stream.read_at(n_bytes, start))
        header = next(records, None)
        first_record = next(records, None)
        if first_record or n_bytes > stream.size():
            return stream.read_at(start + header.end(), 0) + b"\r\n"
        n_bytes *= 2


def csv_pieces(fs: FileSystem, listing: DataFrame, range_bytes: int) -> DataFrame:
    """Split CSV files at record boundaries into rows of object_key, records_before and body.

    Each split is a standalone CSV file. Quoted fields can contain line feeds, so a range's record
    boundaries depend on all preceding bytes. Each range is therefore scanned for both quote states,
    and the results are combined to resolve the correct one (based on Ge et al., "Speculative
    Distributed CSV Data Parsing for Big Data Analytics", 2019). File content is never shuffled.
    """

    @arrow_udf("array<struct<ends_quoted: int, n_records: bigint, start: bigint>>")
    def scan_quote_states(paths: pa.Array, offsets: pa.Array) -> pa.Array:
        results = []
        for path, offset in zip(paths.to_pylist(), offsets.to_pylist()):
            with fs.open_input_file(path) as stream:
                results.append(
                    list(_scan_both_quote_states(stream, offset, range_bytes))
                )
        return pa.array(results, pa.list_(_RANGE_SCAN_TYPE))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, path, start, end, records_before in zip(
                *batch.to_pydict().values()
            ):
                with fs.open_input_file(path) as stream:
                    body = (_read_header(stream) if start else b"") + stream.read_at(
                        end - start, start
                    )
                split = {
                    "object_key": [key],
                    "records_before": [records_before],
                    "body": [body],
                }
                yield pa.record_batch(split)

    n_tasks = _n_tasks(listing)
    ranges = _split_into_ranges(listing, range_bytes, n_tasks)
    ranges = _resolve_quote_states(
        ranges.withColumn("readings", scan_quote_states("path", "offset"))
    )
    splits = checkpoint(_split_bounds(ranges).repartition(n_tasks))
    return splits.mapInArrow(
        read_splits, "object_key string, records_before bigint, body binary"
    )
