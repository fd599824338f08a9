"""Mixture-controlled sequence packing using deficit round-robin (Shreedhar and Varghese, 1996).

Each source is a queue of tokens. In every cycle, a queue is credited its quantum (its target share
of a window) and emits as many whole chunks of ``grain`` tokens as its credit allows. The remainder
is its deficit, which carries over to the next cycle. The output is split into contiguous windows.

A queue's emitted token count and deficit can be computed directly from the cycle number. Each task
therefore starts with the exact deficits left by all earlier windows, regardless of partitioning,
and positions its own documents without waiting for other tasks.

When there are many sources, the smallest share one queue and are interleaved chunk by chunk.
"""

import math
from collections.abc import Collection, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from lendmark.llm.batches import (
    lengths_to_offsets,
    lengths_to_run_ids,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    unpack_binary,
)
from lendmark.llm.steps import hash_bucket, materialize, with_running_totals
from lendmark.scaling import join_summary
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW = 2048
CHUNK_TOKENS = 16
MAX_QUEUES = 256

# Fixed-point scale: quanta are integer multiples of 1 / _UNIT tokens, so deficits never drift.
_UNIT = 2**14

_SLICE_BYTES = 4 * 2**20


class RoundRobinSchedule:
    """Deficit round-robin schedule for token queues with the given sizes and weights."""

    def __init__(
        self, sizes: np.ndarray, weights: np.ndarray, window: int, grain: int
    ) -> None:
        self._sizes, self._grain = sizes, grain
        self._quanta = (
            np.ceil(window * _UNIT * weights / weights.sum()).astype(np.int64).clip(1)
        )
        self._last_cycles = self._cycle_of(np.arange(len(sizes)), sizes - 1)

    def _cycle_of(self, queue: np.ndarray, token_offset: np.ndarray) -> np.ndarray:
        """Return the one-based cycle in which a queue emits the chunk containing a token."""
        required_credit = (token_offset // self._grain + 1) * self._grain * _UNIT
        return -(-required_credit // self._quanta[queue])

    def _sent(self, queue: np.ndarray | int, n_cycles: np.ndarray) -> np.ndarray:
        credit = np.minimum(n_cycles, self._last_cycles[queue]) * self._quanta[queue]
        deficit = credit % (self._grain * _UNIT)
        return np.minimum((credit - deficit) // _UNIT, self._sizes[queue])

    def place(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map token spans in the queues to positions in the output.

        Returns the input span index, output position and length of each contiguous part.
        """
        first_cycles = self._cycle_of(queues, starts)
        n_cycles = self._cycle_of(queues, starts + lengths - 1) - first_cycles + 1
        n_chunks = (starts + lengths - 1) // self._grain - starts // self._grain + 1
        # A queue either emits in every cycle or accumulates credit until it can emit one chunk.
        n_parts = np.minimum(n_cycles, n_chunks)
        span_idx = lengths_to_run_ids(n_parts)
        step = concat_ranges(0, n_parts)
        queue = queues[span_idx]
        span_start = starts[span_idx]
        chunk_cycle = self._cycle_of(queue, span_start + step * self._grain)
        cycle = np.maximum(first_cycles[span_idx] + step, chunk_cycle)

        begin = np.maximum(span_start, self._sent(queue, cycle - 1))
        end = np.minimum(span_start + lengths[span_idx], self._sent(queue, cycle))
        position = begin.copy()
        for other in range(len(self._sizes)):
            position += (other != queue) * self._sent(other, cycle - (other > queue))
        run_starts = np.union1d(
            find_run_offsets(span_idx), find_run_offsets(position - begin)
        )[:-1]
        return (
            span_idx[run_starts],
            position[run_starts],
            np.add.reduceat(end - begin, run_starts),
        )


def _split_into_pieces(
    schedule: RoundRobinSchedule, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids", _SLICE_BYTES):
        id_bytes = batch["ids"][0].as_buffer().size // batch["length"][0].as_py()
        ids, doc_offsets = unpack_binary(batch["ids"], np.dtype(f"<u{id_bytes}").type)
        doc_idx, position, length = schedule.place(
            batch["queue"].to_numpy(), batch["first"].to_numpy(), np.diff(doc_offsets)
        )
        n_windows = (position + length - 1) // window - position // window + 1
        part_idx = lengths_to_run_ids(n_windows)
        sequence_id = concat_ranges(position // window, n_windows)
        begin = np.maximum(position[part_idx], sequence_id * window)
        end = np.minimum((position + length)[part_idx], (sequence_id + 1) * window)
        offsets = lengths_to_offsets(end - begin)
        doc_metadata = batch.select(["doc_id", "source", "n_tokens", "start"]).take(
            doc_idx[part_idx]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_metadata["doc_id"],
                "source": doc_metadata["source"],
                "doc_tokens": doc_metadata["n_tokens"],
                "start": doc_metadata["start"].to_numpy()
                + offsets[:-1]
                - doc_offsets[doc_idx[part_idx]],
                "length": end - begin,
                "sequence_id": sequence_id,
                "offset": begin - sequence_id * window,
                "ids": pack_binary(ids.astype(np.uint32), offsets),
            }
        )


def _with_token_offsets(docs: DataFrame, key: str, n_docs: int) -> DataFrame:
    """Add ``first``, each document's starting token offset within its ``key`` group."""
    bucketed = docs.withColumn("bucket", hash_bucket(n_docs, "doc_id"))
    order = [xxhash64("doc_id"), crc32("ids")]
    return with_running_totals(
        bucketed, {"first": col("n_tokens")}, [key], "bucket", order
    )


def _interleave_sources(
    docs: DataFrame, n_docs: int, n_tokens: int, grain: int
) -> DataFrame:
    """Split the shared queue into chunks and interleave its sources in proportion to their size.

    Chunks are ordered by their relative position within their source. Each source has its own phase
    offset so that single-chunk sources are not all scheduled at once.
    """
    # Wrap the source in an array to make the join key null-safe.
    docs = docs.withColumn("lane", array("source"))
    sizes = docs.groupBy("lane").agg(F.sum("n_tokens").alias("size"))
    docs = join_summary(_with_token_offsets(docs, "lane", n_docs), sizes, ["lane"])
    doc_start = col("first")
    doc_end = col("first") + col("n_tokens")
    size = col("size")
    chunk_starts = sequence(doc_start - doc_start % grain, doc_end - 1, lit(grain))
    chunk_start = col("turn")
    start = greatest(chunk_start, doc_start) - doc_start
    length = least(chunk_start + grain, doc_end) - doc_start - start
    id_bytes = expr("octet_length(ids) DIV n_tokens")
    phase = pmod(xxhash64("source"), lit(_UNIT)) / _UNIT
    relative_position = (
        chunk_start + phase * least(lit(grain), size - chunk_start)
    ) / size
    chunks = docs.withColumn("turn", explode(chunk_starts)).withColumns(
        {
            "start": start,
            "length": length,
            "ids": substring("ids", start * id_bytes + 1, length * id_bytes),
            "due": relative_position,
            "bucket": floor(
                relative_position * (4 * math.isqrt(n_tokens // grain) + 1)
            ),
        }
    )
    chunks = materialize(
        chunks.drop("lane", "size", "turn").withColumnRenamed("first", "in_source")
    )
    order = ["due", "source", "in_source"]
    return with_running_totals(
        chunks, {"first": col("length")}, ["queue"], "bucket", order
    )


def pack_documents(
    tokenized: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    window: int = WINDOW,
    grain: int = CHUNK_TOKENS,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Split ``tokenizing.tokenize`` output into pieces that fill windows in target proportions.

    ``weights`` are relative. Unlisted sources are weighted by their share of all tokens, so by
    default every window matches the corpus distribution. When a queue is exhausted, its share is
    redistributed to the others, so only the last window is partial. The ``max_queues`` largest
    sources and all explicitly weighted sources get dedicated queues. The rest are interleaved
    proportionally in one shared queue.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` (in the document),
    ``length``, ``sequence_id``, ``offset`` (in the sequence) and 32-bit ``ids``. Every token is in
    exactly one piece. Queues are ordered by a hash of the document id, regardless of input
    partitioning. Null is treated as a regular source, and duplicate rows and null ids as regular
    documents.
    """
    weights = weights or {}
    if min(window, grain, max_queues, *weights.values()) <= 0:
        raise ValueError("window, grain, max_queues and all weights must be positive")
    docs = materialize(tokenized.select("doc_id", "source", "n_tokens", "ids"))
    n_docs, n_tokens = docs.agg(count("*"), coalesce(F.sum("n_tokens"), lit(1))).first()
    sizes = docs.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    source_type = docs.schema["source"].dataType

    def find_source_position(sources: Collection[str | None]) -> Column:
        source_keys = [
            array(lit(source).cast(source_type)) for source in sources or [None]
        ]
        return array_position(array(*source_keys), array("source"))

    by_size = sizes.orderBy(desc("size"), "source")
    dedicated_sizes = dict(by_size.limit(max_queues).collect())
    if weights:
        dedicated_sizes |= dict(
            by_size.filter(find_source_position(weights) > 0).collect()
        )

    n_shared = n_tokens - sum(dedicated_sizes.values())
    dedicated_weights = [
        weights.get(source, size / n_tokens) for source, size in dedicated_sizes.items()
    ]
    schedule = RoundRobinSchedule(
        np.array([n_shared, *dedicated_sizes.values()]),
        np.array([n_shared / n_tokens, *dedicated_weights]),
        window,
        grain,
    )

    queued = docs.withColumns(
        {
            "queue": find_source_position(dedicated_sizes),
            "start": lit(0).cast("long"),
            "length": col("n_tokens"),
        }
    )
    columns = [*queued.columns, "first"]
    with_offsets = _with_token_offsets(
        queued.filter("queue > 0"), "queue", n_docs
    ).select(*columns)
    if n_docs and n_shared:
        shared = _interleave_sources(
            queued.filter("queue = 0"), n_docs, n_shared, grain
        )
        with_offsets = with_offsets.union(shared.select(*columns))
    return with_offsets.mapInArrow(
        partial(_split_into_pieces, schedule, window),
        f"{docs.select('doc_id', 'source').schema.toDDL()}, doc_tokens long, start long,"
        " length long, sequence_id long, offset long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, window: int = WINDOW
) -> DataFrame:
    """Concatenate pieces into ``sequence_id``, ``n_tokens``, ``offsets`` and padded ``ids``."""
    ordered = sort_array(collect_list(struct("offset", "ids")))
    concatenated = aggregate(
        ordered["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = np.uint32(pad_id).tobytes()
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        ordered["offset"].alias("offsets"),
        rpad(concatenated, window * len(padding), lit(padding)).alias("ids"),
    )
