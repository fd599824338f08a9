"""Exact corpus-wide n-gram counts, joined back to the documents that contain the n-grams.

Joining one row per n-gram with a table of counts would shuffle many times the corpus size, and send
every occurrence of a common phrase to one task. Instead, documents are stored in blocks of a few
megabytes. A block sends each distinct key once, with its local count, to the shard that owns that
key range, and the shard responds with the totals in the same order. Each task therefore holds one
block or one shard, and even the hottest key adds only one entry per block to its shard.

Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, monotonically_increasing_id

from lendmark.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    find_run_offsets,
    use_system_memory_pool,
    slice_batches,
    split_words,
    unpack_binary,
)
from lendmark.llm.steps import materialize
from lendmark.scaling import ensure_parallelism, union_all
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 4 * 2**20
KEYS_PER_SHARD = 2**19

# Nearly all totals are below this and are encoded as one byte. The rest go in a separate column.
_LARGE_COUNT = 255

# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Block:
    """A batch of documents with an ``n_words`` column, and a flat array of their word hashes."""

    docs: pa.RecordBatch
    words: np.ndarray

    def column(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array with one value per document."""
        return self.docs[name].to_numpy(zero_copy_only=False)


def lag_within_text(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one position within each text, using ``fill_value`` for the first position."""
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(lengths)[:-1][lengths > 0]] = fill_value
    return shifted


def hash_ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram that ends at each token, left-padding each text."""
    hashes = tokens
    for _ in range(order - 1):
        hashes = lag_within_text(hashes, lengths, 1) * _HASH_MULTIPLIERS[0] + tokens
        hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIERS[1]
    return hashes


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, lengths = split_words(pc.ascii_lower(batch["text"]))
    word_bytes = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocabulary = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
    # Split the dictionary codes into byte planes so that their zero high bytes compress well.
    byte_planes = words.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
    docs = batch.drop_columns("text").append_column("n_words", pa.array(lengths))
    docs_array = pa.ListArray.from_arrays([0, len(docs)], docs.to_struct_array())
    return pa.record_batch(
        {
            "docs": docs_array,
            "vocabulary": pack_binary(vocabulary),
            "codes": pack_binary(byte_planes),
        }
    )


def _decode_block(encoded_block: pa.RecordBatch | pa.Table) -> Block:
    vocabulary, _ = unpack_binary(encoded_block["vocabulary"], np.uint64)
    byte_planes, _ = unpack_binary(encoded_block["codes"], np.uint8)
    codes = byte_planes.reshape(4, -1).T.ravel().view(np.int32)
    return Block(
        pa.RecordBatch.from_struct_array(encoded_block["docs"][0].values),
        vocabulary[codes],
    )


def _sum_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts by key. The first row also holds the number of nonzero totals."""
    use_system_memory_pool()
    keys, offsets = unpack_binary(requests["keys"], np.uint64)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(
        key_indices, unpack_binary(requests["counts"], np.uint32)[0]
    ).astype(np.int64)
    n_counted = np.zeros(len(requests), np.int64)
    n_counted[0] = np.count_nonzero(totals)
    requested_totals = totals[key_indices]
    is_large = requested_totals >= _LARGE_COUNT
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "n_counted": n_counted,
            "small": pack_binary(
                requested_totals.clip(max=_LARGE_COUNT).astype(np.uint8), offsets
            ),
            "large": pack_binary(
                requested_totals[is_large], lengths_to_offsets(is_large)[offsets]
            ),
        }
    )


class WordBlocks:
    """Blocks of the ASCII-lowercased words of a ``text`` column. Other columns are preserved."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        fields = docs.drop("text").schema.toDDL().replace(" NOT NULL", "")
        encoded_blocks = ensure_parallelism(docs).mapInArrow(
            lambda batches: map(
                _encode_block, slice_batches(batches, "text", block_bytes)
            ),
            f"docs array<struct<{fields}, n_words long>>, vocabulary binary, codes binary",
        )
        self._stored = materialize(
            encoded_blocks.withColumn("block", monotonically_increasing_id())
        )
        n_words = self.docs().agg(F.sum("n_words")).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._n_shards = max(4 * parallelism, n_words // KEYS_PER_SHARD)

    def docs(self) -> DataFrame:
        """Return each document's non-text columns and ``n_words``."""
        return self._stored.select(inline("docs"))

    def count(
        self, count_block: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Sum counts across blocks. ``count_block`` returns ascending distinct hashes and counts.

        The result is an input to :meth:`map`. Its ``n_counted`` sums to the number of distinct keys
        with a nonzero total.
        """
        n_shards = self._n_shards

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for encoded_block in slice_batches(batches, "codes", max_bytes=1):
                keys, counts = count_block(_decode_block(encoded_block))
                shards = ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
                offsets = find_run_offsets(shards)
                yield pa.record_batch(
                    {
                        "block": pa.repeat(encoded_block["block"][0], len(offsets) - 1),
                        "shard": shards[offsets[:-1]],
                        "keys": pack_binary(keys, offsets),
                        "counts": pack_binary(counts.astype(np.uint32), offsets),
                    }
                )

        requests = self._stored.mapInArrow(
            build_requests, "block long, shard long, keys binary, counts binary"
        )
        schema = "block long, shard long, n_counted long, small binary, large binary"
        return materialize(
            requests.groupBy("shard").applyInArrow(_sum_shard_counts, schema)
        )

    def map(
        self,
        map_block: Callable[[Block, list[np.ndarray]], pa.Table],
        counts: Sequence[DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_block`` to each block and its keys' totals from each of ``counts``."""
        n_counts = len(counts)

        def apply_with_totals(encoded_block: pa.Table, responses: pa.Table) -> pa.Table:
            use_system_memory_pool()
            responses = responses.sort_by(
                [("which", "ascending"), ("shard", "ascending")]
            )
            small_totals, offsets = unpack_binary(responses["small"], np.uint8)
            totals = small_totals.astype(np.int64)
            totals[small_totals == _LARGE_COUNT], _ = unpack_binary(
                responses["large"], np.int64
            )
            split_indices = np.searchsorted(
                responses["which"].to_numpy(), np.arange(1, n_counts)
            )
            return map_block(
                _decode_block(encoded_block), np.split(totals, offsets[split_indices])
            )

        responses = union_all(
            count_df.withColumn("which", lit(index))
            for index, count_df in enumerate(counts)
        )
        cogrouped = self._stored.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(apply_with_totals, schema)
