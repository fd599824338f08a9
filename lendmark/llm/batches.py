"""Array helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def pack_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack numbers into an Arrow binary array to avoid per-element serialization in Spark."""
    byte_offsets = (
        np.asarray([0, values.size] if offsets is None else offsets) * values.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into a flat ``dtype`` array and row offsets into it."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def use_system_memory_pool() -> None:
    """Switch Arrow to the system allocator, shared with NumPy, for this worker's lifetime.

    Arrow's default allocator retains freed pages, which NumPy cannot reuse. Workers are reused
    across tasks, so an executor would otherwise hold that memory through every later stage.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, row_bytes: int = 16
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` of ``column`` data.

    Unused memory is released to the operating system after the last slice is processed.
    """
    use_system_memory_pool()
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_bytes
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return all words and each text's word count (0 for null)."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    return tokens.filter(is_word).dictionary_encode(), word_counts
