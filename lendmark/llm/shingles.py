"""Word shingle sets per document, sorted by ascending document frequency for prefix filtering."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendmark.llm.batches import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_offsets,
)
from lendmark.llm.word_blocks import Block, WordBlocks, hash_ngrams
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def _extract_shingles(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles and its distinct (document index, shingle index) pairs."""
    lengths = block.column("n_words")
    doc_indices = lengths_to_run_ids(lengths)
    is_shingle_end = (
        concat_ranges(1, lengths) >= np.minimum(lengths, width)[doc_indices]
    )
    hashes = hash_ngrams(block.words, lengths, width)[is_shingle_end]
    shingles, shingle_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(doc_indices[is_shingle_end] << 32 | shingle_indices)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return shingles, (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _count_document_frequencies(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_indices = _extract_shingles(width, block)
    return shingles, np.bincount(shingle_indices)


def _build_ordered_sets(
    width: int, percent: int, block: Block, totals: list[np.ndarray]
) -> pa.Table:
    shingles, doc_indices, shingle_indices = _extract_shingles(width, block)
    doc_frequency = totals[0][shingle_indices]
    sizes = np.bincount(doc_indices, minlength=len(block.docs))
    n_shared = np.bincount(doc_indices[doc_frequency > 1], minlength=len(block.docs))
    is_candidate = 100 * n_shared >= percent * sizes

    selected = np.flatnonzero((doc_frequency > 1) & is_candidate[doc_indices])
    selected = selected[np.lexsort((doc_frequency[selected], doc_indices[selected]))]
    offsets = lengths_to_offsets(n_shared * is_candidate).astype(np.int32)
    tokens = pa.ListArray.from_arrays(
        offsets, shingles[shingle_indices[selected]].view(np.int64)
    )
    return pa.table({"doc_id": block.docs["doc_id"], "size": sizes, "tokens": tokens})


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the shingle set ``size`` and shared ``tokens`` for each ``(doc_id, text)`` row.

    Tokens are shingle hashes, sorted by document frequency and then by value. Shingles unique to
    one document would sort first, but are omitted because they cannot match. A set with too many
    unique shingles to reach ``percent`` similarity with any other gets an empty token list.
    """
    blocks = WordBlocks(docs)
    frequencies = blocks.count(partial(_count_document_frequencies, width))
    schema = "doc_id long, size long, tokens array<long>"
    return blocks.map(
        partial(_build_ordered_sets, width, percent), [frequencies], schema
    )
