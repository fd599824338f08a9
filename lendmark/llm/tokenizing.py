"""Document tokenization using the vocabulary file of a ``tokenizers`` tokenizer."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lendmark.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    slice_batches,
    split_words,
)
from lendmark.llm.steps import broadcast_with_code
from lendmark.scaling import ensure_parallelism
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 4 * 2**20
_WORDS_PER_CALL = 256
_MAX_REMEMBERED_BYTES = 32 * 2**20

# A rare word, inserted after each word in a tokenizer call to mark where its token ids end.
_SEPARATOR = "^"

# Latin, Greek and Cyrillic letters, and trailing punctuation. Lowercase İ ends in a non-letter.
_STEM = "^[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЁА-яё]+$"
_CLOSING_MARKS = ".,;:!?"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON file, which is only needed on the driver, and the end-of-text token id.

    ``by_word`` declares that the tokenizer drops whitespace and never merges across it. Each
    distinct word is then encoded once per worker, which gives the same ids many times faster.

    ``by_stem`` further declares that it lowercases A-Z and always splits between a letter and any
    of ``.,;:!?``. "Word," and "word." then reuse the cached ids of "word" and the punctuation.
    """

    path: str
    end_id: int
    by_word: bool = False
    by_stem: bool = False


class _TextEncoder:
    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def id_type(self) -> type:
        """The narrowest dtype that can hold every token id."""
        return np.uint16 if self._tokenizer.get_vocab_size() < 2**16 else np.uint32

    def _ids_of(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        ids = [self._ids_of(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


def _hashes_of(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and split off a single trailing punctuation mark in alphabetic words."""
    stems = pc.ascii_rtrim(words, _CLOSING_MARKS)
    last_chars = pc.utf8_slice_codeunits(words, -1)
    has_single_mark = pc.equal(
        pc.subtract(pc.binary_length(words), pc.binary_length(stems)), 1
    )
    separated = pc.if_else(
        has_single_mark, pc.binary_join_element_wise(stems, last_chars, " "), words
    )
    return pc.if_else(
        pc.match_substring_regex(stems, _STEM), pc.ascii_lower(separated), words
    )


def _concat_token_ids(
    ids: np.ndarray, offsets: np.ndarray, part_indices: np.ndarray, n_parts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the indexed parts in groups of ``n_parts``; return the ids and group offsets."""
    starts = offsets[part_indices]
    lengths = offsets[1:][part_indices] - starts
    return (
        ids[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[lengths_to_offsets(n_parts)],
    )


class _WordEncoder(_TextEncoder):
    def __init__(self, tokenizer_json: str, by_stem: bool = False) -> None:
        super().__init__(tokenizer_json)
        self._by_stem = by_stem
        self._forget()

    def _forget(self) -> None:
        # The empty word is a sentinel with no ids. It has the maximum hash to keep lookups in bounds.
        self._words = pa.array([""], pa.string())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(2, np.int64)
        self._hashes, self._entries = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    @cached_property
    def _divider(self) -> np.ndarray:
        return self._ids_of(_SEPARATOR)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in a single call, or individually if the separators are ambiguous."""
        if len(self._divider) == 1:
            ids = self._ids_of(
                f" {_SEPARATOR} ".join([*words.to_numpy(zero_copy_only=False), ""])
            )
            is_separator = ids == self._divider
            ends = np.flatnonzero(is_separator)
            if len(ends) == len(words):
                return ids[~is_separator], np.append(0, ends - np.arange(len(ends)))
        return super().encode(words)

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._bounds]
        for start in range(0, len(words), _WORDS_PER_CALL):
            new_ids, new_offsets = self._encode_words(
                words[start : start + _WORDS_PER_CALL]
            )
            ids.append(new_ids)
            offsets.append(offsets[-1][-1] + new_offsets[1:])
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, encoding and caching any misses.

        Cached hashes are kept sorted, so lookups never rehash cached words. A hash only selects a
        candidate entry; comparing the strings confirms the match.
        """
        hashes = _hashes_of(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        cache_indices = self._entries[positions]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        self._learn(words.filter(is_miss))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._entries = np.insert(
            self._entries, positions[is_miss], cache_indices[is_miss]
        )
        entries = np.empty_like(cache_indices)
        entries[order] = cache_indices
        return entries

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if self._words.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        words, n_words = split_words(texts.cast(pa.string()))
        distinct_words = words.dictionary
        stems, n_stems = split_words(
            _normalize_words(distinct_words) if self._by_stem else distinct_words
        )
        entries = self._entries_of(stems.dictionary)[stems.indices.to_numpy()]
        ids, offsets = _concat_token_ids(self._ids, self._bounds, entries, n_stems)
        return _concat_token_ids(ids, offsets, words.indices.to_numpy(), n_words)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``(doc_id, source, text)`` rows into ``(doc_id, source, n_tokens, ids)``.

    ``ids`` holds little-endian uint16 values, or uint32 if the vocabulary requires it. It always
    ends with the end-of-text id, which is the only token for a null or empty text.
    """
    encoder_factory = (
        partial(_WordEncoder, by_stem=vocabulary.by_stem)
        if vocabulary.by_word
        else _TextEncoder
    )
    # Workers reuse broadcast values, so the encoder's word cache persists across tasks.
    encoder = broadcast_with_code(
        docs.sparkSession, encoder_factory(Path(vocabulary.path).read_text("utf-8"))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            lengths = np.diff(offsets) + 1
            terminated_ids = np.insert(
                ids.astype(encoder.value.id_type), offsets[1:], vocabulary.end_id
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(lengths)
            )
            yield with_counts.append_column(
                "ids", pack_binary(terminated_ids, lengths_to_offsets(lengths))
            )

    schema = (
        f"{docs.select('doc_id', 'source').schema.toDDL()}, n_tokens long, ids binary"
    )
    return ensure_parallelism(docs.select("doc_id", "source", "text")).mapInArrow(
        encode_batches, schema
    )
