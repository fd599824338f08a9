"""Test that packing matches a token-level deficit round-robin simulation and drops no tokens."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lendmark.llm import packing, queries, tokenizing
from lendmark.llm.tokenizing import Vocabulary, tokenize
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    read_sample_table,
)
from tests.support import group_rows, collect_rows

TOKENIZED_SCHEMA = "doc_id long, source string, n_tokens long, ids binary"


def get_vocabulary_path(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def decode_array(buffer, dtype="<u4"):
    return np.frombuffer(buffer, dtype).tolist()


def simulate_round_robin(sizes, quanta, chunk_size):
    """Return the queue index of each token in deficit round-robin order."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    queue_order = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= chunk_size:
                deficits[queue] -= chunk_size
                queue_order += [queue] * min(chunk_size, remaining[queue])
                remaining[queue] -= min(chunk_size, remaining[queue])
    return queue_order


@pytest.mark.parametrize("grain", [1, 4, 50])
def test_span_placement_matches_sequential_deficit_round_robin(grain):
    rng = random.Random(grain)
    sizes = [5000, 700, 90, 2500, 0]
    quanta = [40.25, 20, 0.5, 3, 0.25]
    spans = []
    for queue, size in enumerate(sizes[:-1]):
        boundaries = [0, *sorted(rng.sample(range(1, size), size // 30)), size]
        spans += [
            (queue, start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        ]
    rng.shuffle(spans)

    schedule = packing.RoundRobinSchedule(np.array(sizes), np.array(quanta), 64, grain)
    queue_by_position = {}
    for span_index, position, length in zip(*schedule.place(*np.array(spans).T)):
        queue_by_position.update(
            dict.fromkeys(range(position, position + length), spans[span_index][0])
        )
    assert [
        queue_by_position[position] for position in range(sum(sizes))
    ] == simulate_round_robin(sizes, quanta, grain)


def test_windows_match_target_proportions_until_a_queue_is_exhausted(spark):
    # Each token ID is the index of its source.
    sources = [None, "a", "b", "small", "tiny"]
    source_ids = [0] * 300 + [1] * 300 + [2] * 300 + [3] * 3 + [4]
    docs = [
        (
            n % 500 or None,
            sources[source_id],
            1 + n % 70,
            np.full(1 + n % 70, source_id, "<u4").tobytes(),
        )
        for n, source_id in enumerate(source_ids)
    ]
    docs += docs[:5]
    docs_df = make_df(
        spark, docs, TOKENIZED_SCHEMA, clashing=["queue", "first", "offset", "bucket"]
    )
    weights = {None: 5.0, "a": 3.0, "b": 2.0}
    pieces_df = packing.pack_documents(
        docs_df, weights, window=100, grain=1, max_queues=3
    )
    sequences = collect_rows(
        packing.assemble_sequences(pieces_df, 9, window=100).orderBy("sequence_id")
    )

    window_counts = [Counter(decode_array(row["ids"])) for row in sequences]
    token_counts = Counter(
        source_id for *_, ids in docs for source_id in decode_array(ids)
    )
    assert sum(window_counts, Counter()) == token_counts + Counter(
        {9: -token_counts.total() % 100}
    )
    for source_counts in window_counts[: token_counts[0] // 50 - 1]:
        assert [source_counts[source_id] for source_id in range(3)] == pytest.approx(
            [50, 30, 20], abs=2
        )


def test_sources_beyond_max_queues_keep_their_weight_or_token_share(spark):
    # Each token ID encodes its document ID and its position in that document.
    sources = ["large"] * 10 + ["a"] * 4 + [None] * 3 + ["b"] * 2 + ["weighted"]
    docs = [
        (n, source, 501, (1000 * n + np.arange(501)).astype("<u2").tobytes())
        for n, source in enumerate(sources)
    ]
    docs_df = make_df(spark, docs, TOKENIZED_SCHEMA)
    pieces = packing.pack_documents(
        docs_df, {"weighted": 0.3}, window=125, grain=2, max_queues=1
    )
    pieces = sorted(
        collect_rows(pieces), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )

    packed_tokens = []
    for piece in pieces:
        assert 125 * piece["sequence_id"] + piece["offset"] == len(packed_tokens)
        first_token = 1000 * piece["doc_id"] + piece["start"]
        assert decode_array(piece["ids"]) == list(
            range(first_token, first_token + piece["length"])
        )
        packed_tokens += decode_array(piece["ids"])
    assert sorted(packed_tokens) == [
        token for *_, ids in docs for token in decode_array(ids, "<u2")
    ]
    expected_counts = {"large": 50, "a": 20, None: 15, "b": 10, "weighted": 30}
    for start in range(0, 125 * (501 // 30), 125):
        source_counts = Counter(
            sources[token // 1000] for token in packed_tokens[start : start + 125]
        )
        assert dict(source_counts) == pytest.approx(expected_counts, abs=3)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's a ́ ΟΔΟΣ x<|endoftext|>y 'll a^ ^",
        " ".join(generate_text(1, 60_000)),
    ]
    vocabulary = Vocabulary(get_vocabulary_path(name), end_id=1, by_word=by_word)
    docs_df = make_df(
        spark, enumerate(texts), DOCS_SCHEMA, clashing=["source", "ids", "n_tokens"]
    )
    tokenizer = Tokenizer.from_file(vocabulary.path)
    actual = collect_rows(tokenize(docs_df, vocabulary))
    assert {row["doc_id"]: decode_array(row["ids"], "<u2") for row in actual} == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in enumerate(texts)
    }


def make_encoder_assertion(by_stem):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k"))
    encoder = tokenizing._WordEncoder(tokenizer.to_str(), by_stem)

    def assert_same_ids(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    return assert_same_ids


def test_encodes_each_word_once_regardless_of_case_and_trailing_punctuation(
    monkeypatch,
):
    original_encode = tokenizing._WordEncoder._encode_words
    encoded_words = []

    def spy_on_encode(encoder, words):
        encoded_words.extend(words.to_pylist())
        return original_encode(encoder, words)

    monkeypatch.setattr(tokenizing._WordEncoder, "_encode_words", spy_on_encode)
    assert_same_ids = make_encoder_assertion(by_stem=True)
    assert_same_ids(["Loan, loan. LOAN", "Prêt."])
    assert_same_ids(["prêt, Loan. bank"])
    assert sorted(encoded_words) == [",", ".", "bank", "loan", "prêt"]


def test_stem_encoding_matches_reference_tokenizer_on_arbitrary_text():
    # Random letters, marks, contractions and special tokens, plus every code point below U+0600.
    rng = random.Random(3)
    assert_same_ids = make_encoder_assertion(by_stem=True)
    fragments = [
        *"aSTZ7   .,;:!?'^\n\xa0ÉΣςЖİ字\u0301",
        "'S",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    assert_same_ids([None, ""])
    assert_same_ids(
        [f"{chr(code)}. A{chr(code)}, {chr(code)}B!" for code in range(0x600)]
    )
    for _ in range(4):
        assert_same_ids(
            ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
        )


@pytest.mark.parametrize("max_bytes", [0, 2**20])
def test_word_hash_collisions_do_not_affect_token_ids(monkeypatch, max_bytes):
    monkeypatch.setattr(
        tokenizing, "_hashes_of", lambda words: np.zeros(len(words), np.uint64)
    )
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", max_bytes)
    assert_same_ids = make_encoder_assertion(by_stem=False)
    for seed in range(3):
        assert_same_ids([" ".join(generate_text(seed, 400, 300))])


def test_pieces_cover_sample_documents_and_windows_without_gaps_or_overlaps(
    spark, sample_dir
):
    pieces = collect_rows(queries.packed_pieces(spark, sample_dir))
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k"))

    def get_contiguous_length(group_pieces, start_col):
        end = 0
        for piece in sorted(group_pieces, key=lambda piece: piece[start_col]):
            assert piece[start_col] == end and piece["length"] > 0
            end += piece["length"]
        return end

    by_doc = group_rows(pieces, "doc_id")
    for doc in read_sample_table(sample_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        doc_pieces = by_doc.pop((doc["doc_id"],))
        assert (
            get_contiguous_length(doc_pieces, "start")
            == doc_pieces[0]["doc_tokens"]
            == len(ids)
        )
        assert all(
            zlib.crc32(ids[row["start"] :][: row["length"]]) == row["ids_crc32"]
            for row in doc_pieces
        )
    by_window = group_rows(pieces, "sequence_id")
    *full_lengths, last_length = (
        get_contiguous_length(by_window[(n,)], "offset") for n in range(len(by_window))
    )
    assert not by_doc and set(full_lengths) == {2048} and 0 < last_length <= 2048


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(make_df(spark, [], TOKENIZED_SCHEMA)).count() == 0
