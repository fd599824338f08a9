"""Tests that the similarity join finds the same components as brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from lendmark.llm import jaccard
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    find_connected_components,
    tokenize_lowercase,
    generate_text,
)
from tests.support import collect_rows


def get_shingles(text, width):
    tokens = tokenize_lowercase(text)
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def cluster_brute_force(docs, width, min_percent):
    shingle_sets = [
        (doc_id, get_shingles(text, width))
        for doc_id, text in docs
        if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left and 100 * len(left & right) >= min_percent * len(left | right)
    ]
    component_ids = find_connected_components(dict(shingle_sets), edges)
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def run_similarity_join(spark, docs, **options):
    docs_df = make_df(
        spark, docs, DOCS_SCHEMA, clashing=["size", "tokens", "component_id", "n_words"]
    )
    rows = collect_rows(jaccard.find_similarity_components(docs_df, **options))
    return sorted(tuple(row.values()) for row in rows)


def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark):
    rng = random.Random(2)
    shared_prefix, texts = generate_text(0, 60), [
        generate_text(seed, 20 + 9 * seed) for seed in range(1, 15)
    ]
    for _ in range(350):
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randrange(2)] = generate_text(
                rng.random(), rng.randrange(3)
            )
        texts.append(variant)
    texts += [shared_prefix + generate_text(100 + n, n % 25) for n in range(60)]
    texts += [
        generate_text(200, 30_000),
        generate_text(200, 29_000),
        generate_text(201, 8),
        generate_text(201, 7),
        generate_text(201, 5),
    ]
    texts = [" ".join(text) for text in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    docs = [*enumerate(texts, -5), (None, texts[0]), (3, texts[8]), (4, texts[99])]
    assert run_similarity_join(spark, docs) == cluster_brute_force(docs, 5, 75)


@pytest.mark.parametrize("percent", [60, 80])
def test_matches_brute_force_on_dense_sets_with_small_part_size(spark, percent):
    vocab_size = {60: 27, 80: 17}[percent]
    docs = [(n, " ".join(generate_text(n, 6 + n % 14, vocab_size))) for n in range(400)]
    expected = cluster_brute_force(docs, 1, percent)
    assert 20 < len({component for *_, component in expected}) < 395
    assert (
        run_similarity_join(spark, docs, width=1, min_percent=percent, part_size=3)
        == expected
    )


def test_edge_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    base, edge_counts = generate_text(1, 150), []
    docs = [
        (n, " ".join([*base[: n % 150], f"own{n}", *base[n % 150 :]]))
        for n in range(1500)
    ]
    original_connected_components = jaccard.connected_components

    def spy_connected_components(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    monkeypatch.setattr(jaccard, "connected_components", spy_connected_components)
    assert {component for *_, component in run_similarity_join(spark, docs)} == {0}
    assert edge_counts[0] < 2 * len(docs)


def test_probe_applies_length_and_positional_filters():
    index = [
        [100, 0, 1],
        [100, 14, 2],
        [100, 15, 3],
        [74, 0, 4],
        [75, 0, 5],
        [101, 0, 6],
    ]
    assert jaccard.probe_inverted_list([[100, 0, 9]], index, 75) == {
        (1, 9),
        (2, 9),
        (5, 9),
    }
    assert jaccard.probe_inverted_list([[100, 15, 9]], index, 75) == {(5, 9)}


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ")]])
def test_handles_empty_and_blank_corpora(spark, docs):
    assert run_similarity_join(spark, docs) == cluster_brute_force(docs, 5, 75)
