"""Test Hilbert-curve approximate nearest neighbor search against brute-force search."""

from itertools import product

import numpy as np
import pytest

from lendmark.llm import neighbors, queries
from lendmark.llm.hilbert import hilbert_keys
from tests.llm.corpora import make_df, read_sample_table
from tests.support import group_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbor_rows, vectors, query_ids, k):
    """Return recall@k, asserting that the reported scores and ranks are exact."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    by_query = group_rows(neighbor_rows, "query_id")
    hits = 0
    assert len(by_query) == len(query_ids)
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        query_rows = sorted(
            by_query[(query_id,)], key=lambda row: (-row["score"], row["vec_id"])
        )
        assert [row["rank"] for row in query_rows] == list(range(1, k + 1))
        assert all(
            abs(row["score"] - similarities[row["vec_id"]]) < 1e-12
            for row in query_rows
        )
        hits += len(
            {row["vec_id"] for row in query_rows} & set(np.argsort(-similarities)[:k])
        )
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_grid_point_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(points, bits)]
    sorted_points = points[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(points)
    assert (np.abs(np.diff(sorted_points, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("noise", "widest"), [(0.1, 40), (100.0, 1500)])
def test_search_window_is_sized_for_target_recall(spark, monkeypatch, noise, widest):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 24)).repeat(20, axis=0) + noise * rng.normal(
        size=(6000, 24)
    )
    window_radii = []
    estimate_radius = neighbors._needed_reach

    def record_radius(*args):
        window_radii.append(estimate_radius(*args))
        return window_radii[0]

    monkeypatch.setattr(neighbors, "_needed_reach", record_radius)
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = neighbors.find_nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), 5, cell_rows=32
    )
    assert compute_recall(collect_rows(result_df), vectors, range(0, 6000, 7), 5) >= 0.9
    assert window_radii[0] <= widest


def test_recall_on_sample_data(spark, sample_dir):
    rows = sorted(
        read_sample_table(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    neighbor_rows = collect_rows(queries.embedding_neighbors(spark, sample_dir))
    assert compute_recall(neighbor_rows, vectors, range(0, len(rows), 50), 5) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [1e300, 0.0]),
        (3, [2.0]),
        (3, [2.0]),
        (2, [0.0, 1e-300]),
    ]
    rows = [*enumerate(invalid_vectors, 10), *valid_rows, (None, [1.0, 0.0])]
    vectors_df = make_df(
        spark, rows, VECTORS_SCHEMA, clashing=["score", "rank", "is_query", "key"]
    )
    result_df = neighbors.find_nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 2, 0.0),
    ]


def test_empty_input_returns_no_neighbors(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert neighbors.find_nearest_neighbors(empty_df, empty_df, 5).count() == 0
