"""Compare vector and text search against brute-force search."""

import random
import re
from pathlib import Path

import numpy as np
import pytest

from lendmark import session
from lendmark.operators import vector_index
from tests.support import read_table, write_tables


def _read_unit_vectors(folder):
    unit_vectors = {}
    for row in read_table(folder, "embeddings"):
        vector = np.array(row["embedding"] or [], dtype=float)
        if len(vector) == 64 and np.isfinite(vector).all() and vector.any():
            unit_vectors[row["vec_id"]] = vector / np.linalg.norm(vector)
    return unit_vectors


def _write_embeddings(folder, matrix):
    rows = [
        {"vec_id": vec_id, "embedding": row}
        for vec_id, row in enumerate(matrix.tolist())
    ]
    return write_tables(folder, embeddings=rows)


def test_fraction_of_vectors_scanned_decreases_with_index_size(spark, tmp_path):
    def measure_scan_fraction(n_vectors):
        matrix = np.random.default_rng(2).standard_normal((n_vectors, 64))
        folder = _write_embeddings(tmp_path / str(n_vectors), matrix)
        vectors_df = spark.read.parquet(f"{folder}/embeddings.parquet").toDF(
            "vec_id", "vector", "_"
        )
        index = vector_index.build_index(vectors_df, 10, 64, recall=0.85)
        cells = index.cells.selectExpr("region", "center", "size(members)").collect()
        regions, centroids, sizes = map(np.array, zip(*cells))
        assert sizes.sum() == n_vectors

        n_scanned = 0
        for query in matrix[:200] / np.linalg.norm(matrix[:200], axis=1, keepdims=True):
            is_probed = np.isin(
                regions, np.argsort(-index.centers @ query)[: index.n_visited]
            )
            n_scanned += sizes[
                is_probed & (centroids @ query >= index.least_cosine)
            ].sum()
        return n_scanned / 200 / n_vectors

    fraction_2k = measure_scan_fraction(2_000)
    fraction_30k = measure_scan_fraction(30_000)
    assert fraction_2k < 0.4 and fraction_30k < 0.6 * fraction_2k, (
        fraction_2k,
        fraction_30k,
    )
