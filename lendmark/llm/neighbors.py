"""Approximate nearest neighbor search by cosine similarity, using shifted space-filling curves.

Based on Liao et al., "High Dimensional Similarity Search with Space Filling Curves" (2001). Spark
range-partitions all vectors along each curve. A query's candidates come from a window around its
key; candidates from all curves are merged and reranked by exact cosine similarity.

The required window size depends on the data: small for clustered vectors, but a large fraction of
the table for unclustered ones. It is therefore calibrated against the exact neighbors of a sample
of the queries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    exists,
    expr,
    forall,
    isnotnull,
    length,
    lit,
    spark_partition_id,
    xxhash64,
)

from lendmark.llm.batches import (
    lengths_to_offsets,
    lengths_to_run_ids,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
)
from lendmark.llm.hilbert import HilbertCurves
from lendmark.llm.steps import materialize, with_running_totals
from lendmark.scaling import join_summary
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 256
CELL_ROWS = 1024

_QUERIES_PER_TILE = 4096
_QUERIES_PER_PRODUCT = 32

# Matrix multiplication may round equal similarities differently, but by far less than this.
_ROUNDING_TOLERANCE = 1e-12

_NEIGHBOR_SCHEMA = "query_id long, vec_id long, score double"


def _normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        values = batch["embedding"].flatten().to_numpy()
        offsets = lengths_to_offsets(lengths)
        values = values / np.repeat(
            np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths
        )
        normalized = values / np.repeat(
            np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths
        )
        yield batch.drop_columns("embedding").append_column(
            "unit", pack_binary(normalized, offsets)
        )


def _to_unit_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long"),
        lit(is_query).alias("is_query"),
        col("embedding").cast("array<double>"),
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        is_finite & exists("embedding", lambda value: value != 0) & isnotnull("vec_id")
    )
    return vectors.filter(is_valid).mapInArrow(
        _normalize, "vec_id long, is_query boolean, unit binary"
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    values, offsets = unpack_binary(rows["unit"], np.float64)
    matrix = np.zeros((len(rows), width))
    lengths = np.diff(offsets)
    matrix[lengths_to_run_ids(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _rerank(k: int, width: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the ``k`` nearest candidates for each query, excluding self-matches."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries, width)
    candidate_matrix = _to_matrix(candidates, width)
    results = [(query_ids[:0], candidate_ids[:0], np.empty(0))]
    for start in range(0, len(queries) if len(candidates) else 0, _QUERIES_PER_PRODUCT):
        chunk = slice(start, start + _QUERIES_PER_PRODUCT)
        is_not_self = query_ids[chunk, None] != candidate_ids
        approx_scores = np.where(
            is_not_self, query_matrix[chunk] @ candidate_matrix.T, -np.inf
        )
        kth = max(len(candidates) - k, 0)
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth, None]
        query_idx, candidate_idx = np.nonzero(
            is_not_self & (approx_scores >= cutoff - _ROUNDING_TOLERANCE)
        )
        scores = (query_matrix[chunk][query_idx] * candidate_matrix[candidate_idx]).sum(
            axis=1
        )
        order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
        top_k = order[concat_ranges(0, np.diff(find_run_offsets(query_idx))) < k]
        results.append(
            (
                query_ids[chunk][query_idx[top_k]],
                candidate_ids[candidate_idx[top_k]],
                scores[top_k],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", dense_rank().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k).distinct()


def _rank_along_curves(
    points: DataFrame, curves: HilbertCurves, width: int
) -> DataFrame:
    """Count the indexed vectors (``place``) and queries (``turn``) before each point, per curve."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _to_matrix(batch, width)
            ids = batch.drop_columns("unit")
            for curve in range(curves.count):
                keys = curves.keys(unit_vectors, curve)
                keyed = ids.append_column(
                    "key", pack_binary(keys, np.arange(len(keys) + 1) * keys.shape[1])
                )
                yield keyed.append_column("curve", pa.repeat(curve, len(keys)))

    keyed = materialize(
        points.mapInArrow(
            encode, "vec_id long, is_query boolean, key binary, curve long"
        )
    )
    # Sort queries before vectors with the same key, so windows cover the lowest ids of duplicates.
    order = ["key", desc("is_query"), "vec_id"]
    partitioned = keyed.repartitionByRange("curve", *order).withColumn(
        "part", spark_partition_id()
    )
    is_query = col("is_query").cast("int")
    totals = {"place": 1 - is_query, "turn": is_query}
    ranked = with_running_totals(
        materialize(partitioned), totals, ["curve"], "part", order
    )
    return ranked.drop("key", "part")


def _needed_reach(
    points: DataFrame,
    orderings: DataFrame,
    k: int,
    width: int,
    recall: float,
    n_sample: int,
) -> int:
    """Estimate the window radius for ``recall`` from brute-force neighbors of sampled queries."""
    sample = (
        points.filter("is_query").orderBy(xxhash64("vec_id")).limit(n_sample).toArrow()
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CELL_ROWS):
                candidates = pa.table(batch.slice(start, CELL_ROWS))
                yield from _rerank(k, width, sample, candidates).to_batches()

    ground_truth = _merge_top_k(
        points.filter("NOT is_query").mapInArrow(scan, _NEIGHBOR_SCHEMA), k
    )
    query_positions = orderings.filter("is_query").selectExpr(
        "vec_id query_id", "curve", "place origin"
    )
    neighbor_pairs = query_positions.join(broadcast(ground_truth), "query_id")
    rank_distances = (
        orderings.filter("NOT is_query")
        .join(broadcast(neighbor_pairs), ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(col("place") - col("origin"))).alias("gap"))
        .toArrow()["gap"]
    )
    return (
        int(np.quantile(rank_distances, recall, method="higher"))
        if len(rank_distances)
        else 0
    )


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    curves: HilbertCurves = HilbertCurves(),
    target_recall: float = TARGET_RECALL,
    calibration_queries: int = CALIBRATION_QUERIES,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest ``vectors`` for each query. Both inputs are ``(vec_id, embedding)``.

    Every vector is indexed. The window size is calibrated to reach ``target_recall`` on a sample of
    at most ``calibration_queries`` queries, then expanded to whole cells of ``cell_rows`` vectors.
    Returns ``query_id``, ``rank`` (one-based; ties go to the smaller id), ``vec_id`` and the cosine
    similarity as ``score``. A query never matches its own id.

    Null ids are ignored, as are vectors that are null, all zero, or contain a null or non-finite
    value. Shorter vectors are zero-padded. Duplicate rows count once.
    """
    if min(k, calibration_queries, cell_rows) < 1:
        raise ValueError("k, calibration_queries and cell_rows must be positive")
    points = materialize(
        _to_unit_vectors(vectors, False)
        .union(_to_unit_vectors(queries, True))
        .distinct()
    )
    width = (points.agg(F.max(length("unit"))).first()[0] or 0) // np.float64().itemsize
    orderings = materialize(_rank_along_curves(points, curves, width))
    radius = max(
        k + 1,
        _needed_reach(points, orderings, k, width, target_recall, calibration_queries),
    )

    ranked_points = orderings.join(points, ["vec_id", "is_query"])
    cell_range = f"greatest(place - {radius}, 0) DIV {cell_rows}, (place + {radius}) DIV {cell_rows}"
    tile_exprs = (
        "curve",
        f"explode(sequence({cell_range})) cell",
        f"turn DIV {_QUERIES_PER_TILE} batch",
    )
    probes = ranked_points.filter("is_query").selectExpr(*tile_exprs, "vec_id", "unit")
    tiles = orderings.filter("is_query").selectExpr(*tile_exprs).distinct()
    cells = ranked_points.filter("NOT is_query").withColumn(
        "cell", expr(f"place DIV {cell_rows}")
    )
    candidates = join_summary(cells, tiles, ["curve", "cell"], "inner").select(
        *probes.columns
    )

    def rerank(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _rerank(k, width, tile_queries, tile_candidates)

    left, right = (
        side.toDF(*side.columns).groupBy(*tiles.columns)
        for side in (probes, candidates)
    )
    return _merge_top_k(left.cogroup(right).applyInArrow(rerank, _NEIGHBOR_SCHEMA), k)
