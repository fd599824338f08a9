"""Approximate nearest neighbor search using a two-level k-means index.

Each vector is stored once, in a small *cell* within the *region* of its nearest coarse center.
Only the coarse centers are broadcast (40 MB for 10^11 vectors); the cells are a table that grows
with the data. A query probes its nearest regions and, within them, scans only the cells whose
center meets a cosine similarity threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from lendmark.operators.neighbors import (
    DENSE_TILE_ROWS,
    MATCH_COLUMNS,
    SCORE_DECIMALS,
    as_queries,
    exact_neighbors,
    is_usable,
    others,
    products,
    ranked,
    unit_matrix,
)
from lendmark.operators.ranking import top_per_key
from lendmark.scaling import (
    checkpoint,
    repartition_for_compute,
    join_summary,
    checkpoint_to_parquet,
)
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

VECTORS_PER_CELL = 8
SAMPLE_PER_REGION = 64
TRAINING_PASSES = 6
CALIBRATION_QUERIES = 256

_ROUNDING_TOLERANCE = 10.0**-SCORE_DECIMALS


@dataclass(frozen=True)
class VectorIndex:
    """The coarse ``centers``, the ``cells`` table and the calibrated search limit of each level."""

    centers: np.ndarray
    cells: DataFrame
    n_visited: int
    least_cosine: float


def _nearest_centers(matrix: np.ndarray, centers: np.ndarray, n: int = 1) -> np.ndarray:
    chunks = [
        cosines.argpartition(-n)[:, -n:] for _, cosines in products(matrix, centers)
    ]
    return np.concatenate(chunks)


def _train_centers(matrix: np.ndarray, n_centers: int) -> np.ndarray:
    """Run spherical k-means, initialized from the first rows. Empty clusters keep their center."""
    centers = matrix[:n_centers]
    for _ in range(TRAINING_PASSES):
        sums = centers * _ROUNDING_TOLERANCE
        np.add.at(sums, _nearest_centers(matrix, centers).ravel(), matrix)
        centers = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centers


def _nearest_regions(vectors: DataFrame, centers: np.ndarray, n: int) -> Column:
    """Return an array column of each vector's ``n`` nearest regions."""
    broadcast_centers = vectors.sparkSession.sparkContext.broadcast(centers)

    @arrow_udf("array<long>")
    def nearest_regions(batch: pa.Array) -> pa.Array:
        regions = _nearest_centers(unit_matrix(batch), broadcast_centers.value, n)
        return pa.ListArray.from_arrays(np.arange(len(batch) + 1) * n, regions.ravel())

    return nearest_regions("vector")


def _split_regions(
    rows: DataFrame, key_col: str, bucket_col: str, tile_rows: int
) -> DataFrame:
    """Hash each region's rows into buckets of bounded size, broadcasting one count per region."""
    bucket_counts = rows.groupBy("region").agg(
        ceil(count("*") / tile_rows).alias("n_parts")
    )
    joined = rows.join(broadcast(bucket_counts), "region")
    return joined.withColumn(bucket_col, pmod(xxhash64(key_col), "n_parts")).drop(
        "n_parts"
    )


def _cluster_into_cells(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("draw")
    matrix = unit_matrix(rows["vector"])
    centers = _train_centers(matrix, math.ceil(len(rows) / VECTORS_PER_CELL))
    assignments = _nearest_centers(matrix, centers).ravel()
    cell_ids, cell_sizes = np.unique(assignments, return_counts=True)
    members = (
        rows.select(["vec_id", "vector"])
        .take(np.argsort(assignments))
        .to_struct_array()
    )
    member_lists = pa.ListArray.from_arrays(
        np.append(0, cell_sizes.cumsum()), members.combine_chunks()
    )
    cells = rows.select(["region", "part"])[: len(cell_ids)]
    return cells.append_column("center", [list(centers[cell_ids])]).append_column(
        "members", member_lists
    )


def _calibrate_index(
    centers: np.ndarray, cells: DataFrame, ground_truth: DataFrame, recall: float
) -> VectorIndex:
    """Choose the tightest search limits that achieve ``recall`` on the ground-truth pairs.

    Region pruning may account for up to half of the allowed misses.
    """
    members = cells.select(
        "region", "center", explode("members.vec_id").alias("vec_id")
    )
    pairs = members.join(broadcast(ground_truth), "vec_id").toArrow()
    if not len(pairs):
        return VectorIndex(centers, cells, 1, -1.0)
    queries = unit_matrix(pairs["vector"])
    target_cosines = (queries * centers[pairs["region"].to_numpy()]).sum(
        axis=1, keepdims=True
    ) - _ROUNDING_TOLERANCE
    region_ranks = np.concatenate(
        [
            (chunk >= target_cosines[start : start + len(chunk)]).sum(axis=1)
            for start, chunk in products(queries, centers)
        ]
    )
    n_probes = int(np.quantile(region_ranks, (1 + recall) / 2, method="higher"))
    cosines = np.where(
        region_ranks <= n_probes,
        (queries * unit_matrix(pairs["center"])).sum(axis=1),
        -1,
    )
    min_cosine = (
        float(np.quantile(cosines, 1 - recall, method="lower")) - _ROUNDING_TOLERANCE
    )
    return VectorIndex(centers, cells, n_probes, min_cosine)


def build_index(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    recall: float,
    tile_rows: int = DENSE_TILE_ROWS,
) -> VectorIndex:
    """Index all valid ``(vec_id, vector)`` rows; only coarse centers are trained on a sample."""
    n_regions = math.isqrt(vectors.count()) // 4 + 1
    sample_size = max(SAMPLE_PER_REGION * n_regions, CALIBRATION_QUERIES)
    hashed = vectors.withColumn("draw", xxhash64("vec_id"))
    sample = hashed.orderBy("draw").limit(sample_size).toArrow()["vector"]
    centers = _train_centers(
        unit_matrix(sample) if len(sample) else np.eye(dimensions), n_regions
    )

    assigned = checkpoint_to_parquet(
        hashed.withColumn("region", _nearest_regions(vectors, centers, 1)[0])
    )
    tiles = repartition_for_compute(
        _split_regions(assigned, "vec_id", "part", tile_rows), "region", "part"
    )
    member_type = vectors.select("vec_id", "vector").schema.simpleString()
    schema = (
        f"region long, part long, center array<double>, members array<{member_type}>"
    )
    cells = checkpoint_to_parquet(
        tiles.groupBy("region", "part").applyInArrow(_cluster_into_cells, schema)
    )

    calibration_queries = as_queries(
        hashed.orderBy(desc("draw")).limit(CALIBRATION_QUERIES)
    )
    ground_truth = others(
        exact_neighbors(calibration_queries, vectors, k + 1, dimensions)
    ).join(calibration_queries, "query_id")
    return _calibrate_index(
        centers, cells, ground_truth.select("vec_id", "vector"), recall
    )


def _search_tile(
    query_batch: pa.Table, cells: pa.Table, k: int, min_cosine: float
) -> pa.Table:
    """Find each query's top ``k`` non-self matches in cells whose center meets ``min_cosine``."""
    query_ids = query_batch["query_id"].to_numpy()
    queries = unit_matrix(query_batch["vector"])
    members = cells["members"].combine_chunks()
    vec_ids, vectors = members.flatten().flatten()
    vec_ids = vec_ids.to_numpy()
    vectors = unit_matrix(vectors)
    offsets = members.offsets.to_numpy()
    top_cosines = np.full((len(queries), k), -np.inf)
    top_indices = np.zeros((len(queries), k), np.int64)
    for center, start, end in zip(unit_matrix(cells["center"]), offsets, offsets[1:]):
        active = np.flatnonzero(queries @ center >= min_cosine)
        cosines = queries[active] @ vectors[start:end].T
        cosines[query_ids[active, None] == vec_ids[start:end]] = -np.inf
        candidates = np.hstack(
            [top_indices[active], np.broadcast_to(np.arange(start, end), cosines.shape)]
        )
        cosines = np.hstack([top_cosines[active], cosines])
        top_k = cosines.argpartition(-k)[:, -k:]
        top_cosines[active], top_indices[active] = (
            np.take_along_axis(arr, top_k, 1) for arr in (cosines, candidates)
        )
    query_indices = np.nonzero(np.isfinite(top_cosines))[0]
    vec_indices = top_indices[np.isfinite(top_cosines)]
    match_cosines = top_cosines[np.isfinite(top_cosines)]
    ids = [query_ids[query_indices], vec_ids[vec_indices]]
    return pa.table(
        [*ids, match_cosines, match_cosines.round(SCORE_DECIMALS)], MATCH_COLUMNS
    )


def _search(
    index: VectorIndex, queries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    probe_regions = _nearest_regions(queries, index.centers, index.n_visited)
    probes = checkpoint_to_parquet(queries.withColumn("region", probe_regions))
    probes = probes.withColumn("region", explode("region"))
    probes = _split_regions(probes, "query_id", "batch", tile_rows)
    tiled_queries = probes.join(
        index.cells.select("region", "part").distinct(), "region"
    )
    tiled_cells = index.cells.join(
        probes.select("region", "batch").distinct(), "region"
    )
    min_cosine = index.least_cosine
    tile_keys = ["region", "part", "batch"]

    def search_tile(query_batch: pa.Table, cells: pa.Table) -> pa.Table:
        return _search_tile(query_batch, cells, k, min_cosine)

    left, right = (
        repartition_for_compute(df.toDF(*df.columns), *tile_keys)
        for df in (tiled_queries, tiled_cells)
    )
    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    return tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, cosine double, score double"
    )


def approximate_neighbors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    recall: float,
    tile_rows: int = DENSE_TILE_ROWS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each valid vector, with exact cosines.

    Self-matches are excluded. Search limits are calibrated against an exact search on a sample, so
    that about ``recall`` of the true neighbors are found whether or not the data is clustered.

    Only ``k + 1`` copies of a duplicated vector are searched. Each additional copy takes ``k`` of
    those as its neighbors, which is exact and prevents heavy duplication from skewing a cell.
    """
    vectors = vectors.filter(is_usable("vector", dimensions)).select("vec_id", "vector")
    vectors = vectors.withColumn("digest", xxhash64("vector"))
    dedup_keys = ["digest", "vector"]
    representatives = checkpoint(
        top_per_key(vectors, dedup_keys, ["vec_id"], k + 1, "copy")
    )

    index_vectors = representatives.drop("digest", "copy")
    index = build_index(index_vectors, k, dimensions, recall, tile_rows)
    neighbors = ranked(_search(index, as_queries(index_vectors), k, tile_rows), k)

    frequent_digests = representatives.filter(col("copy") > k).select("digest")
    if frequent_digests.isEmpty():
        return neighbors
    duplicate_groups = representatives.join(
        frequent_digests, "digest", "left_semi"
    ).groupBy(*dedup_keys)
    duplicate_groups = duplicate_groups.agg(
        sort_array(collect_list("vec_id")).alias("twins")
    )
    extra_duplicates = join_summary(vectors, duplicate_groups, dedup_keys).filter(
        col("vec_id") > get("twins", k)
    )
    duplicate_neighbors = (
        as_queries(extra_duplicates)
        .select("query_id", posexplode(F.slice("twins", 1, k)).alias("place", "vec_id"))
        .withColumns({"neighbor_rank": col("place") + 1, "cosine": lit(1.0)})
    )
    return neighbors.unionByName(duplicate_neighbors.drop("place"))
