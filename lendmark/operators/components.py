"""Connected components for transitive record linkage."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from lendmark.scaling import checkpoint, join_summary, checkpoint_to_parquet
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A block with more edges than this is never processed in a single task.
MAX_EDGES_PER_TASK = 500_000

# Buckets are hash-partitioned across tasks, so many are needed to balance the load.
_BUCKETS_PER_CORE = 16


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the minimum node of each node's component, using vectorized union-find."""
    parent = np.arange(n_nodes)
    while (parent[left] != parent[right]).any():
        roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return parent


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Replace the edges with one edge from each non-root node to its component's minimum node."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    nodes = pc.unique(endpoints).sort()
    left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    roots = _find_component_roots(left, right, len(nodes))
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes.take(leaves), "b": nodes.take(roots[leaves])})


def _contract_edges(
    edges: DataFrame, group_by: str, n_edges: int, edges_per_task: int
) -> DataFrame:
    """Contract each hash bucket's edges into stars within one task, preserving connectivity."""
    cores = edges.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(_BUCKETS_PER_CORE * cores, math.ceil(n_edges / edges_per_task))
    bucket = pmod(xxhash64(group_by), lit(n_buckets))
    bucketed = edges.select("a", "b", bucket.alias("bucket"))
    return bucketed.groupBy("bucket").applyInArrow(
        _to_star_edges, edges.select("a", "b").schema
    )


def _merge_stars(edges: DataFrame) -> DataFrame:
    """Reduce edges with ``a > b`` to one star per component, centered on its minimum node.

    A node's parent is its minimum neighbor. Each iteration redirects the parent edge to the
    grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, "Simple
    Concurrent Labeling Algorithms for Connected Components", 2019), halving path lengths. Parents
    are aggregated and joined back, so a high-degree node's edges are never collected in one task.
    """
    while True:
        parents = edges.groupBy("a").agg(F.min("b"))
        for endpoint in ("a", "b"):
            edges = join_summary(
                edges, parents.toDF(endpoint, f"above_{endpoint}"), [endpoint]
            )
        new_a = when(col("b") == col("above_a"), col("a")).otherwise(col("above_a"))
        new_b = coalesce("above_b", "b")
        changed = (new_a != col("a")) | (new_b != col("b"))
        endpoints = greatest(new_a, new_b).alias("a"), least(new_a, new_b).alias("b")
        edges = checkpoint_to_parquet(
            edges.filter(new_a != new_b).select(*endpoints, changed.alias("moved"))
        )
        if not edges.agg(bool_or("moved")).first()[0]:
            return edges.drop("moved").distinct()


def connected_components(
    edges: DataFrame, block: str | None = None, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by its minimum node, which gets no output row. ``block`` is an
    optional blocking key that no component may span (e.g. a ZIP code that is part of the node IDs).
    Blocks of up to ``edges_per_task`` edges are solved in a single pass, and only larger blocks use
    the iterative algorithm.
    """
    block_cols = [block] if block else []
    oriented = edges.filter(col("a") != col("b")).select(
        *block_cols, greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    if block is None:
        return _merge_stars(oriented).toDF("node", "component")

    oriented = checkpoint(oriented.distinct())
    block_sizes = checkpoint(oriented.groupBy(block).count())
    n_edges, max_block_size = block_sizes.agg(F.sum("count"), F.max("count")).first()
    if (max_block_size or 0) <= edges_per_task:
        return _contract_edges(oriented, block, n_edges or 0, edges_per_task).toDF(
            "node", "component"
        )

    large_blocks = checkpoint(
        block_sizes.filter(col("count") > edges_per_task).select(block)
    )
    contracted = _contract_edges(
        oriented.join(large_blocks, block, "left_anti"), block, n_edges, edges_per_task
    )
    merged = _merge_stars(oriented.join(large_blocks, block, "left_semi").drop(block))
    return contracted.unionByName(merged).toDF("node", "component")
