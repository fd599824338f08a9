"""An exact Jaccard self-join on word shingles that uses set relations to skip comparisons.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017):

* Index-level skipping. Each prefix token's inverted list is split into blocks by set size, each
  sorted by token position. A probe stops scanning a block at the first entry whose position is too
  high to reach the required overlap.
* Answer-level skipping. A set that is similar to a *pivot* joins that *pivot group* and is stored
  as a delta of added and removed tokens. Only pivots are intersected; member overlaps are derived
  from the pivots' overlap and the deltas.

A group is connected through its pivot, so one edge is enough to connect all members of two groups.
A large group of near-duplicates therefore costs about one comparison per member.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    first,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lendmark.llm.batches import lengths_to_run_ids
from lendmark.llm.shingles import build_shingle_sets
from lendmark.llm.steps import materialize
from lendmark.operators.components import connected_components
from lendmark.scaling import join_summary, union_all
from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Target sets per part when splitting large inverted lists and groups. Does not affect results.
PART_SIZE = 256

# When sizing parts, this many tokens in a member's delta count as one additional set.
_TOKENS_PER_MEMBER = 64

# Candidate pivots to try before a set becomes its own pivot. Does not affect results.
_PIVOT_TRIES = 3


def _meets_threshold(overlap, size, other_size, percent: int):
    """Check whether the overlap meets the Jaccard threshold. Accepts columns or arrays."""
    return (100 + percent) * overlap >= percent * (size + other_size)


def _prefix_columns(df: DataFrame, key: str) -> DataFrame:
    """Rename the first column to ``key`` and prefix the remaining column names with it."""
    return df.toDF(key, *[f"{key}_{name}" for name in df.columns[1:]])


def _build_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build postings for prefix tokens shared by multiple sets, each with its list's ``head``.

    The head is the set where the token has the lowest relative position, i.e. the set with the
    least unique content.
    """
    n_shared = F.size("tokens")
    prefix = F.slice(
        "tokens", 1, (n_shared - ceil(col("size") * percent / 100) + 1).cast("int")
    )
    postings = sets.select(
        "id",
        "size",
        n_shared.alias("n_shared"),
        posexplode(prefix).alias("place", "token"),
    ).selectExpr("id", "size", "token", "size - n_shared + place AS position")
    earliest = F.min(struct(col("position") / col("size"), "id"))
    token_stats = postings.groupBy("token").agg(
        earliest["id"].alias("head"), count("*").alias("n_sets")
    )
    return join_summary(
        postings, token_stats.filter("n_sets > 1").drop("n_sets"), ["token"], "inner"
    )


def _assign_pivots(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Assign each set in ``postings`` a ``pivot``, with its ``added`` and ``removed`` tokens."""
    votes = postings.groupBy("id", col("head").alias("pivot")).count()
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("count"), "pivot"))
    candidates = votes.select("id", "pivot", rank.alias("choice")).filter(
        f"choice <= {_PIVOT_TRIES}"
    )
    fallback = candidates.filter("choice = 1").selectExpr(
        "id", "id AS pivot", f"{_PIVOT_TRIES + 1} choice"
    )
    pairs = join_summary(
        candidates.union(fallback), _prefix_columns(sets, "pivot"), ["pivot"], "inner"
    )
    deltas = pairs.join(sets, "id").withColumns(
        {
            "added": array_except("tokens", "pivot_tokens"),
            "removed": array_except("pivot_tokens", "tokens"),
        }
    )
    overlap = F.size("tokens") - F.size("added")
    is_similar = _meets_threshold(
        overlap.cast("long"), col("size"), col("pivot_size"), percent
    )
    member = struct("choice", "pivot", "size", "added", "removed")
    best = F.min(when(is_similar | (col("id") == col("pivot")), member))
    return (
        deltas.groupBy("id")
        .agg(best.alias("best"))
        .select("id", "best.*")
        .drop("choice")
    )


def _build_tiles(
    postings: DataFrame, pivot_groups: DataFrame, percent: int, part_size: int
) -> DataFrame:
    """Split the pivot groups' inverted lists into tiles of ``probes`` and ``index`` entries."""
    entries = (
        postings.join(pivot_groups.select("id", "pivot"), "id")
        .groupBy("token", "pivot", "size")
        .agg(F.min("position").alias("position"))
    )
    size = col("size")
    is_indexed = _meets_threshold(size - col("position"), size, size, percent)
    token_stats = entries.groupBy("token").agg(
        ceil(count("*") / part_size).alias("n_rows"),
        ceil(count_if(is_indexed) / part_size).alias("n_columns"),
        (F.min("pivot") < F.max("pivot")).alias("mixed"),
    )
    with_stats = join_summary(
        entries, token_stats.filter("mixed AND n_columns > 0"), ["token"], "inner"
    )

    def assign_tiles(n_salts_col: str, n_replicas_col: str, is_probe: bool) -> Column:
        salt = pmod(xxhash64("pivot", "size"), col(n_salts_col))

        def build_assignment(replica: Column) -> Column:
            tile = (
                array("token", salt, replica)
                if is_probe
                else array("token", replica, salt)
            )
            return struct(tile.alias("tile"), lit(is_probe).alias("is_probe"))

        return transform(sequence(lit(0), col(n_replicas_col) - 1), build_assignment)

    probe_tiles = assign_tiles("n_rows", "n_columns", True)
    index_tiles = assign_tiles("n_columns", "n_rows", False)
    tiled = with_stats.select(
        array("size", "position", "pivot").alias("entry"),
        inline(
            when(is_indexed, concat(probe_tiles, index_tiles)).otherwise(probe_tiles)
        ),
    )
    return tiled.groupBy("tile").agg(
        collect_list(when(col("is_probe"), col("entry"))).alias("probes"),
        collect_list(when(~col("is_probe"), col("entry"))).alias("index"),
    )


def probe_inverted_list(
    probes: list[list[int]], index: list[list[int]], percent: int
) -> set[tuple]:
    """Return the pivot pairs in one inverted list that pass the size and position filters.

    Entries are ``[size, position, pivot]``. A probe only checks sets of equal or smaller size.
    """
    blocks = [list(block) for _, block in groupby(sorted(index), itemgetter(0))]
    sizes = [block[0][0] for block in blocks]
    pairs = set()
    for size, position, pivot in probes:
        for i in range(
            bisect_left(sizes, size * percent / 100), bisect_right(sizes, size)
        ):
            min_overlap = -(-percent * (size + sizes[i]) // (100 + percent))
            if min_overlap > size - position:
                break
            cutoff = bisect_right(blocks[i], sizes[i] - min_overlap, key=itemgetter(1))
            candidates = (other for _, _, other in blocks[i][:cutoff] if other != pivot)
            pairs.update((min(pivot, other), max(pivot, other)) for other in candidates)
    return pairs


def _generate_candidate_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def unpack_entries(scalar: pa.ListScalar) -> list[list[int]]:
        return scalar.values.flatten().to_numpy().reshape(-1, 3).tolist()

    def to_record_batch(pairs: set[tuple]) -> pa.RecordBatch:
        left, right = np.array(list(pairs), np.int64).reshape(-1, 2).T
        return pa.record_batch({"left": left, "right": right})

    pairs = set()
    for batch in batches:
        for probes, index in zip(batch["probes"], batch["index"]):
            pairs |= probe_inverted_list(
                unpack_entries(probes), unpack_entries(index), percent
            )
            if len(pairs) > PART_SIZE**2:
                yield to_record_batch(pairs)
                pairs = set()
    yield to_record_batch(pairs)


class _PivotDeltas:
    """Group members encoded as signed tokens: +1 if added to the pivot, -1 if removed from it."""

    def __init__(self, members: pa.StructArray) -> None:
        deltas = members.field("added"), members.field("removed")
        self.ids = members.field("id").to_numpy()
        self.sizes = members.field("size").to_numpy()
        self.tokens = np.concatenate([delta.flatten().to_numpy() for delta in deltas])
        self.owners = np.concatenate(
            [lengths_to_run_ids(delta.value_lengths().to_numpy()) for delta in deltas]
        )
        self.signs = np.repeat([1, -1], [len(delta.flatten()) for delta in deltas])

    def gains(self, other_pivot: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``other_pivot`` minus its own pivot's overlap."""
        signs = self.signs * np.isin(self.tokens, other_pivot)
        return np.bincount(self.owners, signs, len(self.ids))

    def matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Return a dense member-by-token matrix of signs. ``tokens`` must be sorted ascending."""
        dense = np.zeros((len(self.ids), len(tokens)))
        mask = np.isin(self.tokens, tokens)
        dense[self.owners[mask], np.searchsorted(tokens, self.tokens[mask])] = (
            self.signs[mask]
        )
        return dense


def _find_member_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one pair of similar members, if any exists, for each pair of pivot group parts."""
    for batch in batches:
        edges = []
        for row in batch.to_struct_array():
            left = _PivotDeltas(row["left_members"].values)
            right = _PivotDeltas(row["right_members"].values)
            shared_tokens = np.intersect1d(left.tokens, right.tokens)
            overlaps = (
                row["overlap"].as_py()
                + left.gains(row["right_tokens"].values.to_numpy())[:, None]
                + right.gains(row["left_tokens"].values.to_numpy())
                + left.matrix(shared_tokens) @ right.matrix(shared_tokens).T
            )
            matches = np.argwhere(
                _meets_threshold(overlaps, left.sizes[:, None], right.sizes, percent)
            )
            edges += [(left.ids[i], right.ids[j]) for i, j in matches[:1]]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})


def _split_pivot_groups(pivot_groups: DataFrame, part_size: int) -> DataFrame:
    weight = 1 + (F.size("added") + F.size("removed")) / _TOKENS_PER_MEMBER
    sizes = pivot_groups.groupBy("pivot").agg(
        ceil(F.sum(weight) / part_size).alias("n_parts")
    )
    # Combine pivot and salt in one key, or rows already partitioned by pivot would not be shuffled.
    salted_key = array("pivot", pmod(xxhash64("id"), col("n_parts"))).alias("part")
    members = collect_list(struct("id", "size", "added", "removed")).alias("members")
    parts = (
        join_summary(pivot_groups, sizes, ["pivot"]).groupBy(salted_key).agg(members)
    )
    return parts.select(col("part")[0].alias("pivot"), "members")


def _build_similarity_edges(sets: DataFrame, percent: int, part_size: int) -> DataFrame:
    """Build enough edges ``(a, b)`` over distinct sets to preserve all similarity components."""
    postings = materialize(_build_postings(sets, percent))
    pivot_groups = materialize(_assign_pivots(sets, postings, percent))
    tiles = _build_tiles(postings, pivot_groups, percent, part_size).select(
        "probes", "index"
    )
    pairs = tiles.mapInArrow(
        partial(_generate_candidate_pairs, percent), "left long, right long"
    ).distinct()

    parts = _split_pivot_groups(pivot_groups, part_size)
    for side in ("left", "right"):
        pairs = join_summary(pairs, _prefix_columns(sets, side), [side], "inner")
    overlap = F.size(array_intersect("left_tokens", "right_tokens")).cast("long")
    is_similar = _meets_threshold(
        col("overlap"), col("left_size"), col("right_size"), percent
    )
    pairs = pairs.withColumn("overlap", overlap)
    unmatched_pairs = pairs.filter(~is_similar)
    for side in ("right", "left"):
        unmatched_pairs = join_summary(
            unmatched_pairs, _prefix_columns(parts, side), [side], "inner"
        )
    return union_all(
        [
            pivot_groups.select("id", "pivot").toDF("a", "b"),
            pairs.filter(is_similar).select("left", "right").toDF("a", "b"),
            unmatched_pairs.mapInArrow(
                partial(_find_member_edges, percent), "a long, b long"
            ),
        ]
    )


def find_similarity_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows connected by a Jaccard similarity of at least ``min_percent``.

    Each text becomes a set of ``width``-word shingles, with A-Z lowercased; a shorter text is a
    single shingle. Returns each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ID in its connected component. The threshold is inclusive.

    Text that is null or has no words has no shingles and matches nothing. Rows with a null ID are
    dropped. Rows with a duplicate ID are all returned and belong to the same component.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive and min_percent between 1 and 100")
    valid_docs = docs.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    # Identical sets share every shingle and get the same digest. Every other set gets a unique one.
    unique_salt = when(F.size("tokens") < col("size"), col("doc_id"))
    digest = when(F.size("tokens") > 0, xxhash64("size", "tokens", unique_salt))
    shingled = materialize(
        build_shingle_sets(valid_docs, width, min_percent).withColumn("digest", digest)
    )

    candidates = shingled.filter("digest IS NOT NULL")
    dedup_aggs = F.min("doc_id").alias("id"), *(
        first(name).alias(name) for name in ("size", "tokens")
    )
    sets = materialize(candidates.groupBy("digest").agg(*dedup_aggs))
    doc_to_set = candidates.select("doc_id", "digest").join(
        sets.select("digest", "id"), "digest"
    )
    edges = _build_similarity_edges(sets.drop("digest"), min_percent, part_size)
    edges = materialize(edges.union(doc_to_set.select("doc_id", "id")).filter("a <> b"))

    components = connected_components(edges).toDF("doc_id", "component_id")
    return shingled.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )
