"""Test shard assignment against sequential best-fit decreasing bin packing."""

import bisect
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from lendmark.llm import queries, sharding
from lendmark.llm.search_tree import SearchTree
from tests.llm.corpora import make_df, read_sample_table
from tests.support import group_rows, collect_rows

ITEMS_SCHEMA = "id long, key string, bytes long"


def pack_bins_sequentially(sizes, capacity):
    """Pack items one at a time with best-fit decreasing and return the item sizes in each bin."""
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def compute_shard_sizes(rows, size_col):
    by_shard = group_rows(rows, "shard")
    for shard_rows in by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row[size_col] or 0 for row in by_shard[(shard,)])
        for shard in range(len(by_shard))
    ]


def test_search_tree_stays_ordered_and_balanced():
    rng = random.Random(5)
    tree = SearchTree()
    sorted_keys = []
    for step in range(6000):
        key = (step if step < 1000 else rng.randrange(1500), step)
        if step < 1000 or rng.random() < 0.5:
            tree.add(key)
            bisect.insort(sorted_keys, key)
        else:
            index = bisect.bisect_left(sorted_keys, key[:1])
            assert tree.pop_ceiling(key[:1]) == (
                sorted_keys.pop(index) if index < len(sorted_keys) else None
            )
        assert tree.height <= 1.45 * math.log2(len(sorted_keys) + 2)


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_sequential_packing(seed):
    rng = random.Random(seed)
    sizes = [rng.randrange(1, rng.choice([8, 60, 130])) for _ in range(300)]
    bins = {}
    for run in sharding.best_fit_decreasing(list(Counter(sizes).items()), 100):
        bins.setdefault(run.shard, []).extend([run.size] * (run.end - run.first))
    assert list(bins.values()) == pack_bins_sequentially(sizes, 100)


def test_groups_are_not_split_across_fixed_capacity_shards(spark):
    rng = random.Random(6)
    items = [(n, f"k{rng.randrange(300)}", rng.randrange(1, 90)) for n in range(700)]
    items += [(n, f"alike{n}", 7) for n in range(900)]
    items += [(None, "hot", 3)] * 800 + [
        (1, None, 5),
        (2, None, None),
        (3, "nothing", 0),
    ]
    items_df = make_df(
        spark, items, ITEMS_SCHEMA, clashing=["shard", "group", "size", "row"]
    )
    actual = collect_rows(
        sharding.assign_shards(items_df, col("key"), col("bytes"), capacity=500)
    )

    assert Counter((row["id"], row["key"], row["bytes"]) for row in actual) == Counter(
        items
    )
    groups = group_rows(actual, "key").values()
    assert all(len({row["shard"] for row in group}) == 1 for group in groups)
    group_sizes = [sum(row["bytes"] or 0 for row in group) for group in groups]
    assert compute_shard_sizes(actual, "bytes") == list(
        map(sum, pack_bins_sequentially(group_sizes, 500))
    )


def test_oversized_group_does_not_skew_other_shards():
    histogram = [(10_000, 1), (10, 1500), (3, 1000)]
    runs = sharding.best_fit_decreasing(
        histogram, sharding.find_min_capacity(histogram, 16)
    )
    shard_sizes = Counter()
    for run in runs:
        shard_sizes[run.shard] += run.size * (run.end - run.first)
    assert shard_sizes.pop(0) == 10_000
    assert (
        len(shard_sizes) == 15
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 30
    )


def test_splits_sample_data_into_sixteen_balanced_shards(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_table(sample_dir, "documents")
    }
    actual = collect_rows(queries.document_shards(spark, sample_dir))
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in actual} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert len({(texts[row["doc_id"]], row["shard"]) for row in actual}) == len(
        set(texts.values())
    )
    shard_sizes = compute_shard_sizes(actual, "size")
    assert len(shard_sizes) == 16 and max(shard_sizes) <= 1.01 * min(shard_sizes)


def test_empty_input_returns_no_shards(spark):
    empty_df = make_df(spark, [], ITEMS_SCHEMA)
    assert (
        sharding.assign_shards(empty_df, col("key"), col("bytes"), n_shards=4).count()
        == 0
    )
