"""Blocking keys for a similarity join on lines, built with DataFrame functions only.

Each line is split into overlapping word n-grams. An edit changes only the n-grams that span it,
which bounds how many of a line's n-grams a similar line can lack. Prefix filtering takes that bound
plus one of each line's rarest n-grams as keys, so any two similar lines share a key (Chaudhuri et
al., 2006; Xiao et al., 2008).

There is one n-gram per word in the corpus, and the per-row overhead of grouping or shuffling far
exceeds the payload. Each n-gram occurrence is therefore packed into a 64-bit entry and stored in an
array. The entries for a block of lines are sorted and split into one slice per n-gram shard.
Occurrences of shared n-grams are then resharded by line. Hashes are truncated to fit. Collisions
only add candidate pairs, so there are no false negatives.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    map_from_entries,
    map_values,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from lendmark.llm.steps import ROW_GROUP_BYTES, Materializer, temporary_tables
from lendmark.scaling import tuned

# N-grams of this many words rarely repeat by chance.
_NGRAM_WORDS = 4

# Adjacent n-grams are computed in chunks of this size, hashing each word once per chunk.
_NGRAMS_PER_CHUNK = 16

# Hot key detection: the minimum sample size in words, and the sample count and fraction of a shard
# that an n-gram must reach to be considered frequent. Does not affect results.
_SAMPLE_WORDS = 500_000
_COMMON_USES = 8
_COMMON_SHARE = 0.25

# Target number of entries per line shard and per task.
_SHARD_BITS = 15
_SHARD_ENTRIES = 2**_SHARD_BITS
_TASK_ENTRIES = 2**21

# The length of any entry array fits in this many bits.
_ARRAY_BITS = 28

# A key's high bits hold its frequency level. The highest level marks the end of a line's keys.
_KEY_BITS = 63 - _SHARD_BITS
_LEVEL_BITS = 9
_LEVELS_PER_OCTAVE = 16
_END_LEVEL = 2**_LEVEL_BITS - 1
_END_MARKER = _END_LEVEL << _KEY_BITS - _LEVEL_BITS

# A ``row_id`` packs the block ID followed by the row's index within that block, in this many bits.
ROW_BITS = 33


def _grams(lines: DataFrame, width: int, row_bits: int) -> DataFrame:
    """Build ``entries`` arrays for each line's ``n_words + width - 1`` n-grams, padding both ends.

    An entry packs the n-gram's hash followed by its line's ``row``. The hash is the XOR of the
    word hashes, each rotated by the word's position in the n-gram.
    """
    starts = explode(
        sequence(lit(1 - width), col("n_words") - 1, lit(_NGRAMS_PER_CHUNK))
    )
    # Spark sorts an array much faster if its element type is non-nullable.
    row = coalesce("row", lit(0)).alias("row")
    chunks = lines.select("block", row, "n_words", split("wording", " ").alias("words"))
    chunks = chunks.withColumn("start", starts).selectExpr(
        "block",
        "row",
        "n_words - start AS n_left",
        *[
            f"xxhash64(get(words, start + {n})) AS w{n}"
            for n in range(_NGRAMS_PER_CHUNK + width - 1)
        ],
    )

    def pack_entry(offset: int) -> Column:
        rotated = [
            f"(w{offset + n} << {n}) | (w{offset + n} >>> {64 - n})"
            for n in range(1, width)
        ]
        ngram_hash = " ^ ".join(f"({word})" for word in [f"w{offset}", *rotated])
        return expr(f"(({ngram_hash}) & {2**63 - 2**row_bits}) | row")

    entries = F.slice(
        array(*map(pack_entry, range(_NGRAMS_PER_CHUNK))), 1, col("n_left")
    )
    return chunks.select("block", entries.alias("entries"))


def _find_frequent_ngrams(
    lines: DataFrame, width: int, n_grams: int, block_bits: int, row_bits: int
) -> DataFrame:
    """Return, for each ``shard``, the keys of n-grams that may be frequent enough to skew it."""
    n_blocks = 2**block_bits
    n_sampled = min(n_blocks, math.ceil(n_blocks * _SAMPLE_WORDS / n_grams))
    sampled = _grams(
        lines.filter(col("block").isin(*range(n_sampled))), width, row_bits
    )
    # An inner explode would make the optimizer infer filters from every entry's expression.
    occurrences = sampled.select(explode_outer("entries").alias("entry"))
    counts = occurrences.groupBy(shiftright("entry", row_bits).alias("code")).count()
    frequency = col("count") * n_blocks / n_sampled
    is_skewed = frequency >= _COMMON_SHARE * n_grams / n_blocks
    frequent = counts.filter(is_skewed & (col("count") >= _COMMON_USES))
    key = _frequency_sort_key(frequency, xxhash64("code"))
    shards = frequent.groupBy(
        shiftright("code", 63 - block_bits - row_bits).alias("shard")
    )
    return shards.agg(
        map_from_entries(collect_list(struct("code", key))).alias("common")
    )


def _frequency_sort_key(frequency: Column, digest: Column) -> Column:
    """Build an integer key that sorts by frequency level, then by digest."""
    level = least(ceil(_LEVELS_PER_OCTAVE * log2(frequency)), lit(_END_LEVEL - 1))
    digest_bits = _KEY_BITS - _LEVEL_BITS
    return shiftleft(level, digest_bits) + shiftrightunsigned(digest, 64 - digest_bits)


def _explode_sorted_entries(groups: GroupedData, entries: Column) -> DataFrame:
    """Sort each group's ``entries`` and explode them into ``entry`` and its index ``at``."""
    aggregated = groups.agg(sort_array(entries).alias("entries"))
    return aggregated.select("*", posexplode("entries").alias("at", "entry"))


def _shard_settings(n_entries: int, n_cores: int) -> dict[str, str]:
    """Return Spark settings that keep array aggregation in memory and size tasks to fit."""
    return {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _TASK_ENTRIES // 4
        ),
        "spark.sql.files.maxPartitionBytes": str(2 * ROW_GROUP_BYTES),
        "spark.sql.files.openCostInBytes": str(ROW_GROUP_BYTES // 8),
        "spark.sql.shuffle.partitions": str(max(n_cores, n_entries // _TASK_ENTRIES)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * _TASK_ENTRIES),
    }


def _with_last_index_within_bound(
    df: DataFrame, bound: str, n_entries: int
) -> DataFrame:
    """Add ``last``, the last index of the sorted ``entries`` within ``bound``, by binary search."""
    df = df.withColumns({"bound": expr(bound), "last": col("at")})
    for power in reversed(range(min(n_entries.bit_length(), _ARRAY_BITS))):
        next_idx = f"last + {2**power}"
        step = f"IF(get(entries, {next_idx}) <= bound, {next_idx}, last)"
        df = df.withColumn("last", expr(step))
    return df


def _build_shard_slices(
    ngrams: DataFrame, frequent: DataFrame, n_grams: int, block_bits: int, row_bits: int
) -> DataFrame:
    """Slice each block's ``entries`` by ``shard``, which is given by their high bits.

    The shard bits are then shifted out and the block ID is appended after the row. Entries for a
    frequent n-gram go into a separate slice with a ``common_key``.
    """
    shift = 63 - block_bits
    exploded = _explode_sorted_entries(
        ngrams.groupBy("block"), flatten(collect_list("entries"))
    )
    exploded = exploded.withColumn("shard", shiftright("entry", shift))
    shard_starts = exploded.filter(f"NOT shard <=> get(entries, at - 1) >> {shift}")
    slices = _with_last_index_within_bound(
        shard_starts, f"entry | {2**shift - 1}", n_grams
    ).selectExpr(
        "coalesce(block, 0L) AS block",
        "shard",
        "slice(entries, at + 1, last - at + 1) AS entries",
    )
    keys = array_union(map_values("common"), array(lit(None)))
    slices = slices.join(broadcast(frequent), "shard", "left")
    slices = slices.withColumn("common_key", explode_outer(keys))
    matching_entries = (
        f"filter(entries, entry -> common[entry >> {row_bits}] <=> common_key)"
    )
    slice_entries = f"IF(common IS NULL, entries, {matching_entries})"
    shifted = f"transform({slice_entries}, entry -> (entry << {block_bits}) | block)"
    return slices.selectExpr("block", "shard", "common_key", f"{shifted} AS entries")


def _shared_uses(slices: DataFrame, n_grams: int, number_bits: int) -> DataFrame:
    """Return all occurrences of n-grams that lines may share, with one ``key`` per n-gram.

    An n-gram's occurrences are contiguous in its shard. Its key is derived from their count and
    their first, middle and last lines, so n-grams from the same passage usually share a key. Slices
    of a frequent n-gram are not merged, so its key is based on its estimated frequency.
    """
    ngram_hash = col("code")
    is_frequent = isnotnull("common_key")
    shards = slices.groupBy("shard", "common_key", when(is_frequent, col("block")))
    exploded = _explode_sorted_entries(shards, flatten(collect_list("entries")))
    exploded = exploded.withColumn("code", shiftright("entry", number_bits))

    prev_hash, next_hash = (
        expr(f"get(entries, at + {step}) >> {number_bits}") for step in (-1, 1)
    )
    run_starts = exploded.filter(
        (is_frequent | (ngram_hash == next_hash)) & ~ngram_hash.eqNullSafe(prev_hash)
    )
    mask = 2**number_bits - 1
    runs = _with_last_index_within_bound(run_starts, f"entry | {mask}", n_grams)
    n_occurrences = col("last") - col("at") + 1
    line_ids = [
        expr(f"get(entries, {idx}) & {mask}")
        for idx in ("at", "(at + last) >> 1", "last")
    ]
    key = coalesce(
        "common_key", _frequency_sort_key(n_occurrences, xxhash64(*line_ids))
    )
    n_shared = when(
        is_frequent | (line_ids[0] < line_ids[-1]), n_occurrences
    ).otherwise(0)
    occurrences = explode(F.slice("entries", col("at") + 1, n_shared)).alias("use")
    return (
        runs.withColumn("key", key)
        .select(occurrences, "key")
        .selectExpr(f"use & {mask} number", "key")
    )


def _select_rarest_ngrams(
    occurrences: DataFrame,
    lines: DataFrame,
    width: int,
    max_edit_ratio: Decimal,
    n_shards: int,
) -> DataFrame:
    """Select the distinct keys of each line's rarest n-grams, each with the ``previous`` key.

    A line's occurrences are sorted by key and followed by an end marker that encodes its length.
    N-grams unique to the line would sort first. They count toward the prefix but cannot match.
    """
    sentinels = lines.select("number", (_END_MARKER + col("n_words")).alias("key"))
    entry = expr(f"shiftleft(number DIV {n_shards}, {_KEY_BITS}) + key")
    sharded = occurrences.unionByName(sentinels).select(
        (col("number") % n_shards).alias("shard"), entry.alias("entry")
    )
    exploded = _explode_sorted_entries(sharded.groupBy("shard"), collect_list("entry"))

    def get_line_key(idx: Column) -> Column:
        candidate = get("entries", idx)
        is_same_line = shiftright(candidate, _KEY_BITS) == shiftright(
            "entry", _KEY_BITS
        )
        return when(is_same_line, candidate.bitwiseAND(2**_KEY_BITS - 1))

    key = col("entry").bitwiseAND(2**_KEY_BITS - 1)
    marker_idx = col("at")
    idx = col("place")
    markers = exploded.filter(key > _END_MARKER)
    markers = markers.withColumn(
        "n_words", greatest(key - _END_MARKER, lit(0)).cast("int")
    )
    first = marker_idx - col("n_words") - (width - 1)
    last = least(
        first + expr(f"CAST(n_words * {width * max_edit_ratio:f} AS INT)"),
        marker_idx - 1,
    )
    prefixes = markers.filter(isnotnull(get_line_key(last)))
    prefixes = prefixes.withColumn("place", explode(sequence(first, last)))
    line_id = shiftright("entry", _KEY_BITS) * n_shards + col("shard")
    return prefixes.select(
        line_id.alias("number"),
        get_line_key(idx).alias("bucket"),
        coalesce(get_line_key(idx - 1), -1 - line_id).alias("previous"),
    ).filter("bucket <> previous")


def build_blocking_keys(
    lines: DataFrame, max_edit_ratio: Decimal, keep: Materializer
) -> DataFrame:
    """Build rows of ``row_id`` and ``bucket`` such that any two similar lines share a bucket.

    ``lines`` must be deduplicated, evenly distributed across blocks and bucketed by ``block``.
    ``previous`` is the line's next smaller bucket or, if none, a sentinel unique to the line.
    """
    spark = lines.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    # Keep n-grams short enough that the allowed edits cannot change all of them.
    width = max(
        n for n in range(1, _NGRAM_WORDS + 1) if n == 1 or n * max_edit_ratio < 1
    )
    # A line whose edit budget is zero even with one more word can only match exact duplicates.
    lines = lines.filter(f"(n_words + 1) * {max_edit_ratio:f} >= 1")

    lines = lines.withColumn("row", col("row_id").bitwiseAND(2**ROW_BITS - 1))
    stats = lines.agg(F.sum(col("n_words") + width - 1), F.max("block"), F.max("row"))
    n_grams, max_block, max_row = (value or 1 for value in stats.first())
    block_bits = max_block.bit_length()
    row_bits = max_row.bit_length()
    lines = lines.withColumn("number", shiftleft("row", block_bits) + col("block"))
    row_id = expr(
        f"((number % {2**block_bits}) << {ROW_BITS}) + (number >> {block_bits})"
    )

    with temporary_tables(spark) as materialize_temp:
        frequent = materialize_temp(
            _find_frequent_ngrams(lines, width, n_grams, block_bits, row_bits)
        )
        slices = _build_shard_slices(
            _grams(lines, width, row_bits), frequent, n_grams, block_bits, row_bits
        )
        with tuned(spark, _shard_settings(n_grams, n_cores)):
            occurrences = materialize_temp(
                _shared_uses(slices, n_grams, block_bits + row_bits)
            )
        n_entries = occurrences.count() + (max_row + 1) * 2**block_bits
        keys = _select_rarest_ngrams(
            occurrences, lines, width, max_edit_ratio, n_entries // _SHARD_ENTRIES + 1
        )
        with tuned(spark, _shard_settings(n_entries, n_cores)):
            return keep(keys.select(row_id.alias("row_id"), "bucket", "previous"))
