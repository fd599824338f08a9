"""Fuzzy line deduplication across a corpus, using only DataFrame functions.

Each line is normalized to lowercase words, and its rarest word n-grams serve as blocking keys.
Enough keys are generated that any two similar lines share at least one. Lines that share a key are
linked if their word-level edit similarity meets the threshold.
"""

import math
import string
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    array_size,
    array_union,
    call_function,
    ceil,
    char,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    equal_null,
    explode,
    expr,
    get,
    inline,
    isnull,
    least,
    lit,
    lower,
    lpad,
    min_by,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from lendmark.llm.line_keys import ROW_BITS, build_blocking_keys
from lendmark.llm.steps import (
    Materializer,
    bucketed_table,
    let,
    materialize,
    temporary_tables,
)
from lendmark.operators.components import connected_components
from lendmark.scaling import (
    repartition_for_compute,
    join_summary,
    ensure_parallelism,
    tuned,
    with_columns_once,
)

MIN_SIMILARITY = 0.8

# Larger buckets get extra leaders and are compared in parts of this size. Does not affect results.
PART_SIZE = 1024

# Bytes of input text per slice of a block's n-grams, per block (maximum), and per task.
_SLICE_BYTES = 2**10
_BLOCK_BYTES = 2**23
_TASK_BYTES = 2**24

# Leader rounds continue while each cuts the unmatched lines below this fraction of the prior count.
_PRUNING_THRESHOLD = 0.9

# Buckets with more than _FEW_LINES lines get random leaders in addition to their shortest line.
_FEW_LINES, _N_RANDOM_LEADERS = 16, 3

# The 64-bit lanes of a line's parity bitmap. Its packed word counts use the same number of lanes.
_LANES = range(4)

# Bit offsets of the counters packed into a lane, and the maximum value of a counter.
_COUNT_SHIFTS = range(0, 64, 16)
_MAX_COUNT = 2**15 - 1

# Words are encoded as the roughly one million code points from here up, which exclude surrogates.
_FIRST_CODE_POINT = 0x10000

# The number of those code points that have five hexadecimal digits.
_N_HASHED_CODE_POINTS = 0x100000 - _FIRST_CODE_POINT

# Broadcast up to this many 64-line bitmasks; use a shuffle join above that.
_MAX_BROADCAST_MASKS = 1_000_000

# Let AQE choose a shuffled hash join, avoiding a sort, when one side has only small partitions.
_HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# The JVM does not JIT-compile larger methods, and codegen for the sketch join would produce one.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _normalize_line(line: Column) -> Column:
    """Lowercase a line and keep only its alphanumeric tokens, separated by spaces.

    Per-match overhead dominates, so each regex match takes a whole run of space-separated words.
    Explicitly listed characters are tested much faster than Unicode classes.
    """
    alnum = r"[\p{L}\p{M}\p{N}]"
    ascii_alnum = string.ascii_lowercase + string.digits
    pattern = f"{alnum}(?:[{ascii_alnum} ]*[{ascii_alnum}]| *+{alnum}+)*+"
    return concat_ws(" ", regexp_extract_all(lower(line), lit(pattern), 0))


def _with_doc_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("doc_key"))


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return ``place``, ``line`` (a hash), ``n_words`` and ``wording`` for each line with words."""
    lines = _with_doc_key(ensure_parallelism(docs.select("doc_id", "text"))).select(
        "doc_id", "doc_key", posexplode(split("text", "\n")).alias("line_no", "raw")
    )
    lines = with_columns_once(lines, {"spaced": _normalize_line(col("raw"))}).filter(
        "spaced <> ''"
    )
    lines = lines.withColumn("pieces", split("spaced", " "))
    lines = lines.withColumn("has_gaps", array_contains("pieces", ""))
    lines = lines.withColumn(
        "words", expr("IF(has_gaps, array_remove(pieces, ''), pieces)")
    )
    return lines.select(
        struct("doc_id", "doc_key", "line_no").alias("place"),
        xxhash64("words").alias("line"),
        size("words").alias("n_words"),
        expr("IF(has_gaps, concat_ws(' ', words), spaced)").alias("wording"),
    )


def _assign_line_blocks(docs: DataFrame, n_bytes: int) -> DataFrame:
    """Return a row per line occurrence and a row per distinct ``wording``, each with a ``block``.

    Each block sends a slice of its n-grams to every shard, and there are as many shards as blocks.
    That count grows with the square root of the corpus size, keeping slice size stable. Occurrences
    are partitioned by document so that a frequent line cannot skew a block.
    """
    target_blocks = max(
        2, math.isqrt(n_bytes // _SLICE_BYTES), 2 * n_bytes // _BLOCK_BYTES
    )
    n_blocks = 2 ** (target_blocks.bit_length() - 1)
    records = fingerprint_lines(docs).withColumn(
        "is_place", explode(lit([True, False]))
    )
    is_occurrence = col("is_place")
    record = struct(
        "line",
        when(is_occurrence, col("place")).alias("place"),
        *[
            when(~is_occurrence, col(name)).alias(name)
            for name in ("n_words", "wording")
        ],
    )
    block = expr(f"IF(is_place, place.doc_key, line) & {n_blocks - 1}")
    records = records.select(block.alias("block"), record.alias("half"))
    blocks = records.groupBy("block").agg(collect_set("half").alias("halves"))
    rows = blocks.select("block", posexplode("halves").alias("row", "half"))
    return rows.selectExpr("block", f"(block << {ROW_BITS}) + row AS row_id", "half.*")


def _max_edit_ratio(min_similarity: float) -> Decimal:
    return Decimal(f"{1 - min_similarity:.9f}")


def _allowed_edits(length: str, other_length: str, min_similarity: float) -> str:
    scaled_ratio = int(_max_edit_ratio(min_similarity) * 10**9)
    return (
        f"CAST(greatest({length}, {other_length}) * {scaled_ratio}L DIV {10**9} AS INT)"
    )


def _drop_redundant_buckets(keys: DataFrame) -> DataFrame:
    """Drop single-line buckets and buckets whose lines all share an earlier bucket."""
    buckets = keys.groupBy("bucket").agg(
        (F.min("previous") < F.max("previous")).alias("is_new")
    )
    return join_summary(
        keys, buckets.filter("is_new").select("bucket"), ["bucket"], "inner"
    )


def _filter_lines_with_keys(
    lines: DataFrame, keys: DataFrame, keep: Materializer
) -> DataFrame:
    """Keep the lines that have a blocking key, using bitmasks to avoid shuffling the rest."""
    mask_index = shiftright("row_id", 6).alias("cell")
    masks = keep(
        keys.groupBy(mask_index).agg(expr("bit_or(1L << (row_id & 63)) AS mask"))
    )
    join_hint = "broadcast" if masks.count() <= _MAX_BROADCAST_MASKS else "shuffle_hash"
    masked = lines.select("*", mask_index).join(masks.hint(join_hint), "cell")
    return masked.filter("(mask >> (row_id & 63)) & 1 = 1").select(lines.columns)


def _build_sketches(wordings: DataFrame) -> DataFrame:
    """Build a ``sketch`` per line, where each word flips one parity bit and increments one counter.

    An edit changes either part by at most two. Parity bits distinguish short lines, and counters
    distinguish lines that repeat a few words. Counters stay zero if a line could overflow them.
    """
    line_cols = ["row_id", "line", "n_words"]
    words = wordings.select(*line_cols, explode(split("wording", " ")).alias("word"))
    bits = words.withColumn("bit", pmod(F.hash("word"), lit(64 * len(_LANES))))
    lanes = [
        expr(f"bit_xor(IF(bit >> 6 = {n}, 1L << bit, 0L)) AS parity_{n}")
        for n in _LANES
    ]
    bits = bits.withColumn(
        "one", expr(f"IF(n_words <= {_MAX_COUNT}, 1L << (bit & 48), 0L)")
    )
    lanes += [expr(f"sum(IF(bit >> 6 = {n}, one, 0L)) AS tally_{n}") for n in _LANES]
    return bits.groupBy(*line_cols).agg(struct(*lanes).alias("sketch"))


def _comparison_columns(prefix: str) -> list[Column]:
    """Return the prefixed columns for the other line of a pair; see :func:`_is_candidate_pair`."""
    suffixes = {
        "line": "",
        "n_words": "_words",
        "sketch": "_sketch",
        "previous": "_previous",
    }
    return [col(name).alias(prefix + suffix) for name, suffix in suffixes.items()]


def _select_bucket_leaders(members: DataFrame, seed: int) -> DataFrame:
    """Return one row per ``leader`` (representative line) of each bucket.

    The shortest line adds the least to any text that all lines share. It may be only a fragment of
    the others, however, so larger buckets also get random leaders.
    """
    leader = struct(*_comparison_columns("leader"))
    seeded_hash = xxhash64("line", lit(seed))
    slot = pmod(seeded_hash, _N_RANDOM_LEADERS)
    sampled = [
        min_by(leader, when(slot == n, seeded_hash)) for n in range(_N_RANDOM_LEADERS)
    ]
    leaders = [min_by(leader, struct("n_words", "line"))]
    leaders += [when(count("*") > _FEW_LINES, candidate) for candidate in sampled]
    buckets = members.groupBy("bucket").agg(array(*leaders).alias("picks"))
    return buckets.select("bucket", inline("picks")).filter("leader IS NOT NULL")


def _is_within_edit_distance_exact(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Check whether two word arrays are within ``max_edits``, encoding each word as a character.

    Each word present in both arrays gets a unique character. The remaining words cannot match, so
    one extra character per array represents all of them.
    """

    def encode(words: Column, vocabulary: Column, shift: int) -> Column:
        def encode_word(word: Column) -> Column:
            # Out-of-vocabulary words have position 0. A shift wraps it past the vocabulary's end.
            position = array_position(vocabulary, word)
            code = pmod(position - shift, size(vocabulary) + 1) + shift
            return lpad(F.hex(code + _FIRST_CODE_POINT), 8, "0")

        return decode(unhex(array_join(transform(words, encode_word), "")), "UTF-32")

    def compare(vocabulary: Column) -> Column:
        encoded = encode(left, vocabulary, 0), encode(right, vocabulary, 1)
        return call_function("levenshtein", *encoded, max_edits) >= 0

    return let(array_intersect(left, right), compare)


def _hash_to_code_point(word: Column) -> Column:
    return F.hex(pmod(F.hash(word), lit(_N_HASHED_CODE_POINTS)) + _FIRST_CODE_POINT)


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two word arrays are within ``max_edits`` of each other.

    Hashing maps each word to a character without a lookup. If the pair's words have a hash
    collision, fall back to an exact encoding with a per-pair vocabulary.
    """

    def to_string(codes: Column) -> Column:
        return decode(unhex(concat_ws("000", lit(""), codes)), "UTF-32")

    def compare(codes: Column) -> Column:
        n_codes = size(array_union(codes[0], codes[1]))
        distance = call_function(
            "levenshtein", to_string(codes[0]), to_string(codes[1]), max_edits
        )
        hashed_result = when(n_codes == size(array_union(left, right)), distance >= 0)
        return hashed_result.otherwise(
            _is_within_edit_distance_exact(left, right, max_edits)
        )

    return let(
        array(*[transform(words, _hash_to_code_point) for words in (left, right)]),
        compare,
    )


def _count_leading_true(flags: Column) -> Column:
    return array_position(concat(flags, lit([False])), False) - 1


def _join_lines_to_pairs(pairs: DataFrame, lines: DataFrame, name: str) -> DataFrame:
    """Deduplicate the ``(a, b)`` pairs and join column ``name`` from ``lines`` onto both sides."""
    pairs = pairs.toDF("a", "b").distinct()
    for side in ("b", "a"):
        pairs = pairs.join(
            lines.select("line", name).toDF(side, f"{side}_{name}"), side
        )
    return repartition_for_compute(pairs, "a", "b")


def _verified(
    pairs: DataFrame, wordings: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the pairs whose exact word-level similarity meets the threshold.

    Edit distance is computed only when the position-wise mismatches exceed the edit limit. The
    common prefix and suffix need no edits and are trimmed first.
    """
    words = {side: split(f"{side}_wording", " ") for side in ("a", "b")}
    pairs = _join_lines_to_pairs(pairs, wordings, "wording")
    pairs = with_columns_once(pairs, {f"{side}_words": words[side] for side in words})
    left, right = col("a_words"), col("b_words")
    max_edits = expr(_allowed_edits("size(a_words)", "size(b_words)", min_similarity))

    def trim_affixes(affix_lengths: Column) -> Column:
        n_equal = least(affix_lengths[0] + affix_lengths[1], size(left), size(right))
        return array(
            *[
                F.slice(w, affix_lengths[0] + 1, size(w) - n_equal)
                for w in (left, right)
            ]
        )

    def is_similar(is_equal: Column) -> Column:
        is_equal_reversed = zip_with(reverse(left), reverse(right), equal_null)
        trimmed = let(
            array(
                _count_leading_true(is_equal), _count_leading_true(is_equal_reversed)
            ),
            trim_affixes,
        )
        is_close = let(
            trimmed, lambda pair: _is_within_edit_distance(pair[0], pair[1], max_edits)
        )
        return when(size(array_remove(is_equal, True)) <= max_edits, True).otherwise(
            is_close
        )

    return pairs.filter(let(zip_with(left, right, equal_null), is_similar)).select(
        "a", "b"
    )


def _plausible(
    pairs: DataFrame, wordings: DataFrame, min_similarity: float
) -> DataFrame:
    """Drop pairs that exceed the edit limit even with each word hashed to one byte.

    Hash collisions can only reduce the distance, and hashed lines are cheap to shuffle and compare.
    """
    chars = transform(split("wording", " "), lambda word: char(pmod(F.hash(word), 128)))
    hashed_lines = wordings.select("line", array_join(chars, "").alias("bytes"))
    max_edits = _allowed_edits(
        "octet_length(a_bytes)", "octet_length(b_bytes)", min_similarity
    )
    distance = {"distance": expr(f"levenshtein(a_bytes, b_bytes, {max_edits})")}
    scored_pairs = with_columns_once(
        _join_lines_to_pairs(pairs, hashed_lines, "bytes"), distance
    )
    return scored_pairs.filter("distance >= 0").select("a", "b")


def _find_line_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``line`` to its component's minimum line, ``group``, which has no row."""
    return connected_components(edges.toDF("a", "b")).toDF("line", "group")


def _mark_largest_groups(
    members: DataFrame, groups: DataFrame, keep: Materializer
) -> DataFrame:
    """Mark as ``matched`` each bucket's largest set of lines that need no pairwise comparison.

    These lines are either already connected or share a previous bucket and are compared there.
    Buckets with no other lines are fully resolved and are dropped.
    """
    grouped = members.drop("group", "matched", "n_members", "n_strays").join(
        groups, "line", "left"
    )
    grouped = keep(grouped.withColumn("group", coalesce("group", "line")))
    labels = grouped.select("bucket", explode(array("group", "previous")).alias("tie"))
    sizes = labels.groupBy("bucket", "tie").count()
    largest = sizes.groupBy("bucket").agg(
        expr("max_by(tie, count) AS tie"),
        expr("sum(count) DIV 2 AS n_members"),
        expr("sum(count) DIV 2 - max(count) AS n_strays"),
    )
    marked = join_summary(grouped, largest.filter("n_strays > 0"), ["bucket"], "inner")
    return keep(
        marked.withColumn("matched", expr("tie IN (group, previous)")).drop("tie")
    )


def _is_candidate_pair(prefix: str, min_similarity: float) -> Column:
    """Return false only if lengths or sketches prove that two lines exceed the edit limit.

    Each word of length difference requires an edit that changes the sketch by one.
    """
    max_edits = _allowed_edits("n_words", f"{prefix}_words", min_similarity)
    length_diff = f"abs(n_words - {prefix}_words)"
    parity_diff = " + ".join(
        f"bit_count(sketch.parity_{n} ^ {prefix}_sketch.parity_{n})" for n in _LANES
    )
    fields = [
        f"sketch.tally_{n} >> {shift} & {_MAX_COUNT}"
        for n in _LANES
        for shift in _COUNT_SHIFTS
    ]
    count_diff = " + ".join(f"abs(({field}) - ({prefix}_{field}))" for field in fields)
    diffs = (
        length_diff,
        parity_diff,
        f"IF(greatest(n_words, {prefix}_words) <= {_MAX_COUNT}, {count_diff}, 0)",
    )
    return expr(
        " AND ".join(f"{length_diff} + {diff} <= 2 * {max_edits}" for diff in diffs)
    )


def _find_unmatched_candidates(
    marked: DataFrame, min_similarity: float, part_size: int
) -> DataFrame:
    """Pair unmatched lines with candidates from other groups and other previous buckets.

    Large buckets are split into parts to salt the join.
    """
    n_parts = ceil(col("n_members") / part_size)
    all_parts = explode(sequence(lit(0), n_parts - 1))
    unmatched = (
        marked.filter("NOT matched").withColumn("part", all_parts).drop("matched")
    )
    salt = pmod("line", n_parts).alias("part")
    other_group = expr("group AS other_group")
    candidates = marked.select(
        "bucket", salt, *_comparison_columns("other"), other_group, "matched"
    )
    pairs = unmatched.join(candidates, ["bucket", "part"]).filter(
        "matched OR line < other"
    )
    pairs = pairs.filter("previous <> other_previous AND group <> other_group")
    return pairs.filter(_is_candidate_pair("other", min_similarity)).select(
        "line", "other"
    )


def _cluster_similar_lines(
    members: DataFrame,
    wordings: DataFrame,
    min_similarity: float,
    part_size: int,
    keep: Materializer,
) -> DataFrame:
    """Return the connected components formed by similar pairs across all buckets.

    Each line is first compared with a few leaders of its buckets. The combined edges from all
    buckets determine which lines remain unmatched, and only those are compared further. Buckets
    with many unmatched lines get extra leaders first, which avoids an all-pairs comparison when a
    line has many variants.
    """

    def match_to_leaders(rows: DataFrame, leaders: DataFrame) -> DataFrame:
        pairs = join_summary(rows, leaders, ["bucket"], "inner")
        pairs = pairs.filter("previous <> leader_previous")
        candidates = pairs.filter(_is_candidate_pair("leader", min_similarity))
        by_slot = candidates.groupBy("line", pmod("leader", _N_RANDOM_LEADERS))
        selected_pairs = by_slot.agg(F.min("leader").alias("leader")).select(
            "line", "leader"
        )
        return keep(_verified(selected_pairs, wordings, min_similarity))

    groups = keep(
        _find_line_components(
            match_to_leaders(members, _select_bucket_leaders(members, 0))
        )
    )
    marked = _mark_largest_groups(members, groups, keep)

    is_oversized = col("n_strays") > part_size
    prev_n_unmatched = math.inf
    while True:
        oversized = marked.filter(is_oversized)
        unmatched = oversized.filter("NOT matched")
        n_unmatched = unmatched.agg(approx_count_distinct("line")).first()[0]
        if not 0 < n_unmatched < _PRUNING_THRESHOLD * prev_n_unmatched:
            break
        edges = match_to_leaders(
            oversized, _select_bucket_leaders(unmatched, n_unmatched)
        )
        prev_n_unmatched = n_unmatched
        if edges.count() < (1 - _PRUNING_THRESHOLD) * n_unmatched:
            break
        groups = keep(_find_line_components(edges.union(groups)))
        marked = marked.filter(~is_oversized).unionByName(
            _mark_largest_groups(oversized, groups, keep)
        )

    pairs = keep(_find_unmatched_candidates(marked, min_similarity, part_size))
    paired_ids = pairs.select(explode(array("line", "other")).alias("line")).distinct()
    paired_lines = keep(wordings.join(paired_ids, "line", "left_semi"))
    edges = keep(
        _verified(
            _plausible(pairs, paired_lines, min_similarity),
            paired_lines,
            min_similarity,
        )
    )
    return (
        groups if edges.isEmpty() else keep(_find_line_components(edges.union(groups)))
    )


def _find_duplicate_lines(
    occurrences: DataFrame, groups: DataFrame, keep: Materializer
) -> DataFrame:
    """Return, per document, the line numbers that are not the first occurrence of their group.

    Lines that occur once and have no edges are referenced only once and are filtered out early.
    """
    references = groups.union(groups.select("group", "group"))
    references = references.union(occurrences.select("line", "line"))
    lines = references.groupBy("line").agg(
        F.min("group").alias("group"), count("*").alias("size")
    )
    repeated = join_summary(
        occurrences, lines.filter("size > 1").drop("size"), ["line"], "inner"
    )
    repeated = keep(repeated.drop("line"))
    first_occurrences = repeated.groupBy("group").agg(F.min("place").alias("first"))
    duplicates = join_summary(repeated, first_occurrences, ["group"], "inner").filter(
        "place <> first"
    )
    return duplicates.groupBy("place.doc_key").agg(
        collect_set("place.line_no").alias("surplus")
    )


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    *,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Remove exact and near-duplicate lines across ``(doc_id, text)`` rows.

    Two lines are near-duplicates if their word-level edit distance is at most
    ``1 - min_similarity`` times the longer line's word count. The resulting groups match those of
    an all-pairs comparison. In each group, the occurrence with the lowest id and line number is
    kept unchanged.

    Returns all rows and columns, with ``text`` deduplicated and with ``n_lines`` (the original
    count) and ``n_removed`` added, overwriting any columns of those names. Lines without a letter
    or digit are always kept. Null text stays null and has zero lines. Null ids sort first. Rows
    with the same id and text count as one document and get the same result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES)
    with (
        tuned(spark, _HASH_JOIN_SETTINGS),
        temporary_tables(spark) as keep,
        bucketed_table(
            _assign_line_blocks(docs, n_bytes), "block", n_tasks
        ) as line_records,
    ):
        occurrences = line_records.filter("n_words IS NULL").select("line", "place")
        lines = line_records.filter("n_words IS NOT NULL").drop("place")
        keys = keep(
            _drop_redundant_buckets(
                build_blocking_keys(lines, _max_edit_ratio(min_similarity), keep)
            )
        )
        wordings = keep(_filter_lines_with_keys(lines, keys, keep))
        members = keep(keys.join(_build_sketches(wordings), "row_id").drop("row_id"))
        with tuned(spark, _CODEGEN_SETTINGS):
            groups = _cluster_similar_lines(
                members, wordings, min_similarity, part_size, keep
            )
        duplicates = materialize(_find_duplicate_lines(occurrences, groups, keep))

    keyed_docs = docs.select(
        struct("*").alias("doc"), xxhash64("doc_id", "text").alias("doc_key")
    )
    text = col("doc.text")
    keyed_docs = keyed_docs.join(duplicates.hint("shuffle_hash"), "doc_key", "left")
    keyed_docs = keyed_docs.withColumn("raw", split(text, "\n"))
    retained_indices = array_except(sequence(lit(0), size("raw") - 1), "surplus")
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("raw", i)), "\n"
    )
    updates = {
        "text": when(isnull("surplus"), text).otherwise(deduped_text),
        "n_lines": coalesce(array_size("raw"), lit(0)).cast("long"),
        "n_removed": coalesce(array_size("surplus"), lit(0)).cast("long"),
    }
    columns = {name: col("doc")[name] for name in docs.columns} | updates
    return keyed_docs.select(*[value.alias(name) for name, value in columns.items()])
