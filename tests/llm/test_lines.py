"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations, product

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_extract_all,
)

from lendmark import session
from lendmark.llm import line_keys, lines
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    find_connected_components,
    generate_text,
    is_jvm_only_plan,
)
from tests.support import collect_rows


def normalized(line):
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def deduplicate_brute_force(docs, percent=80):
    distinct_lines = {
        tokens
        for _, text in docs
        for tokens in map(normalized, (text or "").split("\n"))
        if tokens
    }
    edges = [
        (left, right)
        for left, right in combinations(distinct_lines, 2)
        for max_edits in [max(len(left), len(right)) * (100 - percent) // 100]
        if len(set(left) - set(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    ]
    components = find_connected_components(distinct_lines, edges)
    seen = set()
    result = {}
    for doc_id, text in sorted(docs):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not normalized(line) or components[normalized(line)] not in seen:
                retained_lines.append(line)
                seen.add(components.get(normalized(line)))
        result[doc_id] = text and "\n".join(retained_lines)
    return result, len(edges)


@pytest.mark.parametrize("part_size", [lines.PART_SIZE, 8])
def test_keeps_first_occurrence_of_each_near_duplicate_cluster(spark, part_size):
    rng = random.Random(4)
    pool = [generate_text(seed, 10 + 5 * seed) for seed in range(12)]
    for _ in range(300):
        variant = list(rng.choice(pool))
        if rng.random() < 0.15:
            rng.shuffle(variant)
        else:
            variant[rng.randrange(len(variant))] = f"new{rng.randrange(99)}"
        pool.append(variant)
    raw_lines = [rng.choice([" ", ", "]).join(line) for line in pool] + [
        "",
        "---",
        "Menu",
        "MENU!\r",
    ]
    texts = [
        "\n".join(rng.choices(raw_lines, k=rng.randrange(1, 9))) for _ in range(150)
    ]
    docs = list(enumerate(texts + EDGE_CASE_TEXTS))
    expected, n_edges = deduplicate_brute_force(docs)
    assert n_edges > 100

    docs_df = make_df(
        spark, docs, DOCS_SCHEMA, clashing=["n_lines", "doc_key", "surplus"]
    )
    result_df = lines.dedup_lines(docs_df, part_size=part_size)
    assert is_jvm_only_plan(result_df)
    actual = collect_rows(result_df)
    assert {row["doc_id"]: row["text"] for row in actual} == expected
    assert {(row["doc_key"], row["surplus"]) for row in actual} == {("extra", "extra")}


@pytest.mark.parametrize(("percent", "n_distinct"), [(80, 5000), (80, 6), (60, 40)])
def test_matches_all_pairs_at_similarity_threshold_and_none_below(
    spark, percent, n_distinct
):
    rng, texts = random.Random(percent), []
    for seed in range(120):
        line = generate_text(seed, 1 + seed % 30, n_distinct)
        variant = list(line)
        n_edits = len(line) * (100 - percent) // 100 + (seed % 4 == 0)
        # Evenly spaced edits change the most n-grams.
        for edit in reversed(range(n_edits)):
            index = (2 * edit + 1) * len(line) // (2 * n_edits)
            new_word = f"new{seed}x{edit}"
            variant[index : index + 1] = rng.choice(
                [[new_word], [new_word], [], [new_word, line[index]]]
            )
        texts += [" ".join(line), " ".join(variant)]
    docs = list(enumerate(texts))
    expected, n_edges = deduplicate_brute_force(docs, percent)
    assert n_edges > 70

    actual = collect_rows(
        lines.dedup_lines(make_df(spark, docs, DOCS_SCHEMA), percent / 100)
    )
    assert {row["doc_id"]: row["text"] for row in actual} == expected


def line_hash(tokens):
    digest = 42
    for token in tokens:
        digest = xxhash.xxh64_intdigest(token.encode(), seed=digest)
    return digest - (digest >> 63 << 64)


def test_large_cluster_with_unrelated_representative_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(5)
    template = generate_text(1, 60)
    cluster = [[*template, f"number{n}"] for n in range(600)]
    # Reordered phrases share the cluster's n-grams and parity; the lowest hash is the representative.
    phrases = [template[start : start + 10] for start in range(0, len(template), 10)]
    reordered_lines = (
        [*sum(rng.sample(phrases, len(phrases)), []), f"end{n}"] for n in range(10_000)
    )
    unrelated_line = min(reordered_lines, key=line_hash)
    assert line_hash(unrelated_line) < min(map(line_hash, cluster))

    original_verify = lines._verified
    comparison_counts = []

    def spy_on_verify(pairs_df, *args):
        comparison_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(lines, "_verified", spy_on_verify)
    docs_df = make_df(
        spark, enumerate(map(" ".join, [unrelated_line, *cluster])), DOCS_SCHEMA
    )
    unchanged_df = lines.dedup_lines(docs_df, part_size=64).filter("n_removed = 0")
    assert sorted(row["doc_id"] for row in collect_rows(unchanged_df)) == [0, 1]
    assert sum(comparison_counts) < 20 * len(cluster)


def test_fingerprints_are_correct_for_very_long_lines(spark):
    tokens = [f"word{n}" for n in range(150_000)]
    fingerprints_df = lines.fingerprint_lines(
        make_df(spark, [(1, " ".join(tokens))], DOCS_SCHEMA)
    )
    assert is_jvm_only_plan(fingerprints_df)
    assert [
        (row["line"], row["n_words"], row["wording"])
        for row in collect_rows(fingerprints_df)
    ] == [(line_hash(tokens), len(tokens), " ".join(tokens))]


def test_keeps_all_distinct_short_lines(spark):
    # The IDs and order numbers are synthetic.
    texts = [f"id{n}\nOrder {n}" for n in range(100_000)]
    result_df = lines.dedup_lines(make_df(spark, enumerate(texts), DOCS_SCHEMA))
    assert result_df.filter("n_removed = 0").count() == len(texts)


def test_verification_distinguishes_words_with_colliding_hashes(spark):
    # Synthetic lines. The hashes of "stan" and "thnton" collide modulo 32,767.
    texts = [
        "we met here today stan",
        "we met here once thnton",
        "we met here today too",
    ]
    lines_df = make_df(spark, enumerate(texts), "line long, wording string")
    pairs_df = make_df(spark, combinations(range(3), 2), "a long, b long")
    assert collect_rows(lines._verified(pairs_df, lines_df, 0.8)) == [{"a": 0, "b": 2}]


def test_prunes_reordered_phrases_before_verification(spark, monkeypatch):
    # Synthetic lines. All contain the same phrases, so n-grams and parities cannot distinguish them.
    rng = random.Random(7)
    phrases = [generate_text(seed, 8) for seed in range(6)]
    docs = [
        (n, " ".join(sum(rng.sample(phrases, len(phrases)), []))) for n in range(80)
    ]
    original_verify = lines._verified
    comparison_counts = []

    def spy_on_verify(pairs_df, *args):
        comparison_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(lines, "_verified", spy_on_verify)
    actual = collect_rows(lines.dedup_lines(make_df(spark, docs, DOCS_SCHEMA)))
    expected, n_edges = deduplicate_brute_force(docs)
    assert {row["doc_id"]: row["text"] for row in actual} == expected
    assert comparison_counts[-1] <= n_edges


def test_overlapping_common_prefix_and_suffix_do_not_hide_edits(spark):
    texts = [
        " ".join(words) for size in range(1, 6) for words in product("ab", repeat=size)
    ]
    pairs = list(combinations(range(len(texts)), 2))
    expected = {
        (a, b)
        for a, b in pairs
        if edit_distance(texts[a].split(), texts[b].split())
        <= len(texts[b].split()) * 40 // 100
    }
    lines_df = make_df(spark, enumerate(texts), "line long, wording string")
    result_df = lines._verified(make_df(spark, pairs, "a long, b long"), lines_df, 0.6)
    assert set(map(tuple, result_df.collect())) == expected


def test_cleans_up_intermediate_tables_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "of another job").write_text("stays")
    texts = [" ".join(generate_text(seed % 300, 400)) for seed in range(301)]
    n_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    result_df = lines.dedup_lines(make_df(spark, enumerate(texts), DOCS_SCHEMA))
    n_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert n_bytes < 0.05 * sum(map(len, texts))
    assert (tmp_path / "of another job").read_text() == "stays"
    assert spark.conf.get("spark.sql.shuffle.partitions") == n_partitions
    assert [
        row["doc_id"] for row in collect_rows(result_df.filter("n_removed > 0"))
    ] == [300]


def test_lines_that_share_a_passage_are_paired_once(spark, monkeypatch):
    # Synthetic lines. The suffixes share words but are shuffled so that most lines do not match.
    rng = random.Random(8)
    passage = [f"shared{n}" for n in range(30)]
    suffixes = [rng.sample(range(14), 12 + n % 3) for n in range(60)]
    docs = list(
        enumerate(" ".join([*passage, *map(str, suffix)]) for suffix in suffixes)
    )
    original_prefilter = lines._plausible
    pair_counts = []

    def spy_on_prefilter(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_prefilter(pairs_df, *args)

    # Each line omits a different word, so no two passage n-grams occur in the same set of lines.
    docs += [
        (100 + n, " ".join(passage[:n] + passage[n + 1 :])) for n in range(0, 30, 3)
    ]
    monkeypatch.setattr(lines, "_plausible", spy_on_prefilter)
    actual = collect_rows(lines.dedup_lines(make_df(spark, docs, DOCS_SCHEMA)))
    assert {row["doc_id"]: row["text"] for row in actual} == deduplicate_brute_force(
        docs
    )[0]
    assert sum(pair_counts) < len(docs) ** 2


def test_extracts_ngrams_once_and_prefilters_only_remaining_candidates(
    spark, monkeypatch
):
    originals = [generate_text(seed, 30) for seed in range(40)]
    variants = [[*words[:7], "new", *words[7:]] for words in originals]
    original_ngrams = line_keys._grams
    original_prefilter = lines._plausible
    ngram_input_counts = []
    prefilter_input_counts = []

    def spy_on_ngrams(lines_df, *args):
        ngram_input_counts.append(lines_df.count())
        return original_ngrams(lines_df, *args)

    def spy_on_prefilter(pairs_df, lines_df, *args):
        prefilter_input_counts.append(lines_df.count())
        return original_prefilter(pairs_df, lines_df, *args)

    monkeypatch.setattr(line_keys, "_grams", spy_on_ngrams)
    monkeypatch.setattr(lines, "_plausible", spy_on_prefilter)
    docs_df = make_df(
        spark, enumerate(map(" ".join, originals + variants)), DOCS_SCHEMA
    )
    unchanged_df = lines.dedup_lines(docs_df).filter("n_removed = 0")
    assert sorted(row["doc_id"] for row in collect_rows(unchanged_df)) == list(
        range(40)
    )
    # The first call samples for common n-grams; a corpus this small is sampled in full.
    assert (ngram_input_counts, prefilter_input_counts) == ([80, 80], [0])


def test_ngrams_stay_in_arrays_and_are_shuffled_once(spark, monkeypatch):
    originals = [generate_text(seed, 200) for seed in range(100)]
    original_ngrams = line_keys._grams
    original_shared_uses = line_keys._shared_uses
    row_counts = []
    shuffle_counts = []

    def spy_on_ngrams(*args):
        row_counts.append(original_ngrams(*args).count())
        return original_ngrams(*args)

    def spy_on_shared_uses(slices_df, *args):
        plan = slices_df._jdf.queryExecution().executedPlan().toString()
        shuffle_counts.append(plan.count("Exchange hashpartitioning"))
        return original_shared_uses(slices_df, *args)

    monkeypatch.setattr(line_keys, "_grams", spy_on_ngrams)
    monkeypatch.setattr(line_keys, "_shared_uses", spy_on_shared_uses)
    tables_before = spark.catalog.listTables()
    docs_df = make_df(
        spark, enumerate(map(" ".join, [*originals, originals[0][9:]])), DOCS_SCHEMA
    )
    assert [
        row["doc_id"]
        for row in collect_rows(lines.dedup_lines(docs_df))
        if row["n_removed"]
    ] == [100]
    assert max(row_counts) < sum(map(len, originals)) / 10 and shuffle_counts == [0]
    assert spark.catalog.listTables() == tables_before


def test_matches_lines_across_blocks_on_common_and_rare_ngrams(spark, monkeypatch):
    # Synthetic lines. The template variants share only common n-grams.
    template = generate_text(1, 9)
    other_lines = [generate_text(seed, 15) for seed in range(2, 42)]
    texts = [[*template, f"number{n}"] for n in range(150)] + other_lines
    docs = list(
        enumerate(map(" ".join, texts + [words[3:] for words in other_lines[::2]]))
    )
    monkeypatch.setattr(lines, "_SLICE_BYTES", 1)
    actual = collect_rows(lines.dedup_lines(make_df(spark, docs, DOCS_SCHEMA)))
    assert {row["doc_id"]: row["text"] for row in actual} == deduplicate_brute_force(
        docs
    )[0]


def test_normalization_extracts_alphanumeric_tokens(spark):
    # Random letters, combining marks, digits, whitespace and symbols, plus three very long lines.
    rng = random.Random(9)
    alphabet = "aZ7   ,._\t\r\xa0ÉΣжİ字²\u0301\U0001f600\U00010400"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(20))) for _ in range(5000)]
    texts += ["éa " * 50_000, "a" + " " * 100_000 + "é", "a" + " " * 100_000 + "."]
    docs_df = make_df(spark, enumerate(texts), DOCS_SCHEMA)
    tokens = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    expected_df = docs_df.filter(F.size(tokens) > 0).select(
        "doc_id", F.size(tokens), concat_ws(" ", tokens)
    )
    result_df = lines.fingerprint_lines(docs_df).select(
        "place.doc_id", "n_words", "wording"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )


def test_verification_distinguishes_words_hashed_to_same_code_point(spark):
    words_df = spark.range(10_000).select(format_string("word%d", "id").alias("word"))
    by_code_point = words_df.groupBy(lines._hash_to_code_point(col("word")))
    collisions_df = by_code_point.agg(collect_list("word").alias("words")).filter(
        "size(words) = 2"
    )
    word_a, word_b = collisions_df.first()["words"]
    texts = [
        f"x a b c {word_a} d e f g h",
        f"a b c {word_b} d e f g h y",
        f"a b c {word_a} d e f g h y",
    ]
    lines_df = make_df(spark, enumerate(texts), "line long, wording string")
    pairs_df = make_df(spark, [(0, 1), (0, 2)], "a long, b long")
    assert collect_rows(lines._verified(pairs_df, lines_df, 0.8)) == [{"a": 0, "b": 2}]


@pytest.mark.parametrize("max_masks", [0, 1000])
def test_filters_lines_with_keys_using_broadcast_or_shuffled_masks(
    spark, monkeypatch, max_masks
):
    monkeypatch.setattr(lines, "_MAX_BROADCAST_MASKS", max_masks)
    ids = [(partition << 33 | row,) for partition in range(3) for row in range(200)]
    lines_df = make_df(spark, ids, "row_id long")
    keys_df = make_df(spark, 2 * ids[::7], "row_id long")
    filtered_df = lines._filter_lines_with_keys(
        lines_df, keys_df, lambda masks_df: masks_df
    )
    assert sorted(map(tuple, filtered_df.collect())) == ids[::7]


def test_line_exceeding_counter_limit_still_matches_shorter_line(spark):
    docs = [(1, "a " * 30_000), (2, "a " * 34_000)]
    actual = collect_rows(lines.dedup_lines(make_df(spark, docs, DOCS_SCHEMA)))
    assert {row["doc_id"]: row["n_removed"] for row in actual} == {1: 0, 2: 1}


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = [(2, "b\nc\nc"), (2, "b\nc\nc"), (None, "a"), (1, "A.\nb"), (3, None)]
    actual = (
        lines.dedup_lines(make_df(spark, docs, DOCS_SCHEMA)).orderBy("doc_id").collect()
    )
    assert list(map(tuple, actual)) == [
        (None, "a", 1, 0),
        (1, "b", 2, 1),
        (2, "c", 3, 2),
        (2, "c", 3, 2),
        (3, None, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert lines.dedup_lines(make_df(spark, [], DOCS_SCHEMA)).count() == 0
