"""Test that temperature mixing meets its targets and fills each source's token budget."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from lendmark.llm.mixing import count_words, find_temperature, mix_sources
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, words
from tests.support import group_rows, collect_rows

TOKEN_COUNTS_SCHEMA = "doc_id long, source string, n_tokens long"
SIZES = np.array([1e3, 1e5, 1e7])
COUNTS = np.array([5.0, 2.0, 1.0])


def compute_sampling_weights(temperature):
    return np.repeat(
        SIZES**temperature.exponent / temperature.normalizer, COUNTS.astype(int)
    )


def test_exponent_meets_target_entropy():
    weights = compute_sampling_weights(
        find_temperature(SIZES, COUNTS, 1e7, 0.8, max_epochs=1e9)
    )
    assert weights.sum() == pytest.approx(1)
    assert -(weights @ np.log(weights)) == pytest.approx(0.8 * np.log(8))


def test_max_epochs_caps_upsampling():
    weights = compute_sampling_weights(
        find_temperature(SIZES, COUNTS, 1e7, 0.8, max_epochs=4)
    )
    assert 1e7 * weights[0] / SIZES[0] == pytest.approx(4)


@pytest.mark.parametrize(("target", "exponent"), [(0.0, 1.0), (1.0, 0.0)])
def test_exponent_is_bounded_by_proportional_and_uniform_sampling(target, exponent):
    assert (
        find_temperature(SIZES, COUNTS, 1e7, target, max_epochs=1e9).exponent
        == exponent
    )


def test_fills_budgets_with_one_permutation_per_epoch(spark):
    sources = ["hot"] * 3000 + ["warm"] * 500 + [None] * 200
    docs = [(n, source, 1 + n % 40) for n, source in enumerate(sources)]
    edge_cases = [
        (None, "hot", 5),
        (0, "hot", 1),
        (-1, "blank", None),
        (-2, "blank", 0),
    ]
    docs_df = make_df(
        spark,
        docs + edge_cases,
        TOKEN_COUNTS_SCHEMA,
        clashing=["epoch", "size", "weight", "origin"],
    )
    sampled_rows = collect_rows(mix_sources(docs_df, max_epochs=3.5, block_tokens=500))
    by_source = group_rows(
        sorted(sampled_rows, key=lambda row: row["position"]), "source"
    )

    assert sorted(row["doc_id"] for row in by_source.pop(("blank",))) == [-2, -1]
    total_tokens = sum(n_tokens or 0 for *_, n_tokens in docs + edge_cases)
    assert sum(
        source_rows[0]["budget"] for source_rows in by_source.values()
    ) == pytest.approx(total_tokens, abs=2)
    for source_rows in by_source.values():
        end_offsets = list(accumulate(row["n_tokens"] for row in source_rows))
        assert [row["position"] for row in source_rows] == [0, *end_offsets[:-1]]
        assert abs(end_offsets[-1] - source_rows[0]["budget"]) <= 20

    upsampled_rows = by_source[(None,)]
    assert set(Counter(row["doc_id"] for row in upsampled_rows).values()) == {3, 4}
    first_epoch, second_epoch = (
        [row["doc_id"] for row in upsampled_rows if row["epoch"] == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(3500, 3700))

    repartitioned_rows = collect_rows(
        mix_sources(docs_df.repartition(7), max_epochs=3.5, block_tokens=500)
    )
    assert sorted(repartitioned_rows, key=repr) == sorted(sampled_rows, key=repr)


def test_counts_words_without_truncating_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    docs_df = make_df(
        spark, enumerate(texts), "doc_id long, text string", clashing=["source"]
    )
    actual = {
        row["doc_id"]: row["n_tokens"] for row in collect_rows(count_words(docs_df))
    }
    assert actual == {n: len(words(text)) for n, text in enumerate(texts)}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_df(spark, [], TOKEN_COUNTS_SCHEMA)).count() == 0


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="max_epochs"):
        mix_sources(
            make_df(spark, [], TOKEN_COUNTS_SCHEMA), budget_share=2, max_epochs=1
        )
