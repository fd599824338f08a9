"""Tests comparing borrower and lender record linkage with a brute-force pairwise reference."""

import random
import re
from collections import Counter
from itertools import combinations, product
from operator import itemgetter
from statistics import fmean, median

import pytest

from lendmark.operators import linking
from lendmark.operators.components import connected_components
from lendmark.plans import lending
from lendmark.plans.inputs import Inputs
from tests.support import (
    assert_same_rows,
    group_rows,
    make_loan,
    collect_rows,
    run_sql_definition,
    write_tables,
)


def _find_connected_components(nodes, edges):
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(399, leaf) for leaf in range(200, 400)]]
    edges += [
        (rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(150)
    ] * 2
    actual_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        (node, min(group))
        for group in _find_connected_components(range(700), edges)
        for node in group
    ]
    assert sorted(actual_df.collect()) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def _expected_borrower_groups(folder):
    loans = [
        {**row, "n": n}
        for n, row in enumerate(run_sql_definition("stage_loans", folder))
    ]
    edges = [
        (left["n"], right["n"])
        for (zip_code,), zip_loans in group_rows(loans, "zip").items()
        for left, right in combinations(zip_loans if zip_code else [], 2)
        if any(
            left[name] and left[name] == right[name] for name in ("borrower", "street")
        )
    ]
    for indices in _find_connected_components(range(len(loans)), edges):
        group = [loans[index] for index in indices]
        _, program, row_id = min(
            (r["approval_date"], r["program"], r["row_id"]) for r in group
        )
        totals = {
            "first_program": program,
            "first_row_id": row_id,
            "group_loans": len(group),
            "group_amount": sum(row["amount"] for row in group),
            "group_names": len({row["borrower"] for row in group} - {None}),
        }
        yield from (
            {"program": row["program"], "row_id": row["row_id"], **totals}
            for row in group
        )


def test_borrower_groups_match_pairwise_reference(spark, data_dir):
    actual = collect_rows(lending.borrower_groups(spark, data_dir))
    assert_same_rows(actual, list(_expected_borrower_groups(data_dir)))


def test_links_skewed_zip_code_exceeding_per_task_edge_limit(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        make_loan(
            row_id,
            borrzip=rng.choice(["1", "1", "1", "11", "2", None]),
            borrname=rng.choice([None, *map(str, range(90))]),
            borrstreet=rng.choice([None, *map(str, range(90))]),
        )
        for row_id in range(200)
    ]
    folder = write_tables(tmp_path, raw_loans_7a=rows[::2], raw_loans_504=rows[1::2])
    actual_df = linking.borrower_groups(
        Inputs(spark, folder).loans(), edges_per_task=50
    )
    assert_same_rows(collect_rows(actual_df), list(_expected_borrower_groups(folder)))


def _is_within_one_edit(left, right):
    diff_pos = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if diff_pos is None:
        return abs(len(left) - len(right)) == 1
    return (
        left[diff_pos + 1 :] in (right[diff_pos:], right[diff_pos + 1 :])
        or left[diff_pos:] == right[diff_pos + 1 :]
    )


def _expected_lender_groups(folder):
    loan_counts = Counter(
        row["lender"]
        for row in run_sql_definition("stage_loans", folder)
        if row["lender"]
    )
    normalized_names = {name: re.sub("[^A-Z0-9]", "", name) for name in loan_counts}
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(normalized_names.items(), 2)
        if (a and a == b) or (min(len(a), len(b)) >= 10 and _is_within_one_edit(a, b))
    ]
    for group in _find_connected_components(loan_counts, edges):
        totals = {
            "canonical": min(group, key=lambda name: (-loan_counts[name], name)),
            "group_names": len(group),
            "group_loans": sum(loan_counts[name] for name in group),
        }
        yield from (
            {"lender": name, "loans": loan_counts[name], **totals} for name in group
        )


def test_lender_groups_match_pairwise_reference(spark, sample_dir):
    actual = collect_rows(lending.lender_name_groups(spark, sample_dir))
    assert_same_rows(actual, list(_expected_lender_groups(sample_dir)))


def test_fuzzy_name_matching_requires_at_least_ten_characters(spark, tmp_path):
    rng = random.Random(9)
    names = [
        "BANK" + "".join(rng.choices("AB1-", k=rng.randint(5, 9))) for _ in range(250)
    ]
    names += ["X" * length + "Y" for length in range(60, 67)]
    names += ["木", "木 ", "!!", "Z" * 2000, "Z" * 2001, "É-BANK", "BANK", None]
    rows = [make_loan(row_id, bankname=name) for row_id, name in enumerate(names)]
    folder = write_tables(tmp_path, raw_loans_7a=rows, raw_loans_504=[])
    actual = collect_rows(lending.lender_name_groups(spark, folder))
    assert_same_rows(actual, list(_expected_lender_groups(folder)))


def test_long_names_are_linked_regardless_of_edit_position(spark):
    rng, words = random.Random(10), set()
    for length, edit_pos in product(
        [63, 64, 65, 128, 200], [0, 62, 63, 64, 65, 127, 128, 200]
    ):
        word = "".join(rng.choices("ABC", k=length))
        head, tail = word[:edit_pos], word[edit_pos:]
        words |= {
            word,
            f"{head}X{tail}",
            f"{head}Y{tail[1:]}",
            head + tail[1:],
            f"Z{word}Z",
        }
    words_df = spark.createDataFrame(
        [(word, word) for word in words], "node string, word string"
    )
    expected = [pair for pair in combinations(words, 2) if _is_within_one_edit(*pair)]
    assert _find_connected_components(
        words, linking.one_edit_links(words_df).collect()
    ) == _find_connected_components(words, expected)


def test_lender_scorecards_match_per_loan_reference(spark, data_dir):
    canonical = {
        row["lender"]: row["canonical"] for row in _expected_lender_groups(data_dir)
    }
    loans = [
        row for row in run_sql_definition("stage_loans", data_dir) if row["lender"]
    ]
    for row in loans:
        row.update(
            lender=canonical[row["lender"]],
            lost=row["status"] == "CHARGED_OFF",
            risk=0.0,
        )
    resolved_loans = [row for row in loans if row["status"] in ("PAID", "CHARGED_OFF")]
    for cohort in group_rows(
        resolved_loans, "program", "fiscal_year", "sector"
    ).values():
        for row in cohort:
            row["risk"] = fmean(loan["lost"] for loan in cohort)

    scorecards = {
        row.lender: row for row in lending.lender_scorecard(spark, data_dir).collect()
    }
    assert scorecards.keys() == set(canonical.values())
    for (lender,), lender_loans in group_rows(loans, "lender").items():
        charge_offs, expected_charge_offs = (
            sum(row[name] for row in lender_loans) for name in ("lost", "risk")
        )
        assert (scorecards[lender].loans, scorecards[lender].charged_off) == (
            len(lender_loans),
            charge_offs,
        )
        assert scorecards[lender].relative_risk == pytest.approx(
            charge_offs / expected_charge_offs if expected_charge_offs else None
        )


def test_repeat_borrowing_uses_second_distinct_approval_date_per_business(
    spark, data_dir
):
    loans_by_key = group_rows(
        run_sql_definition("stage_loans", data_dir), "program", "row_id"
    )
    businesses = []
    for members in group_rows(
        _expected_borrower_groups(data_dir), "first_program", "first_row_id"
    ).values():
        business_loans = [
            loans_by_key[row["program"], row["row_id"]][0] for row in members
        ]
        first, *rest = sorted(
            business_loans, key=itemgetter("approval_date", "program", "row_id")
        )
        second = next(
            (row for row in rest if row["approval_date"] > first["approval_date"]),
            first,
        )
        days = (second["approval_date"] - first["approval_date"]).days
        switched = len({first["lender"], second["lender"]} - {None}) == 2
        businesses.append(
            {"year": first["fiscal_year"], "days": days, "switched": switched}
        )

    expected = []
    for (year,), cohort in group_rows(businesses, "year").items():
        gap_days = [row["days"] for row in cohort if row["days"]]
        metrics = len(cohort), len(gap_days), len(gap_days) / len(cohort)
        n_switched = sum(row["switched"] for row in cohort)
        expected.append(
            (year, *metrics, n_switched, median(gap_days) if gap_days else None)
        )
    assert sorted(lending.repeat_borrowing(spark, data_dir).collect()) == sorted(
        expected
    )
