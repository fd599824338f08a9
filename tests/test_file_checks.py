"""Tests for the daily data quality checks on landed files."""

from datetime import date, timedelta
from operator import itemgetter

import pytest

from lendmark import feeds
from lendmark.plans import quality
from lendmark.sources.tables import Tables
from lendmark.sources.warehouse import Warehouse
from tests import awkward_files, by_hand
from tests.support import (
    assert_same_rows,
    list_data_files,
    landed,
    collect_rows,
    write_tables,
)

RUN_DATE = date(2026, 5, 4)
ENTRY_CHECKS = {
    "macro": (quality.check_macro_series, awkward_files.MACRO_CASES),
    "labor": (quality.check_labor_series, awkward_files.LABOR_CASES),
    "formation": (quality.check_formation_files, awkward_files.FORMATION_CASES),
}


def _select_columns(rows, columns):
    return [{name: row[name] for name in columns} for row in rows]


@pytest.mark.parametrize("feed", ENTRY_CHECKS)
def test_each_rule_reports_expected_message(spark, awkward_dir, feed):
    check, cases = ENTRY_CHECKS[feed]
    actual = {row.entity: row.message for row in check(spark, awkward_dir).collect()}
    expected = {name: message for name, (_, message) in cases.items()}
    assert {name: actual[name] for name in cases} == expected


@pytest.mark.parametrize("feed", ENTRY_CHECKS)
def test_validation_results_match_reference_in_manifest_order(spark, sample_dir, feed):
    result_df = ENTRY_CHECKS[feed][0](spark, sample_dir)
    expected = [
        row
        for row in by_hand.validate_manifest_entries(sample_dir, RUN_DATE)
        if row["feed"] == feed
    ]
    expected.sort(key=lambda row: (row["ord"], row["entity"]))
    assert collect_rows(result_df) == _select_columns(expected, result_df.columns)


def test_loan_checks_match_reference(spark, data_dir):
    entries = sorted(
        by_hand.validate_manifest_entries(data_dir, RUN_DATE),
        key=lambda e: (e["ord"], e["entity"]),
    )
    expected = [
        (entry["entity"], name, passed, message, entry["passed"])
        for entry in entries
        for name, (passed, message) in entry.get("checks", {}).items()
    ]
    assert (
        list(map(tuple, quality.check_loan_files(spark, data_dir).collect()))
        == expected
    )


def test_file_size_rounds_half_to_even(spark, tmp_path):
    entry = {"entity": "a", "feed": "loans", "ord": 1, "prefix": "p", "min_mb": 100.0}
    files = [landed("p/a_asof_251231_pulled_20260504.csv", b"x" * 2**18)]
    folder = write_tables(tmp_path, landed_files=files, feed_manifest=[entry])
    size_check = (
        quality.check_loan_files(spark, folder)
        .filter("check_name = 'file_size'")
        .first()
    )
    assert size_check.message == "0.2 MB (expected 100-None MB)"


def test_loan_file_profile_matches_reference(spark, data_dir):
    expected = []
    for file in by_hand.get_feed_files(data_dir, "loans"):
        columns = by_hand.parse_loan_header(file["body"])
        metrics = {
            "n_columns": len(columns or []),
            "n_rows": max(file["body"].count(b"\n") - 1, 0),
            "missing": ",".join(
                name for name in feeds.CORE_COLUMNS if name not in (columns or [])
            ),
        }
        row = {"object_key": file["object_key"], "n_bytes": len(file["body"])}
        row["readable"] = columns is not None
        expected.append(row | (metrics if row["readable"] else dict.fromkeys(metrics)))
    assert_same_rows(collect_rows(quality.loan_file_profile(spark, data_dir)), expected)


def test_header_drift_matches_reference(spark, data_dir):
    expected, last_seen = set(), {}
    for file in sorted(
        by_hand.get_feed_files(data_dir, "loans"), key=itemgetter("as_of", "pulled")
    ):
        key = file["object_key"]
        columns = set(by_hand.parse_loan_header(file["body"]) or [])
        stem = key.split("/")[0], file["name"]
        if columns:
            previous_key, previous_columns = last_seen.get(stem, (None, columns))
            last_seen[stem] = key, columns
            for name in columns ^ previous_columns:
                change = "added" if name in columns else "removed"
                expected.add(
                    (key, name, previous_key, change, name in feeds.CORE_COLUMNS)
                )
    assert sorted(quality.loan_header_drift(spark, data_dir).collect()) == sorted(
        expected
    )


def test_summary_aggregates_by_feed_and_stores_all_validation_results(
    spark, data_dir, house
):
    results = list(by_hand.validate_manifest_entries(data_dir, RUN_DATE))
    expected = set()
    for feed in [*feeds.FEEDS, "all"]:
        feed_rows = [row for row in results if feed in (row["feed"], "all")]
        failed = sorted(
            (row["ord"], row["entity"]) for row in feed_rows if not row["passed"]
        )
        n_missing = sum(row["missing"] for row in feed_rows)
        first_failed = failed[0][1] if failed else None
        expected.add(
            (
                feed,
                len(feed_rows),
                len(feed_rows) - len(failed),
                n_missing,
                first_failed,
                int(bool(failed)),
            )
        )
    summary_df = quality.daily_check_summary(spark, data_dir, warehouse=house.root)
    assert set(map(tuple, summary_df.collect())) == expected
    assert house.read(quality.VERDICTS).filter("message <> ''").count() == len(results)


def test_backfill_resumes_and_overwrites_single_partitions(
    spark, awkward_dir, house, monkeypatch
):
    def backfill(**kwargs):
        return quality.backfill_checks(
            spark, awkward_dir, warehouse=house.root, **kwargs
        )

    original_write = Warehouse.replace_partitions
    calls = []

    def interrupt_before_second_commit(self, name, *args, **kwargs):
        calls.append(name)
        if calls.count(quality.CHECKED_DATES) == 2:
            raise InterruptedError
        original_write(self, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_partitions", interrupt_before_second_commit)
        backfill(days_per_commit=2)

    def backfill_and_get_changed_days(**kwargs):
        files_before = list_data_files(house.path(quality.VERDICTS))
        backfill(**kwargs)
        return {
            path[17:19]
            for path in files_before ^ list_data_files(house.path(quality.VERDICTS))
        }

    assert backfill_and_get_changed_days() == {"05", "06"}
    assert backfill_and_get_changed_days(start=RUN_DATE, end=RUN_DATE, redo=True) == {
        "04"
    }

    days = [date(2026, 5, 3) + timedelta(offset) for offset in range(4)]
    expected = [
        row
        for day in days
        for row in by_hand.validate_manifest_entries(awkward_dir, day)
    ]
    result_df = backfill()
    assert_same_rows(
        collect_rows(result_df), _select_columns(expected, result_df.columns)
    )


def test_streaks_count_failures_since_last_pass(spark, tmp_path):
    passing_days = {
        "sound": [3, 4, 5, 6],
        "recovered": [3, 6],
        "broken": [4],
        "dead": [],
    }
    files = [
        landed(
            f"census-data-raw/{stem}_2026050{day}.csv",
            awkward_files.HEAD + awkward_files.ROW,
        )
        for stem, days in passing_days.items()
        for day in days
    ]
    files.append(landed("census-data-raw/broken_20260505.csv", ""))
    entries = [{"entity": stem, "feed": "formation", "ord": 1} for stem in passing_days]
    folder = write_tables(tmp_path, landed_files=files, feed_manifest=entries)
    assert {
        row[1:] for row in quality.check_failure_streaks(spark, folder).collect()
    } == {
        ("recovered", 2, 2, date(2026, 5, 6), 0),
        ("broken", 3, 2, date(2026, 5, 4), 2),
        ("dead", 4, 4, None, 4),
    }


def test_loan_check_tally_aggregates_checks_per_file(spark, awkward_dir):
    expected = set()
    for entry in by_hand.validate_manifest_entries(awkward_dir, RUN_DATE):
        if checks := entry.get("checks"):
            failed = [name for name, (passed, _) in checks.items() if not passed]
            expected.add(
                (
                    entry["entity"],
                    len(checks) - len(failed),
                    len(checks),
                    ",".join(failed),
                )
            )
    tally_df = quality.loan_check_tally(spark, awkward_dir).drop(
        "ord", "label", "passed"
    )
    assert set(tally_df.collect()) == expected


def test_columns_are_shared_only_when_present_in_both_programs(spark, tmp_path):
    headers = {
        "7a-raw/a": "borrname,x,x",
        "7a-raw/b": "borrname",
        "504-raw/c": "borrname,borrzip",
    }
    files = [
        landed(f"sba-{name}_asof_251231_pulled_20260504.csv", f"{header}\n")
        for name, header in headers.items()
    ]
    columns_df = quality.shared_loan_columns(
        spark, write_tables(tmp_path, landed_files=files)
    )
    assert sorted(columns_df.collect()) == [
        ("borrname", 2, 1, True, True),
        ("borrzip", 0, 1, False, True),
        ("x", 1, 0, False, False),
    ]


def test_unexpected_files_are_reported_with_reason(spark, tmp_path):
    reasons = {
        "sba-7a-raw/a_asof_251231_pulled_20260504.csv": None,
        "sba-data-dictionary/a_asof_251231_pulled_20260504.xlsx": None,
        "sba-7a-raw/a_asof_250930_pulled_20260504.csv": "other_vintage",
        "sba-7a-raw/b_asof_251231_pulled_20260504.csv": "not_in_manifest",
        "sba-7a-raw/a_asof_251231_pulled_20260532.csv": "stray_key",
    }
    entry = {"entity": "a", "feed": "loans", "ord": 1, "prefix": "sba-7a-raw"}
    files = [landed(key, "") for key in reasons]
    folder = write_tables(tmp_path, landed_files=files, feed_manifest=[entry])
    actual = dict(
        quality.unexpected_files(spark, folder).select("object_key", "reason").collect()
    )
    assert actual == {key: reason for key, reason in reasons.items() if reason}


def test_missing_manifest_falls_back_to_default(spark, tmp_path):
    manifest_df = Tables(spark, str(tmp_path)).manifest()
    counts = dict(manifest_df.groupBy("feed").count().collect())
    assert counts == {"macro": 8, "labor": 6, "formation": 4, "loans": 6}
    assert manifest_df.filter("entity = 'DGS10'").select(
        "ord", "max_age_days"
    ).first() == (2, 7)
