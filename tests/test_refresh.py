"""Test the output of the table refresh jobs and their recovery from interrupted runs."""

from collections import Counter
from datetime import date

import pytest

from lendmark import feeds
from lendmark.plans import lending, refresh, staging
from lendmark.sources.tables import Tables
from tests import by_hand
from tests.awkward_files import LOAN_HEADER, LOAN_ROW
from tests.support import (
    assert_same_rows,
    list_data_files,
    group_rows,
    landed,
    make_loan,
    make_payload,
    read_table,
    collect_rows,
    run_sql_definition,
    stopped_after_moves,
    stopped_at,
    write_tables,
)

RUN_DATE = date(2026, 5, 4)


def _get_valid_files(folder, feed):
    valid_keys = {
        row["key"]
        for row in by_hand.validate_manifest_entries(folder, RUN_DATE)
        if row["passed"]
    }
    return [
        file
        for file in by_hand.get_feed_files(folder, feed)
        if file["object_key"] in valid_keys
    ]


def _stage_valid_loans(folder, scratch_dir):
    """Parse valid loan files with the reference parser and stage them with the SQL definition."""
    tables = {"raw_loans_7a": [], "raw_loans_504": []}
    for file in _get_valid_files(folder, feeds.LOANS):
        rows = tables[
            "raw_loans_504" if "-504-" in file["object_key"] else "raw_loans_7a"
        ]
        for row in by_hand.parse_csv_rows(file):
            rows.append(row | {"row_id": len(rows), "bankname": row["lender"]})
    return run_sql_definition("stage_loans", write_tables(scratch_dir, **tables))


def _aggregate_funding(loans, *group_columns):
    return [
        {
            **dict(zip(group_columns, key)),
            "loans": len(group),
            "amount": sum(row["amount"] for row in group),
            "jobs": sum(row["jobs"] or 0 for row in group),
        }
        for key, group in group_rows(loans, *group_columns).items()
    ]


def test_quarterly_refresh_aggregates_only_valid_files(
    spark, data_dir, tmp_path, house
):
    mart_df = refresh.quarterly_loan_refresh(spark, data_dir, warehouse=house.root)
    loans = _stage_valid_loans(data_dir, tmp_path / "by_hand")
    assert loans
    assert_same_rows(
        collect_rows(mart_df),
        _aggregate_funding(loans, "program", "fiscal_year", "state", "sector"),
    )

    entries = [
        row
        for row in by_hand.validate_manifest_entries(data_dir, RUN_DATE)
        if row["feed"] == feeds.LOANS
    ]
    rejected = {row.entity for row in house.read(refresh.REJECTED_LOAN_FILES).collect()}
    assert rejected == {row["entity"] for row in entries if not row["passed"]}


def test_quarterly_refresh_resumes_from_interrupted_layer(
    spark, awkward_dir, tmp_path, house
):
    with stopped_at("write", "/staged"):
        refresh.quarterly_loan_refresh(spark, awkward_dir, warehouse=house.root)
    committed_files = list_data_files(house.path("loan_runs"))
    assert any("/raw/" in path for path in committed_files)

    mart_df = refresh.quarterly_loan_refresh(spark, awkward_dir, warehouse=house.root)
    assert committed_files < list_data_files(house.path("loan_runs"))
    assert sum(row.loans for row in mart_df.collect()) == len(
        _stage_valid_loans(awkward_dir, tmp_path)
    )

    refresh.quarterly_loan_refresh(spark, awkward_dir, redo=True, warehouse=house.root)
    assert not committed_files & list_data_files(house.path("loan_runs"))


def _stage_valid_observations(folder, scratch_dir):
    bodies = by_hand.read_file_bodies(folder)
    tables = {"raw_macro": [], "raw_labor": []}
    for payload_id, entry in enumerate(
        by_hand.validate_manifest_entries(folder, RUN_DATE)
    ):
        if entry["passed"] and f"raw_{entry['feed']}" in tables:
            metadata = {
                "payload_id": payload_id,
                "series_id": entry["entity"],
                "pulled": RUN_DATE,
            }
            payload = by_hand.parse_json_allowing_bom(bodies[entry["key"]])
            tables[f"raw_{entry['feed']}"].append(payload | metadata)
    return run_sql_definition("stage_observations", write_tables(scratch_dir, **tables))


def _expected_merged_rows(folder, scratch_dir):
    key_columns = "feed", "series_id", "obs_date"
    existing = group_rows(
        run_sql_definition("stage_observations", folder), *key_columns
    )
    merged = {key: {**row, "action": "kept"} for key, (row,) in existing.items()}
    for key, (row,) in group_rows(
        _stage_valid_observations(folder, scratch_dir), *key_columns
    ).items():
        if key not in merged:
            merged[key] = {**row, "action": "inserted"}
        elif merged[key]["pulled"] <= RUN_DATE:
            is_unchanged = merged[key]["value"] == row["value"]
            merged[key] = {**row, "action": "confirmed" if is_unchanged else "revised"}
    return list(merged.values())


def test_daily_refresh_matches_reference_upsert(spark, data_dir, tmp_path):
    merged_df = refresh.daily_series_refresh(spark, data_dir)
    assert_same_rows(collect_rows(merged_df), _expected_merged_rows(data_dir, tmp_path))


def test_daily_refresh_can_be_retried_after_interruption(
    spark, awkward_dir, tmp_path, house
):
    def run_refresh(**options):
        return refresh.daily_series_refresh(
            spark, awkward_dir, warehouse=house.root, **options
        )

    n_seeded = run_refresh(run_date=date(2026, 5, 1)).count()
    with stopped_after_moves(0):
        run_refresh()
    assert house.read(refresh.DAILY_OBSERVATIONS).count() == n_seeded

    expected = [
        {**row, "action": None} for row in _expected_merged_rows(awkward_dir, tmp_path)
    ]
    assert_same_rows(
        [{**row, "action": None} for row in collect_rows(run_refresh())], expected
    )
    with pytest.raises(ValueError, match="buckets=3"):
        run_refresh(buckets=3)


def test_many_short_series_are_stored_in_few_files(spark, tmp_path, house):
    rows = [
        make_payload(n, f"S{n}", date(2026, 1, 5), {"2026-01-01": "1"})
        for n in range(3000)
    ]
    folder = write_tables(
        tmp_path / "data", raw_macro=rows, raw_labor=[], landed_files=[]
    )
    merged_df = refresh.daily_series_refresh(spark, folder, warehouse=house.root)
    assert merged_df.filter("action = 'kept' AND value = 1").count() == len(rows)
    assert len(list_data_files(house.path(refresh.DAILY_OBSERVATIONS))) <= 32


def test_volume_refresh_overwrites_only_partitions_with_a_new_current_file(
    spark, tmp_path, house
):
    def run_refresh(*rows):
        folder = write_tables(tmp_path / "data", raw_loans_7a=rows, raw_loans_504=[])
        existing_files = list_data_files(house.path(refresh.MONTHLY_VOLUME))
        volume_df = refresh.incremental_volume_refresh(
            spark, folder, warehouse=house.root
        )
        new_files = list_data_files(house.path(refresh.MONTHLY_VOLUME)) - existing_files
        amounts = {row.stem: (row.amount, row.rewritten) for row in volume_df.collect()}
        return amounts, {path.split("/")[1] for path in new_files}

    run_refresh(*[make_loan(n, stem=stem) for n, stem in enumerate("abc")])
    later_pull = {"pulled": date(2026, 4, 28)}
    expected = {"a": (5, True), "b": (1000, False)}
    assert run_refresh(
        make_loan(
            3, stem="a", grossapproval="5", approvaldate="2022-01-01", **later_pull
        ),
        make_loan(
            4, stem="b", grossapproval="5", as_of=date(2025, 9, 30), **later_pull
        ),
        make_loan(5, stem="c", grossapproval="N/A", **later_pull),
    ) == (expected, {"stem_folder=a", "stem_folder=c"})
    assert run_refresh() == (expected, set())


def _count_delivered_records(folder):
    """Count records in valid CSV files. Well-formed wide-format records count once per state."""
    states = {row["state"] for row in read_table(folder, "state_regions")}
    total = 0
    for file in _get_valid_files(folder, feeds.FORMATION) + _get_valid_files(
        folder, feeds.LOANS
    ):
        header, records = by_hand.parse_header_and_records(file)
        if header[:2] == ["year", "week"] and set(header[2:]) <= states:
            total += sum(
                len(set(header[2:])) if len(record) == len(header) else 1
                for record in records
            )
        else:
            total += len(list(by_hand.parse_csv_rows(file)))
    return total


def test_raw_tables_built_from_files_feed_staging_and_marts(
    spark, data_dir, tmp_path, house
):
    target = str(tmp_path / "tables")
    counts = refresh.extend_raw_tables(
        spark, data_dir, target=target, warehouse=house.root
    )
    counts = dict(counts.collect())
    n_loaded = sum(
        n for name, n in counts.items() if "formation" in name or "loans" in name
    )
    n_quarantined = (
        house.read(refresh.PULL_QUARANTINE).filter("record_no IS NOT NULL").count()
    )
    assert (
        n_loaded + n_quarantined == _count_delivered_records(data_dir)
        and counts["raw_formation_by_stem"]
    )
    assert len(counts) == 7 and counts["raw_labor"] == len(
        _get_valid_files(data_dir, feeds.LABOR)
    )

    (total,) = _aggregate_funding(_stage_valid_loans(data_dir, tmp_path / "loans"))
    grand_total_df = lending.naics_rollup(spark, target).filter("code = 'ALL'")
    assert collect_rows(grand_total_df.select(*total)) == [total]
    row_ids_df = Tables(spark, target).read("raw_loans_7a").select("row_id")
    assert row_ids_df.distinct().count() == counts["raw_loans_7a"]

    expected = _stage_valid_observations(data_dir, tmp_path / "series")
    assert_same_rows(collect_rows(staging.stage_observations(spark, target)), expected)


def test_formation_files_load_incrementally_in_long_or_wide_format(spark, tmp_path):
    weeks = range(1, 21)
    file_specs = {
        "us": ("year,week,applications", "2026,{},9", "0503"),
        "state": ("year,week,NY,TX", "2026,{},5,(S)", "0504"),
        "dates": (
            "year,week,start_date,end_date",
            "2026,{0},2026-01-{0:02},2026-02-{0:02}",
            "0503",
        ),
    }
    files, manifest = [], []
    for level, (header, row_template, month_day) in file_specs.items():
        stem = feeds.FORMATION_STEMS.get(level, feeds.WEEK_DATES_STEM)
        body = "\n".join([header, *map(row_template.format, weeks)])
        files.append(
            landed(f"{feeds.FORMATION_FOLDER}/{stem}_2026{month_day}.csv", body)
        )
        manifest.append(
            {"entity": stem, "feed": feeds.FORMATION, "ord": 1, "prefix": ""}
        )
    folder = write_tables(tmp_path, landed_files=files, feed_manifest=manifest)
    write_tables(folder, state_regions=[{"state": "NY"}, {"state": "TX"}])

    for run_date in (date(2026, 5, 3), RUN_DATE, RUN_DATE):
        counts_df = refresh.extend_raw_tables(
            spark, folder, run_date=run_date, target=folder
        )
    assert dict(counts_df.collect())["raw_formation"] == 60
    staged = (
        staging.stage_formation(spark, folder)
        .filter("day(end_date) = week_no")
        .collect()
    )
    assert Counter((row.geo_level, row.geo, row.applications) for row in staged) == {
        ("us", "US", 9): 20,
        ("state", "NY", 5): 20,
        ("state", "TX", None): 20,
    }


def test_backfill_preserves_other_vintages_and_newer_weeks(spark, tmp_path):
    def make_week_dates_file(day, weeks):
        records = "".join(f"2026,{week},2026-01-01,2026-05-0{day}\n" for week in weeks)
        key = f"{feeds.FORMATION_FOLDER}/{feeds.WEEK_DATES_STEM}_2026050{day}.csv"
        return landed(key, f"year,week,start_date,end_date\n{records}")

    files = [make_week_dates_file(4, [2, 3, 4]), make_week_dates_file(3, [1, 2, 3])] + [
        landed(
            f"sba-7a-raw/a_asof_{vintage}_pulled_20260504.csv",
            LOAN_HEADER + LOAN_ROW * n_rows,
        )
        for vintage, n_rows in [("251231", 2), ("250930", 1)]
    ]
    manifest = [
        {"entity": "a", "feed": feeds.LOANS, "prefix": feeds.LOANS_7A_FOLDER},
        {"entity": feeds.WEEK_DATES_STEM, "feed": feeds.FORMATION},
    ]
    folder = write_tables(
        tmp_path, landed_files=files, feed_manifest=manifest, state_regions=[]
    )
    for options in ({}, {"as_of": date(2025, 9, 30)}, {"run_date": date(2026, 5, 3)}):
        refresh.extend_raw_tables(spark, folder, target=folder, **options)

    loans_df, weeks_df = map(
        Tables(spark, folder).read, ("raw_loans_7a", "formation_weeks")
    )
    assert Counter(row.as_of.month for row in loans_df.collect()) == {12: 2, 9: 1}
    assert [row.end_date.day for row in sorted(weeks_df.collect())] == [3, 4, 4, 4]
