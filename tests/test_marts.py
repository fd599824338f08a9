"""Compare multi-feed jobs against row-by-row reference implementations."""

import re
from collections import defaultdict
from datetime import date

from lendmark import feeds
from lendmark.plans import indicators, landing, quality
from tests import by_hand
from tests.support import (
    assert_same_rows,
    group_rows,
    read_table,
    collect_rows,
    run_sql_definition,
    write_tables,
)


def _expected_industry_weeks(folder):
    states = {row["state"] for row in read_table(folder, "state_regions")}
    versions = defaultdict(list)
    end_dates = {
        (r["week_year"], r["week_no"]): r["end_date"]
        for r in read_table(folder, "formation_weeks")
    }
    for file in by_hand.get_valid_files(folder, feeds.FORMATION):
        industry_match = re.fullmatch(r"bfs_ind([0-9]+)_apps_weekly_nsa", file["name"])
        header, records = by_hand.parse_header_and_records(file)
        columns = "geo", "year_text", "week_text", "applications"
        long_rows = [
            [row[column] for column in columns] for row in by_hand.parse_csv_rows(file)
        ]
        if header[:2] == ["year", "week"] and set(header[2:]) <= states:
            valid_records = [record for record in records if len(record) == len(header)]
            long_rows = [
                [geo, *r[:2], r[header.index(geo)]]
                for r in valid_records
                for geo in header[2:]
            ]
        for state, year, week, count in long_rows if industry_match else []:
            key = (
                industry_match[1],
                state,
                by_hand.parse_whole_number(year, 4),
                by_hand.parse_whole_number(week, 4),
            )
            count = by_hand.parse_whole_number(count, 12)
            if state in states and None not in key:
                versions[key].append((file["pulled"], count is not None, count))
    return [
        dict(zip(("industry", "state", "week_year", "week_no"), key))
        | {
            "applications": max(group)[2],
            "end_date": end_dates.get(key[2:]),
            "pulled": max(group)[0],
        }
        for key, group in versions.items()
    ]


def _expected_industry_quarters(folder, weeks):
    def get_quarter_start(day):
        return date(day.year, day.month - (day.month - 1) % 3, 1)

    staged = [
        row
        for row in run_sql_definition("stage_formation", folder)
        if row["geo_level"] == "state"
    ]
    state_totals = {
        (r["geo"], r["week_year"], r["week_no"]): r["applications"] for r in staged
    }
    growth_rates = {
        (r["state"], r["quarter_start"]): r["growth"]
        for r in run_sql_definition("formation_growth", folder)
    }
    dated_weeks = [
        row | {"quarter": get_quarter_start(row["end_date"])}
        for row in weeks
        if row["end_date"]
    ]
    groups = group_rows(dated_weeks, "industry", "state", "quarter")
    reported_weeks = {
        key: [r for r in group if r["applications"] is not None]
        for key, group in groups.items()
    }
    sums = {
        key: sum(row["applications"] for row in group)
        for key, group in reported_weeks.items()
        if group
    }
    means = {key: total / len(reported_weeks[key]) for key, total in sums.items()}
    for key, group in reported_weeks.items():
        industry, state, start = key
        pairs = [
            (r["applications"], state_totals.get((state, r["week_year"], r["week_no"])))
            for r in group
        ]
        industry_total, state_total = (
            sum(pair[i] for pair in pairs if pair[1] is not None) for i in (0, 1)
        )
        prior_mean = means.get((industry, state, start.replace(year=start.year - 1)))
        growth = means[key] / prior_mean - 1 if group and prior_mean else None
        state_growth = growth_rates.get(key[1:])
        higher_ranked = [
            other
            for other in sums
            if other[1:] == key[1:] and sums[other] > sums.get(key, 0)
        ]
        yield {
            **dict(zip(("industry", "state", "quarter_start"), key)),
            "weeks": len(group),
            "withheld_weeks": len(groups[key]) - len(group),
            "applications": sums.get(key),
            "state_share": industry_total / state_total if state_total else None,
            "industry_rank": 1 + len(higher_ranked) if group else None,
            "growth": growth,
            "excess_growth": (
                None if None in (growth, state_growth) else growth - state_growth
            ),
        }


def test_industry_weeks_and_quarters_match_reference(spark, sample_dir, house):
    mart_df = indicators.industry_formation_mart(
        spark, sample_dir, warehouse=house.root
    )
    expected_weeks = _expected_industry_weeks(sample_dir)
    assert_same_rows(
        collect_rows(house.read(indicators.INDUSTRY_WEEKS)), expected_weeks
    )
    assert_same_rows(
        collect_rows(mart_df),
        list(_expected_industry_quarters(sample_dir, expected_weeks)),
    )
    assert (
        expected_weeks
        and house.read(indicators.INDUSTRY_VERDICTS).filter("NOT passed").count()
    )


def test_landed_files_are_validated_and_traced_to_source_responses(
    spark, data_dir, tmp_path, house
):
    target = write_tables(
        tmp_path / "tables", feed_manifest=read_table(data_dir, "feed_manifest")
    )
    actual = collect_rows(
        landing.land_and_check_run(spark, data_dir, target=target, warehouse=house.root)
    )
    jobs = (
        "land_macro_series",
        "land_labor_series",
        "land_formation_files",
        "land_loan_files",
    )
    outcomes = [row for job in jobs for row in run_sql_definition(job, data_dir)]
    response_ids = {
        r["object_key"]: r["response_id"]
        for r in outcomes
        if r.get("outcome") in (None, "landed")
    }
    assert by_hand.read_file_bodies(target).keys() == response_ids.keys()

    expected = []
    for run_date in {
        row["received_at"].date() for row in read_table(data_dir, "source_responses")
    }:
        for result in by_hand.validate_manifest_entries(target, run_date):
            errors = [
                message
                for passed, message in result.get("checks", {}).values()
                if not passed
            ]
            result.setdefault("message", [*errors, "OK"][0])
            result["response_id"] = response_ids.get(result["key"])
            expected.append({column: result[column] for column in actual[0]})
    assert_same_rows(actual, expected)
    assert house.read(quality.VERDICTS).count() == len(expected)
