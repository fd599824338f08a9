"""Tests for CLI options, reports and exit codes."""

import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from lendmark import cli, feeds
from lendmark.jobs import JOBS
from lendmark.plans import economy, quality
from tests.awkward_files import HEAD, LOAN_HEADER, LOAN_ROW, ROW
from tests.support import list_data_files, landed, run_sql_definition, write_tables

SUCCESS_RESPONSE = {"status": feeds.LABOR_SUCCESS}


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout lines."""

    def run_command(*args):
        exit_code = cli.main(list(map(str, args)), spark)
        return exit_code, capsys.readouterr().out.splitlines()

    return run_command


def test_every_job_is_listed_in_help_and_has_a_description():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.run.__doc__ for name, job in JOBS.items())


def test_daily_check_exit_code_reflects_all_feeds(run, tmp_path):
    entries = [
        {"entity": "us", "feed": "formation", "ord": 1, "prefix": "census-data-raw"}
    ]
    files = [landed("census-data-raw/us_20260101.csv", HEAD + ROW)]
    folder = write_tables(tmp_path, landed_files=files, feed_manifest=entries)
    assert (
        run("daily_check_summary", "--data", folder, "--run-date", "2026-01-01")[0] == 0
    )

    exit_code, lines = run(
        "daily_check_summary", "--data", folder, "--run-date", "2026-01-02"
    )
    assert exit_code == 1
    assert any(
        "feed=all, total=1, passed=0, missing=1, first_failed=us" in line
        for line in lines
    )


def test_checks_report_in_manifest_order_with_totals(run, awkward_dir):
    common_args = "--data", awkward_dir, "--run-date", "2026-05-04"
    exit_code, lines = run("check_labor_series", *common_args)
    assert (exit_code, lines[-1]) == (1, "3 of 17 entries passed")
    assert lines[-3] == "PASS  L_GOOD: 4 obs, latest 2026-05-01 (3d old)"

    exit_code, lines = run("check_loan_files", *common_args, "--as-of", "251231")
    assert exit_code == 1 and lines[-1].endswith("of 18 files passed")
    assert {
        "PASS  good: 5 of 5 checks passed",
        "FAIL  absent: 0 of 1 checks passed",
    } <= set(lines)


def test_large_report_is_printed_with_labels_and_stored_without_truncation(
    run, tmp_path, house
):
    indices = range(12_000)
    entries = [
        {"entity": f"f{n}", "feed": "formation", "ord": n, "label": f"L{n}"}
        for n in indices
    ]
    folder = write_tables(tmp_path, landed_files=[], feed_manifest=entries)
    _, lines = run("check_formation_files", "--data", folder, "--warehouse", house.root)
    assert lines[1:-1] == [
        f"FAIL  f{n} (L{n}): file missing for today's run" for n in indices
    ]
    assert house.read(f"{quality.REPORTS}/formation").count() == len(indices)


def test_refresh_without_valid_files_fails_and_preserves_mart(run, awkward_dir, house):
    command = "quarterly_loan_refresh", "--data", awkward_dir, "--warehouse", house.root
    assert run(*command, "--run-date", "2026-05-04")[0] == 0
    published_files = list_data_files(house.path("marts"))
    assert run(*command, "--run-date", "2026-06-01")[0] == 1
    assert list_data_files(house.path("marts")) == published_files != set()


def test_run_fails_on_failed_download_but_not_on_missing_labor_series(run, awkward_dir):
    exit_code, lines = run("land_loan_files", "--data", awkward_dir)
    outcomes = run_sql_definition("land_loan_files", awkward_dir)
    failed_ids = sorted(
        row["response_id"] for row in outcomes if row["outcome"] == "failed"
    )
    reported_ids = re.findall(r"failed: response_id=(\d+), entity=", "\n".join(lines))
    assert exit_code == 1 and list(map(int, reported_ids)) == failed_ids
    assert run("land_macro_series", "--data", awkward_dir)[0] == 1

    exit_code, lines = run("land_labor_series", "--data", awkward_dir)
    assert exit_code == 0 and any("entity=L_ABSENT" in line for line in lines)
    assert any("severity=warning, message=cut short" in line for line in lines)


def test_reads_rules_from_file_and_writes_result_to_output_dir(
    spark, run, awkward_dir, tmp_path
):
    rules_path = tmp_path / "rules.json"
    output_dir = tmp_path / "result"
    rules_path.write_text(
        json.dumps([{"kind": "not_null", "name": "priced", "column": "amount"}])
    )
    args = "--data", awkward_dir, "--rules", rules_path, "--output", output_dir
    assert run("loan_constraint_checks", *args)[0] == 0
    assert [row.rule for row in spark.read.parquet(str(output_dir)).collect()] == [
        "priced"
    ] * 2
    assert run("loan_constraint_checks", "--data", awkward_dir)[0] == 1


def _write_valid_pull(folder):
    """Write a minimal input folder: a manifest, one state and synthetic responses for each feed."""
    rates = {"observations": [{"date": "2021-09-01", "value": "0.08"}]}
    unemployment = {
        "seriesID": "JOBLESS",
        "data": [{"year": "2021", "period": "M09", "value": "4.7"}],
    }
    weeks = "".join(
        f"2021,{week},2021-10-0{week},2021-10-1{week}\n" for week in range(1, 9)
    )
    payloads = [
        (feeds.MACRO, "FEDFUNDS", json.dumps(rates)),
        (
            feeds.LABOR,
            "JOBLESS",
            json.dumps({**SUCCESS_RESPONSE, "Results": {"series": [unemployment]}}),
        ),
        (feeds.FORMATION, feeds.FORMATION_STEMS["state"], HEAD + "NY,2021,1,70\n" * 9),
        (
            feeds.FORMATION,
            feeds.WEEK_DATES_STEM,
            f"year,week,start_date,end_date\n{weeks}",
        ),
        (feeds.LOANS, "foia_7a_fy2020_present", LOAN_HEADER + LOAN_ROW * 2),
    ]
    metadata = {"run_id": 1, "http_status": 200, "received_at": datetime(2026, 5, 4, 6)}
    responses, manifest = [], []
    for index, (feed, entity, body) in enumerate(payloads):
        key_fields = {"feed": feed, "entity": entity, "as_of": "251231"}
        responses.append(
            {**key_fields, **metadata, "response_id": index, "body": body.encode()}
        )
        manifest.append({**key_fields, "ord": index, "prefix": feeds.LOANS_7A_FOLDER})
    write_tables(folder, source_responses=responses, feed_manifest=manifest)
    return write_tables(folder, state_regions=[{"state": "NY", "region": "Northeast"}])


def test_daily_pipeline_builds_mart_from_responses_end_to_end(run, tmp_path, house):
    folder = _write_valid_pull(tmp_path / "tables")
    target_args = ["--target", folder]
    run_date_args = ["--run-date", "2026-05-04"]
    steps = {
        **{name: target_args for name in JOBS if name.startswith("land_")},
        "daily_check_summary": run_date_args,
        "extend_raw_tables": run_date_args + target_args,
        **{name: [] for name in JOBS if name.startswith("stage_")},
        "state_quarter_mart": ["--staged", house.root],
    }
    for job, args in steps.items():
        assert run(job, "--data", folder, "--warehouse", house.root, *args)[0] == 0, job
    mart_df = house.read(economy.STATE_QUARTERS).drop(
        "unemployment", "recession_probability"
    )
    assert mart_df.collect() == [
        ("NY", date(2021, 10, 1), "Northeast", 2, 1000, 1, 70, Decimal("0.08"))
    ]
