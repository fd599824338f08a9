"""Tests that the live mart stages rows from valid files without shuffling them."""

import json
from datetime import date

import pytest

from lendmark import feeds
from lendmark.sources.tables import Tables
from lendmark.sources.warehouse import Warehouse
from lendmark.streaming import live_mart
from tests.support import (
    landed,
    make_loan,
    count_frames_reading,
    write_tables,
    written_frames,
)


def test_rejected_files_are_filtered_out_without_shuffle(spark, tmp_path, monkeypatch):
    def make_snapshot(series_id, day):
        body = {"series_id": series_id, "observations": [{"date": day, "value": "1"}]}
        return landed(
            f"fred-data-raw/series_{series_id.lower()}_20260504.json", json.dumps(body)
        )

    # The series are synthetic. The last one has no manifest entry.
    dates_by_series = {
        "FRESH": "2026-05-01",
        "STALE": "2020-01-01",
        "STRAY": "2026-05-01",
    }
    folder = write_tables(
        tmp_path / "data",
        landed_files=[make_snapshot(*series) for series in dates_by_series.items()],
        feed_manifest=[
            {"entity": name, "feed": feeds.MACRO, "max_age_days": 30}
            for name in ("FRESH", "STALE")
        ],
    )
    session, staged_dfs = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setitem(
        live_mart._STAGERS, feeds.MACRO, lambda *args: staged_dfs.append(args[-1])
    )
    tables = Tables(session, folder)
    warehouse = Warehouse(session, str(tmp_path / "layers"))
    live_mart._ingest_and_stage_batch(tables, warehouse, tables.read("landed_files"), 0)

    [staged_df] = staged_dfs
    assert [row.series_id for row in staged_df.collect()] == ["FRESH"]
    assert (
        "hashpartitioning"
        not in staged_df._jdf.queryExecution().executedPlan().toString()
    )


def _make_loan_file(stem, *amounts):
    rows = [make_loan(1, grossapproval=amount) for amount in amounts]
    records = [
        feeds.CORE_COLUMNS,
        *([row.get(n, "") for n in feeds.CORE_COLUMNS] for row in rows),
    ]
    body = "".join(",".join(record) + "\n" for record in records)
    return landed(
        f"{feeds.LOANS_7A_FOLDER}/{stem}_asof_251231_pulled_20260504.csv", body
    )


@pytest.fixture(scope="module")
def odd_run(spark, tmp_path_factory):
    """Build the mart from synthetic edge case files and return it with all written DataFrames."""
    rates = {
        "series_id": "FEDFUNDS",
        "observations": [{"date": "2021-03-01", "value": "2"}],
    }
    duplicate_files = [
        _make_loan_file("foia_7a", "100", "20"),
        landed("fred-data-raw/series_fedfunds_20260504.json", json.dumps(rates)),
    ]
    invalid_files = [
        _make_loan_file("unexpected", "7"),
        landed("fred-data-raw/series_fedfunds_20260505.json", None),
        landed(None, "{}"),
    ]
    entries = [
        {"entity": "foia_7a", "feed": feeds.LOANS, "prefix": feeds.LOANS_7A_FOLDER},
        {"entity": "FEDFUNDS", "feed": feeds.MACRO},
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("odd"),
        landed_files=duplicate_files * 2 + invalid_files,
        feed_manifest=entries * 2,
        formation_weeks=[],
    )
    with written_frames() as dfs_by_path:
        return live_mart.ingest_to_mart_stream(spark, folder), dfs_by_path


def test_mart_counts_duplicate_files_and_excludes_invalid_files(odd_run):
    mart_df, _ = odd_run
    assert mart_df.collect() == [("NY", date(2021, 3, 1), 4, 240, None, 2, None)]


def test_validation_results_are_read_once_for_staging_and_mart(odd_run):
    _, dfs_by_path = odd_run
    assert (
        count_frames_reading(
            dfs_by_path, f"{live_mart.LAYERS_DIR}/{live_mart.VALIDATION_RESULTS}"
        )
        == 1
    )
