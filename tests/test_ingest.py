"""Tests that ingestion builds the load history and quarantine in one pass over the raw rows."""

from lendmark import feeds
from lendmark.streaming import ingest
from tests.awkward_files import HEAD, ROW
from tests.support import (
    assert_same_rows,
    landed,
    count_frames_reading,
    collect_rows,
    write_tables,
    written_frames,
)


def _assert_rejected_rows_quarantined(warehouse, feed):
    rejected_df = warehouse.read(f"ingest/raw/{feed}").filter("problem IS NOT NULL")
    quarantine_df = warehouse.read(f"ingest/quarantine/{feed}")
    expected = collect_rows(rejected_df)
    assert expected and quarantine_df.schema == rejected_df.schema
    assert_same_rows(collect_rows(quarantine_df), expected)


def test_scans_raw_rows_once_and_quarantines_rejected_rows_unchanged(
    spark, awkward_dir, house
):
    with written_frames() as dfs_by_path:
        ingest.auto_ingest_stream(spark, awkward_dir, warehouse=house.root)
    for feed in feeds.FEEDS:
        _assert_rejected_rows_quarantined(house, feed)
    assert [
        count_frames_reading(dfs_by_path, f"ingest/raw/{feed}") for feed in feeds.FEEDS
    ] == [1, 1, 1, 1]


def test_counts_all_duplicate_keys_and_ignores_null_keys(spark, tmp_path, house):
    # The files are synthetic, and one record deliberately has too few fields.
    duplicate_file = landed(
        "census-data-raw/a_20260504.csv", HEAD + ROW * 3 + "NY,2026\n"
    )
    empty_files = [
        landed("census-data-raw/b_20260504.csv", ""),
        landed("census-data-raw/c_20260504.csv", None),
    ]
    files = [duplicate_file, duplicate_file, *empty_files, landed(None, ROW)]
    folder = write_tables(tmp_path / "data", landed_files=files)
    history = sorted(
        ingest.auto_ingest_stream(spark, folder, warehouse=house.root).collect()
    )
    counts = [(row.rows_loaded, row.rows_refused) for row in history]
    assert counts == [(6, 2), (6, 2), (0, 0), (0, 0)]
    _assert_rejected_rows_quarantined(house, feeds.FORMATION)


def test_batch_of_unrecognized_keys_loads_nothing(spark, tmp_path, house):
    folder = write_tables(
        tmp_path / "data", landed_files=[landed("notes/todo.txt", "later")]
    )
    assert ingest.auto_ingest_stream(spark, folder, warehouse=house.root).isEmpty()
    assert not house.exists("ingest")
