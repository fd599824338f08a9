"""Tests for loading landed files into the raw layer."""

import re
from datetime import date

import pytest

from lendmark.plans import loading
from tests import by_hand
from tests.awkward_files import HEAD, LOAN_HEADER, LOAN_ROW, ROW
from tests.support import (
    assert_same_rows,
    list_data_files,
    landed,
    read_table,
    collect_rows,
    write_tables,
)

LOADERS = {
    "macro": loading.load_macro_files,
    "labor": loading.load_labor_files,
    "formation": loading.load_formation_files,
    "loans": loading.load_loan_files,
}


@pytest.mark.parametrize("feed", LOADERS)
def test_loaded_rows_match_reference(spark, data_dir, feed):
    expected = [
        row
        for file in by_hand.get_feed_files(data_dir, feed)
        for row in by_hand.parse_raw_rows(file)
    ]
    assert_same_rows(collect_rows(LOADERS[feed](spark, data_dir)), expected)


def test_melted_rows_match_reference(spark, data_dir):
    def parse_int(text, max_digits):
        return (
            int(text) if re.fullmatch(rf" *[0-9]{{1,{max_digits}}} *", text) else None
        )

    states = {row["state"] for row in read_table(data_dir, "state_regions")}
    expected = []
    for file in by_hand.get_feed_files(data_dir, "formation"):
        header, records = by_hand.parse_header_and_records(file)
        if header[:2] == ["year", "week"] and set(header[2:]) <= states:
            expected += [
                {
                    "object_key": file["object_key"],
                    "record_no": record_no,
                    "state": state,
                    "week_year": parse_int(record[0], 4),
                    "week_no": parse_int(record[1], 4),
                    "applications": parse_int(record[header.index(state)], 12),
                }
                for record_no, record in enumerate(records, 1)
                for state in set(header[2:])
                if len(record) == len(header)
            ]
    assert expected
    assert_same_rows(
        collect_rows(loading.melt_formation_files(spark, data_dir)), expected
    )


def test_reloading_date_overwrites_its_raw_and_quarantined_rows(spark, tmp_path, house):
    def load(version, bodies, **kwargs):
        files = [
            landed(f"census-data-raw/{name}.csv", body) for name, body in bodies.items()
        ]
        folder = write_tables(tmp_path / version, landed_files=files)
        loading.load_formation_files(spark, folder, warehouse=house.root, **kwargs)
        rejected_df = house.read("quarantine/formation").select(
            "stem", "problem", "raw_fields"
        )
        return sorted(map(tuple, rejected_df.collect()))

    malformed = {
        "a_20260503": HEAD + "x\n",
        "b_20260504": HEAD + "1\r2\n",
        "c_20260504": "<html>",
    }
    assert load("first", {**malformed, "d_20260504": "applications\n"}) == [
        ("a", "ragged", ["x"]),
        ("b", "unparsable", None),
        ("c", "unknown_header", ["<html>"]),
        ("d", "no_records", ["applications"]),
    ]
    other_day_files = {
        path for path in list_data_files(house.path("raw/formation")) if "05-03" in path
    }

    corrected = {"a_20260503": HEAD + ROW, "b_20260504": HEAD + ROW}
    assert load("second", corrected, pulled=date(2026, 5, 4)) == [
        ("a", "ragged", ["x"])
    ]
    assert other_day_files < list_data_files(house.path("raw/formation"))
    assert sorted(row.stem for row in house.read("raw/formation").collect()) == [
        "a",
        "b",
    ]


def test_reloading_loan_file_overwrites_only_its_own_rows(spark, tmp_path, house):
    def load(version, **row_counts):
        files = [
            landed(
                f"sba-7a-raw/{stem}_asof_251231_pulled_20260504.csv",
                LOAN_HEADER + LOAN_ROW * n,
            )
            for stem, n in row_counts.items()
        ]
        folder = write_tables(tmp_path / version, landed_files=files)
        loading.load_loan_files(spark, folder, warehouse=house.root)
        stored_df = house.read("raw/loans").filter("bankname = 'First Bank'")
        return dict(stored_df.groupBy("stem").count().collect())

    assert load("first", a=2, b=3) == {"a": 2, "b": 3}
    assert load("second", a=1) == {"a": 1, "b": 3}
    assert load("third", a=0, b=0) == {}
