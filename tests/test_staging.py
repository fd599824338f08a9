"""Test publishing staged tables, building marts from them, and the related data quality checks."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendmark.operators.constraints import ConstraintError, build_constraints
from lendmark.plans import economy, indicators, lending, staging
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_loan,
    read_table,
    collect_rows,
    run_sql_definition,
    write_tables,
)


def test_rerun_overwrites_staged_loans_and_rejects(spark, tmp_path, house):
    def run_staging(version, *rows):
        folder = write_tables(tmp_path / version, raw_loans_7a=rows, raw_loans_504=[])
        staged_df = staging.stage_loans(spark, folder, warehouse=house.root)
        rejects_df = house.read(staging.LOAN_REJECTS).select("row_id", "reason")
        return [row.row_id for row in staged_df.collect()], rejects_df.collect()

    assert run_staging("first", make_loan(1), make_loan(2, grossapproval="$5")) == (
        [1],
        [(2, "amount_invalid")],
    )
    assert run_staging("second", make_loan(3)) == ([3], [])


def test_staging_rejects_table_missing_required_columns(spark, tmp_path):
    folder = write_tables(tmp_path, raw_loans_504=[])
    pq.write_table(
        pa.Table.from_pylist([make_loan(1)]), tmp_path / "raw_loans_7a.parquet"
    )
    with pytest.raises(
        ValueError, match="raw_loans_7a lacks core columns: asofdate, program"
    ):
        staging.stage_loans(spark, folder)


def test_marts_build_from_staged_tables_without_raw_tables(
    spark, awkward_dir, tmp_path, house
):
    lookups = {
        name: read_table(awkward_dir, name)
        for name in ("state_regions", "county_metros")
    }
    lookups_dir = write_tables(tmp_path / "lookups", **lookups)
    with pytest.raises(FileNotFoundError, match="staged/loans"):
        lending.naics_rollup(spark, lookups_dir, staged=house.root)

    for staging_job in (
        staging.stage_loans,
        staging.stage_observations,
        staging.stage_formation,
    ):
        staging_job(spark, awkward_dir, warehouse=house.root)
    for mart_job in (
        economy.state_quarter_mart,
        lending.dominant_lenders,
        indicators.series_gaps,
    ):
        actual = collect_rows(mart_job(spark, lookups_dir, staged=house.root))
        assert_same_rows(actual, run_sql_definition(mart_job.__name__, awkward_dir))


def test_mart_with_duplicate_key_does_not_overwrite_published_table(
    spark, tmp_path, house
):
    empty_tables = dict.fromkeys(
        ["raw_loans_504", "raw_macro", "raw_formation", "formation_weeks"], ()
    )
    states = [{"state": "NY", "region": "Northeast"}]
    folder = write_tables(
        tmp_path / "data",
        raw_loans_7a=[make_loan(1)],
        state_regions=states,
        **empty_tables
    )
    assert economy.state_quarter_mart(spark, folder, warehouse=house.root).count() == 1
    published_files = list_data_files(house.root)

    write_tables(folder, state_regions=states)
    with pytest.raises(ConstraintError, match=r"state_and_quarter_unique \(2 rows\)"):
        economy.state_quarter_mart(spark, folder, warehouse=house.root)
    assert list_data_files(house.root) == published_files


def test_constraints_are_built_from_configuration(spark, tmp_path):
    rows = [
        make_loan(1),
        make_loan(2, grossapproval="5"),
        make_loan(3, borrzip=None, projectstate="ZZ"),
    ]
    lookups = {"state_regions": [{"state": "NY"}], "county_metros": []}
    folder = write_tables(tmp_path, raw_loans_7a=rows, raw_loans_504=[], **lookups)
    rules = build_constraints(
        [
            {"kind": "in_range", "name": "not_tiny", "column": "amount", "low": 1000},
            {"kind": "unique", "name": "one_per_zip", "columns": ["zip"]},
            {
                "kind": "known_in",
                "name": "known",
                "columns": ["state"],
                "lookup": "state_regions",
            },
        ]
    )
    results_df = staging.loan_constraint_checks(spark, folder, rules=rules).filter(
        "program = '7A'"
    )
    violations = dict(results_df.select("rule", "violations").collect())
    assert violations == {"not_tiny": 1, "one_per_zip": 2, "known": 1}
    with pytest.raises(ValueError, match="unknown kind"):
        build_constraints([{"kind": "pretty", "name": "x"}])
