"""Helpers that write test tables and compare results."""

import math
import re
import uuid
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendmark import sql_definitions
from lendmark.sources.paths import HadoopPath
from lendmark.sources.schemas import TABLE_SCHEMAS
from lendmark.sources.warehouse import Warehouse


def write_tables(folder, **tables):
    """Append rows to the named input tables, writing one new Parquet file per table."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema),
            table_dir / f"{uuid.uuid4()}.parquet",
        )
    return str(folder)


def read_table(folder, name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def collect_rows(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def run_sql_definition(name, folder):
    """Run the named SQL definition in DuckDB against an input folder and return its rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = conn.sql(sql_definitions.build_statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def read_documented_columns():
    """Return each job's output columns as listed in docs/jobs.md."""
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    rows = re.findall(r"(?m)^\| `(\w+)`.*\| ([\w, ]+) \|$", text)
    return {job: columns.split(", ") for job, columns in rows}


def _non_float_sort_key(row):
    return repr(
        [
            None if isinstance(value, float) else value
            for _, value in sorted(row.items())
        ]
    )


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal, ignoring order and float rounding error."""
    for left, right in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        rows_match = left.keys() == right.keys() and all(
            _is_close(left[name], right[name]) for name in left
        )
        assert rows_match, f"found  {str(left)[:1500]}\nwanted {str(right)[:1500]}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def group_rows(rows, *key_columns):
    """Group rows by the key columns. Missing keys map to an empty list."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


@contextmanager
def stopped_at(method, table_ending):
    """Inject and expect an interruption before a Warehouse method writes a matching table."""
    original_write = getattr(Warehouse, method)

    def write_or_interrupt(warehouse, name, *args, **kwargs):
        if name.endswith(table_ending):
            raise InterruptedError
        return original_write(warehouse, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, method, write_or_interrupt)
        yield


@contextmanager
def stopped_after_moves(n_moves):
    """Inject and expect an interruption in a partition swap after `n_moves` directory moves."""
    original_move = HadoopPath.move_to
    allowed_moves = iter(range(n_moves))

    def move_or_interrupt(source, target):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "move_to", move_or_interrupt)
        yield


@contextmanager
def written_frames():
    """Record Parquet writes, yielding a dictionary that maps output paths to DataFrames."""
    original_write = DataFrameWriter.parquet
    dfs_by_path = {}

    def record_and_write(writer, path, *args, **kwargs):
        dfs_by_path[path] = writer._df
        original_write(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield dfs_by_path


def count_frames_reading(dfs_by_path, table):
    """Count the recorded DataFrames that read files from the given table."""
    return sum(
        any(f"/{table}/" in file for file in df.inputFiles())
        for df in dfs_by_path.values()
    )


def list_data_files(folder):
    """Return the relative paths of Parquet files under a folder. Names change on rewrite."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def make_loan(row_id, **overrides):
    """Build a valid raw loan row, with optional field overrides."""
    return {
        "row_id": row_id,
        "stem": "foia_7a_fy2020_present",
        "as_of": date(2025, 12, 31),
        "pulled": date(2026, 2, 3),
        "borrname": f"Borrower {row_id}",
        "borrzip": "10001",
        "borrstate": "NY",
        "projectstate": "NY",
        "grossapproval": "1000",
        "approvaldate": "2021-03-15",
        "naicscode": "722511",
        "loanstatus": "ACTIVE",
        "bankname": "First Bank",
        **overrides,
    }


def landed(key, body, landed_at=datetime(2026, 5, 4, 6)):
    """Build a landed_files row."""
    content = body.encode() if isinstance(body, str) else body
    return {"object_key": key, "landed_at": landed_at, "body": content}


def make_payload(payload_id, series_id, pulled, values_by_date):
    """Build a raw_macro row from a mapping of date strings to value strings."""
    observations = [
        {"date": day, "value": value} for day, value in values_by_date.items()
    ]
    return {
        "payload_id": payload_id,
        "series_id": series_id,
        "pulled": pulled,
        "observations": observations,
    }
