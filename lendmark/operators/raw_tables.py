"""Transform landed files into the raw tables that staging reads.

Ids are derived from a file's object key, so they are stable across reloads.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lendmark import feeds
from lendmark.functions.keys import extract_program, extract_pull_date
from lendmark.functions.parsing import loan_date
from lendmark.operators import loading
from lendmark.operators.formation import WEEK_KEY
from lendmark.operators.ranking import latest_per_key
from lendmark.sources.json_bodies import strip_bom
from lendmark.sources.schemas import LABOR_SNAPSHOT_SCHEMA, MACRO_SNAPSHOT_SCHEMA

_SNAPSHOTS = {feeds.MACRO: MACRO_SNAPSHOT_SCHEMA, feeds.LABOR: LABOR_SNAPSHOT_SCHEMA}


def series_payloads(files: DataFrame, feed: str) -> DataFrame:
    """Parse one payload per macro or labor snapshot. A BOM is ignored, as in validation."""
    lineage_cols = {
        "payload_id": xxhash64("object_key"),
        "pulled": extract_pull_date("object_key"),
    }
    stripped_files = files.withColumn("body", strip_bom("body"))
    return loading.read_snapshots(stripped_files, _SNAPSHOTS[feed]).withColumns(
        lineage_cols
    )


def loan_rows(records: DataFrame) -> DataFrame:
    """Return the valid loan file records, with their program as ``source``.

    A row id is a 62-bit hash of the object key plus the record number, so ids increase within a
    file and need no coordination across files.
    """
    row_id = shiftrightunsigned(xxhash64("object_key"), 2) + col("record_no")
    valid_records = records.filter(isnull("problem"))
    return valid_records.withColumns(
        {"source": extract_program("object_key"), "row_id": row_id}
    )


def _valid_rows_with_geo_level(weekly_records: DataFrame) -> DataFrame:
    level_cases = [
        when(col("stem") == stem, level)
        for level, stem in feeds.FORMATION_STEMS.items()
    ]
    return weekly_records.filter(isnull("problem")).withColumn(
        "geo_level", coalesce(*level_cases)
    )


def formation_counts(weekly_records: DataFrame) -> DataFrame:
    """Return weekly counts for all businesses from the national, regional and state files."""
    geo = when(col("geo_level") == "us", "US").otherwise(col("geo"))
    return (
        _valid_rows_with_geo_level(weekly_records)
        .filter(isnotnull("geo_level"))
        .withColumn("geo", geo)
    )


def counts_by_stem(weekly_records: DataFrame) -> DataFrame:
    """Return weekly counts from files with no geographic level, such as per-industry files."""
    is_other_stem = isnull("geo_level") & (col("stem") != feeds.WEEK_DATES_STEM)
    return _valid_rows_with_geo_level(weekly_records).filter(is_other_stem)


def with_week_dates(weekly_records: DataFrame) -> DataFrame:
    """Parse week dates and set ``problem`` on date lookup records missing a week key or date."""
    parsed = weekly_records.withColumns(
        {name: loan_date(name) for name in ("start_date", "end_date")}
    )
    is_incomplete = expr(
        " OR ".join(f"{name} IS NULL" for name in (*WEEK_KEY, "start_date", "end_date"))
    )
    date_problem = when(
        (col("stem") == feeds.WEEK_DATES_STEM) & is_incomplete, "undated_week"
    )
    return parsed.withColumn("problem", coalesce("problem", date_problem))


def week_dates(weekly_records: DataFrame) -> DataFrame:
    """Return the valid date lookup records."""
    valid_records = weekly_records.filter(
        isnull("problem") & (col("stem") == feeds.WEEK_DATES_STEM)
    )
    return valid_records.select(*WEEK_KEY, "start_date", "end_date", "pulled")


def newest_week_dates(lookups: DataFrame) -> DataFrame:
    """Deduplicate the date lookups by week, keeping the latest pull."""
    return latest_per_key(lookups, WEEK_KEY, ["pulled", "end_date", "start_date"])
