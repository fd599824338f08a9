"""Parse landed files into raw rows, keeping values as strings and retaining malformed input.

Each reader takes the ``(object_key, body)`` rows of one feed.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from lendmark import feeds
from lendmark.functions import texts
from lendmark.functions.keys import extract_pull_date
from lendmark.functions.parsing import (
    empty_to_null,
    parse_count,
    parse_period_date,
    utc_time,
)
from lendmark.operators.snapshots import with_key_parts
from lendmark.scaling import ensure_parallelism, union_all, with_columns_once
from lendmark.sources.csv_bodies import explode_records, read_csv_blocks
from lendmark.sources.json_bodies import INVALID, read_json_bodies
from lendmark.sources.schemas import LABOR_SNAPSHOT_SCHEMA, MACRO_SNAPSHOT_SCHEMA

RAGGED = "ragged"

# For every feed, these are the only columns populated on a rejected row, apart from its key.
REJECT_COLUMNS = (
    "position",
    "record_no",
    "stem",
    "as_of",
    "pulled",
    "problem",
    "raw_fields",
)

# Maps each raw column to its candidate header names, in order of preference.
FORMATION_FIELDS = {
    "geo": ("state", "region"),
    "year_text": ("year",),
    "week_text": ("week",),
    "applications": ("applications",),
    "start_date": ("start_date",),
    "end_date": ("end_date",),
}
LOAN_FIELDS = {
    **{name: (name,) for name in feeds.LOAN_COLUMNS},
    "lender": ("bankname", "cdcname"),
}


def read_snapshots(files: DataFrame, schema: str) -> DataFrame:
    """Parse each JSON file into one row with its object_key, shape and the schema's fields."""
    return read_json_bodies(
        ensure_parallelism(files.select("object_key", "body"), "object_key"), schema
    )


def _explode_items(
    payloads: DataFrame, items_col: str, metadata: Mapping[str, Column]
) -> DataFrame:
    """Explode to one row per item; a file without items yields one reject row at position -1."""
    has_items = array_size(items_col) > 0
    reason = when(col("shape") == INVALID, "invalid_json").otherwise("no_observations")
    files = payloads.select(
        "object_key",
        extract_pull_date("object_key").alias("pulled"),
        *[when(has_items, value).alias(name) for name, value in metadata.items()],
        when(has_items, None).otherwise(reason).alias("problem"),
        items_col,
    )
    exploded = files.select("*", posexplode_outer(items_col).alias("place", "item"))
    return exploded.withColumn("position", coalesce("place", lit(-1)))


def read_macro_files(files: DataFrame) -> DataFrame:
    """Read one row per observation, using the payload's series id even if the object key differs."""
    payloads = read_snapshots(files, MACRO_SNAPSHOT_SCHEMA)
    return _explode_items(
        payloads, "observations", {"series_id": col("series_id")}
    ).select(
        "object_key",
        "position",
        "pulled",
        "series_id",
        col("item.date").alias("date_text"),
        col("item.value").alias("value_text"),
        "problem",
    )


def read_labor_files(files: DataFrame) -> DataFrame:
    """Read one row per item; annual averages and quarters are kept with a null ``obs_date``."""
    payloads = read_snapshots(files, LABOR_SNAPSHOT_SCHEMA)
    metadata = {"series_id": col("series_id"), "extracted_at": utc_time("extracted_at")}
    return _explode_items(payloads, "data", metadata).select(
        "object_key",
        "position",
        "pulled",
        "series_id",
        "extracted_at",
        col("item.year").alias("year_text"),
        "item.period",
        col("item.value").alias("value_text"),
        parse_period_date("item.year", "item.period").alias("obs_date"),
        "problem",
    )


def _read_by_header(
    blocks: DataFrame,
    header_names: Column,
    field_mapping: Mapping[str, Sequence[str]],
    marker_headers: Sequence[str],
    file_columns: Sequence[Column | str],
) -> DataFrame:
    """Extract fields from each record using the ``header_names`` of its source file.

    A ragged record keeps its number and ``raw_fields``, but its extracted fields are null because
    the values may be misaligned. A file that is unparsable, has none of the ``marker_headers`` or
    contains only a header yields one row with a null record number. ``problem`` holds the reject
    reason.
    """

    def header_index(candidates: Column) -> Column:
        first_match = get(array_intersect(candidates, "names"), 0)
        return (array_position("names", first_match) - 1).cast("int")

    is_known_header = arrays_overlap("names", texts(marker_headers))
    header_metadata = {
        "places": transform(array(*map(texts, field_mapping.values())), header_index),
        "flaw": when(isnull("header"), "unparsable").when(
            ~is_known_header, "unknown_header"
        ),
    }
    is_header = col("record_no") == 0
    is_valid_file = isnull("flaw")
    records = (
        explode_records(
            with_columns_once(blocks.withColumn("names", header_names), header_metadata)
        )
        .withColumn(
            "flaw", coalesce("flaw", when(is_header & col("alone"), "no_records"))
        )
        .filter(is_header != is_valid_file)
    )
    reject_reason = coalesce("flaw", when(col("ragged"), RAGGED))
    valid_fields = when(reject_reason.isNull(), transform("fields", empty_to_null))
    # Keep these expressions minimal, or the generated code will exceed the JVM's method size limit.
    field_exprs = [
        f"get(sound, get(places, {i})) AS {name}"
        for i, name in enumerate(field_mapping)
    ]
    return records.withColumn("sound", valid_fields).select(
        "object_key",
        when(is_valid_file, col("record_no")).alias("record_no"),
        *file_columns,
        *map(expr, field_exprs),
        reject_reason.alias("problem"),
        when(reject_reason.isNotNull(), col("fields")).alias("raw_fields"),
    )


def read_formation_files(files: DataFrame) -> DataFrame:
    """Read one row per record of the weekly and date lookup files, matching headers exactly."""
    blocks = with_key_parts(read_csv_blocks(files, strict=True), feeds.FORMATION)
    file_columns = [col("name").alias("stem"), "pulled"]
    marker_headers = ["applications", "end_date"]
    return _read_by_header(
        blocks, col("header"), FORMATION_FIELDS, marker_headers, file_columns
    )


def read_loan_files(files: DataFrame) -> DataFrame:
    """Read one row per record with both programs' columns, matching headers case-insensitively."""
    blocks = with_key_parts(read_csv_blocks(files, strict=False), feeds.LOANS)
    file_columns = [col("name").alias("stem"), "as_of", "pulled"]
    header_names = transform("header", lambda name: lower(name))
    return _read_by_header(
        blocks, header_names, LOAN_FIELDS, feeds.CORE_COLUMNS, file_columns
    )


def select_records(df: DataFrame) -> DataFrame:
    """Drop a CSV reader's file-level rejects and replace the error details with a ``ragged`` flag."""
    records = df.filter(col("record_no").isNotNull())
    return records.withColumn("ragged", isnotnull("problem")).drop(
        "problem", "raw_fields"
    )


class RawLayout(NamedTuple):
    """A feed's reader function and the partition columns of its raw table."""

    read: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...]


RAW_LAYOUTS = {
    feeds.MACRO: RawLayout(read_macro_files, ("pulled",)),
    feeds.LABOR: RawLayout(read_labor_files, ("pulled",)),
    feeds.FORMATION: RawLayout(read_formation_files, ("pulled",)),
    feeds.LOANS: RawLayout(read_loan_files, ("as_of", "pulled")),
}


def _is_wide(header: Column, states: DataFrame) -> Column:
    """Check whether a header is in wide format: year, week, then only state codes.

    ``states`` is a static lookup of two-letter codes, small enough to collect into one array.
    """
    known_states = states.agg(collect_set("state")).scalar()
    return (
        (F.slice(header, 1, 2) == lit(["year", "week"]))
        & (size(header) > 2)
        & (size(array_except(F.slice(header, 3, size(header)), known_states)) == 0)
    )


def _wide_cells(files: DataFrame, states: DataFrame) -> DataFrame:
    """Explode wide files by record and state; a ragged record yields one row with a null state."""
    header = col("header")
    wide_blocks = read_csv_blocks(files, strict=True).filter(_is_wide(header, states))
    state_columns = transform(
        array_distinct(F.slice(header, 3, size(header))),
        lambda state: struct(
            state.alias("state"),
            (array_position(header, state) - 1).cast("int").alias("at"),
        ),
    )
    records = explode_records(wide_blocks.withColumn("columns", state_columns))
    weekly_records = records.filter(col("record_no") > 0).withColumns(
        {
            "week_year": parse_count(get("fields", 0), 4),
            "week_no": parse_count(get("fields", 1), 4),
        }
    )
    cells = weekly_records.select(
        "*", inline_outer(when(~col("ragged"), col("columns")))
    )
    return cells.withColumn("applications", get("fields", "at"))


def melt_wide_files(files: DataFrame, states: DataFrame) -> DataFrame:
    """Unpivot formation files with one column per state into one row per record and state.

    The built-in ``unpivot`` cannot be used because the state columns vary between files.
    """
    cells = _wide_cells(files, states).filter(~col("ragged"))
    applications = parse_count("applications", 12).alias("applications")
    return cells.select(
        "object_key", "record_no", "state", "week_year", "week_no", applications
    )


def read_weekly_files(files: DataFrame, states: DataFrame) -> DataFrame:
    """Read long and wide formation files with typed weeks; rejected rows have ``problem`` set."""
    is_wide_file = isnull("record_no") & _is_wide(col("raw_fields"), states).eqNullSafe(
        True
    )
    week_columns = {
        "week_year": parse_count("year_text", 4),
        "week_no": parse_count("week_text", 4),
    }
    long_df = (
        read_formation_files(files).filter(~is_wide_file).withColumns(week_columns)
    )
    is_ragged = col("ragged")
    wide_df = with_key_parts(_wide_cells(files, states), feeds.FORMATION).select(
        *("object_key", "record_no", "pulled", *week_columns, "applications"),
        col("name").alias("stem"),
        col("state").alias("geo"),
        when(is_ragged, RAGGED).alias("problem"),
        when(is_ragged, col("fields")).alias("raw_fields"),
    )
    return union_all([long_df, wide_df])
