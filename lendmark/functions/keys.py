"""Build and parse snapshot keys, which encode a stored file's dataset and pull date.

==========  ================================================================
series      ``{folder}/series_{lower-case id}_{yyyyMMdd}.json``
formation   ``{folder}/{stem}_{yyyyMMdd}.csv``
loans       ``{folder}/{stem}_asof_{yyMMdd}_pulled_{yyyyMMdd}.csv``
dictionary  ``{folder}/{stem}_asof_{yyMMdd}_pulled_{yyyyMMdd}.xlsx``
==========  ================================================================
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from lendmark import feeds
from lendmark.functions import ColumnOrName, as_column
from lendmark.functions.parsing import compact_date


class KeyFormat(NamedTuple):
    """Naming convention for a feed's snapshot keys."""

    folders: tuple[str, ...]
    name_prefix: str
    has_vintage: bool
    extension: str

    @property
    def pattern(self) -> str:
        """Regex that matches a full key. Its only capture group is the entity name."""
        vintage = r"_asof_\d{6}_pulled" if self.has_vintage else ""
        name = f"{self.name_prefix}([a-z0-9_]+)"
        return rf"\A(?:{'|'.join(self.folders)})/{name}{vintage}_\d{{8}}\.{self.extension}\z"


KEY_FORMATS = {
    feeds.MACRO: KeyFormat((feeds.MACRO_FOLDER,), "series_", False, "json"),
    feeds.LABOR: KeyFormat((feeds.LABOR_FOLDER,), "series_", False, "json"),
    feeds.FORMATION: KeyFormat((feeds.FORMATION_FOLDER,), "", False, "csv"),
    feeds.LOANS: KeyFormat(
        (feeds.LOANS_7A_FOLDER, feeds.LOANS_504_FOLDER), "", True, "csv"
    ),
    feeds.DICTIONARY: KeyFormat((feeds.DICTIONARY_FOLDER,), "", True, "xlsx"),
}


def _format_date_stamp(day: ColumnOrName) -> Column:
    return replace(as_column(day).cast("date").cast("string"), lit("-"), lit(""))


def build_series_key(
    feed: str, series_id: ColumnOrName, pull_date: ColumnOrName
) -> Column:
    """Build a macro or labor snapshot key. The series id is lowercased in the key only."""
    folder = KEY_FORMATS[feed].folders[0]
    return format_string(
        f"{folder}/series_%s_%s.json", lower(series_id), _format_date_stamp(pull_date)
    )


def build_formation_key(stem: ColumnOrName, pull_date: ColumnOrName) -> Column:
    """Build the key for a business formation file."""
    return format_string(
        f"{feeds.FORMATION_FOLDER}/%s_%s.csv", stem, _format_date_stamp(pull_date)
    )


def build_loan_key(
    folder: ColumnOrName,
    stem: ColumnOrName,
    vintage: ColumnOrName,
    pull_date: ColumnOrName,
    extension: ColumnOrName,
) -> Column:
    """Build the key for a loan file or data dictionary. ``vintage`` is the as-of date (yyMMdd)."""
    return format_string(
        "%s/%s_asof_%s_pulled_%s.%s",
        folder,
        stem,
        vintage,
        _format_date_stamp(pull_date),
        extension,
    )


def loan_folder(stem: ColumnOrName) -> Column:
    """Return the destination folder for a file from the loans feed."""
    stem = as_column(stem)
    return (
        when(stem.contains(feeds.DICTIONARY), feeds.DICTIONARY_FOLDER)
        .when(stem.startswith("foia_504"), feeds.LOANS_504_FOLDER)
        .otherwise(feeds.LOANS_7A_FOLDER)
    )


def loan_extension(stem: ColumnOrName) -> Column:
    """Return the extension for a file from the loans feed."""
    return when(as_column(stem).contains(feeds.DICTIONARY), "xlsx").otherwise("csv")


def extract_folder(key: ColumnOrName) -> Column:
    """Extract the top-level folder from a key."""
    return substring_index(key, "/", 1)


def extract_program(key: ColumnOrName) -> Column:
    """Derive the loan program from a loan file's folder."""
    in_504_folder = extract_folder(key) == feeds.LOANS_504_FOLDER
    return when(in_504_folder, feeds.PROGRAM_504).otherwise(feeds.PROGRAM_7A)


def extract_pull_date(key: ColumnOrName) -> Column:
    """Extract the date preceding the file extension, without validating the rest of the key."""
    return compact_date(substring_index(substring_index(key, "_", -1), ".", 1))


def extract_vintage(key: ColumnOrName) -> Column:
    """Extract the as-of date from a loan file or data dictionary key."""
    date_stamp = substring_index(substring_index(key, "_", -3), "_", 1)
    return compact_date(concat(lit("20"), date_stamp))


def extract_entity_name(key: ColumnOrName, feed: str) -> Column:
    """Extract the lowercase series id or file stem from a key in the feed's format."""
    return regexp_extract(key, KEY_FORMATS[feed].pattern, 1)


def is_in_feed_folders(key: ColumnOrName, *feed_names: str) -> Column:
    """Check whether a key is in the feeds' folders, using prefix filters for Parquet pushdown."""
    folders = [folder for feed in feed_names for folder in KEY_FORMATS[feed].folders]
    return reduce(
        operator.or_, [as_column(key).startswith(f"{folder}/") for folder in folders]
    )


def detect_feed(key: ColumnOrName, *feed_names: str) -> Column:
    """Return the feed in ``feed_names`` whose format matches the full key.

    Returns null if no format matches or the key contains an invalid date.
    """
    candidates = []
    for feed in feed_names:
        is_match = as_column(key).rlike(KEY_FORMATS[feed].pattern)
        if KEY_FORMATS[feed].has_vintage:
            is_match &= extract_vintage(key).isNotNull()
        candidates.append(when(is_match, feed))
    return when(extract_pull_date(key).isNotNull(), coalesce(*candidates))
