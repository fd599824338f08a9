"""Strict parsers for raw strings that return null for malformed input.

Spark's casts accept far more than the feeds' formats allow (``1e3``, ``2026-1-1``, ``2026``), so
every cast here is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    exists,
    isnull,
    lit,
    make_date,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    timestamp_add,
    trim,
    try_url_decode,
    unix_micros,
    upper,
    when,
)

from lendmark.functions import ColumnOrName, as_column

# Loan and observation dates are limited to 1900-2099, which bounds any calendar built from them.
MODERN_YEAR = r"(?:19|20)\d\d"
ANY_YEAR = r"(?!0000)\d{4}"

MONTHLY_PERIODS = tuple(f"M{month:02d}" for month in range(1, 13))
ANNUAL_PERIOD = "M13"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def trimmed_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the trimmed string if it matches the pattern, otherwise null."""
    trimmed = trim(text)
    return when(is_full_match(trimmed, pattern), trimmed)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def clean_text(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return empty_to_null(trim(text))


def clean_name(text: ColumnOrName) -> Column:
    """Normalize a name or code for comparison by cleaning and uppercasing it."""
    return upper(clean_text(text))


def percent_decode(path: ColumnOrName) -> Column:
    """Decode %XX escapes in a path. Unlike form decoding, this preserves plus signs."""
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a dollar amount with up to 12 integer digits and 2 decimal places.

    Signs, thousands separators and exponents are rejected.
    """
    return trimmed_match(text, r"\d{1,12}(?:\.\d{1,2})?").cast("decimal(18,2)")


def parse_reading(text: ColumnOrName) -> Column:
    """Parse a series value with an optional minus, up to 12 integer digits and 6 decimal places."""
    return trimmed_match(text, r"-?\d{1,12}(?:\.\d{1,6})?").cast("decimal(18,6)")


def parse_count(text: ColumnOrName, max_digits: int) -> Column:
    """Parse a count of up to ``max_digits`` digits as int, or bigint if int could overflow."""
    digits = trimmed_match(text, rf"\d{{1,{max_digits}}}")
    return digits.cast("int" if max_digits < 10 else "bigint")


def iso_date(text: ColumnOrName, years: str = MODERN_YEAR) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    text = as_column(text)
    return when(is_full_match(text, rf"{years}-\d\d-\d\d"), text).try_cast("date")


def compact_date(text: ColumnOrName) -> Column:
    """Parse a date in yyyyMMdd format."""
    pattern = rf"(?s)\A(?:({ANY_YEAR})(\d\d)(\d\d)|.*)\z"
    return regexp_replace(text, pattern, "$1-$2-$3").try_cast("date")


def loan_date(text: ColumnOrName) -> Column:
    """Parse a date in either format used by the loan files: yyyy-MM-dd or M/d/yyyy."""
    text = trim(text)
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_month_day = concat(substring_index(text, "/", -1), lit("-"), month_day)
    return (
        when(is_full_match(text, rf"{MODERN_YEAR}-\d\d-\d\d"), text)
        .when(is_full_match(text, rf"\d\d?/\d\d?/{MODERN_YEAR}"), year_month_day)
        .try_cast("date")
    )


def is_monthly(period: ColumnOrName) -> Column:
    """Check whether a labor period is monthly (M01 to M12)."""
    return as_column(period).isin(*MONTHLY_PERIODS)


def parse_period_date(
    year: ColumnOrName, period: ColumnOrName, years: str = MODERN_YEAR
) -> Column:
    """Parse a labor year and period into the first day of the month.

    Returns null for non-monthly periods, such as annual averages and quarters.
    """
    year = as_column(year)
    month = substring(period, 2, 2).try_cast("int")
    month_start = make_date(year.try_cast("int"), month, lit(1))
    return when(is_monthly(period) & is_full_match(year, years), month_start)


def _has_month_prefix(period: ColumnOrName) -> Column:
    return as_column(period).startswith("M") & (as_column(period) != ANNUAL_PERIOD)


def parse_period_date_lenient(year: ColumnOrName, period: ColumnOrName) -> Column:
    """Like :func:`parse_period_date`, but allow whitespace, a plus sign and leading zeros."""

    def extract_int(text: ColumnOrName, prefix: str, digits: str) -> Column:
        whitespace = r"\p{IsWhite_Space}*"
        return regexp_extract(
            text, rf"\A{prefix}{whitespace}\+?0*({digits}){whitespace}\z", 1
        ).try_cast("int")

    month = extract_int(period, "M", "1[0-2]|[1-9]")
    month_start = make_date(extract_int(year, "", r"[1-9]\d{0,3}"), month, lit(1))
    # Failed casts are slow, so skip annual averages and quarters.
    return when(_has_month_prefix(period), month_start)


def is_invalid_period(year: ColumnOrName, period: ColumnOrName) -> Column:
    """Check whether a labor item has a null year or period, or an unparseable monthly date."""
    is_unparseable = (
        _has_month_prefix(period) & parse_period_date_lenient(year, period).isNull()
    )
    return isnull(period) | isnull(year) | is_unparseable


def has_invalid_period(items: ColumnOrName) -> Column:
    """Check whether any labor item in an array is invalid.

    An item can only be invalid if its year or period is, so the distinct values are checked first.
    """
    items = as_column(items)
    years = array_distinct(items.year)
    periods = array_distinct(items.period)
    any_invalid_year = exists(years, lambda year: is_invalid_period(year, lit("M01")))
    any_invalid_period = exists(
        periods, lambda period: is_invalid_period(lit("2000"), period)
    )
    any_invalid_item = exists(
        items, lambda item: is_invalid_period(item.year, item.period)
    )
    return (any_invalid_year | any_invalid_period) & any_invalid_item


def parse_period_date_strict(year: ColumnOrName, period: ColumnOrName) -> Column:
    """Like :func:`parse_period_date_lenient`, but fail the query on an invalid period."""
    error_message = concat_ws(
        " ", lit("cannot date period"), period, lit("of year"), year
    )
    return when(is_invalid_period(year, period), raise_error(error_message)).otherwise(
        parse_period_date_lenient(year, period)
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def utc_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp to ``timestamp_ntz`` in UTC, assuming UTC if it has no offset."""
    text = as_column(text)
    timestamp_pattern = rf"{ANY_YEAR}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
    return to_utc_ntz(
        when(
            is_full_match(text, rf"{timestamp_pattern}(?:Z|[+-]\d\d(?::?\d\d)?)"), text
        )
        .when(is_full_match(text, timestamp_pattern), concat(text, lit("Z")))
        .try_cast("timestamp")
    )
