"""Date arithmetic for fiscal years, period truncation and period-based lags."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import (
    add_months,
    first,
    hour,
    lit,
    make_ym_interval,
    month,
    sequence,
    timestamp_add,
    to_date,
    trunc,
    year,
)

from lendmark.functions import ColumnOrName

# The federal fiscal year starts on 1 October, this many months before the calendar year.
FISCAL_LEAD_MONTHS = 3


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the federal fiscal year of a date."""
    return year(add_months(day, FISCAL_LEAD_MONTHS))


def period_start(day: ColumnOrName, grain: str) -> Column:
    """Truncate a date to the start of its ``month``, ``quarter``, ``year`` or ``fiscal_year``."""
    if grain == "fiscal_year":
        year_start = trunc(add_months(day, FISCAL_LEAD_MONTHS), "year")
        return add_months(year_start, -FISCAL_LEAD_MONTHS)
    if grain not in ("month", "quarter", "year"):
        raise ValueError(f"unknown grain: {grain}")
    return trunc(day, grain)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. Avoids ``date_trunc``, which adds a time zone."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(timestamp), midnight)


def month_number(day: ColumnOrName) -> Column:
    """Return a month index counted from year 0, so subtraction gives a difference in months."""
    return year(day) * 12 + month(day) - 1


def month_sequence(start: ColumnOrName, end: ColumnOrName, step: int = 1) -> Column:
    """Generate an array of month start dates from ``start`` to ``end``, ``step`` months apart."""
    return sequence(start, end, make_ym_interval(lit(0), lit(step)))


def lag_by_periods(
    value: ColumnOrName, keys: Sequence[str], period: ColumnOrName, offset: int = 1
) -> Column:
    """Return the value for the same key exactly ``offset`` periods earlier.

    Unlike ``lag``, this returns null for a missing period instead of using an older row. Rows must
    be unique by key and period.
    """
    window = Window.partitionBy(*keys).orderBy(period).rangeBetween(-offset, -offset)
    return first(value).over(window)
