"""Numeric helpers for ratios, totals and formatting numbers in data quality messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    format_number,
    format_string,
    lit,
    regexp_replace,
    try_divide,
    when,
)

from lendmark.functions import ColumnOrName, as_column

BYTES_PER_MB = 2**20


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(count: ColumnOrName) -> Column:
    """Sum an integer column, returning 0 if there are no values."""
    return null_to_zero(F.sum(count))


def sum_dollars(amount: ColumnOrName = "amount") -> Column:
    """Sum dollar amounts exactly, returning 0 if there are no values.

    The result has a fixed decimal type, so repeated aggregation does not widen it.
    """
    return null_to_zero(F.sum(amount)).cast("decimal(28,2)")


def bytes_to_mb(n_bytes: ColumnOrName) -> Column:
    """Convert bytes to binary megabytes (MiB)."""
    return as_column(n_bytes) / BYTES_PER_MB


def format_with_commas(count: ColumnOrName) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(count, 0)


def format_one_decimal(value: ColumnOrName) -> Column:
    """Format a number to exactly one decimal place, using half-even rounding."""
    return bround(value, 1).cast("decimal(20,1)").cast("string")


def plain_decimal(value: ColumnOrName) -> Column:
    """Format a double without an exponent or trailing zeros: 50 and 0.0001, not 50.0 and 1.0E-4."""
    value = as_column(value)
    formatted = regexp_replace(format_string("%.40f", value), r"\.?0+\z", "")
    return when(value.isNotNull(), formatted)
