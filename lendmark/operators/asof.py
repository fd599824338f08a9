"""As-of joins: look up the value of a series in effect on a given date.

A range join on ``obs_date <= day`` would run as a nested loop join, and a window over the union of
loans and observations would have no partition key for a national series. Instead, values are
forward-filled into a daily calendar and broadcast for an equi-join, so the large side is not
shuffled.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from lendmark.feeds import Series
from lendmark.functions import ColumnOrName
from lendmark.operators.observations import SERIES_KEY, is_series

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)


class AsOfLookup(NamedTuple):
    """Specification of one output column of an as-of join.

    Column ``name`` gets ``field`` from the series' latest non-null observation as of ``days_back``
    days before the join date.
    """

    name: str
    series: Series
    days_back: int = 0
    field: str = "value"


def effective_days(keys: Sequence[str], date_col: str) -> Column:
    """Return the dates from ``date_col`` up to, but excluding, the next row with the same key.

    The last row for each key stays in effect through 2099.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    valid_from = greatest(date_col, lit(FIRST_DAY))
    valid_to = least(date_sub(next_date, 1), lit(LAST_DAY))
    return when(valid_from <= valid_to, sequence(valid_from, valid_to))


def build_asof_calendar(
    observations: DataFrame, lookups: Sequence[AsOfLookup]
) -> DataFrame:
    """Build one row per ``calendar_day`` with a column per lookup, skipping null observations."""
    is_requested = is_series(*[lookup.series for lookup in lookups])
    non_null = observations.filter(is_requested & col("value").isNotNull())
    with_days = non_null.withColumn("days", effective_days(SERIES_KEY, "obs_date"))
    lags = array(
        *[when(is_series(lookup.series), lookup.days_back) for lookup in lookups]
    )
    daily = (
        with_days.withColumn("days_back", explode(array_distinct(array_compact(lags))))
        .select(
            *SERIES_KEY, "obs_date", "value", "days_back", explode("days").alias("day")
        )
        .withColumn("calendar_day", date_add("day", "days_back"))
        .filter(col("calendar_day") <= lit(LAST_DAY))
    )

    def pivot_lookup(lookup: AsOfLookup) -> Column:
        is_match = is_series(lookup.series) & (col("days_back") == lookup.days_back)
        return F.max(when(is_match, col(lookup.field))).alias(lookup.name)

    return daily.groupBy("calendar_day").agg(*map(pivot_lookup, lookups))


def join_readings_asof(
    df: DataFrame,
    date_col: ColumnOrName,
    observations: DataFrame,
    lookups: Sequence[AsOfLookup],
) -> DataFrame:
    """Add each lookup's value as of ``date_col``, which must fall in the years 1900 to 2099.

    The calendar is safe to broadcast regardless of input size: it has at most one row for each of
    the 73,049 days in that range.
    """
    calendar = broadcast(build_asof_calendar(observations, lookups))
    return df.join(calendar, to_date(date_col) == col("calendar_day"), "left").drop(
        "calendar_day"
    )
