"""Loan count and dollar volume aggregations that most marts build on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, inline, lit, struct

from lendmark import feeds
from lendmark.functions import ColumnOrName
from lendmark.functions.numbers import sum_dollars, safe_divide, total
from lendmark.functions.periods import month_sequence, period_start
from lendmark.scaling import checkpoint, union_all

GRAINS = ("month", "quarter", "fiscal_year")


def approval_month() -> Column:
    """Return the first day of a loan's approval month as ``month_start``."""
    return period_start("approval_date", "month").alias("month_start")


def aggregate_volume(loans: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count ``loans`` and sum their ``amount`` per key; null keys form their own group."""
    return loans.groupBy(*keys).agg(
        count("*").alias("loans"), sum_dollars().alias("amount")
    )


def roll_up_volumes(volumes: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll volumes up to coarser keys. A key with only null measures gets zeros."""
    return volumes.groupBy(*keys).agg(
        total("loans").alias("loans"), sum_dollars().alias("amount")
    )


def build_month_spine(volumes: DataFrame) -> DataFrame:
    """Generate every ``month_start`` from the earliest to the latest month in ``volumes``."""
    month_range = volumes.agg(
        month_sequence(F.min("month_start"), F.max("month_start")).alias("months")
    )
    return month_range.select(explode("months").alias("month_start"))


def volume_by_period(loans: DataFrame) -> DataFrame:
    """Aggregate volume per program by month, quarter and fiscal year, zero-filling empty periods.

    The loans are read once; the coarser grains are rolled up from the monthly totals.
    """
    monthly = checkpoint(aggregate_volume(loans, "program", approval_month()))
    spine = build_month_spine(monthly).withColumn(
        "program", explode(lit(list(feeds.PROGRAMS)))
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("month_start", grain).alias("period_start"),
        )
        for grain in GRAINS
    ]
    exploded = union_all([monthly, spine]).select("*", inline(array(*periods)))
    totals = roll_up_volumes(exploded, "grain", "program", "period_start")
    return totals.withColumn("mean_amount", safe_divide("amount", "loans"))
