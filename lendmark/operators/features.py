"""Point-in-time loan features that use no data dated after the loan's approval."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    inline,
    lit,
    struct,
    unix_date,
)

from lendmark import feeds
from lendmark.functions.numbers import sum_dollars, null_to_zero, safe_divide
from lendmark.operators.asof import AsOfLookup, effective_days, join_readings_asof
from lendmark.operators.formation import state_weeks
from lendmark.scaling import join_summary

RATE_CHANGE_DAYS = {"rate_change_3m": 91, "rate_change_6m": 182, "rate_change_12m": 365}
LENDER_WINDOW_DAYS = 365

# Exactly 52 weeks, so both years of a growth rate contain the same number of weeks.
FORMATION_YEAR_DAYS = 364


def trailing_lender_volume(loans: DataFrame) -> DataFrame:
    """Compute trailing 12-month dollar volume per lender and approval date, excluding that date.

    The window runs over daily totals, so partition size is bounded by the number of days even for a
    lender with a third of all loans. It subtracts two running sums to avoid a sliding frame.
    """
    daily = loans.filter(col("lender").isNotNull()).groupBy("lender", "approval_date")
    lender_window = Window.partitionBy("lender").orderBy(unix_date("approval_date"))

    def cumulative_amount(days_back: int) -> Column:
        frame = lender_window.rangeBetween(Window.unboundedPreceding, -days_back)
        return null_to_zero(F.sum("amount").over(frame))

    volume = cumulative_amount(1) - cumulative_amount(LENDER_WINDOW_DAYS + 1)
    return daily.agg(sum_dollars().alias("amount")).select(
        "lender",
        "approval_date",
        volume.cast("decimal(28,2)").alias("lender_volume_12m"),
    )


def daily_formation_growth(weeks: DataFrame) -> DataFrame:
    """For each state and day, the last year's mean weekly applications over the year before's.

    A week enters the recent year the day after it ends, moves on to the earlier year and then
    drops out. The growth changes only on those days, and holds until the next of them.
    """
    window_deltas = [
        struct(
            date_add("end_date", 1 + years * FORMATION_YEAR_DAYS).alias("since"),
            lit(recent).alias("recent"),
            lit(earlier).alias("earlier"),
        )
        for years, recent, earlier in [(0, 1, 0), (1, -1, 1), (2, 0, -1)]
    ]
    state_window = Window.partitionBy("state").orderBy("since")

    def weekly_mean(delta_col: str) -> Column:
        applications = F.sum(col(delta_col) * col("applications")).over(state_window)
        return safe_divide(applications, F.sum(delta_col).over(state_window))

    events = state_weeks(weeks).select(
        "state", "applications", inline(array(*window_deltas))
    )
    growth = safe_divide(weekly_mean("recent"), weekly_mean("earlier")) - 1
    days = effective_days(["state"], "since")
    with_days = events.withColumns({"formation_growth": growth, "days": days})
    non_null = with_days.filter(col("formation_growth").isNotNull())
    return non_null.select("state", explode("days").alias("day"), "formation_growth")


def loan_features(
    loans: DataFrame, observations: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Return each loan's funds rate, rate changes, lender volume and state formation growth."""
    lookups = [AsOfLookup("funds_rate", feeds.FUNDS_RATE)]
    lookups += [
        AsOfLookup(name, feeds.FUNDS_RATE, days)
        for name, days in RATE_CHANGE_DAYS.items()
    ]
    growth = daily_formation_growth(weeks).withColumnsRenamed(
        {"state": "borrower_state", "day": "approval_date"}
    )
    enriched = join_summary(
        loans, trailing_lender_volume(loans), ["lender", "approval_date"]
    )
    enriched = enriched.join(growth, ["borrower_state", "approval_date"], "left")
    return join_readings_asof(enriched, "approval_date", observations, lookups).select(
        "program",
        "row_id",
        "funds_rate",
        *[(col("funds_rate") - col(name)).alias(name) for name in RATE_CHANGE_DAYS],
        "lender_volume_12m",
        "formation_growth",
    )
