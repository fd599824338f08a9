"""Weekly new business applications: staging, reconciliation, growth and seasonal adjustment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, unix_date, when

from lendmark.functions.numbers import safe_divide
from lendmark.functions.parsing import parse_count
from lendmark.functions.periods import month_number, period_start, lag_by_periods
from lendmark.operators.ranking import latest_per_key

GEOGRAPHY_KEY = ("geo_level", "geo")
WEEK_KEY = ("week_year", "week_no")

N_REGIONS = 4
N_STATES = 51

# The trend is a centered one-year moving average and requires a nearly complete window.
TREND_HALF_WINDOW_DAYS = 182
TREND_MIN_WEEKS = 48


def clean_weeks(raw_formation: DataFrame, week_dates: DataFrame) -> DataFrame:
    """Parse counts, deduplicate to the latest pull per geography and week, and add week dates.

    A withheld count is null, never 0, and is not backfilled from an older pull.
    """
    key = [*GEOGRAPHY_KEY, *WEEK_KEY]
    typed = raw_formation.dropna(subset=key).withColumn(
        "applications", parse_count("applications", 12)
    )
    latest = latest_per_key(typed, key, ["pulled", "applications"])
    return latest.join(week_dates.distinct(), list(WEEK_KEY), "left").select(
        *key, "applications", "start_date", "end_date", "pulled"
    )


def _drop_incomplete_weeks(weeks: DataFrame) -> DataFrame:
    return weeks.dropna(subset=["applications", "end_date"])


def state_weeks(weeks: DataFrame) -> DataFrame:
    """state, end_date and applications of the states' weeks that have a count and a date."""
    states = _drop_incomplete_weeks(weeks).filter(col("geo_level") == "state")
    return states.select(col("geo").alias("state"), "end_date", "applications")


def reconcile_levels(weeks: DataFrame) -> DataFrame:
    """Reconcile each week's national count with the region and state totals."""

    def applications_at(level: str) -> Column:
        return when(col("geo_level") == level, col("applications"))

    totals = (
        weeks.filter(col("geo_level").isin("us", "region", "state"))
        .groupBy(*WEEK_KEY)
        .agg(
            F.sum(applications_at("us")).alias("national"),
            F.sum(applications_at("region")).alias("region_sum"),
            F.sum(applications_at("state")).alias("state_sum"),
            count(applications_at("region")).alias("n_regions"),
            count(applications_at("state")).alias("n_states"),
        )
    )
    national = col("national")
    region_diff = national - col("region_sum")
    state_diff = national - col("state_sum")
    has_all_geographies = (col("n_regions") == N_REGIONS) & (
        col("n_states") == N_STATES
    )
    return totals.withColumns(
        {
            "region_difference": region_diff,
            "state_difference": state_diff,
            "complete": national.isNotNull() & has_all_geographies,
            "consistent": region_diff.eqNullSafe(0) & state_diff.eqNullSafe(0),
        }
    )


def quarterly_growth(weeks: DataFrame) -> DataFrame:
    """Compute year-over-year growth per state and quarter, and its quarter-over-quarter change.

    The counts are not seasonally adjusted and quarters have 12 to 14 weeks, so weekly means are
    compared across years.
    """
    quarters = (
        state_weeks(weeks)
        .groupBy("state", period_start("end_date", "quarter").alias("quarter_start"))
        .agg(count("*").alias("weeks"), avg("applications").alias("weekly_mean"))
    )
    month = month_number("quarter_start")
    prior_year_mean = lag_by_periods("weekly_mean", ["state"], month, 12)
    change = col("weekly_mean") - prior_year_mean
    growth = quarters.withColumns(
        {"change": change, "growth": safe_divide(change, prior_year_mean)}
    )
    return growth.withColumn(
        "acceleration", col("growth") - lag_by_periods("growth", ["state"], month, 3)
    )


def seasonally_adjust(weeks: DataFrame) -> DataFrame:
    """Divide each count by the mean ratio to moving average for its geography and week number."""
    trend_window = (
        Window.partitionBy(*GEOGRAPHY_KEY)
        .orderBy(unix_date("end_date"))
        .rangeBetween(-TREND_HALF_WINDOW_DAYS, TREND_HALF_WINDOW_DAYS)
    )
    has_min_weeks = count("*").over(trend_window) >= TREND_MIN_WEEKS
    seasonal_window = Window.partitionBy(*GEOGRAPHY_KEY, "week_no")
    return (
        _drop_incomplete_weeks(weeks)
        .withColumn(
            "trend", when(has_min_weeks, avg("applications").over(trend_window))
        )
        .withColumn(
            "seasonal_factor",
            avg(safe_divide("applications", "trend")).over(seasonal_window),
        )
        .select(
            *GEOGRAPHY_KEY,
            *WEEK_KEY,
            "applications",
            "trend",
            "seasonal_factor",
            safe_divide("applications", "seasonal_factor").alias("adjusted"),
        )
    )
