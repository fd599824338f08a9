"""Analyze lending against interest rates, unemployment, recessions and inflation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from lendmark import feeds
from lendmark.functions.numbers import sum_dollars, safe_divide, total
from lendmark.functions.periods import month_number, lag_by_periods
from lendmark.functions.statistics import correlation
from lendmark.operators.asof import AsOfLookup, join_readings_asof
from lendmark.operators.observations import SERIES_KEY, is_series
from lendmark.operators.regression import least_squares
from lendmark.operators.series import monthly_grid
from lendmark.operators.volume import (
    roll_up_volumes,
    approval_month,
    build_month_spine,
    aggregate_volume,
)
from lendmark.scaling import checkpoint, row_per_value, union_all

# A six-month change of more than this many percentage points counts as rising or falling.
RATE_CHANGE_THRESHOLD = 0.25
HALF_YEAR_DAYS = 182
HALF_YEAR_MONTHS = 6

SLACK_UNEMPLOYMENT_THRESHOLD = 6
RECESSION_PROBABILITY_THRESHOLD = 50

# Approvals lag changes in the funds rate by about this many months.
RATE_LAG_MONTHS = 3

APPROVAL_CONTEXT = (
    AsOfLookup("funds_rate", feeds.FUNDS_RATE),
    AsOfLookup("treasury_10y", feeds.TREASURY_10Y),
    AsOfLookup("treasury_date", feeds.TREASURY_10Y, field="obs_date"),
    AsOfLookup("unemployment", feeds.LABOR_UNEMPLOYMENT),
    AsOfLookup("recession_probability", feeds.RECESSION_PROBABILITY),
)
ECONOMY = (
    AsOfLookup("funds_rate", feeds.FUNDS_RATE),
    AsOfLookup("unemployment", feeds.UNEMPLOYMENT),
    AsOfLookup("recession_probability", feeds.RECESSION_PROBABILITY),
)


def _monthly_series_grid(observations: DataFrame, *series: feeds.Series) -> DataFrame:
    return monthly_grid(observations.filter(is_series(*series)))


def _rate_phase(rate_change: Column) -> Column:
    return (
        when(rate_change > RATE_CHANGE_THRESHOLD, "rising")
        .when(rate_change < -RATE_CHANGE_THRESHOLD, "falling")
        .when(rate_change.isNotNull(), "flat")
        .otherwise("unknown")
    )


def _classify_by_threshold(
    column: str, threshold: float, high_label: str, low_label: str
) -> Column:
    value = col(column)
    return (
        when(value >= threshold, high_label)
        .when(value < threshold, low_label)
        .otherwise("unknown")
    )


def with_approval_context(loans: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each loan to the macroeconomic indicators as of its approval date."""
    approvals = loans.select("program", "row_id", "approval_date", "amount")
    return join_readings_asof(
        approvals, "approval_date", observations, APPROVAL_CONTEXT
    )


def lending_by_regime(loans: DataFrame, observations: DataFrame) -> DataFrame:
    """Cube loan volume by rate phase, labor regime and recession, labeling subtotals ``all``."""
    lookups = [*ECONOMY, AsOfLookup("earlier_rate", feeds.FUNDS_RATE, HALF_YEAR_DAYS)]
    daily_volume = join_readings_asof(
        aggregate_volume(loans, "approval_date"), "approval_date", observations, lookups
    )
    regimes = {
        "rate_phase": _rate_phase(col("funds_rate") - col("earlier_rate")),
        "labor_regime": _classify_by_threshold(
            "unemployment", SLACK_UNEMPLOYMENT_THRESHOLD, "slack", "tight"
        ),
        "recession": _classify_by_threshold(
            "recession_probability", RECESSION_PROBABILITY_THRESHOLD, "yes", "no"
        ),
    }
    return (
        daily_volume.withColumns(regimes)
        .cube(*regimes)
        .agg(
            total("loans").alias("loans"),
            sum_dollars().alias("amount"),
            safe_divide(sum_dollars(), total("loans")).alias("mean_amount"),
            count_distinct(approval_month()).alias("months"),
        )
        .fillna("all", subset=list(regimes))
    )


def rate_episodes(loans: DataFrame, observations: DataFrame) -> DataFrame:
    """Group consecutive months of rising, flat or falling rates into episodes with their volume."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    phase_changed = ~col("phase").eqNullSafe(lag("phase").over(series_window))
    return (
        _monthly_series_grid(observations, feeds.FUNDS_RATE)
        .withColumn(
            "move", col("value") - lag("value", HALF_YEAR_MONTHS).over(series_window)
        )
        .filter(col("move").isNotNull())
        .withColumn("phase", _rate_phase(col("move")))
        .withColumn("turn", when(phase_changed, col("month_start")))
        .withColumn("start_month", F.max("turn").over(series_window))
        .join(aggregate_volume(loans, approval_month()), "month_start", "left")
        .groupBy("start_month")
        .agg(
            F.max("month_start").alias("end_month"),
            F.max("phase").alias("phase"),
            count("*").alias("months"),
            min_by("value", "month_start").alias("start_rate"),
            max_by("value", "month_start").alias("end_rate"),
            total("loans").alias("loans"),
            sum_dollars().alias("amount"),
        )
    )


def rate_correlations(
    loans: DataFrame,
    observations: DataFrame,
    rates: Sequence[feeds.Series],
    max_lag: int,
) -> DataFrame:
    """Correlate monthly volume with each rate's monthly change at lags of 0 to ``max_lag`` months."""
    sparse_volume = checkpoint(aggregate_volume(loans, approval_month()))
    monthly_volume = roll_up_volumes(
        union_all([sparse_volume, build_month_spine(sparse_volume)]), "month_start"
    )

    lags = explode(sequence(lit(0), lit(max_lag)))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    pairs = (
        _monthly_series_grid(observations, *rates)
        .withColumn("change", col("value") - lag("value").over(series_window))
        .filter(col("change").isNotNull())
        .withColumn("lag_months", lags)
        .withColumn("month_start", add_months("month_start", "lag_months"))
        .join(monthly_volume, "month_start")
    )
    requested_series = row_per_value(
        loans.sparkSession, "series_id", [rate.series_id for rate in rates]
    )
    return (
        union_all([pairs, requested_series.withColumn("lag_months", lags)])
        .groupBy("series_id", "lag_months")
        .agg(
            count("change").alias("pairs"),
            correlation("change", "loans").alias("count_correlation"),
            correlation("change", "amount").alias("amount_correlation"),
        )
    )


def sector_sensitivities(loans: DataFrame, observations: DataFrame) -> DataFrame:
    """Regress each sector's monthly approvals on time, the lagged funds rate and unemployment."""
    counts = checkpoint(
        loans.groupBy("sector", approval_month()).agg(count("*").alias("loans"))
    )
    is_rate = is_series(feeds.FUNDS_RATE)
    effective_month = add_months(
        "month_start", when(is_rate, RATE_LAG_MONTHS).otherwise(0)
    )
    indicators = (
        _monthly_series_grid(observations, feeds.FUNDS_RATE, feeds.UNEMPLOYMENT)
        .groupBy(effective_month.alias("month_start"))
        .agg(
            F.max(when(is_rate, col("value"))).alias("rate"),
            F.max(when(~is_rate, col("value"))).alias("unemployment"),
        )
    )
    # The grid size is bounded: sector codes have two digits and loans span at most 2,400 months.
    grid_bounds = counts.agg(
        struct(
            collect_set("sector").alias("sectors"), F.min("month_start").alias("start")
        )
    )
    grid = (
        build_month_spine(counts)
        .withColumn("scope", grid_bounds.scalar())
        .withColumn("trend", month_number("month_start") - month_number("scope.start"))
        .withColumn("sector", explode("scope.sectors"))
        .join(counts, ["sector", "month_start"], "left")
        .fillna(0, subset=["loans"])
        .join(indicators, "month_start", "left")
    )
    fits = least_squares(grid, ["sector"], "loans", ["trend", "rate", "unemployment"])
    return fits.withColumnRenamed("n", "months")


def real_growth(loans: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute each state's yearly lending, adjusted to the latest CPI, and year-over-year growth."""
    cpi = checkpoint(
        observations.filter(is_series(feeds.MACRO_CPI) & (col("value") > 0))
    )
    latest_cpi = cpi.agg(max_by("value", "obs_date").cast("double")).scalar()
    loans_with_cpi = join_readings_asof(
        loans, "approval_date", cpi, [AsOfLookup("price", feeds.MACRO_CPI)]
    )
    yearly_totals = loans_with_cpi.groupBy("state", "fiscal_year").agg(
        sum_dollars().alias("amount"),
        F.sum(safe_divide("amount", "price")).alias("real_amount"),
        count_if(isnull("price")).alias("unpriced"),
    )
    prior_year_amount = lag_by_periods("real_amount", ["state"], "fiscal_year")
    return yearly_totals.withColumn(
        "real_amount", col("real_amount") * latest_cpi
    ).withColumn("real_growth", safe_divide("real_amount", prior_year_amount) - 1)
