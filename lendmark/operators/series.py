"""Analyses of staged time series.

A staged series has at most one row per day from 1900 to 2099, regardless of the number of source
payloads, so a window partitioned by series is bounded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    max_by,
    percentile,
    struct,
    when,
)

from lendmark import feeds
from lendmark.functions.numbers import safe_divide, total
from lendmark.functions.periods import month_number, month_sequence, period_start
from lendmark.operators.observations import SERIES_KEY


def _drop_null_values(observations: DataFrame) -> DataFrame:
    return observations.filter(col("value").isNotNull())


def _month() -> Column:
    return period_start("obs_date", "month").alias("month")


def latest_readings(observations: DataFrame) -> DataFrame:
    """Return each series' observation counts, date range and latest non-null value."""
    value_date = when(col("value").isNotNull(), col("obs_date"))
    return observations.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_obs"),
        count("value").alias("n_values"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.max(value_date).alias("value_date"),
        max_by("value", value_date).alias("latest_value"),
    )


def changes(observations: DataFrame) -> DataFrame:
    """Compute the absolute and relative change between consecutive non-null values per series."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("obs_date")
    previous_value = lag("value").over(series_window)
    change = col("value") - previous_value
    return _drop_null_values(observations).select(
        *SERIES_KEY,
        "obs_date",
        "value",
        lag("obs_date").over(series_window).alias("previous_date"),
        change.alias("change"),
        safe_divide(change, F.abs(previous_value)).alias("relative_change"),
    )


def monthly_grid(observations: DataFrame) -> DataFrame:
    """Resample each series to its last non-null value per month, forward-filling gaps."""
    monthly_values = (
        _drop_null_values(observations)
        .groupBy(*SERIES_KEY, _month())
        .agg(
            max_by("value", "obs_date").alias("value"),
            F.max("obs_date").alias("source_date"),
            count("*").alias("n_obs"),
        )
    )
    next_month = lead("month").over(Window.partitionBy(*SERIES_KEY).orderBy("month"))
    fill_ranges = monthly_values.withColumn(
        "through", coalesce(add_months(next_month, -1), "month")
    )
    is_filled = col("month_start") > col("month")
    return fill_ranges.withColumn(
        "month_start", explode(month_sequence("month", "through"))
    ).select(
        *SERIES_KEY,
        "month_start",
        "value",
        "source_date",
        when(is_filled, 0).otherwise(col("n_obs")).alias("n_obs"),
        is_filled.alias("filled"),
    )


def find_gaps(observations: DataFrame) -> DataFrame:
    """Find gaps in each series, inferring its frequency from the smallest step between months."""
    months = _drop_null_values(observations).select(*SERIES_KEY, _month()).distinct()
    series_window = Window.partitionBy(*SERIES_KEY)
    distance = col("distance")
    step = col("step_months")
    return (
        months.withColumn(
            "month_after", lead("month").over(series_window.orderBy("month"))
        )
        .withColumn("distance", month_number("month_after") - month_number("month"))
        .withColumn("step_months", F.min(distance).over(series_window))
        .filter(distance > step)
        .select(
            *SERIES_KEY,
            col("month").alias("month_before"),
            "month_after",
            "step_months",
            (ceil(distance / step) - 1).cast("int").alias("missing_periods"),
        )
    )


def _join_manifest_entries(series_stats: DataFrame, manifest: DataFrame) -> DataFrame:
    entries = manifest.filter(col("feed").isin(feeds.MACRO, feeds.LABOR))
    entity_stats = series_stats.withColumnRenamed("series_id", "entity")
    return entries.join(entity_stats, ["entity", "feed"], "left")


def publication_lags(payload_ages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Summarize each expected series' age at pull time and count ``max_age_days`` breaches."""
    histogram = payload_ages.groupBy(*SERIES_KEY, "age_days").agg(
        count("age_days").alias("n")
    )
    is_stale = col("age_days") > col("max_age_days")
    return (
        _join_manifest_entries(histogram, manifest)
        .groupBy("entity", "feed", "max_age_days")
        .agg(
            total("n").alias("pulls"),
            F.min("age_days").alias("least_age"),
            percentile("age_days", 0.5, col("n")).alias("median_age"),
            F.max("age_days").alias("greatest_age"),
            total(when(is_stale, col("n"))).alias("breaches"),
        )
    )


def latest_payloads(payload_ages: DataFrame) -> DataFrame:
    """Return the latest payload per series. Uses an aggregation, so it also supports streaming."""
    latest = F.max(struct("pulled", "payload_id", "latest_date", "age_days")).alias(
        "newest"
    )
    return payload_ages.groupBy(*SERIES_KEY).agg(latest).select(*SERIES_KEY, "newest.*")


def freshness_status(latest: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify each expected series as missing, empty, stale or fresh by its latest payload."""
    freshness = (
        when(col("pulled").isNull(), "missing")
        .when(col("latest_date").isNull(), "empty")
        .when(col("age_days") > col("max_age_days"), "stale")
        .otherwise("fresh")
    )
    return _join_manifest_entries(latest, manifest).select(
        "entity",
        "feed",
        "pulled",
        "latest_date",
        "age_days",
        freshness.alias("freshness"),
    )
