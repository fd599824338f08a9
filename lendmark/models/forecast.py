"""Forecast each state's monthly approvals for a calendar year.

Most states have too few loans per month to estimate their own trend or seasonality. The forecast
is therefore top-down: national volume is modeled from trend, seasonality and economic indicators,
then allocated to states by their share in recent years.
"""

import math
from datetime import date
from statistics import fmean

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    element_at,
    explode,
    isnull,
    least,
    lit,
    log1p,
)

from lendmark import feeds
from lendmark.functions.numbers import null_to_zero, safe_divide, total
from lendmark.functions.periods import month_number, month_sequence
from lendmark.operators.asof import AsOfLookup, join_readings_asof
from lendmark.operators.volume import approval_month
from lendmark.scaling import checkpoint, union_all

ECONOMIC_FEATURES = (
    AsOfLookup("rate", feeds.FUNDS_RATE, 75),
    AsOfLookup("unemployment", feeds.UNEMPLOYMENT),
)

# Half-lives, in months, of the recency weights for the national fit and the state shares.
FIT_HALF_LIFE = 120
SHARE_HALF_LIFE = 48

# A small ridge penalty keeps the fit unique when the history is short or a feature is constant.
SHRINKAGE = 0.002

# Maximum log-scale deviation of a monthly forecast from the prior year's level.
MAX_SWING = 1.0


def monthly_counts(loans: DataFrame) -> DataFrame:
    """Count ``loans`` by project state and approval month."""
    return loans.groupBy("state", approval_month()).agg(count("*").alias("loans"))


def _build_national_features(
    history: DataFrame, observations: DataFrame, year: int
) -> DataFrame:
    """Build one row per month through ``year``, with its ``age`` in months, volume and features."""
    january = lit(date(year, 1, 1))
    december = lit(date(year, 12, 1))
    month_range = history.agg(
        month_sequence(least(F.min("month_start"), january), december).alias("all")
    )
    months = union_all(
        [history, month_range.select(explode("all").alias("month_start"))]
    )
    national = months.groupBy("month_start").agg(total("loans").alias("loans"))

    age = month_number(january) - month_number("month_start")
    features = {"years_ago": age / 12}
    features |= {
        f"month_{month}": F.month("month_start") == month for month in range(1, 13)
    }
    for name in (lookup.name for lookup in ECONOMIC_FEATURES):
        features |= {
            f"{name}_level": null_to_zero(name),
            f"{name}_unknown": isnull(name),
        }
    training_cols = {
        "age": age,
        "label": log1p("loans"),
        "weight": F.pow(0.5, age / FIT_HALF_LIFE),
    }

    past_observations = observations.filter(col("obs_date") < january)
    enriched = join_readings_asof(
        national, "month_start", past_observations, ECONOMIC_FEATURES
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(
        checkpoint(enriched.withColumns(features | training_cols))
    )


def forecast_national_approvals(
    history: DataFrame, observations: DataFrame, year: int
) -> list[float]:
    """Forecast national approvals for each month of the year.

    A log-linear model gives relative monthly factors, calibrated to the prior year's actual total.
    """
    months = _build_national_features(history, observations, year)
    training_months = months.filter(col("age") > 0)
    if training_months.isEmpty():
        return [0.0] * 12
    model = LinearRegression(
        weightCol="weight", regParam=SHRINKAGE, solver="normal"
    ).fit(training_months)
    predictions = model.transform(months.filter(col("age") <= 12))
    rows = sorted(predictions.select("month_start", "loans", "prediction").collect())

    prior_year_rows = rows[:-12]
    baseline = fmean(row.prediction for row in prior_year_rows)
    factors = [
        math.exp(min(max(row.prediction - baseline, -MAX_SWING), MAX_SWING))
        for row in rows
    ]
    level = sum(row.loans for row in prior_year_rows) / sum(factors[:-12])
    return [level * factor for factor in factors[-12:]]


def forecast_approvals(
    counts: DataFrame, observations: DataFrame, states: DataFrame, year: int
) -> DataFrame:
    """Return the actual, forecast and ``year_before`` counts for each state and month of the year.

    Forecasts use only data dated before ``year``. ``counts`` is read several times.
    """
    january = lit(date(year, 1, 1))
    history = counts.filter(col("month_start") < january)
    national = lit(forecast_national_approvals(history, observations, year))

    half_lives = (month_number(january) - month_number("month_start")) / SHARE_HALF_LIFE
    weighted_loans = col("loans") * F.pow(0.5, half_lives)
    state_weights = history.groupBy("state").agg(F.sum(weighted_loans).alias("weight"))
    share = null_to_zero(
        safe_divide("weight", history.agg(F.sum(weighted_loans)).scalar())
    )

    join_keys = ["state", "month_start"]
    prior_year_counts = counts.select(
        "state",
        add_months("month_start", 12).alias("month_start"),
        col("loans").alias("year_before"),
    )
    months = explode(month_sequence(january, add_months(january, 11))).alias(
        "month_start"
    )
    return (
        states.select("state", months)
        .join(state_weights, "state", "left")
        .join(counts, join_keys, "left")
        .join(prior_year_counts, join_keys, "left")
        .select(
            *join_keys,
            null_to_zero("loans").alias("actual"),
            (share * element_at(national, F.month("month_start"))).alias("forecast"),
            null_to_zero("year_before").alias("year_before"),
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing the forecast's total absolute error to a seasonal naive baseline."""
    error, naive_error = (
        F.sum(F.abs(col(prediction) - col("actual")))
        for prediction in ("forecast", "year_before")
    )
    return forecasts.agg(
        total("actual").alias("approvals"),
        error.alias("forecast_error"),
        naive_error.alias("repeat_last_year_error"),
        safe_divide(error, naive_error).alias("error_ratio"),
    )
