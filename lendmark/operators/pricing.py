"""Loan pricing metrics, based on columns that only the 7(a) program reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from lendmark import feeds
from lendmark.functions.numbers import sum_dollars, safe_divide
from lendmark.functions.parsing import parse_amount, parse_reading
from lendmark.operators.asof import AsOfLookup, join_readings_asof

# Raw columns required in the loans input.
RAW_COLUMNS = ("initialinterestrate", "guaranteedapproval")

# Inclusive upper bound of each size class, in dollars; all larger loans are "large".
SIZE_CLASSES = {"micro": 50_000, "small": 350_000, "medium": 1_000_000}


def loan_pricing(loans: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute mean rate, mean funds rate spread and guaranteed share by fiscal year and size class.

    Only loans with a rate above 0 are included. The share excludes loans with a null guarantee.
    """
    rate = parse_reading("initialinterestrate")
    guaranteed_amount = parse_amount("guaranteedapproval")
    size_class_cases = [
        when(col("amount") <= limit, name) for name, limit in SIZE_CLASSES.items()
    ]
    rate_lookups = [AsOfLookup("funds_rate", feeds.FUNDS_RATE)]
    amount_if_guaranteed = when(guaranteed_amount.isNotNull(), col("amount"))
    return (
        join_readings_asof(
            loans.filter(rate > 0), "approval_date", observations, rate_lookups
        )
        .groupBy(
            "fiscal_year", coalesce(*size_class_cases, lit("large")).alias("size_class")
        )
        .agg(
            count("*").alias("loans"),
            sum_dollars().alias("amount"),
            avg(rate.cast("double")).alias("mean_rate"),
            avg((rate - col("funds_rate")).cast("double")).alias("mean_spread"),
            safe_divide(F.sum(guaranteed_amount), F.sum(amount_if_guaranteed)).alias(
                "guaranteed_share"
            ),
        )
    )
