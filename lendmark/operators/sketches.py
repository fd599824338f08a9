"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    struct,
    trim,
    when,
    xxhash64,
)

from lendmark import feeds
from lendmark.functions.numbers import null_to_zero, total
from lendmark.operators.loans import FILE_KEY

# HyperLogLog with 2^13 registers has a standard error of about 1.1%.
HLL_PRECISION = 13

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def distinct_borrowers(loans: DataFrame) -> DataFrame:
    """Estimate distinct borrowers (name and ZIP code) by state and sector, with subtotals.

    Each loan is added to one sketch; subtotals merge the sketches instead of rescanning the loans.
    """
    dimensions = ["state", "sector"]
    sketches = (
        loans.filter(col("borrower").isNotNull())
        .groupBy(*dimensions)
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64("borrower", "zip"), HLL_PRECISION).alias(
                "businesses"
            ),
        )
    )
    estimate = least(hll_sketch_estimate(hll_union_agg("businesses")), total("n"))
    return (
        sketches.fillna("(unknown)", subset=dimensions)
        .cube(*dimensions)
        .agg(total("n").alias("loans"), estimate.alias("borrowers"))
        .fillna("(all)", subset=dimensions)
    )


def size_quantiles(loans: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of amounts per program and sector."""
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return loans.groupBy("program", "sector").agg(
        count("*").alias("loans"),
        F.min("amount").alias("smallest"),
        F.max("amount").alias("largest"),
        *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def column_profile(raw_loans: DataFrame) -> DataFrame:
    """Profile each file's core columns: blank count, max length and approximate distinct count.

    All columns are aggregated in a single pass; only the results are unpivoted into rows.
    """

    def profile_column(name: str) -> Column:
        non_blank = when(trim(name) != "", col(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(non_blank.isNull()).alias("blanks"),
            null_to_zero(F.max(length(name))).alias("longest"),
            hll_sketch_estimate(hll_sketch_agg(non_blank, HLL_PRECISION)).alias(
                "n_distinct"
            ),
        )

    profiles = raw_loans.groupBy(*FILE_KEY).agg(
        array(*map(profile_column, feeds.CORE_COLUMNS)).alias("columns")
    )
    return profiles.select(*FILE_KEY, inline("columns")).withColumnRenamed(
        "source", "program"
    )
