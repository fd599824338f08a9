"""Full-history lender and borrower metrics, computed after entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lead,
    percentile,
    when,
)

from lendmark import feeds
from lendmark.functions.numbers import sum_dollars, null_to_zero, safe_divide, total
from lendmark.operators.linking import lender_name_groups, with_business_id
from lendmark.operators.ranking import top_per_key
from lendmark.scaling import checkpoint, join_summary

COHORT_KEY = ("program", "fiscal_year", "sector")


def lender_scorecard(loans: DataFrame) -> DataFrame:
    """Compare each lender's actual charge-offs with those expected for its loan mix.

    A raw rate would penalize lenders that served risky sectors or lent before a recession. Instead,
    each resolved loan gets the charge-off rate of its cohort (program, fiscal year and sector)
    across all lenders. Spelling variants of a lender are grouped under one canonical name.
    """
    status = col("status")
    lender_cohorts = checkpoint(
        loans.filter(isnotnull("lender"))
        .fillna("", subset=["sector"])
        .groupBy("lender", *COHORT_KEY)
        .agg(
            count("*").alias("loans"),
            sum_dollars().alias("amount"),
            count_if(status.isin(feeds.PAID, feeds.CHARGED_OFF)).alias("resolved"),
            count_if(status == feeds.CHARGED_OFF).alias("charged_off"),
        )
    )
    cohort_rates = lender_cohorts.groupBy(*COHORT_KEY).agg(
        safe_divide(total("charged_off"), total("resolved")).alias("rate")
    )
    canonical_names = lender_name_groups(lender_cohorts).select("lender", "canonical")
    scorecards = (
        join_summary(
            join_summary(lender_cohorts, cohort_rates, COHORT_KEY),
            canonical_names,
            ["lender"],
        )
        .groupBy(col("canonical").alias("lender"))
        .agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
            total("loans").alias("loans"),
            sum_dollars().alias("amount"),
            total("resolved").alias("resolved"),
            total("charged_off").alias("charged_off"),
            null_to_zero(F.sum(col("resolved") * col("rate"))).alias("expected"),
        )
    )
    return scorecards.withColumn(
        "relative_risk", safe_divide("charged_off", "expected")
    )


def repeat_borrowing(loans: DataFrame) -> DataFrame:
    """Summarize businesses that borrowed again on a later day, by fiscal year of their first loan.

    Loans are deduplicated to the first per business and day. The window sees only each business's
    first two approval dates, and the exact median comes from a histogram of days between loans,
    whose size is bounded by the date range.
    """
    linked_loans = with_business_id(loans, ["approval_date", "fiscal_year", "lender"])
    first_per_day = top_per_key(
        linked_loans, ["business", "approval_date"], ["program", "row_id"], 1, "place"
    )
    first_two_loans = top_per_key(
        first_per_day, ["business"], ["approval_date"], 2, "visit"
    )
    business_window = Window.partitionBy("business").orderBy("approval_date")
    next_loan_cols = {
        "days": datediff(lead("approval_date").over(business_window), "approval_date"),
        "switches": lead("lender").over(business_window) != col("lender"),
    }
    gap_histogram = (
        first_two_loans.withColumns(next_loan_cols)
        .filter(col("visit") == 1)
        .groupBy("fiscal_year", "days")
        .agg(count("*").alias("n"), count_if("switches").alias("n_switched"))
    )
    repeat_count = total(when(isnotnull("days"), col("n")))
    return gap_histogram.groupBy("fiscal_year").agg(
        total("n").alias("businesses"),
        repeat_count.alias("returned"),
        safe_divide(repeat_count, total("n")).alias("return_rate"),
        total("n_switched").alias("switched_lender"),
        percentile("days", 0.5, col("n")).alias("median_days"),
    )
