"""Loan funding and outcomes by industry and geography.

Each report pre-aggregates loans by a key of bounded cardinality (at most a million six-digit codes
and a hundred sectors), then derives shares, subtotals and ranks from those aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    left,
    lit,
    percentile,
    struct,
    substring,
    when,
)

from lendmark import feeds
from lendmark.functions import ColumnOrName
from lendmark.functions.numbers import sum_dollars, safe_divide, total
from lendmark.functions.parsing import clean_text
from lendmark.operators.geography import with_region
from lendmark.operators.ranking import top_overall
from lendmark.scaling import checkpoint, row_per_value, union_all

CODE_LENGTHS = (2, 3, 4, 5, 6)
ALL_INDUSTRIES = "ALL"
UNKNOWN_INDUSTRY = "UNKNOWN"


def code_prefixes(naics: ColumnOrName) -> Column:
    """Return an array of NAICS prefixes, from the two-digit sector to the full six-digit code."""
    return array(*[substring(naics, 1, length) for length in CODE_LENGTHS])


def aggregate_funding(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate loans, amount and jobs by key. Accepts loan-level rows or its own output."""
    loan_count = total("loans") if "loans" in df.columns else count("*")
    return df.groupBy(*keys).agg(
        loan_count.alias("loans"),
        sum_dollars().alias("amount"),
        total("jobs").alias("jobs"),
    )


def funding_by_region(loans: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate funding by region and sector, with each sector's share of its region."""
    by_state = aggregate_funding(loans, "state", "sector")
    region_total = F.sum("amount").over(Window.partitionBy("region"))
    return aggregate_funding(
        with_region(by_state, states), "region", "sector"
    ).withColumns(
        {
            "mean_amount": safe_divide("amount", "loans"),
            "region_share": safe_divide("amount", region_total),
        }
    )


def hierarchy_rollup(loans: DataFrame) -> DataFrame:
    """Roll up funding to every NAICS level; each parent row equals the sum of its children."""
    unknown = lit([UNKNOWN_INDUSTRY])
    rollup_codes = when(isnull("naics"), unknown).otherwise(code_prefixes("naics"))
    exploded = aggregate_funding(loans, "naics").withColumn(
        "code", explode(array_append(rollup_codes, ALL_INDUSTRIES))
    )
    root = row_per_value(loans.sparkSession, "code", [ALL_INDUSTRIES])
    code = col("code")
    length = when(code == ALL_INDUSTRIES, 0).when(code == UNKNOWN_INDUSTRY, 2)
    length = length.otherwise(F.length(code))
    parent = when(length == 2, ALL_INDUSTRIES).when(length > 2, left(code, length - 1))
    return aggregate_funding(union_all([exploded, root]), "code").select(
        code,
        length.alias("code_length"),
        parent.alias("parent"),
        "loans",
        "amount",
        "jobs",
    )


def top_funded_industries(loans: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` industries by loan amount. Requires a ``naicsdescription`` column."""
    loans_with_naics = loans.filter(col("naics").isNotNull())
    by_description = aggregate_funding(
        loans_with_naics, "naics", clean_text("naicsdescription").alias("text")
    )
    frequency_order = when(isnotnull("text"), struct(-col("loans"), "text"))
    industries = checkpoint(
        by_description.groupBy("naics").agg(
            F.min(frequency_order)["text"].alias("description"),
            total("loans").alias("loans"),
            sum_dollars().alias("amount"),
        )
    )
    share = safe_divide("amount", industries.agg(F.sum("amount")).scalar())
    top_industries = top_overall(
        industries, [desc("amount"), "naics"], k, "industry_rank"
    )
    return top_industries.select(
        "industry_rank", *industries.columns, share.alias("share")
    )


def location_quotients(loans: DataFrame, states: DataFrame) -> DataFrame:
    """Divide each sector's share of lending in each known state by its national share."""
    by_state = loans.filter(col("sector").isNotNull()).groupBy("state", "sector")
    amounts = checkpoint(
        by_state.agg(sum_dollars().alias("amount")).join(states, "state", "left_semi")
    )
    state_total, sector_total = (
        F.sum("amount").over(Window.partitionBy(key)) for key in ("state", "sector")
    )
    shares = amounts.withColumns(
        {
            "state_share": safe_divide("amount", state_total),
            "national_share": safe_divide(
                sector_total, amounts.agg(F.sum("amount")).scalar()
            ),
        }
    )
    return shares.withColumn("quotient", safe_divide("state_share", "national_share"))


def cohort_outcomes(loans: DataFrame) -> DataFrame:
    """Compute charge-offs and median days to first disbursement by program, fiscal year and sector.

    The median is exact. It uses a frequency table of days, whose size is bounded by the date range.
    """
    cohort_key = ["program", "fiscal_year", "sector"]
    lag_days = datediff("disbursement_date", "approval_date")
    is_charged_off = col("status") == feeds.CHARGED_OFF
    by_lag = loans.groupBy(
        *cohort_key, when(lag_days >= 0, lag_days).alias("days")
    ).agg(
        count("*").alias("n"),
        count_if(is_charged_off | (col("status") == feeds.PAID)).alias("n_resolved"),
        count_if(is_charged_off).alias("n_lost"),
        sum_dollars(when(is_charged_off, col("amount"))).alias("lost"),
    )
    return by_lag.groupBy(*cohort_key).agg(
        total("n").alias("loans"),
        total("n_resolved").alias("resolved"),
        total("n_lost").alias("charged_off"),
        safe_divide(total("n_lost"), total("n_resolved")).alias("chargeoff_rate"),
        sum_dollars("lost").alias("charged_off_amount"),
        percentile("days", 0.5, col("n")).alias("median_days"),
    )
