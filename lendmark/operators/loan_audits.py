"""Data quality rules for staged loans, covering what file-level checks cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, min_by, when

from lendmark import feeds
from lendmark.functions.numbers import sum_dollars
from lendmark.functions.parsing import clean_text, parse_amount, parse_count
from lendmark.operators.constraints import Accepted, InRange, KnownIn, NotNull, Unique
from lendmark.operators.loans import LOAN_KEY

MAX_TERM_MONTHS = 360

STANDARD_CONSTRAINTS = (
    NotNull("borrower_not_null", "borrower"),
    NotNull("lender_not_null", "lender"),
    NotNull("naics_not_null", "naics"),
    NotNull("state_not_null", "state"),
    Accepted("status_accepted", "status", feeds.LOAN_STATUSES),
    Accepted("business_type_accepted", "business_type", feeds.BUSINESS_TYPES),
    InRange("amount_range", "amount", low=1, high=10_000_000),
    InRange("jobs_range", "jobs", high=10_000),
    KnownIn("state_known", ("state",), "state_regions"),
    KnownIn("county_known", ("state", "county"), "county_metros"),
    Unique("key_unique", ("borrower", "zip", "approval_date")),
)

# Raw columns that must be retained on the loans to evaluate the program rules.
PROGRAM_RULE_COLUMNS = (
    "terminmonths",
    "guaranteedapproval",
    "revolverstatus",
    "thirdpartylender",
    "thirdpartydollars",
)


def program_rule_violations(loans: DataFrame) -> DataFrame:
    """Return one row per loan and violated business rule; null comparisons are not violations."""
    is_7a, is_504 = (col("program") == program for program in feeds.PROGRAMS)
    is_valid_term = (
        parse_count("terminmonths", 3).between(1, MAX_TERM_MONTHS).eqNullSafe(True)
    )
    has_third_party_funding = parse_amount("thirdpartydollars") > 0
    rules = {
        "disbursed_before_approval": col("disbursement_date") < col("approval_date"),
        "term_invalid": clean_text("terminmonths").isNotNull() & ~is_valid_term,
        "guarantee_above_amount": is_7a
        & (parse_amount("guaranteedapproval") > col("amount")),
        "revolver_invalid": is_7a & ~clean_text("revolverstatus").isin("0", "1"),
        "third_party_missing": (
            is_504 & has_third_party_funding & clean_text("thirdpartylender").isNull()
        ),
    }
    violated_rule = explode(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    rule_results = loans.select(
        "program", "row_id", violated_rule.alias("rule"), "stem"
    )
    return rule_results.filter(col("rule").isNotNull())


def fiscal_slices(loans: DataFrame) -> DataFrame:
    """Derive each loan's expected file stem from its program and fiscal year, and flag mismatches."""
    year = col("fiscal_year")
    slice_exprs = []
    for program, stem, first_year, last_year in feeds.FISCAL_SLICES:
        in_range = (
            year.between(first_year, last_year) if last_year else year >= first_year
        )
        slice_exprs.append(when((col("program") == program) & in_range, stem))
    with_slice = loans.select(
        "program", "row_id", "stem", year, coalesce(*slice_exprs).alias("slice")
    )
    return with_slice.withColumn("misfiled", ~col("slice").eqNullSafe(col("stem")))


def duplicate_keys(loans: DataFrame) -> DataFrame:
    """Return one row per duplicate loan key, with the total amount in excess of its first row."""
    per_amount = (
        loans.dropna(subset=["borrower", "zip"])
        .groupBy(*LOAN_KEY, "amount")
        .agg(
            count("*").alias("n"),
            sum_dollars().alias("subtotal"),
            F.min("row_id").alias("first"),
        )
    )
    excess_amount = sum_dollars("subtotal") - min_by("amount", "first")
    per_key = per_amount.groupBy(*LOAN_KEY).agg(
        F.sum("n").alias("loans"),
        count("*").alias("amounts"),
        F.min("first").alias("first_row_id"),
        excess_amount.cast("decimal(28,2)").alias("excess_amount"),
    )
    return per_key.filter(col("loans") > 1)
