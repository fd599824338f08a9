"""Transform the raw loan tables into typed, current loans.

Every file is a full snapshot of its stem's history, so each loan is repeated in every pull. Filter
to one file per stem before aggregating to avoid double counting.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    max_by,
    row_number,
    shiftleft,
    substring,
    unix_date,
    when,
)

from lendmark import feeds
from lendmark.functions.parsing import (
    clean_name,
    clean_text,
    loan_date,
    parse_amount,
    parse_count,
    trimmed_match,
)
from lendmark.functions.periods import fiscal_year
from lendmark.scaling import filter_by_keys, union_all, with_columns_once

FILE_KEY = ("source", "stem", "as_of", "pulled")

# The source has no loan ID, so these columns serve as an approximate natural key.
LOAN_KEY = ("program", "borrower", "zip", "approval_date")

# Loan attributes that can change between vintages.
RESTATED_FIELDS = ("status", "amount", "lender")

_VALID_ROW_FILTER = "amount IS NOT NULL AND approval_date IS NOT NULL"


def require_core_columns(table: str, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if a raw loan table is missing any core column."""
    missing = [name for name in feeds.CORE_COLUMNS if name not in columns]
    if missing:
        raise ValueError(f"{table} lacks core columns: {', '.join(missing)}")


def union_programs(loans_7a: DataFrame, loans_504: DataFrame) -> DataFrame:
    """Union both raw tables, keeping all columns and recording each row's program in ``source``."""
    tables = {feeds.PROGRAM_7A: loans_7a, feeds.PROGRAM_504: loans_504}
    return union_all(
        df.select(lit(program).alias("source"), "*") for program, df in tables.items()
    )


def select_core_columns(raw: DataFrame) -> DataFrame:
    """Project the unioned rows to their lineage columns and the columns both programs require."""
    return raw.select(*FILE_KEY, "row_id", *feeds.CORE_COLUMNS)


def rank_files_by_recency(
    raw: DataFrame, within: Sequence[str] = ("source", "stem")
) -> DataFrame:
    """Rank the files in the unioned raw rows; ``recency`` is 1 for the latest ``within`` a group."""
    recency_window = Window.partitionBy(*within).orderBy(desc("as_of"), desc("pulled"))
    return (
        raw.select(*FILE_KEY)
        .distinct()
        .withColumn("recency", row_number().over(recency_window))
    )


def filter_by_file_recency(
    raw: DataFrame, ranked_files: DataFrame, recency: int = 1
) -> DataFrame:
    """Filter to files with the given recency rank, pruning other files from the scan if possible."""
    return filter_by_keys(
        raw, ranked_files.filter(col("recency") == recency).select(*FILE_KEY)
    )


def current_files(raw: DataFrame) -> DataFrame:
    """Return the latest file for each stem, by as-of date and then pull date.

    Both dates are packed into one bigint, since ordering by a struct would sort the raw rows.
    """
    recency_key = shiftleft(unix_date("as_of").cast("bigint"), 32) + unix_date("pulled")
    return raw.groupBy("source", "stem").agg(
        F.max("as_of").alias("as_of"), max_by("pulled", recency_key).alias("pulled")
    )


def current_rows(raw: DataFrame) -> DataFrame:
    """Filter to each stem's latest file, pruning older files from the scan if possible."""
    return filter_by_keys(raw, current_files(raw))


@cache
def _required_typed_columns() -> dict[str, Column]:
    return {
        "amount": parse_amount("grossapproval"),
        "approval_date": loan_date("approvaldate"),
    }


@cache
def _typed_columns() -> tuple[Column, ...]:
    """Build the typed loan columns.

    Cached because nearly every job uses them and building each expression calls into the JVM.
    """
    naics = trimmed_match("naicscode", r"\d{6}")
    return (
        col("source").alias("program"),
        col("row_id"),
        col("stem"),
        clean_name("borrname").alias("borrower"),
        clean_name("borrstreet").alias("street"),
        clean_text("borrzip").alias("zip"),
        clean_name("borrstate").alias("borrower_state"),
        clean_name("projectstate").alias("state"),
        clean_name("projectcounty").alias("county"),
        clean_name(coalesce("bankname", "cdcname")).alias("lender"),
        clean_name("businesstype").alias("business_type"),
        clean_name("loanstatus").alias("status"),
        col("amount"),
        col("approval_date"),
        loan_date("firstdisbursementdate").alias("disbursement_date"),
        fiscal_year("approval_date").alias("fiscal_year"),
        naics.alias("naics"),
        substring(naics, 1, 2).alias("sector"),
        parse_count("jobssupported", 6).alias("jobs"),
    )


def clean_loans(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and normalize the unioned raw rows, excluding those returned by :func:`rejected_rows`.

    Rows are not deduplicated, since identical rows may be distinct loans. ``keep`` lists raw columns
    to pass through unchanged.
    """
    return (
        with_columns_once(raw, _required_typed_columns())
        .filter(_VALID_ROW_FILTER)
        .select(*_typed_columns(), *keep)
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return rows with a missing or invalid amount or approval date, with the reason and raw values."""
    reason = (
        when(clean_text("grossapproval").isNull(), "amount_missing")
        .when(col("amount").isNull(), "amount_invalid")
        .when(clean_text("approvaldate").isNull(), "date_missing")
        .otherwise("date_invalid")
    )
    invalid_rows = with_columns_once(raw, _required_typed_columns()).filter(
        f"NOT ({_VALID_ROW_FILTER})"
    )
    return invalid_rows.select(
        col("source").alias("program"),
        "row_id",
        "stem",
        reason.alias("reason"),
        "grossapproval",
        "approvaldate",
    )
