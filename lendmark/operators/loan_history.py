"""Track loan changes across quarterly file vintages."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from lendmark.functions.numbers import safe_divide
from lendmark.operators.loans import (
    LOAN_KEY,
    RESTATED_FIELDS,
    clean_loans,
    rank_files_by_recency,
    filter_by_file_recency,
)
from lendmark.operators.ranking import latest_per_key
from lendmark.operators.volume import aggregate_volume
from lendmark.scaling import checkpoint, order_keys_for_sort

# Deduplication order: the row that sorts highest on these columns is the loan's current record.
RECORD_ORDER = ("as_of", "pulled", "row_id")


def loan_records(raw: DataFrame) -> DataFrame:
    """Convert the valid raw rows of all files into loan records."""
    records = clean_loans(raw, keep=["as_of", "pulled"])
    return records.select(
        *LOAN_KEY, "row_id", "as_of", "pulled", "amount", "lender", "status"
    )


def newest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each loan; vintage takes precedence over pull date."""
    return latest_per_key(records, LOAN_KEY, RECORD_ORDER)


def vintage_changes(raw: DataFrame) -> DataFrame:
    """Return the loans added, removed or changed between each stem's two latest files.

    The files are compared in one aggregation, which treats null keys as equal and combines map-side.
    """
    files = checkpoint(rank_files_by_recency(raw))
    combined = filter_by_file_recency(raw, files, 1).withColumn("is_new", lit(True))
    combined = combined.unionByName(
        filter_by_file_recency(raw, files, 2).withColumn("is_new", lit(False))
    )
    version = struct("row_id", struct(*RESTATED_FIELDS).alias("facts"))
    key_columns = ["program", "stem", "borrower", "zip", "approval_date"]
    version_pairs = (
        clean_loans(combined, keep=["is_new"])
        .groupBy(*order_keys_for_sort(key_columns))
        .agg(
            F.max(when(~col("is_new"), version))["facts"].alias("old"),
            F.max(when(col("is_new"), version))["facts"].alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return version_pairs.filter(~old.eqNullSafe(new)).select(
        *key_columns,
        change_type.alias("change"),
        *[
            col(f"{side}.{field}").alias(f"{side}_{field}")
            for field in ("amount", "status", "lender")
            for side in ("old", "new")
        ],
    )


def _loan_vintage_window() -> WindowSpec:
    return Window.partitionBy(*order_keys_for_sort(LOAN_KEY)).orderBy("as_of")


def with_previous_version(raw: DataFrame) -> DataFrame:
    """Return one row per loan and vintage, with the previous version in the ``before`` struct.

    Loans are first deduplicated within each vintage to bound the window partition size.
    """
    ranked_files = rank_files_by_recency(raw, within=["source", "stem", "as_of"])
    records = loan_records(filter_by_file_recency(raw, ranked_files))
    versions = latest_per_key(records, ["as_of", *LOAN_KEY], ["row_id"])
    previous = lag(struct("as_of", *RESTATED_FIELDS)).over(_loan_vintage_window())
    full_window = _loan_vintage_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return versions.withColumns(
        {"before": previous, "final_vintage": F.max("as_of").over(full_window)}
    )


def status_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each loan's status, amount and lender across vintages."""
    current, previous = (
        struct(*[f"{prefix}{name}" for name in RESTATED_FIELDS])
        for prefix in ("", "before.")
    )
    interval_starts = versions.filter(isnull("before") | ~current.eqNullSafe(previous))
    valid_to, last_seen = (
        lead(name).over(_loan_vintage_window()) for name in ("as_of", "before.as_of")
    )
    return interval_starts.select(
        *LOAN_KEY,
        col("as_of").alias("valid_from"),
        valid_to.alias("valid_to"),
        coalesce(last_seen, "final_vintage").alias("last_seen"),
        *RESTATED_FIELDS,
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    """Aggregate loan volume by program, vintage and status transition, including unchanged statuses.

    ``roll_rate`` is the transition's share of loans with the same program, vintage and previous status.
    """
    cohort_key = ["program", "as_of", "previous_status"]
    with_previous_status = versions.withColumn("previous_status", col("before.status"))
    transitions = aggregate_volume(
        with_previous_status.filter(isnotnull("before")), *cohort_key, "status"
    )
    cohort_size = F.sum("loans").over(Window.partitionBy(*cohort_key))
    return transitions.withColumn("roll_rate", safe_divide("loans", cohort_size))


def lender_transfers(versions: DataFrame) -> DataFrame:
    """Aggregate the loans whose lender changed, by vintage, previous lender and new lender."""
    transfers = versions.filter(col("lender") != col("before.lender"))
    return aggregate_volume(
        transfers, "as_of", col("before.lender").alias("previous_lender"), "lender"
    )
