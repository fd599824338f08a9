"""Data quality jobs that validate landed files before loading.

If a warehouse is given, single-feed checks write their full report to ``quality/reports/{feed}``.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from lendmark import feeds
from lendmark.operators import arrivals, file_checks, snapshots
from lendmark.plans import reports
from lendmark.plans.defaults import BACKFILL_END, BACKFILL_START, LOAN_AS_OF, RUN_DATE
from lendmark.plans.registry import job
from lendmark.scaling import checkpoint, row_per_value
from lendmark.sources.tables import LandedFileStore, Tables
from lendmark.sources.warehouse import Warehouse

REPORTS = "quality/reports"
VERDICTS = "quality/verdicts"
SUMMARIES = "quality/summaries"
CHECKED_DATES = "quality/checked_dates"


def _sort_by_manifest_order(check_results: DataFrame, *extra_columns: str) -> DataFrame:
    return check_results.select(
        "entity", "ord", *extra_columns, "passed", "message"
    ).orderBy("ord", "entity")


def _write_feed_report(
    check_results: DataFrame, feed: str, warehouse: str | None
) -> DataFrame:
    if warehouse is None:
        return check_results
    wh = Warehouse(check_results.sparkSession, warehouse)
    return wh.write(
        f"{REPORTS}/{feed}", checkpoint(check_results).orderBy("ord", "entity")
    )


@job(
    fails_when="NOT passed",
    report=reports.verdicts(f"{REPORTS}/{feeds.MACRO}", "entries"),
)
def check_macro_series(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Check that each expected macro series landed on the run date, is well-formed and is fresh."""
    tables = Tables(spark, data_dir, store)
    files = tables.landed([run_date], feeds.MACRO).files()
    check_results = file_checks.check_macro(files, tables.manifest(), [run_date])
    return _sort_by_manifest_order(
        _write_feed_report(check_results, feeds.MACRO, warehouse)
    )


@job(
    fails_when="NOT passed",
    report=reports.verdicts(f"{REPORTS}/{feeds.LABOR}", "entries"),
)
def check_labor_series(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Check that each expected labor series landed, is well-formed and has fresh monthly data."""
    tables = Tables(spark, data_dir, store)
    files = tables.landed([run_date], feeds.LABOR).files()
    check_results = file_checks.check_labor(files, tables.manifest(), [run_date])
    return _sort_by_manifest_order(
        _write_feed_report(check_results, feeds.LABOR, warehouse)
    )


@job(
    fails_when="NOT passed",
    report=reports.verdicts(f"{REPORTS}/{feeds.FORMATION}", "entries"),
)
def check_formation_files(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Check that each expected formation file landed, parses as CSV and has enough rows."""
    tables = Tables(spark, data_dir, store)
    files = tables.landed([run_date], feeds.FORMATION).files()
    check_results = file_checks.check_formation(files, tables.manifest(), [run_date])
    return _sort_by_manifest_order(
        _write_feed_report(check_results, feeds.FORMATION, warehouse), "label"
    )


def _loan_verdicts(tables: Tables, run_date: date, as_of: date) -> DataFrame:
    file_profiles = tables.landed([run_date]).outlines()
    return file_checks.check_loans(file_profiles, tables.manifest(), [run_date], as_of)


@job(
    fails_when="NOT file_passed",
    report=reports.verdicts(f"{REPORTS}/{feeds.LOANS}", "files"),
)
def check_loan_files(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    as_of: date = LOAN_AS_OF,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Check each expected loan file for presence, size, readability, row count and core columns."""
    check_results = _loan_verdicts(Tables(spark, data_dir, store), run_date, as_of)
    return (
        _write_feed_report(check_results, feeds.LOANS, warehouse)
        .select("*", posexplode("checks").alias("step", "check"))
        .orderBy("ord", "entity", "step")
        .select("entity", "check.*", col("passed").alias("file_passed"))
    )


@job(fails_when="NOT passed", report=reports.all_rows("file"))
def loan_check_tally(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    as_of: date = LOAN_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Return one row per expected loan file with passed and total check counts and any failures."""
    check_results = _loan_verdicts(Tables(spark, data_dir, store), run_date, as_of)
    return file_checks.summarize_loan_checks(check_results).orderBy("ord", "entity")


def record_verdicts(
    file_store: LandedFileStore,
    manifest: DataFrame,
    wh: Warehouse,
    run_dates: list[date],
    as_of: date,
) -> None:
    """Validate the given dates and overwrite their results before marking them complete."""
    files = file_store.files()
    file_profiles = file_store.outlines()
    check_results = file_checks.check_all_feeds(
        files, file_profiles, manifest, run_dates, as_of
    )
    dates_df = row_per_value(wh.spark, "run_date", run_dates)
    wh.replace_partitions(VERDICTS, check_results, ["run_date"], covering=dates_df)
    wh.replace_partitions(
        CHECKED_DATES, dates_df.withColumn("as_of", lit(as_of)), ["run_date"]
    )


def stored_verdicts(wh: Warehouse) -> DataFrame:
    """Read the stored validation results for all checked dates."""
    return wh.read(VERDICTS, file_checks.VERDICT_SCHEMA)


@job(fails_when="feed = 'all' AND exit_code <> 0", report=reports.all_rows("summary"))
def daily_check_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    as_of: date = LOAN_AS_OF,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Validate all four feeds for one run date and report whether the load can proceed.

    The summary and each entry's result and message are stored in the run date's partition.
    """
    tables = Tables(spark, data_dir, store)
    wh = Warehouse(spark, warehouse)
    record_verdicts(tables.landed([run_date]), tables.manifest(), wh, [run_date], as_of)
    is_run_date = col("run_date") == run_date
    check_results = stored_verdicts(wh).filter(is_run_date)
    summary = file_checks.summarize_verdicts(check_results).withColumn(
        "run_date", lit(run_date)
    )
    wh.replace_partitions(SUMMARIES, summary, ["run_date"])
    return wh.read(SUMMARIES, summary.schema).filter(is_run_date).drop("run_date")


@job(report=reports.counts_by("run_date", "passed"))
def backfill_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
    as_of: date = LOAN_AS_OF,
    days_per_commit: int = 7,
    redo: bool = False,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the daily checks from start to end inclusive, storing the results by date.

    Dates already completed for the same vintage are skipped unless ``redo`` is set. The rest are
    committed in batches of ``days_per_commit``, so an interruption loses at most one batch.
    """
    if start > end or days_per_commit < 1:
        raise ValueError(
            "a backfill needs start <= end and at least one day per commit"
        )
    tables = Tables(spark, data_dir, store)
    wh = Warehouse(spark, warehouse)
    in_range = col("run_date").between(start, end)
    checked = wh.read(CHECKED_DATES, "run_date date, as_of date").filter(in_range)
    completed_dates = {
        row.run_date for row in checked.collect() if row.as_of == as_of and not redo
    }

    run_dates = (start + timedelta(offset) for offset in range((end - start).days + 1))
    pending_dates = [day for day in run_dates if day not in completed_dates]
    for batch_start in range(0, len(pending_dates), days_per_commit):
        batch_dates = pending_dates[batch_start : batch_start + days_per_commit]
        record_verdicts(
            tables.landed(batch_dates), tables.manifest(), wh, batch_dates, as_of
        )

    check_results = stored_verdicts(wh).filter(in_range)
    return check_results.select("run_date", "entity", "feed", "passed", "missing")


@job(report=reports.counts_by("feed", "streak"))
def check_failure_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
    as_of: date = LOAN_AS_OF,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Distinguish persistent from transient check failures for each manifest entry.

    Dates with no results in the warehouse are backfilled first.
    """
    check_results = backfill_checks(
        spark,
        data_dir,
        start=start,
        end=end,
        as_of=as_of,
        store=store,
        warehouse=warehouse,
    )
    return file_checks.failure_streaks(check_results)


@job()
def landed_file_catalog(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Catalog landed files with their parsed keys and sizes, identifying the latest per name."""
    return snapshots.catalog(Tables(spark, data_dir, store).landed().sizes())


@job()
def loan_file_profile(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Profile landed loan files without loading them: size, column/row counts, missing columns."""
    return snapshots.loan_file_profile(
        Tables(spark, data_dir, store).landed().outlines()
    )


@job()
def loan_header_drift(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Detect schema drift in loan files: columns added or removed between consecutive pulls."""
    return snapshots.header_drift(Tables(spark, data_dir, store).landed().outlines())


@job()
def shared_loan_columns(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Classify loan file columns as shared by both programs or program-specific."""
    return snapshots.shared_columns(Tables(spark, data_dir, store).landed().outlines())


@job()
def unexpected_files(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = LOAN_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """List landed files that no check covers: unrecognized keys, other vintages, unknown names."""
    tables = Tables(spark, data_dir, store)
    return arrivals.find_unexpected_arrivals(
        tables.landed().files(), tables.manifest(), as_of
    )


@job()
def snapshot_size_changes(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Flag snapshots identical to the previous pull, or under half or over twice its size."""
    return snapshots.size_changes(Tables(spark, data_dir, store).landed().files())
