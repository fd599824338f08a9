"""Jobs that land extractor responses as dated snapshots and audit extractor runs.

Snapshots are written by object key to the location that validation and load jobs read: as files
under ``store`` if set, otherwise to the ``landed_files`` table in the ``target`` directory
(default: ``tables`` in the warehouse). Landing an existing key overwrites its file and leaves other
dates and vintages unchanged. Set ``runs`` to read only the responses from those extractor runs.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from lendmark import feeds
from lendmark.functions.numbers import bytes_to_mb
from lendmark.operators import landing
from lendmark.plans import defaults, quality, reports
from lendmark.plans.registry import Report, job
from lendmark.scaling import checkpoint, run_concurrently, union_all
from lendmark.sources.tables import LandedFileStore, Tables
from lendmark.sources.warehouse import Warehouse

LABOR_MESSAGES = "landing/labor_messages"
LABOR_MISSING = "landing/labor_missing"

_FAILED_FILTER = f"outcome = '{landing.FAILED}'"
_ERROR_FILTER = "severity = 'error'"

# Feeds where each response maps to one snapshot and one outcome.
_UNBATCHED_FEEDS = (feeds.MACRO, feeds.FORMATION, feeds.LOANS)


def _read_responses(
    spark: SparkSession, data_dir: str, runs: Sequence[int] = ()
) -> DataFrame:
    responses = Tables(spark, data_dir).read("source_responses")
    return responses.filter(col("run_id").isin(*runs)) if runs else responses


def _resolve_destination(
    house: Warehouse,
    target: str | None,
    store: str | None,
    pull_dates: Sequence[date] = (),
) -> LandedFileStore:
    return Tables(house.spark, target or house.path(defaults.TARGET), store).landed(
        pull_dates
    )


def _outcomes_table(feed: str) -> str:
    return f"landing/{feed}_outcomes"


def _failure_report(feed: str) -> Report:
    """Build a report of a feed's failed attempts in request order."""
    return reports.table_rows(
        "failed", _outcomes_table(feed), "response_id", where=_FAILED_FILTER
    )


def _outcome_report(feed: str) -> Report:
    return reports.combined(_failure_report(feed), reports.counts_by("outcome"))


@job(fails_when=_FAILED_FILTER, report=_outcome_report(feeds.MACRO))
def land_macro_series(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[int] = (),
    target: str | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Store one JSON snapshot per macro series and day; a run stops at its first error."""
    responses = _read_responses(spark, data_dir, runs)
    wh = Warehouse(spark, warehouse)
    outcomes = wh.write(_outcomes_table(feeds.MACRO), landing.macro_outcomes(responses))
    _resolve_destination(wh, target, store).put(
        landing.macro_snapshots(responses, outcomes)
    )
    return outcomes


@job(
    report=reports.combined(
        reports.table_rows("message", LABOR_MESSAGES, "response_id", "position"),
        reports.table_rows("not delivered", LABOR_MISSING, "pulled", "ord"),
    )
)
def land_labor_series(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[int] = (),
    target: str | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Split the accepted labor batches into one JSON snapshot per expected series and day.

    Rejected batches, warnings and missing series are recorded but do not fail the job.
    """
    wh = Warehouse(spark, warehouse)
    manifest = Tables(spark, data_dir).manifest()
    batches = checkpoint(
        landing.parse_labor_batches(_read_responses(spark, data_dir, runs))
    )
    snapshots = checkpoint(landing.labor_snapshots(batches, manifest))
    files = snapshots.withColumnRenamed("extracted_at", "landed_at")
    run_concurrently(
        spark,
        lambda: _resolve_destination(wh, target, store).put(files),
        lambda: wh.write(LABOR_MESSAGES, landing.labor_messages(batches)),
        lambda: wh.write(
            LABOR_MISSING, landing.missing_labor_series(batches, manifest)
        ),
    )
    return snapshots.drop("body")


def _land_downloads(
    responses: DataFrame, feed: str, house: Warehouse, destination: LandedFileStore
) -> DataFrame:
    outcomes = house.write(
        _outcomes_table(feed), landing.download_outcomes(responses, feed)
    )
    destination.put(landing.landed_responses(responses, feed, outcomes))
    return outcomes


@job(fails_when=_FAILED_FILTER, report=_outcome_report(feeds.FORMATION))
def land_formation_files(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[int] = (),
    target: str | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Store the downloaded formation files byte for byte, continuing past failed downloads."""
    responses = _read_responses(spark, data_dir, runs)
    wh = Warehouse(spark, warehouse)
    return _land_downloads(
        responses, feeds.FORMATION, wh, _resolve_destination(wh, target, store)
    )


@job(fails_when=_FAILED_FILTER, report=_outcome_report(feeds.LOANS))
def land_loan_files(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[int] = (),
    target: str | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Store the downloaded loan files and the data dictionary by program, vintage and pull date."""
    responses = _read_responses(spark, data_dir, runs)
    wh = Warehouse(spark, warehouse)
    outcomes = _land_downloads(
        responses, feeds.LOANS, wh, _resolve_destination(wh, target, store)
    )
    size_mb = bytes_to_mb("n_bytes").alias("size_mb")
    return outcomes.select(
        "response_id", "outcome", "object_key", size_mb, "sha256", "run_ok"
    )


def _record_outcomes_and_get_snapshots(
    responses: DataFrame, manifest: DataFrame, house: Warehouse, feed: str
) -> DataFrame:
    """Record a feed's response outcomes and return the snapshots to land."""
    if feed == feeds.LABOR:
        batches = checkpoint(landing.parse_labor_batches(responses))
        house.write(LABOR_MESSAGES, landing.labor_messages(batches))
        snapshots = checkpoint(landing.labor_snapshots(batches, manifest))
        snapshots = snapshots.withColumnRenamed("extracted_at", "landed_at")
    elif feed == feeds.MACRO:
        outcomes = house.write(_outcomes_table(feed), landing.macro_outcomes(responses))
        snapshots = landing.macro_snapshots(responses, outcomes)
    else:
        outcomes = house.write(
            _outcomes_table(feed), landing.download_outcomes(responses, feed)
        )
        snapshots = landing.landed_responses(responses, feed, outcomes)
    return snapshots.select("response_id", "object_key", "landed_at", "body")


def _any_download_failed(_: DataFrame, house: Warehouse) -> bool:
    failures = [
        house.read(_outcomes_table(feed)).filter(_FAILED_FILTER)
        for feed in _UNBATCHED_FEEDS
    ]
    return not union_all(
        [*failures, house.read(LABOR_MESSAGES).filter(_ERROR_FILTER)]
    ).isEmpty()


@job(
    fails_when="NOT passed",
    fails_if=_any_download_failed,
    report=reports.combined(
        *map(_failure_report, _UNBATCHED_FEEDS),
        reports.table_rows("message", LABOR_MESSAGES, "response_id", "position"),
        reports.counts_by("run_date", "feed", "passed"),
    ),
)
def land_and_check_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = defaults.LOAN_AS_OF,
    runs: Sequence[int] = (),
    target: str | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Land all four feeds, validate the snapshots, and link each result to its source response.

    Validates every date on which a response was received and stores the results by date.
    """
    responses = _read_responses(spark, data_dir, runs)
    wh = Warehouse(spark, warehouse)
    manifest = Tables(spark, data_dir).manifest()
    process_feed = partial(_record_outcomes_and_get_snapshots, responses, manifest, wh)
    snapshots = union_all(
        run_concurrently(spark, *[partial(process_feed, feed) for feed in feeds.FEEDS])
    )
    _resolve_destination(wh, target, store).put(snapshots)

    run_dates = sorted(
        day for (day,) in responses.select(to_date("received_at")).distinct().collect()
    )
    if run_dates:
        quality.record_verdicts(
            _resolve_destination(wh, target, store, run_dates),
            manifest,
            wh,
            run_dates,
            as_of,
        )
    check_results = quality.stored_verdicts(wh).filter(col("run_date").isin(run_dates))
    joined = check_results.join(
        snapshots.select("object_key", "response_id"), "object_key", "left"
    )
    return joined.select(
        "run_date", "entity", "feed", "response_id", "passed", "message"
    )


@job()
def labor_response_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all labor batch errors and warnings to surface truncated responses."""
    return landing.labor_messages(
        landing.parse_labor_batches(_read_responses(spark, data_dir))
    )


@job()
def missing_labor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected labor series missing from the accepted batches for each pull date."""
    batches = landing.parse_labor_batches(_read_responses(spark, data_dir))
    return landing.missing_labor_series(batches, Tables(spark, data_dir).manifest())


@job()
def pull_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the attempts, failures and final status of each file extractor run."""
    return landing.summarize_runs(_read_responses(spark, data_dir))
