"""Streaming pipeline that keeps a monthly mart by state up to date as files arrive.

Each batch loads, validates and stages only its own files, into its own partitions under ``live/``,
and aggregates each loan file by state and month. The mart is rebuilt from those aggregates rather
than from individual loans, so a newer file supersedes an older one without rewriting staged rows.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, last_day, lit

from lendmark import feeds
from lendmark.functions.keys import extract_vintage
from lendmark.functions.parsing import iso_date, parse_count, parse_reading
from lendmark.functions.periods import period_start
from lendmark.operators import file_checks, formation, loans, observations, raw_tables
from lendmark.operators.asof import AsOfLookup, join_readings_asof
from lendmark.operators.ranking import latest_per_key
from lendmark.operators.volume import roll_up_volumes, approval_month, aggregate_volume
from lendmark.plans import reports
from lendmark.plans.registry import job
from lendmark.scaling import run_concurrently
from lendmark.sources.csv_bodies import summarize_files
from lendmark.sources.tables import Tables
from lendmark.sources.warehouse import Warehouse
from lendmark.streaming import ingest
from lendmark.streaming.runner import run_stream

LAYERS_DIR = "live"
STATE_MONTHS = "marts/state_months"

VALIDATION_RESULTS = "verdicts"
LOANS = "staged/loans"
LOAN_REJECTS = "staged/loan_rejects"
VOLUMES = "staged/volumes"
ITEMS = "staged/series_items"
WEEKS = "staged/weeks"
WEEK_REJECTS = "staged/week_rejects"

# Broadcast up to this many rejected file keys; use a shuffle join above that.
MAX_BROADCAST_KEYS = 500_000

_READINGS = (
    AsOfLookup("funds_rate", feeds.FUNDS_RATE),
    AsOfLookup("unemployment", feeds.LABOR_UNEMPLOYMENT),
)
_FILE_KEY = ["object_key", "batch_id"]
_STATE_MONTH_KEY = ["borrower_state", "month_start"]
_SCHEMAS = {
    VALIDATION_RESULTS: "run_date date, feed string, entity string, passed boolean",
    VOLUMES: "borrower_state string, month_start date, loans bigint, amount decimal(28,2)",
    ITEMS: "feed string, series_id string, obs_date date, value decimal(18,6), position int",
    WEEKS: "geo_level string, geo string, week_year int, week_no int, applications string",
}


def _stored(layers: Warehouse, name: str) -> DataFrame:
    return layers.read(name, f"object_key string, batch_id int, {_SCHEMAS[name]}")


def _stage_loans(layers: Warehouse, partition: str, records: DataFrame) -> None:
    rows = raw_tables.loan_rows(records)
    layers.write(f"{LOAN_REJECTS}/{partition}", loans.rejected_rows(rows))
    staged = layers.write(
        f"{LOANS}/{partition}", loans.clean_loans(rows, keep=["object_key"])
    )
    volumes = aggregate_volume(staged, "object_key", "borrower_state", approval_month())
    layers.write(f"{VOLUMES}/{partition}", volumes)


def _stage_weeks(layers: Warehouse, partition: str, records: DataFrame) -> None:
    weeks = records.filter(col("stem") == feeds.FORMATION_STEMS["state"]).withColumns(
        {
            "geo_level": lit("state"),
            "week_year": parse_count("year_text", 4),
            "week_no": parse_count("week_text", 4),
        }
    )
    has_key = isnotnull("geo") & isnotnull("week_year") & isnotnull("week_no")
    layers.write(f"{WEEK_REJECTS}/{partition}", weeks.filter(~has_key))
    layers.write(f"{WEEKS}/{partition}", weeks.filter(has_key))


def _stage_items(
    feed: str, layers: Warehouse, partition: str, items: DataFrame
) -> None:
    obs_date = iso_date("date_text") if feed == feeds.MACRO else col("obs_date")
    value = parse_reading("value_text")
    parsed = items.withColumns({"obs_date": obs_date, "value": value}).dropna(
        subset=["obs_date"]
    )
    staged = parsed.select("object_key", "series_id", "obs_date", "value", "position")
    layers.write(
        f"{ITEMS}/feed={feed}/{partition}", staged.sortWithinPartitions("series_id")
    )


_STAGERS = {
    feeds.MACRO: partial(_stage_items, feeds.MACRO),
    feeds.LABOR: partial(_stage_items, feeds.LABOR),
    feeds.FORMATION: _stage_weeks,
    feeds.LOANS: _stage_loans,
}


def _read_validated_files(layers: Warehouse) -> DataFrame:
    """Return every loaded file with a ``passed`` flag, false for files not in the manifest.

    Staging and the mart share this table, and each step reads only the partitions it needs.
    """
    loaded = layers.read(ingest.LOAD_HISTORY, ingest.HISTORY_SCHEMA).select(
        "feed", *_FILE_KEY
    )
    valid_files = _stored(layers, VALIDATION_RESULTS).filter("passed").drop("feed")
    file_status = (
        loaded.distinct().join(valid_files, _FILE_KEY, "left").fillna({"passed": False})
    )
    partition_by = ["feed", "passed"]
    return Warehouse(layers.spark).write(
        "judged_files", file_status.hint("rebalance", *partition_by), partition_by
    )


def _ingest_and_stage_batch(
    tables: Tables, layers: Warehouse, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Load a batch's new files, validate each as of its pull date, and stage those that pass.

    Returns the validation status of the files in this batch and all earlier ones.
    """
    partition = f"{batch_id=}"
    with ingest.files_to_load(layers, batch, batch_id) as files:
        bodies = files.select("object_key", "body")
        summaries = summarize_files(files.filter(col("feed") == feeds.LOANS))
        checks = file_checks.check_all_feeds(
            bodies, summaries, tables.manifest(), None, None
        )
        _, rows_by_feed = run_concurrently(
            layers.spark,
            lambda: layers.write(f"{VALIDATION_RESULTS}/{partition}", checks),
            lambda: ingest.ingest_files(tables, layers, files, batch_id),
        )
    file_status = _read_validated_files(layers)
    rejected = file_status.filter(~col("passed") & (col("batch_id") == batch_id))
    rejected_counts = dict(rejected.groupBy("feed").count().collect())

    def stage_feed(feed: str) -> None:
        """Stage valid rows. Anti-joining the few rejected files avoids shuffling the rest."""
        rejected_keys = rejected.filter(col("feed") == feed).select("object_key")
        if rejected_counts.get(feed, 0) <= MAX_BROADCAST_KEYS:
            rejected_keys = broadcast(rejected_keys)
        valid_rows = rows_by_feed[feed].filter(isnull("problem"))
        _STAGERS[feed](
            layers, partition, valid_rows.join(rejected_keys, "object_key", "left_anti")
        )

    run_concurrently(
        layers.spark, *[partial(stage_feed, feed) for feed in rows_by_feed]
    )
    return file_status


def _build_state_months(
    tables: Tables, layers: Warehouse, file_status: DataFrame
) -> DataFrame:
    read_staged = partial(_stored, layers)
    valid_files = file_status.filter("passed")

    def get_pull_dates(*feed_names: str) -> DataFrame:
        files = valid_files.filter(col("feed").isin(*feed_names))
        return files.select(*_FILE_KEY, col("run_date").alias("pulled"))

    loan_files = valid_files.filter(col("feed") == feeds.LOANS)
    vintages = loan_files.withColumn("as_of", extract_vintage("object_key"))
    latest_files = latest_per_key(vintages, ["entity"], ["as_of", "run_date"])
    volumes = roll_up_volumes(
        read_staged(VOLUMES).join(latest_files, _FILE_KEY, "left_semi"),
        *_STATE_MONTH_KEY,
    )

    pulled_weeks = read_staged(WEEKS).join(get_pull_dates(feeds.FORMATION), _FILE_KEY)
    weeks = formation.clean_weeks(pulled_weeks, tables.read("formation_weeks"))
    by_month = formation.state_weeks(weeks).groupBy(
        "state", period_start("end_date", "month")
    )
    applications = by_month.sum("applications").toDF(*_STATE_MONTH_KEY, "applications")

    items = read_staged(ITEMS).filter(
        observations.is_series(*[lookup.series for lookup in _READINGS])
    )
    pulled_items = items.join(get_pull_dates(feeds.MACRO, feeds.LABOR), _FILE_KEY)
    latest_obs = latest_per_key(
        pulled_items, observations.OBSERVATION_KEY, ["pulled", "position"]
    )
    months = volumes.join(applications, _STATE_MONTH_KEY, "left")
    return join_readings_asof(months, last_day("month_start"), latest_obs, _READINGS)


def _report_rejected_files(result: DataFrame, house: Warehouse) -> Iterable[str]:
    table = f"{LAYERS_DIR}/{VALIDATION_RESULTS}"
    report = reports.table_rows(
        "refused", table, "run_date", "feed", "ord", where="NOT passed"
    )
    return report(result, house) if house.exists(table) else []


@job(report=_report_rejected_files)
def ingest_to_mart_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    poll_seconds: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load, validate and stage incoming files, and build a monthly mart by state from them.

    Only the latest valid file per loan stem is used, regardless of arrival order. Each month
    includes its business applications, and the funds rate and unemployment as of month end.
    """
    tables = Tables(spark, data_dir)
    house = Warehouse(spark, warehouse)
    layers = Warehouse(spark, house.path(LAYERS_DIR))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        file_status = _ingest_and_stage_batch(tables, layers, batch, batch_id)
        house.write(STATE_MONTHS, _build_state_months(tables, layers, file_status))

    run_stream(tables.landed_stream(), house, "live_mart", process_batch, poll_seconds)
    if house.completed_at(STATE_MONTHS) is None:
        return house.write(
            STATE_MONTHS,
            _build_state_months(tables, layers, _read_validated_files(layers)),
        )
    return house.read(STATE_MONTHS)
