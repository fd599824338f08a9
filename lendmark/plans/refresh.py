"""End-to-end refresh jobs that load new data into stored tables and are safe to restart."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, sha2, when
from pyspark.sql.types import StructType

from lendmark import feeds
from lendmark.functions.keys import is_in_feed_folders
from lendmark.functions.parsing import is_full_match
from lendmark.operators import file_checks, loading, loans, observations, raw_tables
from lendmark.operators.file_checks import passing_files
from lendmark.operators.formation import WEEK_KEY
from lendmark.operators.industries import aggregate_funding
from lendmark.operators.snapshots import filter_by_pull_date
from lendmark.operators.volume import roll_up_volumes, approval_month, aggregate_volume
from lendmark.plans import defaults, reports
from lendmark.plans.inputs import LOAN_TABLES, SERIES_TABLES, Inputs
from lendmark.plans.registry import Report, job
from lendmark.scaling import (
    checkpoint,
    filter_by_keys,
    run_concurrently,
    union_all,
    checkpoint_to_parquet,
)
from lendmark.sources.schemas import TABLE_SCHEMAS
from lendmark.sources.tables import Tables
from lendmark.sources.warehouse import Warehouse

FUNDING_MART = "marts/funding"
REJECTED_LOAN_FILES = "quality/refused_loan_files"
REJECTED_SERIES_FILES = "quality/refused_series_files"
REJECTED_PULL_FILES = "quality/refused_files"
UNLOADED_FILES = "quality/unloaded_files"
PULL_QUARANTINE = "quarantine/raw_tables"
DAILY_OBSERVATIONS = "staged/daily_observations"
MONTHLY_VOLUME = "marts/monthly_volume"

_SERIES_CHECKS = {
    feeds.MACRO: file_checks.check_macro,
    feeds.LABOR: file_checks.check_labor,
}
_VOLUME_SCHEMA = (
    "program string, stem string, as_of date, pulled date, month_start date, loans bigint,"
    " amount decimal(28,2)"
)


def _write_rejected_files(house: Warehouse, table: str, verdicts: DataFrame) -> None:
    rejected = verdicts.filter(~col("passed"))
    house.write(table, rejected.select("run_date", "feed", "ord", "entity", "message"))


def _rejected_files_report(table: str) -> Report:
    return reports.table_rows("refused", table, "feed", "ord")


def _parse_pull(
    inputs: Inputs, run_date: date, verdicts: DataFrame
) -> dict[str, DataFrame]:
    """Parse each feed's valid files, checkpointing the results to avoid parsing them again."""
    landed = inputs.landed([run_date])

    def filter_valid_files(feed: str, files: DataFrame) -> DataFrame:
        return passing_files(
            filter_by_pull_date(files, run_date).filter(
                is_in_feed_folders("object_key", feed)
            ),
            verdicts,
        )

    def parse(feed: str) -> DataFrame:
        if feed == feeds.LOANS:
            return checkpoint_to_parquet(
                loading.read_loan_files(
                    landed.csv_pieces(partial(filter_valid_files, feed))
                )
            )
        files = filter_valid_files(feed, landed.files())
        if feed == feeds.FORMATION:
            weekly = loading.read_weekly_files(files, inputs.read("state_regions"))
            return checkpoint_to_parquet(raw_tables.with_week_dates(weekly))
        return checkpoint_to_parquet(raw_tables.series_payloads(files, feed))

    return dict(
        zip(
            feeds.FEEDS,
            run_concurrently(inputs.spark, *[partial(parse, f) for f in feeds.FEEDS]),
        )
    )


def _quarantine_rejects(
    house: Warehouse, parsed: dict[str, DataFrame], verdicts: DataFrame, pull: str
) -> None:
    """Quarantine rejected records and record the valid files that produced no loadable rows."""
    records = union_all([parsed[feeds.LOANS], parsed[feeds.FORMATION]])
    record_status = records.select("object_key", "record_no", "problem", "raw_fields")
    house.write(f"{PULL_QUARANTINE}/{pull}", record_status.filter(isnotnull("problem")))
    loaded_keys = (
        union_all(parsed.values())
        .filter(isnull("problem"))
        .select("object_key")
        .distinct()
    )
    unloaded_files = verdicts.filter("passed").join(
        loaded_keys, "object_key", "left_anti"
    )
    house.write(
        UNLOADED_FILES, unloaded_files.select("feed", "ord", "entity", "object_key")
    )


@job(
    report=reports.combined(
        _rejected_files_report(REJECTED_PULL_FILES),
        reports.table_rows("passed but gave no row", UNLOADED_FILES, "feed", "ord"),
        reports.all_rows("table"),
    )
)
def extend_raw_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    as_of: date = defaults.LOAN_AS_OF,
    target: str | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load a run date's valid files into the raw tables and return each table's row count.

    Tables are written to ``target`` (default: the warehouse's ``tables`` directory) under the names
    that staging and the marts expect. Every record in a valid file is either loaded or quarantined.
    Rerunning a date overwrites its rows. Loan rows are replaced per file, so multiple vintages
    pulled on the same day can coexist. Week dates come from the latest pull containing that week.
    """
    inputs = Inputs(spark, data_dir, store)
    house = Warehouse(spark, warehouse)
    raw_warehouse = Warehouse(spark, target or house.path(defaults.TARGET))
    landed = inputs.landed([run_date])
    manifest = inputs.manifest()
    verdicts = checkpoint_to_parquet(
        file_checks.check_all_feeds(
            landed.files(), landed.outlines(), manifest, [run_date], as_of
        )
    )
    _write_rejected_files(house, REJECTED_PULL_FILES, verdicts)

    parsed = _parse_pull(inputs, run_date, verdicts)
    weekly = parsed[feeds.FORMATION]
    loan_rows = raw_tables.loan_rows(parsed[feeds.LOANS])
    updates_by_table = {
        **{
            name: loan_rows.filter(col("source") == source)
            for source, name in LOAN_TABLES.items()
        },
        **{name: parsed[feed] for feed, name in SERIES_TABLES.items()},
        "raw_formation": raw_tables.formation_counts(weekly),
        "raw_formation_by_stem": raw_tables.counts_by_stem(weekly),
        "formation_weeks": raw_tables.week_dates(weekly),
    }

    def load_table(name: str, updates: DataFrame) -> DataFrame:
        table = f"{name}.parquet"
        df = updates.to(StructType.fromDDL(TABLE_SCHEMAS[name]))
        if name in LOAN_TABLES.values():
            file_keys = df.select("stem", "as_of", "pulled").distinct()
            raw_warehouse.replace_rows(table, df, ["as_of", "pulled"], file_keys)
        elif "pulled" in df.columns:
            raw_warehouse.replace_partitions(table, df, ["pulled"])
        else:
            raw_warehouse.upsert(
                table, updates, ["week_year"], WEEK_KEY, raw_tables.newest_week_dates
            )
        stored = Tables(spark, raw_warehouse.root).read(name)
        return stored.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))

    quarantine = partial(
        _quarantine_rejects,
        house,
        parsed,
        verdicts,
        f"run_date={run_date}/as_of={as_of}",
    )
    _, *counts = run_concurrently(
        spark,
        quarantine,
        *[partial(load_table, *item) for item in updates_by_table.items()],
    )
    return union_all(counts)


def _make_resumable_writer(
    house: Warehouse, base_dir: str, redo: bool
) -> Callable[[str, DataFrame], DataFrame]:
    """Return a writer for sequential layers that skips any completed after its upstream layer."""
    upstream_completed_at = 0

    def write_layer(name: str, df: DataFrame) -> DataFrame:
        nonlocal upstream_completed_at, redo
        table = f"{base_dir}/{name}"
        completed_at = house.completed_at(table)
        redo = redo or completed_at is None or completed_at < upstream_completed_at
        if redo:
            return house.write(table, df)
        upstream_completed_at = completed_at
        return house.read(table, df.schema)

    return write_layer


@job(
    fails_if=lambda mart, _: mart.isEmpty(),
    report=reports.combined(
        _rejected_files_report(REJECTED_LOAN_FILES), reports.counts_by("program")
    ),
)
def quarterly_loan_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    as_of: date = defaults.LOAN_AS_OF,
    redo: bool = False,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Validate a pull's loan files, load and stage the valid ones, and publish the funding mart.

    Each layer is persisted under ``loan_runs/{as_of}_{run_date}``. A rerun resumes from the first
    incomplete layer; set ``redo`` if files from the same pull have been landed again.
    If the pull has no valid loans, the job fails and leaves the published mart unchanged.
    """
    inputs = Inputs(spark, data_dir, store)
    house = Warehouse(spark, warehouse)
    write_layer = _make_resumable_writer(house, f"loan_runs/{as_of}_{run_date}", redo)

    landed = inputs.landed([run_date])
    checks = file_checks.check_loans(
        landed.outlines(), inputs.manifest(), [run_date], as_of
    )
    verdicts = write_layer("verdicts", checks)
    _write_rejected_files(house, REJECTED_LOAN_FILES, verdicts)

    is_in_pull = col("object_key").endswith(
        f"_asof_{as_of:%y%m%d}_pulled_{run_date:%Y%m%d}.csv"
    )
    csv_splits = landed.csv_pieces(
        lambda files: passing_files(files.filter(is_in_pull), verdicts)
    )
    records = raw_tables.loan_rows(
        write_layer("raw", loading.read_loan_files(csv_splits))
    )
    write_layer("rejects", loans.rejected_rows(records))
    staged = write_layer("staged", loans.clean_loans(records))
    mart = aggregate_funding(staged, "program", "fiscal_year", "state", "sector")
    return mart if staged.isEmpty() else house.write(FUNDING_MART, mart)


def _validate_series_pull(
    inputs: Inputs, house: Warehouse, run_date: date
) -> DataFrame:
    """Return observations from the run date's valid series files and record the rejected files."""
    files = inputs.landed([run_date]).files()
    manifest = inputs.manifest()
    checks = [check(files, manifest, [run_date]) for check in _SERIES_CHECKS.values()]
    verdicts = checkpoint_to_parquet(union_all(checks))
    _write_rejected_files(house, REJECTED_SERIES_FILES, verdicts)
    observation_dfs = []
    for feed in _SERIES_CHECKS:
        feed_files = files.filter(is_in_feed_folders("object_key", feed))
        valid_files = passing_files(filter_by_pull_date(feed_files, run_date), verdicts)
        observation_dfs.append(
            observations.dated_items(
                raw_tables.series_payloads(valid_files, feed), feed
            )
        )
    return observations.latest_observations(union_all(observation_dfs))


@job(
    report=reports.combined(
        _rejected_files_report(REJECTED_SERIES_FILES),
        reports.counts_by("feed", "action"),
    )
)
def daily_series_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    buckets: int | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Validate a day's series files and upsert the valid ones into the observations table.

    The first run seeds the table from the raw series tables. Returns the full table, with an
    ``action`` column showing how this run date affected each observation.
    """
    inputs = Inputs(spark, data_dir, store)
    house = Warehouse(spark, warehouse)
    buckets = house.buckets(DAILY_OBSERVATIONS, buckets, inputs.series_buckets)
    partition_by = ["feed", "bucket"]
    bucket = observations.series_bucket(buckets)
    pull = _validate_series_pull(inputs, house, run_date)
    pull = pull.withColumns({"action": lit("inserted"), "bucket": bucket})

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        merged = observations.upsert_observations(existing, updates).withColumn(
            "bucket", bucket
        )
        return merged.hint("rebalance", *partition_by)

    if house.completed_at(DAILY_OBSERVATIONS) is None:
        house.write(
            DAILY_OBSERVATIONS, upsert(inputs.observations(), pull), partition_by
        )
    else:
        house.merge(DAILY_OBSERVATIONS, pull, partition_by, upsert)

    action = when(col("pulled") == run_date, col("action")).otherwise("kept")
    return (
        house.read(DAILY_OBSERVATIONS, pull.schema)
        .withColumn("action", action)
        .drop("bucket")
    )


def _stem_partition_name() -> Column:
    """Return the partition value: the stem, or its SHA-256 hash if unsafe as a directory name."""
    stem = col("stem")
    return when(is_full_match(stem, "[a-z0-9_]{1,60}"), stem).otherwise(sha2(stem, 256))


def refresh_monthly_volume(raw_loans: DataFrame, house: Warehouse) -> None:
    """Overwrite the monthly volume partitions of stems not built from their current source file.

    Each stem is stored as one small file whose rows identify their source, so an interrupted
    refresh resumes with only the remaining stems. A placeholder row with no month and no loans
    records the source even when the stem has no other rows.
    """
    source_cols = ["program", "stem", "as_of", "pulled"]
    processed_files = house.read(MONTHLY_VOLUME, _VOLUME_SCHEMA).select(*source_cols)
    changed_files = checkpoint(loans.current_files(raw_loans).subtract(processed_files))
    staged = loans.clean_loans(
        filter_by_keys(raw_loans, changed_files), keep=["as_of", "pulled"]
    )
    volumes = union_all(
        [
            aggregate_volume(staged, *source_cols, approval_month()),
            changed_files.toDF(*source_cols),
        ]
    )
    by_stem = roll_up_volumes(
        volumes.repartition("program", "stem"), *source_cols, "month_start"
    )
    updates = by_stem.withColumn("stem_folder", _stem_partition_name())
    house.replace_partitions(MONTHLY_VOLUME, updates, ["program", "stem_folder"])


@job(report=reports.counts_by("stem", "rewritten"))
def incremental_volume_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    built_through: date = defaults.LOAN_FIRST_PULL,
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally refresh monthly volume, rewriting only stems whose current file has changed.

    If the table does not exist, it is first backfilled from the pulls up to ``built_through``.
    ``rewritten`` flags the stems whose file was pulled after that date.
    """
    raw_loans = Inputs(spark, data_dir).raw_loans()
    house = Warehouse(spark, warehouse)
    if not house.exists(MONTHLY_VOLUME):
        refresh_monthly_volume(raw_loans.filter(col("pulled") <= built_through), house)
    refresh_monthly_volume(raw_loans, house)
    volume = house.read(MONTHLY_VOLUME, _VOLUME_SCHEMA).filter(col("loans") > 0)
    return volume.withColumn("rewritten", col("pulled") > built_through).drop(
        "as_of", "pulled"
    )
