"""Streaming monitors for feed readiness, series freshness and extractor health."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmark.operators import landing, series
from lendmark.operators.arrivals import find_expected_arrivals, compute_feed_readiness
from lendmark.operators.observations import SERIES_KEY, payload_ages, series_bucket
from lendmark.plans import defaults
from lendmark.plans.inputs import SERIES_TABLES, Inputs
from lendmark.plans.registry import job
from lendmark.scaling import checkpoint, filter_by_keys, union_all
from lendmark.sources.tables import Tables
from lendmark.sources.warehouse import Warehouse
from lendmark.streaming.runner import run_stream, create_small_state_session

ARRIVALS = "monitors/arrivals"
READINESS = "monitors/readiness"
LATEST_PAYLOADS = "monitors/newest_payloads"
FRESHNESS = "monitors/freshness"
PULL_HEALTH = "monitors/pull_health"

_ARRIVAL_KEY = ("feed", "entity", "pulled")
_READINESS_SCHEMA = (
    "feed string, pulled date, expected bigint, arrived bigint, ready boolean,"
    " last_landed_at timestamp_ntz"
)


def _deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*_ARRIVAL_KEY).agg(F.max("landed_at").alias("landed_at"))


@job()
def run_readiness_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = defaults.LOAN_AS_OF,
    poll_seconds: int | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Detect when all of a feed's expected files for a pull date have landed.

    Arrivals are stored in a table partitioned by pull date to avoid unbounded streaming state.
    Redelivered files count once, and only the pull dates present in a batch are recomputed.
    """
    tables = Tables(spark, data_dir, store)
    house = Warehouse(spark, warehouse)

    def process_batch(files: DataFrame, _: int) -> None:
        manifest = tables.manifest()
        arrivals = checkpoint(
            find_expected_arrivals(tables.with_empty_files(files), manifest, as_of)
        )
        house.upsert(
            ARRIVALS, arrivals, ["pulled"], _ARRIVAL_KEY, _deduplicate_arrivals
        )
        pull_dates = arrivals.select("pulled").distinct()
        all_arrivals = filter_by_keys(house.read(ARRIVALS, arrivals.schema), pull_dates)
        house.replace_partitions(
            READINESS, compute_feed_readiness(all_arrivals, manifest), ["pulled"]
        )

    landed = tables.landed_stream().select("object_key", "landed_at")
    run_stream(landed, house, "readiness", process_batch, poll_seconds)
    return house.read(READINESS, _READINESS_SCHEMA)


def _sync_table(
    house: Warehouse, name: str, source: DataFrame, buckets: DataFrame | None = None
) -> None:
    """Sync a table, or the given buckets, with ``source``, rewriting only buckets that differ."""
    if house.completed_at(name) is None:
        house.write(name, source.repartition("bucket"), ["bucket"])
        return
    target = house.read(name, source.schema)
    if buckets is not None:
        source = filter_by_keys(source, buckets)
        target = filter_by_keys(target, buckets)
    unmatched = (
        source.union(target).groupBy(*source.columns).count().filter("count = 1")
    )
    changed_buckets = checkpoint(unmatched.select("bucket").distinct())
    updates = filter_by_keys(source, changed_buckets).repartition("bucket")
    house.replace_partitions(name, updates, ["bucket"], covering=changed_buckets)


@job()
def series_freshness_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    poll_seconds: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain a status table that marks each expected series as fresh, stale, empty or missing.

    The latest payload per series is stored in a table. A batch reads only the buckets containing
    its series, and rewrites only the status partitions in which a row has changed.
    """
    inputs = Inputs(spark, data_dir)
    house = Warehouse(spark, warehouse)
    buckets = house.buckets(
        FRESHNESS, buckets, lambda: inputs.series_buckets(rows_per_series=1)
    )
    ages = union_all(
        payload_ages(inputs.payload_stream(feed), feed) for feed in SERIES_TABLES
    )

    def get_latest_payloads(payloads: DataFrame) -> DataFrame:
        return series.latest_payloads(payloads).withColumn(
            "bucket", series_bucket(buckets)
        )

    def compute_freshness() -> DataFrame:
        payloads = house.read(LATEST_PAYLOADS, get_latest_payloads(ages).schema)
        status = series.freshness_status(payloads, inputs.manifest())
        return status.withColumn("bucket", series_bucket(buckets, "entity"))

    def process_batch(batch: DataFrame, _: int) -> None:
        incoming = checkpoint(get_latest_payloads(batch))
        house.upsert(
            LATEST_PAYLOADS, incoming, ["bucket"], SERIES_KEY, get_latest_payloads
        )
        _sync_table(
            house, FRESHNESS, compute_freshness(), incoming.select("bucket").distinct()
        )

    # The manifest may have changed since the last run.
    if house.exists(FRESHNESS):
        _sync_table(house, FRESHNESS, compute_freshness())
    run_stream(ages, house, "freshness_board", process_batch, poll_seconds)
    if not house.exists(FRESHNESS):
        _sync_table(house, FRESHNESS, compute_freshness())
    return house.read(FRESHNESS, compute_freshness().schema).drop("bucket")


@job()
def pull_failures_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    poll_seconds: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Count requests, timeouts, HTTP errors and fetched bytes per feed and hour.

    Streaming state holds one row per feed and hour, regardless of the number of responses.
    """
    tables = Tables(create_small_state_session(spark), data_dir)
    house = Warehouse(spark, warehouse)
    hourly_metrics = landing.hourly_health(tables.stream("source_responses"))

    def write_metrics(metrics: DataFrame, _: int) -> None:
        house.write(PULL_HEALTH, metrics)

    run_stream(
        hourly_metrics,
        house,
        "pull_health",
        write_metrics,
        poll_seconds,
        output_mode="complete",
    )
    return house.read(PULL_HEALTH, hourly_metrics.schema)
