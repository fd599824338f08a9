"""Ingest landed files into the raw layer as they arrive, exactly once.

Each batch writes its own partition of each table. A batch replayed after a restart overwrites that
partition, so no rows are duplicated. A key redelivered with different content replaces its rows.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from lendmark import feeds
from lendmark.functions.keys import is_in_feed_folders
from lendmark.operators.loading import RAW_LAYOUTS, REJECT_COLUMNS
from lendmark.operators.snapshots import filter_by_feeds, with_key_parts
from lendmark.plans import reports
from lendmark.plans.registry import job
from lendmark.scaling import (
    filter_by_keys,
    run_concurrently,
    union_all,
    exclude_keys,
    checkpoint_to_parquet,
)
from lendmark.sources.paths import HadoopPath
from lendmark.sources.tables import Tables
from lendmark.sources.warehouse import Warehouse
from lendmark.streaming.runner import run_stream

LOAD_HISTORY = "ingest/history"
HISTORY_SCHEMA = (
    "object_key string, feed string, pulled date, rows_loaded bigint, rows_refused bigint,"
    " landed_at timestamp_ntz, digest bigint, batch_id int"
)


def _retract_files(house: Warehouse, corrected: DataFrame) -> None:
    """Delete the files' rows from their batches. Update the history last, as retries rely on it."""
    corrected_feeds = [
        feed for (feed,) in corrected.select("feed").distinct().collect()
    ]
    for feed in corrected_feeds:
        keys = corrected.filter(col("feed") == feed).drop("feed")
        for layer in ("raw", "quarantine"):
            house.remove_rows(f"ingest/{layer}/{feed}", ["batch_id"], keys)
    if corrected_feeds:
        house.remove_rows(LOAD_HISTORY, ["feed", "batch_id"], corrected)


def _filter_new_or_corrected(
    house: Warehouse, files: DataFrame, batch_id: int
) -> DataFrame:
    """Return new and corrected files, retracting the previous loads of the corrected ones.

    Already loaded files are redelivered when their source table is rewritten. Only keys, digests
    and landing times are joined to the history, to avoid shuffling file bodies.
    """
    if not house.exists(LOAD_HISTORY):
        return files
    house.recover(LOAD_HISTORY, ["feed", "batch_id"])
    history = house.read(LOAD_HISTORY, HISTORY_SCHEMA)
    history_for_dates = filter_by_keys(history, files.select("pulled").distinct())
    incoming = files.selectExpr(
        "object_key", "digest AS new_digest", "landed_at AS arrived_at"
    )
    other_batches = history_for_dates.filter(col("batch_id") != batch_id)
    redelivered = checkpoint_to_parquet(other_batches.join(incoming, "object_key"))
    is_corrected = expr("new_digest <> digest AND arrived_at >= landed_at")
    _retract_files(
        house, redelivered.filter(is_corrected).select("object_key", "feed", "batch_id")
    )
    return exclude_keys(files, redelivered.filter(~is_corrected).select("object_key"))


@contextmanager
def files_to_load(
    house: Warehouse, batch: DataFrame, batch_id: int
) -> Iterator[DataFrame]:
    """Yield a batch's new and corrected files with their ``feed``, cached for use by all feeds."""
    feed_files = with_key_parts(batch, *feeds.FEEDS).filter(isnotnull("feed"))
    files = feed_files.select(
        "object_key",
        "feed",
        "pulled",
        "landed_at",
        "body",
        xxhash64("body").alias("digest"),
    )
    files.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield _filter_new_or_corrected(house, files, batch_id)
    finally:
        files.unpersist()


def _ingest_feed(
    tables: Tables, house: Warehouse, files: DataFrame, partition: str, feed: str
) -> DataFrame:
    """Write a feed's rows to its raw table, and return what was written."""
    files = files.filter(col("feed") == feed)
    bodies = files.select("object_key", "body")
    if tables.store and feed == feeds.LOANS:
        bodies = tables.landed().csv_pieces(
            lambda df: df.join(files, "object_key", "semi")
        )
    return house.write(f"ingest/raw/{feed}/{partition}", RAW_LAYOUTS[feed].read(bodies))


def _summarize_feed_rows(feed: str, df: DataFrame) -> DataFrame:
    """Count rows per file, with one group for valid rows and one for each distinct rejected row."""
    is_rejected = isnotnull("problem")
    reject_columns = [name for name in REJECT_COLUMNS if name in df.columns]
    reject_details = [
        when(is_rejected, col(name)).alias(name) for name in reject_columns
    ]
    # A CSV file with no usable records is quarantined as a whole and adds nothing to the row count.
    is_counted = isnotnull("record_no") if "record_no" in df.columns else lit(True)
    counts = df.groupBy("object_key", *reject_details).count()
    return counts.withColumns({"feed": lit(feed), "is_counted": is_counted})


def _build_load_history(files: DataFrame, summary: DataFrame) -> DataFrame:
    is_rejected = isnotnull("problem")
    n_rows = col("count")
    counts = summary.groupBy("feed", "object_key").agg(
        F.sum(when(~is_rejected, n_rows).otherwise(0)).alias("rows_loaded"),
        F.sum(when(is_rejected & col("is_counted"), n_rows).otherwise(0)).alias(
            "rows_refused"
        ),
    )
    return files.drop("body").join(counts, ["feed", "object_key"])


def _record_loads(
    house: Warehouse,
    files: DataFrame,
    rows_by_feed: Mapping[str, DataFrame],
    partition: str,
) -> None:
    """Write the quarantine tables and load history for all feeds in one pass over the raw rows.

    Rejected rows are not collected per file, so a file with many rejects is spread across tasks.
    """
    scratch = Warehouse(house.spark)
    summaries = [_summarize_feed_rows(feed, df) for feed, df in rows_by_feed.items()]
    summary = scratch.write("tally", union_all(summaries), ["feed"])
    history = scratch.write("history", _build_load_history(files, summary), ["feed"])

    def record_load(feed: str) -> None:
        is_feed = col("feed") == feed
        schema = rows_by_feed[feed].schema
        rejected = summary.filter(is_feed & isnotnull("problem"))
        # Restore duplicates: a key delivered twice in the batch has each of its rows twice.
        exploded = rejected.withColumn("copy", explode(sequence(lit(1), "count")))
        quarantine = union_all([house.nothing(schema), exploded]).select(*schema.names)
        house.write(f"ingest/quarantine/{feed}/{partition}", quarantine)
        house.write(
            f"{LOAD_HISTORY}/feed={feed}/{partition}",
            history.filter(is_feed).drop("feed"),
        )

    run_concurrently(
        house.spark, *[partial(record_load, feed) for feed in rows_by_feed]
    )


def ingest_files(
    tables: Tables, house: Warehouse, files: DataFrame, batch_id: int
) -> dict[str, DataFrame]:
    """Load files into the raw, quarantine and history tables, and return the raw rows by feed."""
    partition = f"{batch_id=}"
    feed_names = [feed for (feed,) in files.select("feed").distinct().collect()]
    load = partial(_ingest_feed, tables, house, files, partition)
    rows_by_feed = dict(
        zip(
            feed_names,
            run_concurrently(
                house.spark, *[partial(load, feed) for feed in feed_names]
            ),
        )
    )
    if rows_by_feed:
        _record_loads(house, files, rows_by_feed, partition)
    return rows_by_feed


def _load_batch(
    tables: Tables, house: Warehouse, batch: DataFrame, batch_id: int
) -> None:
    with files_to_load(house, batch, batch_id) as files:
        ingest_files(tables, house, files, batch_id)


def _omit_loan_bodies(read_files: Callable[[], DataFrame]) -> DataFrame:
    """Return a store's files, with empty bodies for loan files, which are read by byte range."""
    is_loan_file = is_in_feed_folders("object_key", feeds.LOANS)
    loan_keys = read_files().filter(is_loan_file).withColumn("body", lit(b""))
    return read_files().filter(~is_loan_file).union(loan_keys)


def _reload_overwritten_files(tables: Tables, house: Warehouse) -> None:
    """Reload the store's files whose landing time does not match the load history.

    A file stream never rereads a path, so these files get separate batches with IDs counting down
    from -1. An ID is reused until its batch is marked as complete.
    """
    store = tables.landed()
    marker_dir = house.path("progress/overwritten")
    reload_id = len(HadoopPath(house.spark, marker_dir).names("[0-9]*")) + 1
    house.recover(LOAD_HISTORY, ["feed", "batch_id"])
    history = house.read(LOAD_HISTORY, HISTORY_SCHEMA).filter(
        col("batch_id") != -reload_id
    )
    listing = filter_by_feeds(store.files(), *feeds.FEEDS).select(
        "object_key", "landed_at"
    )
    changed = checkpoint_to_parquet(
        listing.join(history, listing.columns, "left_anti").select("object_key")
    )
    if changed.isEmpty():
        return
    outdated = history.join(changed, "object_key").select(
        "object_key", "feed", "batch_id"
    )
    _retract_files(house, checkpoint_to_parquet(outdated))
    batch = checkpoint_to_parquet(
        filter_by_keys(_omit_loan_bodies(store.files), changed)
    )
    _load_batch(tables, house, batch, -reload_id)
    HadoopPath(house.spark, f"{marker_dir}/{reload_id}").write_text("")


def _poll_store(tables: Tables, house: Warehouse, poll_seconds: int | None) -> None:
    """Load a store's new files and then its overwritten ones, once or until stopped."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _load_batch(tables, house, tables.with_empty_files(batch), batch_id)

    while True:
        run_stream(
            _omit_loan_bodies(tables.landed_stream), house, "ingest", process_batch
        )
        _reload_overwritten_files(tables, house)
        if poll_seconds is None:
            return
        time.sleep(poll_seconds)


@job(report=reports.counts_by("feed", "pulled"))
def auto_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    poll_seconds: int | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load newly landed files into the raw layer, and return the history of all loaded files."""
    tables = Tables(spark, data_dir, store)
    house = Warehouse(spark, warehouse)
    if store:
        _poll_store(tables, house, poll_seconds)
    else:
        process_batch = partial(_load_batch, tables, house)
        run_stream(tables.landed_stream(), house, "ingest", process_batch, poll_seconds)
    return house.read(LOAD_HISTORY, HISTORY_SCHEMA).drop(
        "landed_at", "digest", "batch_id"
    )
