"""Jobs that load landed files into the raw layer.

``raw/{feed}`` contains all rows, with ``problem`` set on rejected rows. ``quarantine/{feed}``
contains only the rejected rows. Set ``pulled`` to load a single pull date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmark import feeds
from lendmark.operators import loading
from lendmark.operators.snapshots import (
    filter_by_feeds,
    filter_by_pull_date,
    with_key_parts,
)
from lendmark.plans import reports
from lendmark.plans.registry import job
from lendmark.scaling import filter_by_keys
from lendmark.sources.tables import Tables
from lendmark.sources.warehouse import Warehouse


def load_feed(
    tables: Tables, wh: Warehouse, feed: str, pulled: date | None = None
) -> DataFrame:
    """Parse a feed's files once, write their rows, and return the loaded partitions.

    Series and formation loads overwrite whole pull partitions. Loan files are large and may be
    re-downloaded individually, so each file replaces only its own rows.
    """
    table, (parse, partition_by) = f"raw/{feed}", loading.RAW_LAYOUTS[feed]

    def filter_files(files: DataFrame) -> DataFrame:
        return filter_by_feeds(
            filter_by_pull_date(files, pulled) if pulled else files, feed
        )

    file_store = tables.landed([pulled] if pulled else [], feed)
    is_first_load = not wh.exists(table)
    keys = with_key_parts(filter_files(file_store.files()), feed).select(
        "object_key", *partition_by
    )
    if feed == feeds.LOANS:
        parsed = parse(file_store.csv_pieces(filter_files))
        wh.replace_rows(table, parsed, partition_by, keys)
    else:
        parsed = parse(filter_files(file_store.files()))
        wh.replace_partitions(table, parsed, partition_by)

    stored = wh.read(table, parsed.schema)
    partitions = keys.select(*partition_by).distinct()
    loaded = stored if is_first_load else filter_by_keys(stored, partitions)
    rejected = loaded.filter(col("problem").isNotNull()).hint(
        "rebalance", *partition_by
    )
    wh.replace_partitions(
        f"quarantine/{feed}", rejected, partition_by, covering=partitions
    )
    return loaded


@job(report=reports.counts_by("pulled", "problem"))
def load_macro_files(
    spark: SparkSession,
    data_dir: str,
    *,
    pulled: date | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load macro snapshots as one row per observation, flagging invalid files."""
    tables = Tables(spark, data_dir, store)
    wh = Warehouse(spark, warehouse)
    return load_feed(tables, wh, feeds.MACRO, pulled)


@job(report=reports.counts_by("pulled", "problem"))
def load_labor_files(
    spark: SparkSession,
    data_dir: str,
    *,
    pulled: date | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load labor snapshots as one row per item, flagging invalid files."""
    tables = Tables(spark, data_dir, store)
    wh = Warehouse(spark, warehouse)
    return load_feed(tables, wh, feeds.LABOR, pulled)


@job(report=reports.counts_by("pulled", "ragged"))
def load_formation_files(
    spark: SparkSession,
    data_dir: str,
    *,
    pulled: date | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load weekly formation files and date lookups, mapping columns by each file's header."""
    tables = Tables(spark, data_dir, store)
    wh = Warehouse(spark, warehouse)
    return loading.select_records(load_feed(tables, wh, feeds.FORMATION, pulled))


@job(report=reports.counts_by("as_of", "pulled", "ragged"))
def load_loan_files(
    spark: SparkSession,
    data_dir: str,
    *,
    pulled: date | None = None,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load loan files for both programs, mapping columns by each file's header.

    Returns the core columns and the lender. The raw table also includes program-specific columns.
    """
    tables = Tables(spark, data_dir, store)
    wh = Warehouse(spark, warehouse)
    records = loading.select_records(load_feed(tables, wh, feeds.LOANS, pulled))
    return records.drop(*feeds.OPTIONAL_COLUMNS, *feeds.COLUMNS_7A, *feeds.COLUMNS_504)


@job()
def melt_formation_files(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Unpivot wide formation files (one column per state) to one row per state and week."""
    tables = Tables(spark, data_dir, store)
    files = filter_by_feeds(
        tables.landed(feed=feeds.FORMATION).files(), feeds.FORMATION
    )
    return loading.melt_wide_files(files, tables.read("state_regions"))
