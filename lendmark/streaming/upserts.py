"""Streaming upserts that maintain one current row per observation and per loan.

Each row records its source vintage, and a merge keeps the latest. Results are therefore
independent of arrival order, and replaying a batch is a no-op.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from lendmark.functions.periods import fiscal_year
from lendmark.operators.loan_history import loan_records, newest_records
from lendmark.operators.loans import LOAN_KEY, rejected_rows, union_programs
from lendmark.operators.observations import (
    OBSERVATION_KEY,
    VINTAGE_ORDER,
    dated_items,
    series_bucket,
)
from lendmark.plans.inputs import LOAN_TABLES, SERIES_TABLES, Inputs
from lendmark.plans.registry import job
from lendmark.scaling import order_keys_for_sort, run_concurrently, union_all
from lendmark.sources.warehouse import Warehouse
from lendmark.streaming.runner import run_stream

CURRENT_OBSERVATIONS = "current/observations"
CURRENT_LOANS = "current/loans"
LOAN_REJECTS = "current/loan_rejects"

_LOAN_PARTITION_COLUMNS = ("fiscal_year", "bucket")


def _get_latest_with_first_pull(rows: DataFrame) -> DataFrame:
    key_columns = ["bucket", *OBSERVATION_KEY]
    aggregated = rows.groupBy(*order_keys_for_sort(key_columns)).agg(
        F.max(struct(*VINTAGE_ORDER, "value")).alias("newest"),
        F.min("first_pulled").alias("first_pulled"),
    )
    return aggregated.select(*key_columns, "newest.*", "first_pulled")


@job()
def upsert_observations_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    poll_seconds: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert incoming series payloads, keeping the latest vintage of each observation.

    The table is partitioned by feed and series hash; a batch rewrites only partitions it changes.
    """
    inputs = Inputs(spark, data_dir)
    house = Warehouse(spark, warehouse)
    buckets = house.buckets(CURRENT_OBSERVATIONS, buckets, inputs.series_buckets)
    items = union_all(
        dated_items(inputs.payload_stream(feed), feed) for feed in SERIES_TABLES
    )
    items = items.withColumns(
        {"first_pulled": col("pulled"), "bucket": series_bucket(buckets)}
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        partition_by = ["feed", "bucket"]
        house.upsert(
            CURRENT_OBSERVATIONS,
            batch,
            partition_by,
            OBSERVATION_KEY,
            _get_latest_with_first_pull,
        )

    run_stream(items, house, "observations", upsert_batch, poll_seconds)
    current = house.read(CURRENT_OBSERVATIONS, items.schema)
    return current.select(*OBSERVATION_KEY, "value", "pulled", "first_pulled")


def _build_bucketed_loan_records(raw: DataFrame, buckets: int) -> DataFrame:
    bucket = pmod(xxhash64(*LOAN_KEY), lit(buckets)).cast("int")
    partition_columns = {"fiscal_year": fiscal_year("approval_date"), "bucket": bucket}
    return loan_records(raw).withColumns(partition_columns)


def upsert_loan_batch(
    house: Warehouse, buckets: int, raw: DataFrame, batch_id: int
) -> None:
    """Upsert a batch of unioned raw rows into the current loans, and quarantine its rejects."""
    records = _build_bucketed_loan_records(raw, buckets)
    run_concurrently(
        house.spark,
        lambda: house.upsert(
            CURRENT_LOANS, records, _LOAN_PARTITION_COLUMNS, LOAN_KEY, newest_records
        ),
        lambda: house.write(f"{LOAN_REJECTS}/{batch_id=}", rejected_rows(raw)),
    )


@job()
def upsert_loans_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    poll_seconds: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert incoming loan files, keeping one record per loan from its latest vintage.

    The table is partitioned by fiscal year, like the source files, and by a hash of the loan key.
    A batch rewrites only the partitions in which it changes a record.
    """
    inputs = Inputs(spark, data_dir)
    house = Warehouse(spark, warehouse)
    buckets = house.buckets(CURRENT_LOANS, buckets, inputs.loan_buckets)
    raw = union_programs(*map(inputs.stream, LOAN_TABLES.values()))
    run_stream(
        raw, house, "loans", partial(upsert_loan_batch, house, buckets), poll_seconds
    )
    return house.read(
        CURRENT_LOANS, _build_bucketed_loan_records(raw, buckets).schema
    ).drop(*_LOAN_PARTITION_COLUMNS)
