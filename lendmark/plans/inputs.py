"""Cleaned loans, observations and weekly formation data used as inputs by most jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from lendmark import feeds
from lendmark.operators.formation import clean_weeks
from lendmark.operators.loans import clean_loans, current_rows, union_programs
from lendmark.operators.observations import dated_items, is_series, latest_observations
from lendmark.scaling import (
    has_few_splits,
    repartition_for_compute,
    ensure_parallelism,
    union_all,
)
from lendmark.sources.tables import Tables
from lendmark.sources.warehouse import Warehouse

LOAN_TABLES = {feeds.PROGRAM_7A: "raw_loans_7a", feeds.PROGRAM_504: "raw_loans_504"}
SERIES_TABLES = {feeds.MACRO: "raw_macro", feeds.LABOR: "raw_labor"}

STAGED_LOANS = "staged/loans"
STAGED_OBSERVATIONS = "staged/observations"
STAGED_WEEKS = "staged/formation"

# Initial partition size targets for merged tables. Each partition adds the overhead of writing,
# committing and listing a directory and a file, regardless of its row count.
SERIES_ROWS_PER_BUCKET = 500_000
OBSERVATIONS_PER_SERIES = 250
SERIES_BUCKET_RANGE = (8, 8192)
LOAN_ROWS_PER_BUCKET = 100_000_000

# Overhead is negligible at low partition counts, so allow this many with only a few series each.
MAX_SMALL_BUCKETS = 32
SERIES_PER_BUCKET = 16


class Inputs(Tables):
    """Cleans and casts the raw tables on read, scanning only the columns a job uses.

    Stage the data once when running many jobs against it: set ``staged`` to the warehouse written
    by the staging jobs to read those tables instead of the raw ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: str | None = None,
        staged: str | None = None,
    ) -> None:
        super().__init__(spark, data_dir, store)
        self.staged = Warehouse(spark, staged) if staged else None

    def raw_loans(self) -> DataFrame:
        """Return the raw rows from all loaded files of both loan programs."""
        return union_programs(*map(self.read, LOAN_TABLES.values()))

    def loans(self) -> DataFrame:
        """Return cleaned loans from the latest file for each file stem."""
        return (
            self.staged.read_complete(STAGED_LOANS)
            if self.staged
            else self.loans_with(())
        )

    def loans_with(self, raw_columns: Sequence[str]) -> DataFrame:
        """Return cleaned loans with extra raw columns that the staged table omits."""
        return clean_loans(current_rows(self.raw_loans()), raw_columns)

    def loan_buckets(self) -> int:
        """Return the number of buckets per fiscal year for a new loan table."""
        return self.raw_loans().count() // LOAN_ROWS_PER_BUCKET + 1

    def series_buckets(self, rows_per_series: int = OBSERVATIONS_PER_SERIES) -> int:
        """Return the number of buckets for a new series table."""
        ids = union_all(
            self.read(name).select("series_id") for name in SERIES_TABLES.values()
        )
        min_buckets, max_buckets = SERIES_BUCKET_RANGE
        n_series = ids.distinct().count()
        n_small_buckets = min(n_series // SERIES_PER_BUCKET, MAX_SMALL_BUCKETS)
        n_full_buckets = n_series * rows_per_series // SERIES_ROWS_PER_BUCKET
        return min(max(n_small_buckets, n_full_buckets, min_buckets), max_buckets)

    def payloads(self, feed: str) -> DataFrame:
        """Return a series feed's raw payloads, repartitioned as needed to explode in parallel."""
        return ensure_parallelism(self.read(SERIES_TABLES[feed]), "payload_id")

    def payload_stream(self, feed: str) -> DataFrame:
        """Return a series feed's raw payloads as a streaming DataFrame."""
        name = SERIES_TABLES[feed]
        stream = self.stream(name)
        return (
            repartition_for_compute(stream, "payload_id")
            if has_few_splits(self.read(name))
            else stream
        )

    def series_items(self) -> DataFrame:
        """Return all observation vintages from both series feeds."""
        return union_all(
            dated_items(self._by_series(feed), feed) for feed in SERIES_TABLES
        )

    def _by_series(self, feed: str) -> DataFrame:
        """Co-locate payloads by series before they are exploded, splitting skewed partitions.

        A long history has hundreds of vintages per observation, each in a separate file.
        Co-locating them allows map-side deduplication before the exploded items are shuffled.
        """
        raw = self.read(SERIES_TABLES[feed])
        if has_few_splits(raw):
            return self.payloads(feed)
        # Use a hash: downstream steps would reuse partitioning by ID, preventing skew splitting.
        return raw.withColumn("home", xxhash64("series_id")).hint("rebalance", "home")

    def observations(self) -> DataFrame:
        """Return the latest vintage of each observation."""
        if self.staged:
            return self.staged.read_complete(STAGED_OBSERVATIONS)
        return latest_observations(self.series_items())

    def observations_of(self, series: Iterable[feeds.Series]) -> DataFrame:
        """Return the latest vintages for the given series, pushing the filter down to the scan."""
        if self.staged:
            return self.observations().filter(is_series(*series))
        ids_by_feed: dict[str, list[str]] = {}
        for feed, series_id in series:
            ids_by_feed.setdefault(feed, []).append(series_id)
        items = [
            dated_items(self.payloads(feed).filter(col("series_id").isin(ids)), feed)
            for feed, ids in ids_by_feed.items()
        ]
        return latest_observations(union_all(items))

    def weeks(self) -> DataFrame:
        """Return cleaned weekly formation data for each geography."""
        if self.staged:
            return self.staged.read_complete(STAGED_WEEKS)
        return clean_weeks(self.read("raw_formation"), self.read("formation_weeks"))
