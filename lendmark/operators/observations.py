"""Transform raw series payloads into one typed observation per series and date.

Every pull is a full snapshot of a series' history and may include revisions, so each observation
has one vintage per pull.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from lendmark import feeds
from lendmark.functions.parsing import (
    ANNUAL_PERIOD,
    is_monthly,
    iso_date,
    is_full_match,
    parse_reading,
    parse_period_date,
)
from lendmark.operators.ranking import latest_per_key
from lendmark.scaling import order_keys_for_sort

SERIES_KEY = ("feed", "series_id")
OBSERVATION_KEY = (*SERIES_KEY, "obs_date")

# Deduplication order: for each observation, keep the item that sorts highest on these columns.
VINTAGE_ORDER = ("pulled", "payload_id", "position")

# The array column that holds a payload's items in each feed's raw table.
_ITEM_ARRAY_FIELDS = {feeds.MACRO: "observations", feeds.LABOR: "data"}


def is_series(*series: feeds.Series) -> Column:
    """Return a predicate matching rows of any of the given series."""
    conditions = [
        (col("feed") == feed) & (col("series_id") == series_id)
        for feed, series_id in dict.fromkeys(series)
    ]
    return reduce(operator.or_, conditions)


def _item_date(feed: str, item: Column) -> Column:
    return (
        iso_date(item.date)
        if feed == feeds.MACRO
        else parse_period_date(item.year, item.period)
    )


def dated_items(payloads: DataFrame, feed: str) -> DataFrame:
    """Explode a feed's raw payloads into typed items, dropping undated ones and keeping all vintages."""
    exploded_item = posexplode(_ITEM_ARRAY_FIELDS[feed]).alias("position", "item")
    items = payloads.select("series_id", "pulled", "payload_id", exploded_item)
    typed = items.select(
        lit(feed).alias("feed"),
        "series_id",
        explode(array(_item_date(feed, col("item")))).alias("obs_date"),
        parse_reading("item.value").alias("value"),
        *VINTAGE_ORDER,
    )
    return typed.filter(col("obs_date").isNotNull())


def payload_ages(payloads: DataFrame, feed: str) -> DataFrame:
    """Compute each payload's latest_date and age_days at pull time; both are null if no item is dated."""
    dates = transform(_ITEM_ARRAY_FIELDS[feed], lambda item: _item_date(feed, item))
    return payloads.select(
        lit(feed).alias("feed"),
        "series_id",
        "pulled",
        "payload_id",
        array_max(dates).alias("latest_date"),
    ).withColumn("age_days", datediff("pulled", "latest_date"))


def latest_observations(items: DataFrame) -> DataFrame:
    """Return the latest vintage of each observation, even if its value is missing or non-numeric."""
    latest = latest_per_key(items, OBSERVATION_KEY, VINTAGE_ORDER)
    return latest.select(*OBSERVATION_KEY, "value", "pulled")


def revisions(items: DataFrame) -> DataFrame:
    """Return one row per change in an observation's value since the previous pull containing it."""
    per_pull = latest_per_key(
        items, ["pulled", *OBSERVATION_KEY], ["payload_id", "position"]
    )
    pull_window = Window.partitionBy(*order_keys_for_sort(OBSERVATION_KEY)).orderBy(
        "pulled"
    )
    old, new = col("old_value"), col("new_value")
    return (
        per_pull.select(
            *OBSERVATION_KEY,
            "pulled",
            lag("pulled").over(pull_window).alias("previous_pulled"),
            lag("value").over(pull_window).alias("old_value"),
            col("value").alias("new_value"),
        )
        .filter(col("previous_pulled").isNotNull() & ~old.eqNullSafe(new))
        .withColumn("revision", new - old)
    )


def point_in_time(items: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return the observations as known on each of ``as_of_dates``, with their current values.

    One aggregation selects the latest vintage for every date, so the items are shuffled only once.
    """
    cutoffs = sorted(set(as_of_dates))
    vintage = struct(*VINTAGE_ORDER, "value")
    snapshot_exprs = [
        struct(
            lit(cutoff).alias("known_on"),
            F.max(when(col("pulled") <= lit(cutoff), vintage)).alias("then"),
        )
        for cutoff in cutoffs
    ]
    latest_vintages = items.groupBy(*order_keys_for_sort(OBSERVATION_KEY)).agg(
        array(*snapshot_exprs).alias("views"),
        F.max(vintage)["value"].alias("current_value"),
    )
    snapshots = latest_vintages.select("*", inline("views")).filter(
        col("then").isNotNull()
    )
    return snapshots.select(
        "known_on",
        *OBSERVATION_KEY,
        "then.value",
        "then.pulled",
        "current_value",
        (~col("then.value").eqNullSafe(col("current_value"))).alias("revised"),
    )


def upsert_observations(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one pull's observations without overwriting existing rows from a later pull.

    ``action`` records whether each row was inserted, revised, confirmed or kept.
    """
    incoming = updates.select(
        *OBSERVATION_KEY,
        col("value").alias("new_value"),
        col("pulled").alias("new_pulled"),
    )
    is_new = col("pulled").isNull()
    should_update = col("new_pulled") >= col("pulled")
    action = (
        when(is_new, "inserted")
        .when(should_update & col("new_value").eqNullSafe(col("value")), "confirmed")
        .when(should_update, "revised")
        .otherwise("kept")
    )
    return existing.join(incoming, list(OBSERVATION_KEY), "full").select(
        *OBSERVATION_KEY,
        when(is_new | should_update, col("new_value"))
        .otherwise(col("value"))
        .alias("value"),
        greatest("pulled", "new_pulled").alias("pulled"),
        action.alias("action"),
    )


def series_bucket(n_buckets: int, series_id_col: str = "series_id") -> Column:
    """Hash a series to its table partition, so that merges rewrite only a few partitions."""
    return pmod(xxhash64(series_id_col), lit(n_buckets)).cast("int")


def trailing_years(raw_labor: DataFrame, end_year: int, n_years: int) -> DataFrame:
    """Return labor items for the ``n_years`` through ``end_year``, labeled monthly, annual or other."""
    exploded_item = posexplode("data").alias("position", "item")
    items = raw_labor.select("payload_id", "series_id", exploded_item)
    year = col("item.year")
    period = col("item.period")
    period_type = when(is_monthly(period), "monthly").when(
        period == ANNUAL_PERIOD, "annual"
    )
    return items.select(
        "payload_id",
        "position",
        "series_id",
        when(is_full_match(year, r"\d{4}"), year).cast("int").alias("obs_year"),
        period.alias("period"),
        col("item.value").alias("value_text"),
        period_type.otherwise("other").alias("kind"),
        parse_period_date(year, period).alias("obs_date"),
    ).filter(col("obs_year").between(end_year - n_years + 1, end_year))
