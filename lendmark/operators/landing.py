"""Determine which extractor responses land in the snapshot store, and under which object keys.

Outcomes are computed from a few small columns. The responses are then rescanned, excluding the few
that do not land, so response bodies stay out of shuffles and key deduplication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    format_string,
    isnull,
    json_array_length,
    length,
    lit,
    posexplode,
    replace,
    sha2,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from lendmark import feeds
from lendmark.functions import keys
from lendmark.functions.numbers import null_to_zero, total
from lendmark.functions.periods import hour_start
from lendmark.operators.ranking import latest_per_key
from lendmark.scaling import checkpoint, join_summary, ensure_parallelism, exclude_keys
from lendmark.sources.json_bodies import (
    is_object,
    quote_json_string,
    plain_text,
    read_json_bodies,
    get_verbatim_json,
    set_json_field,
)
from lendmark.sources.schemas import LABOR_RESPONSE_SCHEMA, MACRO_ITEMS_SCHEMA

LANDED = "landed"
REPLACED = "replaced"
FAILED = "failed"
SKIPPED = "skipped"

# When snapshots share an object key, only the latest by these columns is kept in the store.
_RECENCY_COLUMNS = ("received_at", "response_id")


def _is_http_success() -> Column:
    return coalesce(col("http_status") < 400, lit(False))


def _download_failed() -> Column:
    is_missing_vintage = (col("feed") == feeds.LOANS) & col("as_of").isNull()
    return ~_is_http_success() | col("entity").isNull() | is_missing_vintage


def _resolve_attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """Set ``outcome`` to landed for the latest attempt per key and replaced for earlier ones."""
    keyed = attempts.filter(col("object_key").isNotNull())
    latest = latest_per_key(keyed, ["object_key"], _RECENCY_COLUMNS)
    latest = latest.select("response_id", lit(LANDED).alias("won"))
    outcome = coalesce("outcome", "won", lit(REPLACED))
    return (
        attempts.join(latest, "response_id", "left")
        .withColumn("outcome", outcome)
        .drop("won")
    )


def _snapshot_key(feed: str) -> Column:
    if feed == feeds.LOANS:
        folder = keys.loan_folder("entity")
        extension = keys.loan_extension("entity")
        return keys.build_loan_key(folder, "entity", "as_of", "received_at", extension)
    if feed == feeds.FORMATION:
        return keys.build_formation_key("entity", "received_at")
    return keys.build_series_key(feed, "entity", "received_at")


def landed_responses(responses: DataFrame, feed: str, outcomes: DataFrame) -> DataFrame:
    """Return the feed's landed responses with their object_key and landed_at."""
    successful = responses.filter((col("feed") == feed) & ~_download_failed())
    excluded_ids = outcomes.filter(col("outcome") != LANDED).select("response_id")
    landed = exclude_keys(successful, excluded_ids).withColumn(
        "object_key", _snapshot_key(feed)
    )
    return landed.withColumnRenamed("received_at", "landed_at")


def macro_outcomes(responses: DataFrame) -> DataFrame:
    """Determine each macro response's outcome. Responses after a run's first error are skipped."""
    macro = responses.filter(col("feed") == feeds.MACRO).drop("feed", "as_of")
    decoded = read_json_bodies(
        ensure_parallelism(macro, "response_id"), f"observations {MACRO_ITEMS_SCHEMA}"
    )
    attempts = checkpoint(
        decoded.select(
            "response_id",
            "run_id",
            "entity",
            "received_at",
            (_is_http_success() & col("entity").isNotNull() & is_object()).alias(
                "good"
            ),
            null_to_zero(array_size("observations"))
            .cast("bigint")
            .alias("n_observations"),
        )
    )
    first_failures = (
        attempts.filter(~col("good"))
        .groupBy("run_id")
        .agg(F.min("response_id").alias("stop"))
    )
    response_id = col("response_id")
    first_failure_id = col("stop")
    is_stored = first_failure_id.isNull() | (response_id < first_failure_id)
    classified = join_summary(attempts, first_failures, ["run_id"]).withColumns(
        {
            "outcome": when(response_id == first_failure_id, FAILED).when(
                response_id > first_failure_id, SKIPPED
            ),
            "object_key": when(is_stored, _snapshot_key(feeds.MACRO)),
            "n_observations": when(is_stored, col("n_observations")),
        }
    )
    return _resolve_attempt_outcomes(classified).select(
        "response_id", "entity", "outcome", "object_key", "n_observations"
    )


def macro_snapshots(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return landed macro responses, adding the series id to the body because the API omits it."""
    landed = landed_responses(responses, feeds.MACRO, outcomes)
    return landed.withColumn("body", set_json_field("body", "series_id", "entity"))


def download_outcomes(responses: DataFrame, feed: str) -> DataFrame:
    """Determine each formation or loan download's outcome. A failure does not abort the run."""
    failed = _download_failed()
    body = coalesce("body", lit(b""))
    attempts = checkpoint(
        responses.filter(col("feed") == feed).select(
            "response_id",
            "run_id",
            "entity",
            "received_at",
            when(failed, FAILED).alias("outcome"),
            when(~failed, _snapshot_key(feed)).alias("object_key"),
            when(~failed, length(body)).cast("bigint").alias("n_bytes"),
            when(~failed, sha2(body, 256)).alias("sha256"),
        )
    )
    runs = attempts.groupBy("run_id").agg((count("outcome") == 0).alias("run_ok"))
    return join_summary(_resolve_attempt_outcomes(attempts), runs, ["run_id"]).select(
        "response_id", "entity", "outcome", "object_key", "n_bytes", "sha256", "run_ok"
    )


def summarize_runs(responses: DataFrame) -> DataFrame:
    """Summarize each file extractor run: attempts, failed stems in attempt order, start and end.

    Only the stems of failed attempts are collected, because the output row needs no others.
    """
    failed = _download_failed()
    failure = struct("response_id", coalesce("entity", lit("?")).alias("stem"))
    failed_stems = sort_array(collect_list(when(failed, failure)))["stem"]
    return (
        responses.filter(col("feed").isin(feeds.FORMATION, feeds.LOANS))
        .groupBy("run_id", "feed")
        .agg(
            count("*").alias("attempted"),
            count_if(failed).alias("failed"),
            array_join(failed_stems, ",").alias("failed_entities"),
            bool_or(failed).cast("int").alias("exit_code"),
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
        )
        .withColumn("crossed_midnight", to_date("started_at") != to_date("ended_at"))
    )


def hourly_health(responses: DataFrame) -> DataFrame:
    """Count responses, timeouts, HTTP errors and successful response bytes per feed and hour."""
    return responses.groupBy("feed", hour_start("received_at").alias("hour_start")).agg(
        count("*").alias("responses"),
        count_if(isnull("http_status")).alias("timeouts"),
        count_if(col("http_status") >= 400).alias("http_errors"),
        total(when(_is_http_success(), length("body"))).alias("n_bytes"),
    )


def parse_labor_batches(responses: DataFrame) -> DataFrame:
    """Parse the labor responses, each of which contains a batch of series.

    Columns: response_id, received_at, error, warnings and series. Failed batches have an error and
    null warnings and series; successful batches have a null error.
    """
    labor = responses.filter(col("feed") == feeds.LABOR)
    labor = labor.select("response_id", "received_at", "http_status", "body")
    messages = transform("message", plain_text)
    api_error = coalesce(array_join(messages, "; "), lit(""))
    error = (
        when(~_is_http_success(), "request failed")
        .when(~is_object(), "invalid body")
        .when(~col("status").eqNullSafe(feeds.LABOR_SUCCESS), api_error)
    )
    return read_json_bodies(
        ensure_parallelism(labor, "response_id"), LABOR_RESPONSE_SCHEMA, verbatim="data"
    ).select(
        "response_id",
        "received_at",
        error.alias("error"),
        when(error.isNull(), messages).alias("warnings"),
        when(error.isNull(), col("Results.series")).alias("series"),
    )


def labor_messages(batches: DataFrame) -> DataFrame:
    """Return one row per batch error or warning, such as a truncated range warning."""
    has_error = col("error").isNotNull()
    messages = when(has_error, array("error")).otherwise(col("warnings"))
    return batches.select("*", posexplode(messages).alias("place", "message")).select(
        "response_id",
        when(has_error, -1).otherwise(col("place")).alias("position"),
        when(has_error, "error").otherwise("warning").alias("severity"),
        "message",
    )


def _labor_entries(manifest: DataFrame) -> DataFrame:
    return manifest.filter(col("feed") == feeds.LABOR)


def labor_snapshots(batches: DataFrame, manifest: DataFrame) -> DataFrame:
    """Split the batches into one snapshot per expected series and day, with its JSON ``body``."""
    expected = _labor_entries(manifest).select(col("entity").alias("series_id"))
    received = (
        batches.select(*_RECENCY_COLUMNS, posexplode("series").alias("position", "one"))
        .select(
            *_RECENCY_COLUMNS,
            "position",
            col("one.seriesID").alias("series_id"),
            "one.data",
        )
        .join(expected, "series_id", "left_semi")
        .withColumn(
            "object_key", keys.build_series_key(feeds.LABOR, "series_id", "received_at")
        )
    )
    iso_timestamp = replace(col("received_at").cast("string"), lit(" "), lit("T"))
    data = coalesce(get_verbatim_json("data"), lit("[]"))
    template = '{"series_id": %s, "extracted_at": "%s+00:00", "data": %s}'
    body = format_string(template, quote_json_string("series_id"), iso_timestamp, data)
    return latest_per_key(
        received, ["object_key"], [*_RECENCY_COLUMNS, "position"]
    ).select(
        "object_key",
        "series_id",
        "response_id",
        col("received_at").alias("extracted_at"),
        null_to_zero(json_array_length("data")).cast("bigint").alias("n_items"),
        body.cast("binary").alias("body"),
    )


def missing_labor_series(batches: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the expected series that were not received, for each day with a successful batch."""
    received = checkpoint(
        batches.filter(col("error").isNull()).select(
            to_date("received_at").alias("pulled"),
            explode_outer("series.seriesID").alias("entity"),
        )
    )
    pull_days = received.agg(collect_set("pulled")).scalar()
    expected = _labor_entries(manifest).withColumn("pull_days", pull_days)
    expected = expected.select(explode("pull_days").alias("pulled"), "entity", "ord")
    return expected.join(received, ["pulled", "entity"], "left_anti")
