"""Validate a pull's landed files against the manifest.

Each check processes all files and run dates at once. Per-file statistics are computed on read, and
only those are joined to the manifest, so a corrupt file fails only its own entry and a missing file
still gets a verdict. Validation never falls back to an older snapshot.

If ``run_dates`` is None, each file is validated as of its own pull date and vintage, and missing
files are not reported.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    forall,
    format_string,
    get,
    isnotnull,
    length,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from lendmark import feeds
from lendmark.functions import keys
from lendmark.functions.numbers import (
    format_one_decimal,
    null_to_zero,
    plain_decimal,
    bytes_to_mb,
    format_with_commas,
)
from lendmark.functions.parsing import (
    ANY_YEAR,
    parse_period_date_lenient,
    has_invalid_period,
    iso_date,
)
from lendmark.operators.snapshots import measure_loan_files, with_key_parts
from lendmark.scaling import row_per_value, ensure_parallelism, union_all, exclude_keys
from lendmark.sources import csv_bodies, json_bodies
from lendmark.sources.schemas import LABOR_SNAPSHOT_SCHEMA, MACRO_SNAPSHOT_SCHEMA

# A formation file with fewer characters is an error page or a stub, not data.
MIN_FORMATION_FILE_CHARS = 100

VERDICT_SCHEMA = (
    "run_date date, feed string, entity string, ord bigint, label string, object_key string,"
    " missing boolean, passed boolean, message string"
)

_MISSING_FILE_MESSAGE = "file missing for today's run"
_MALFORMED_MESSAGE = "malformed payload"

RunDates = Sequence[date] | None

Rule = tuple[Column, Column | str]
"""A failure condition and its error message."""


def expected_key(run_date: Column, as_of: date | None) -> Column:
    """Build the expected object key for a manifest entry, or null for an unknown feed."""
    feed = col("feed")
    key = (
        when(
            feed == feeds.MACRO, keys.build_series_key(feeds.MACRO, "entity", run_date)
        )
        .when(
            feed == feeds.LABOR, keys.build_series_key(feeds.LABOR, "entity", run_date)
        )
        .when(feed == feeds.FORMATION, keys.build_formation_key("entity", run_date))
    )
    if as_of is None:
        return key
    loan_key = keys.build_loan_key(
        "prefix", "entity", lit(f"{as_of:%y%m%d}"), run_date, lit("csv")
    )
    return key.when(feed == feeds.LOANS, loan_key)


def _filter_by_run_dates(
    files: DataFrame, run_dates: RunDates, suffix_format: str
) -> DataFrame:
    """Keep files whose key ends with any run date in the strftime format ``suffix_format``."""
    if run_dates is None:
        return files
    conditions = [
        col("object_key").endswith(day.strftime(suffix_format)) for day in run_dates
    ]
    return files.filter(reduce(operator.or_, conditions, lit(False)))


def _select_file_bodies(files: DataFrame, feed: str, run_dates: RunDates) -> DataFrame:
    feed_files = files.filter(keys.is_in_feed_folders("object_key", feed))
    run_files = _filter_by_run_dates(
        feed_files, run_dates, f"_%Y%m%d.{keys.KEY_FORMATS[feed].extension}"
    )
    return ensure_parallelism(run_files.select("object_key", "body"), "object_key")


def _entries_of(manifest: DataFrame, feed: str, file_stats: DataFrame) -> DataFrame:
    """Inner join files to their manifest entries, using each file's pull date as its run date."""
    files = with_key_parts(file_stats, feed).withColumnRenamed("pulled", "run_date")
    name = lower("entity") if feed in (feeds.MACRO, feeds.LABOR) else col("entity")
    entries = manifest.withColumn("name", name).join(files, ["feed", "name"])
    if feed == feeds.LOANS:
        entries = entries.filter(col("prefix") == keys.extract_folder("object_key"))
    return entries.withColumn("missing", lit(False))


def _build_expected_entries(
    manifest: DataFrame,
    feed: str,
    file_stats: DataFrame,
    run_dates: RunDates,
    as_of: date | None = None,
) -> DataFrame:
    """Expand the feed's manifest entries by run date and left join their file statistics."""
    if run_dates is None:
        return _entries_of(manifest, feed, file_stats)
    days = lit(list(run_dates)).cast("array<date>")
    return (
        manifest.filter(col("feed") == feed)
        .withColumn("run_date", explode(days))
        .withColumn("object_key", expected_key(col("run_date"), as_of))
        .join(file_stats.withColumn("found", lit(True)), "object_key", "left")
        .withColumn("missing", col("found").isNull())
    )


def _verdict_columns(
    failure_message: Column, success_message: Column
) -> list[Column | str]:
    return [
        *("run_date", "feed", "entity", "ord", "label", "object_key", "missing"),
        failure_message.isNull().alias("passed"),
        coalesce(failure_message, success_message).alias("message"),
    ]


def _apply_rules(
    entries: DataFrame, rules: Sequence[Rule], success_message: Column
) -> DataFrame:
    """Evaluate the rules in order and report the first failure, if any, for each entry."""
    rules = [(col("missing"), _MISSING_FILE_MESSAGE), *rules]
    failure_message = coalesce(
        *[when(condition, message) for condition, message in rules]
    )
    return entries.select(*_verdict_columns(failure_message, success_message))


def _apply_series_rules(entries: DataFrame, content_rules: Sequence[Rule]) -> DataFrame:
    """Check JSON validity, then the feed-specific ``content_rules``, then freshness."""
    shape = col("shape")
    age = datediff("run_date", "latest")
    latest = col("latest").cast("string")
    stale_message = format_string(
        "stale — latest obs %s (%sd old, max %sd)", latest, age, "max_age_days"
    )
    rules = [
        (shape == json_bodies.INVALID, "file is not valid JSON"),
        (shape == json_bodies.NOT_AN_OBJECT, _MALFORMED_MESSAGE),
        *content_rules,
        (age > col("max_age_days"), stale_message),
    ]
    return _apply_rules(
        entries, rules, format_string("%s obs, latest %s (%sd old)", "n", latest, age)
    )


def _series_id_rule() -> Rule:
    actual_id = coalesce("series_id", lit("None"))
    is_mismatch = ~col("series_id").eqNullSafe(col("entity"))
    return is_mismatch, format_string("series_id mismatch (got %s)", actual_id)


def _non_empty_rule() -> Rule:
    is_empty = (null_to_zero("n") == 0) & (col("shape") != json_bodies.SCHEMA_MISMATCH)
    return is_empty, "no observations in payload"


def check_macro(
    files: DataFrame, manifest: DataFrame, run_dates: RunDates
) -> DataFrame:
    """Check that each macro file is present, valid JSON, non-empty, the right series and fresh."""
    bodies = _select_file_bodies(files, feeds.MACRO, run_dates)
    bodies = bodies.withColumn("body", json_bodies.strip_bom("body"))
    payloads = json_bodies.read_json_bodies(bodies, MACRO_SNAPSHOT_SCHEMA)
    dates = col("observations.date")
    latest = iso_date(array_max(dates), ANY_YEAR)
    file_stats = payloads.select(
        "object_key",
        "shape",
        "series_id",
        array_size(dates).alias("n"),
        when(forall(dates, isnotnull), latest).alias("latest"),
    )
    rules = [
        _non_empty_rule(),
        _series_id_rule(),
        (col("latest").isNull(), _MALFORMED_MESSAGE),
    ]
    return _apply_series_rules(
        _build_expected_entries(manifest, feeds.MACRO, file_stats, run_dates), rules
    )


def check_labor(
    files: DataFrame, manifest: DataFrame, run_dates: RunDates
) -> DataFrame:
    """Validate labor files. Freshness uses only monthly observations; the count includes all."""
    body = json_bodies.replace_null_with_empty(json_bodies.strip_bom("body"), "year")
    bodies = _select_file_bodies(files, feeds.LABOR, run_dates).withColumn("body", body)
    payloads = json_bodies.read_json_bodies(bodies, LABOR_SNAPSHOT_SCHEMA)
    months = transform(
        "data", lambda item: parse_period_date_lenient(item.year, item.period)
    )
    file_stats = payloads.select(
        "object_key",
        "shape",
        "series_id",
        array_size("data").alias("n"),
        has_invalid_period("data").alias("broken"),
        array_max(months).alias("latest"),
    )
    rules = [
        _series_id_rule(),
        _non_empty_rule(),
        (
            col("broken") | (col("shape") == json_bodies.SCHEMA_MISMATCH),
            _MALFORMED_MESSAGE,
        ),
        (col("latest").isNull(), "no monthly observations found"),
    ]
    return _apply_series_rules(
        _build_expected_entries(manifest, feeds.LABOR, file_stats, run_dates), rules
    )


def check_formation(
    files: DataFrame, manifest: DataFrame, run_dates: RunDates
) -> DataFrame:
    """Check that each formation file exists, parses and meets the minimum size and row count."""
    text = csv_bodies.decode_utf8("body")
    file_stats = _select_file_bodies(files, feeds.FORMATION, run_dates).select(
        "object_key",
        length(text).alias("n_chars"),
        csv_bodies.fails_strict_parsing(text).alias("unparsable"),
        (csv_bodies.count_records(text) - 1).alias("n_rows"),
        csv_bodies.count_first_record_fields(text).alias("n_columns"),
    )
    n_chars = col("n_chars")
    n_rows = col("n_rows")
    min_rows_message = format_string("only %s rows (expected ≥%s)", n_rows, "min_rows")
    rules = [
        (
            n_chars < MIN_FORMATION_FILE_CHARS,
            format_string("file too small (%s bytes)", n_chars),
        ),
        (col("unparsable"), "CSV parse error"),
        (n_rows < 1, "file has no data rows"),
        (n_rows < col("min_rows"), min_rows_message),
    ]
    success_message = format_string(
        "%s rows, %s columns", format_with_commas(n_rows), "n_columns"
    )
    return _apply_rules(
        _build_expected_entries(manifest, feeds.FORMATION, file_stats, run_dates),
        rules,
        success_message,
    )


def _loan_check(
    name: str,
    failed: Column,
    failure_message: Column | str,
    success_message: Column | str,
) -> Column:
    """Build the result struct for one check. A null bound makes ``failed`` null, which passes."""
    failed = coalesce(failed, lit(False))
    message = when(failed, failure_message).otherwise(success_message)
    return struct(
        lit(name).alias("check_name"),
        (~failed).alias("passed"),
        message.alias("message"),
    )


def _loan_checks() -> Column:
    """Build a loan file's check results, stopping early only if it is missing or unreadable."""
    size_mb = bytes_to_mb("n_bytes")
    n_rows = format_with_commas("n_rows")
    min_mb, max_mb = (
        coalesce(plain_decimal(bound), lit("None")) for bound in ("min_mb", "max_mb")
    )
    checks = array(
        _loan_check(
            "file_exists", col("missing"), "file missing for today's pull date", "OK"
        ),
        _loan_check(
            "file_size",
            (size_mb < col("min_mb")) | (size_mb > col("max_mb")),
            format_string(
                "%s MB (expected %s-%s MB)", format_one_decimal(size_mb), min_mb, max_mb
            ),
            format_string("%s MB", format_one_decimal(size_mb)),
        ),
        _loan_check(
            "readable",
            ~col("readable"),
            "stream read failed",
            format_string("%s columns parsed", "n_columns"),
        ),
        _loan_check(
            "row_count",
            col("n_rows") < col("min_rows"),
            format_string(
                "only %s rows (expected ≥%s)", n_rows, format_with_commas("min_rows")
            ),
            format_string("%s rows", n_rows),
        ),
        _loan_check(
            "schema",
            array_size("lacking") > 0,
            format_string(
                "missing core columns: ['%s']", array_join("lacking", "', '")
            ),
            "OK (all shared core columns present)",
        ),
    )
    n_checks = when(col("missing"), 1).when(~col("readable"), 3).otherwise(5)
    return F.slice(checks, 1, n_checks)


def check_loans(
    outlines: DataFrame, manifest: DataFrame, run_dates: RunDates, as_of: date | None
) -> DataFrame:
    """Validate loan files and return each verdict with its individual results in ``checks``."""
    vintage = f"_asof_{as_of:%y%m%d}" if as_of else ""
    run_files = _filter_by_run_dates(
        outlines, run_dates, f"{vintage}_pulled_%Y%m%d.csv"
    )
    file_stats = (
        measure_loan_files(run_files)
        .drop("header")
        .withColumnRenamed("missing", "lacking")
    )
    entries = _build_expected_entries(
        manifest, feeds.LOANS, file_stats, run_dates, as_of
    )
    errors = F.filter("checks", lambda check: ~check.passed)["message"]
    failure_message = when(size(errors) > 0, array_join(errors, "; "))
    success_message = format_string(
        "%s rows, %s columns", format_with_commas("n_rows"), "n_columns"
    )
    return entries.withColumn("checks", _loan_checks()).select(
        *_verdict_columns(failure_message, success_message), "checks"
    )


def summarize_loan_checks(loan_verdicts: DataFrame) -> DataFrame:
    """Count passed and total checks for each loan entry, and list the failed checks by name."""
    failed_checks = F.filter("checks", lambda check: ~check.passed)["check_name"]
    return loan_verdicts.select(
        *("entity", "ord", "label", "passed"),
        (size("checks") - size(failed_checks)).alias("checks_passed"),
        size("checks").alias("checks_made"),
        array_join(failed_checks, ",").alias("failed_checks"),
    )


def _with_first_failure_message(loan_verdicts: DataFrame) -> DataFrame:
    errors = F.filter("checks", lambda check: ~check.passed)["message"]
    message = coalesce(get(errors, 0), lit("OK"))
    return loan_verdicts.withColumn("message", message).drop("checks")


def check_all_feeds(
    files: DataFrame,
    outlines: DataFrame,
    manifest: DataFrame,
    run_dates: RunDates,
    as_of: date | None,
) -> DataFrame:
    """Validate all four feeds, reporting the first failure message for each failed entry."""
    return union_all(
        [
            check_macro(files, manifest, run_dates),
            check_labor(files, manifest, run_dates),
            check_formation(files, manifest, run_dates),
            _with_first_failure_message(
                check_loans(outlines, manifest, run_dates, as_of)
            ),
        ]
    )


def summarize_verdicts(verdicts: DataFrame) -> DataFrame:
    """Aggregate verdicts per feed, including feeds with no entries, plus an ``all`` total row."""
    scopes = row_per_value(verdicts.sparkSession, "feed", [*feeds.FEEDS, "all"])
    exploded = verdicts.withColumn("feed", explode(array("feed", lit("all"))))
    first_failure = F.min(when(~col("passed"), struct("ord", "entity")))
    return (
        union_all([exploded, scopes])
        .groupBy("feed")
        .agg(
            count("entity").alias("total"),
            count_if("passed").alias("passed"),
            count_if("missing").alias("missing"),
            first_failure["entity"].alias("first_failed"),
            first_failure.isNotNull().cast("int").alias("exit_code"),
        )
    )


def failure_streaks(verdicts: DataFrame) -> DataFrame:
    """Return entries that failed on any run date, with their current failure streak in days."""
    last_passed = F.max(when(col("passed"), col("run_date")))
    streak = coalesce(datediff(F.max("run_date"), last_passed), count("*"))
    entries = verdicts.groupBy("feed", "entity").agg(
        count_if(~col("passed")).alias("failed_days"),
        count_if("missing").alias("missing_days"),
        last_passed.alias("last_passed"),
        streak.alias("streak"),
    )
    return entries.filter(col("failed_days") > 0)


def passing_files(files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return valid files. Only keys are joined to the verdicts, to find the few to exclude."""
    passed_keys = verdicts.filter("passed").select("object_key")
    return exclude_keys(
        files, files.select("object_key").join(passed_keys, "object_key", "left_anti")
    )
