"""Catalog and profile the files in the snapshot store, and detect changes between pulls."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    length,
    lit,
    rank,
    sha2,
    substring_index,
    when,
)

from lendmark import feeds
from lendmark.functions import keys, texts
from lendmark.functions.keys import KEY_FORMATS
from lendmark.functions.numbers import bytes_to_mb
from lendmark.scaling import with_columns_once
from lendmark.sources.csv_bodies import parse_header_names


def filter_by_feeds(files: DataFrame, *feed_names: str) -> DataFrame:
    """Keep files whose object key fully matches the key format of one of the given feeds."""
    is_well_formed = keys.detect_feed("object_key", *feed_names).isNotNull()
    return files.filter(
        keys.is_in_feed_folders("object_key", *feed_names) & is_well_formed
    )


def filter_by_pull_date(files: DataFrame, pull_date: date) -> DataFrame:
    """Keep files whose object key has ``pull_date`` just before the extension."""
    return files.filter(col("object_key").contains(f"_{pull_date:%Y%m%d}."))


def with_key_parts(files: DataFrame, *feed_names: str) -> DataFrame:
    """Add feed, name, as_of, pulled and file_format; all are null for an unrecognized key."""
    key, feed = col("object_key"), col("feed")
    vintage_feeds = [name for name in feed_names if KEY_FORMATS[name].has_vintage]
    return with_columns_once(
        files, {"feed": keys.detect_feed(key, *feed_names)}
    ).withColumns(
        {
            "name": coalesce(
                *[
                    when(feed == name, keys.extract_entity_name(key, name))
                    for name in feed_names
                ]
            ),
            "as_of": when(feed.isin(vintage_feeds), keys.extract_vintage(key)),
            "pulled": when(feed.isNotNull(), keys.extract_pull_date(key)),
            "file_format": when(feed.isNotNull(), substring_index(key, ".", -1)),
        }
    )


def catalog(file_sizes: DataFrame) -> DataFrame:
    """List every file with its parsed key parts and size, flagging the latest for each name.

    A name has one file per day and vintage, which bounds its window partition. Unrecognized keys
    have no name, so each gets its own partition.
    """
    name_window = Window.partitionBy("feed", coalesce("name", "object_key"))
    is_latest = rank().over(name_window.orderBy(desc("as_of"), desc("pulled"))) == 1
    files = with_key_parts(file_sizes, *KEY_FORMATS).withColumn(
        "newest", is_latest & isnotnull("feed")
    )
    return files.select(
        "object_key",
        coalesce("feed", lit("unknown")).alias("feed"),
        "name",
        "as_of",
        "pulled",
        "file_format",
        "n_bytes",
        bytes_to_mb("n_bytes").alias("size_mb"),
        "newest",
    )


def size_changes(files: DataFrame) -> DataFrame:
    """Compare each snapshot with the previous one, shuffling digests instead of file bodies."""
    digests = filter_by_feeds(files, *feeds.FEEDS).select(
        "object_key",
        length("body").cast("bigint").alias("n_bytes"),
        sha2("body", 256).alias("digest"),
    )
    pull_window = Window.partitionBy("feed", "name").orderBy(
        "as_of", "pulled", "object_key"
    )
    n_bytes = col("n_bytes")
    previous_bytes = lag("n_bytes").over(pull_window)
    change_type = (
        when(col("digest") == lag("digest").over(pull_window), "identical")
        .when(n_bytes * 2 < previous_bytes, "shrunk")
        .when(n_bytes > previous_bytes * 2, "swollen")
        .otherwise("changed")
    )
    compared = with_key_parts(digests, *feeds.FEEDS).select(
        "object_key",
        lag("object_key").over(pull_window).alias("previous_key"),
        "n_bytes",
        previous_bytes.alias("previous_bytes"),
        change_type.alias("verdict"),
    )
    return compared.filter(col("previous_key").isNotNull())


def missing_columns(
    header: Column, required: tuple[str, ...] = feeds.CORE_COLUMNS
) -> Column:
    """Return the required columns missing from a header, in ``required`` order (case-sensitive)."""
    return array_except(texts(required), header)


def measure_loan_files(file_summaries: DataFrame) -> DataFrame:
    """Derive header, readable, n_columns, n_rows and ``missing`` core columns from file summaries.

    The row count is the number of line feeds after the header line, which avoids CSV parsing. Blank
    lines and newlines inside quoted fields are counted; an unterminated last line is not.
    """
    header = col("header")
    return with_columns_once(
        file_summaries, {"header": parse_header_names("first_line")}
    ).select(
        "object_key",
        "n_bytes",
        "header",
        header.isNotNull().alias("readable"),
        array_size(header).alias("n_columns"),
        when(header.isNotNull(), greatest(col("line_feeds") - 1, lit(0))).alias(
            "n_rows"
        ),
        missing_columns(header).alias("missing"),
    )


def loan_file_profile(file_summaries: DataFrame) -> DataFrame:
    """Return metrics for each loan file, with missing core columns as a comma-separated string."""
    metrics = measure_loan_files(filter_by_feeds(file_summaries, feeds.LOANS))
    return metrics.withColumn("missing", array_join("missing", ",")).drop("header")


def header_drift(file_summaries: DataFrame) -> DataFrame:
    """List columns added or removed since the previous readable loan file with the same stem."""
    readable_files = measure_loan_files(
        filter_by_feeds(file_summaries, feeds.LOANS)
    ).filter(col("n_columns") > 0)
    pull_window = Window.partitionBy(keys.extract_folder("object_key"), "name").orderBy(
        "as_of", "pulled"
    )
    compared = with_key_parts(readable_files, feeds.LOANS).withColumns(
        {
            "previous_key": lag("object_key").over(pull_window),
            "before": lag("header").over(pull_window),
        }
    )
    changed_cols = concat(
        array_except("header", "before"), array_except("before", "header")
    )
    is_added = array_contains("header", col("column_name"))
    return compared.withColumn("column_name", explode(changed_cols)).select(
        "object_key",
        "column_name",
        "previous_key",
        when(is_added, "added").otherwise("removed").alias("change"),
        col("column_name").isin(*feeds.CORE_COLUMNS).alias("core"),
    )


def shared_columns(file_summaries: DataFrame) -> DataFrame:
    """Count the files containing each column per program, and flag columns found in both."""
    program_columns = measure_loan_files(
        filter_by_feeds(file_summaries, feeds.LOANS)
    ).select(
        keys.extract_program("object_key").alias("program"),
        explode(array_distinct("header")).alias("column_name"),
    )
    count_7a, count_504 = (
        count_if(col("program") == program) for program in feeds.PROGRAMS
    )
    return program_columns.groupBy("column_name").agg(
        count_7a.alias("files_7a"),
        count_504.alias("files_504"),
        ((count_7a > 0) & (count_504 > 0)).alias("shared"),
        col("column_name").isin(*feeds.CORE_COLUMNS).alias("core"),
    )
