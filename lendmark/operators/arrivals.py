"""Match landed files to the manifest by object key, regardless of pull date.

Pull dates are stripped from keys before joining, to avoid cross joining the manifest with dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, regexp_replace, when

from lendmark import feeds
from lendmark.functions.keys import KEY_FORMATS, extract_pull_date
from lendmark.operators.file_checks import expected_key
from lendmark.operators.snapshots import with_key_parts

_DATED_KEY_PATTERN = r"(?s)\A(.*_)\d{8}(\.[a-z]+)\z"


def _strip_key_date(key: Column) -> Column:
    return regexp_replace(key, _DATED_KEY_PATTERN, "$1$2")


def _entries(manifest: DataFrame, as_of: date) -> DataFrame:
    dated_key = expected_key(lit(as_of), as_of)
    return manifest.select(
        "feed", "entity", _strip_key_date(dated_key).alias("undated")
    )


def _parse_landed_files(files: DataFrame) -> DataFrame:
    key = col("object_key")
    has_valid_date = key.rlike(_DATED_KEY_PATTERN) & extract_pull_date(key).isNotNull()
    return files.select(
        key, "landed_at", when(has_valid_date, _strip_key_date(key)).alias("undated")
    )


def find_expected_arrivals(
    files: DataFrame, manifest: DataFrame, as_of: date
) -> DataFrame:
    """Return feed, entity, pulled and landed_at for files that match the manifest on any date."""
    matched = _entries(manifest, as_of).join(_parse_landed_files(files), "undated")
    return matched.select(
        "feed", "entity", extract_pull_date("object_key").alias("pulled"), "landed_at"
    )


def find_unexpected_arrivals(
    files: DataFrame, manifest: DataFrame, as_of: date
) -> DataFrame:
    """Return files that match no manifest entry, with a reason. Data dictionaries are excluded."""
    unmatched = _parse_landed_files(files).join(
        _entries(manifest, as_of), "undated", "left_anti"
    )
    reason = (
        when(isnull("feed"), "stray_key")
        .when(col("as_of") != as_of, "other_vintage")
        .otherwise("not_in_manifest")
    )
    parsed = with_key_parts(unmatched, *KEY_FORMATS)
    return parsed.filter(~col("feed").eqNullSafe(feeds.DICTIONARY)).select(
        "object_key", "feed", "pulled", "landed_at", reason.alias("reason")
    )


def compute_feed_readiness(arrivals: DataFrame, manifest: DataFrame) -> DataFrame:
    """Flag whether all manifest entries have arrived for each feed and pull date.

    ``arrivals`` must have exactly one row per arrival.
    """
    arrived = arrivals.groupBy("feed", "pulled").agg(
        count("*").alias("arrived"), F.max("landed_at").alias("last_landed_at")
    )
    expected = manifest.groupBy("feed").agg(count("*").alias("expected"))
    return arrived.join(expected, "feed").withColumn(
        "ready", col("arrived") == col("expected")
    )
