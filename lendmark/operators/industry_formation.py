"""Weekly business applications by industry and state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    regexp_extract,
    when,
)

from lendmark import feeds
from lendmark.functions.keys import extract_entity_name
from lendmark.functions.numbers import safe_divide
from lendmark.functions.parsing import is_full_match, parse_count
from lendmark.functions.periods import month_number, period_start, lag_by_periods
from lendmark.operators.formation import WEEK_KEY, quarterly_growth
from lendmark.operators.loading import read_weekly_files
from lendmark.operators.ranking import latest_per_key, with_amount_rank
from lendmark.operators.snapshots import filter_by_feeds
from lendmark.scaling import checkpoint

SERIES_KEY = ("industry", "state")
STATE_QUARTER_KEY = ("state", "quarter_start")


def industry_files(files: DataFrame) -> DataFrame:
    """Filter landed files to the industry-level formation files."""
    stem = extract_entity_name("object_key", feeds.FORMATION)
    return filter_by_feeds(files, feeds.FORMATION).filter(
        is_full_match(stem, feeds.INDUSTRY_STEM)
    )


def read_records(files: DataFrame, states: DataFrame) -> DataFrame:
    """Read long- and wide-format files, setting ``problem`` on records that cannot be staged."""
    records = read_weekly_files(files, states).drop("start_date", "end_date")
    with_state = records.join(
        states.select("state"), col("geo") == col("state"), "left"
    )
    problem = coalesce(
        "problem",
        when(isnull("week_year") | isnull("week_no"), "invalid_week"),
        when(isnull("state"), "unknown_state"),
    )
    return with_state.withColumn("problem", problem)


def clean_weeks(records: DataFrame, week_dates: DataFrame) -> DataFrame:
    """Deduplicate by industry, state and week, keeping the highest count from the latest pull.

    A withheld count is null, never 0, and is not backfilled from an older pull.
    """
    typed = records.filter(isnull("problem")).select(
        regexp_extract("stem", feeds.INDUSTRY_STEM, 1).alias("industry"),
        *("state", *WEEK_KEY, "pulled"),
        parse_count("applications", 12).alias("applications"),
    )
    latest = latest_per_key(typed, [*SERIES_KEY, *WEEK_KEY], ["pulled", "applications"])
    with_dates = latest.join(week_dates.distinct(), list(WEEK_KEY), "left")
    return with_dates.select(
        *SERIES_KEY, *WEEK_KEY, "applications", "end_date", "pulled"
    )


def quarterly_industry_metrics(
    industry_weeks: DataFrame, all_weeks: DataFrame
) -> DataFrame:
    """Compute each industry's share, rank and growth per state and quarter.

    The share includes only weeks where both the industry and state counts are non-null. Growth
    compares weekly means year over year, and ``excess_growth`` subtracts the state's growth.
    """
    all_weeks = checkpoint(all_weeks.filter(col("geo_level") == "state"))
    totals = all_weeks.selectExpr("geo AS state", *WEEK_KEY, "applications AS of_state")
    industry_count = col("applications")
    state_count = col("of_state")
    has_both_counts = industry_count.isNotNull() & state_count.isNotNull()
    quarters = checkpoint(
        industry_weeks.dropna(subset=["end_date"])
        .join(totals, ["state", *WEEK_KEY], "left")
        .groupBy(
            *SERIES_KEY, period_start("end_date", "quarter").alias("quarter_start")
        )
        .agg(
            F.count(industry_count).alias("weeks"),
            count_if(industry_count.isNull()).alias("withheld_weeks"),
            F.sum(industry_count).alias("applications"),
            safe_divide(
                *[
                    F.sum(when(has_both_counts, count))
                    for count in (industry_count, state_count)
                ]
            ).alias("state_share"),
        )
    )
    ranked = with_amount_rank(
        quarters.withColumn("counted", coalesce(industry_count, lit(0))),
        STATE_QUARTER_KEY,
        "counted",
        "place",
    )
    weekly_mean = safe_divide(industry_count, "weeks")
    prior_year_mean = lag_by_periods(
        weekly_mean, SERIES_KEY, month_number("quarter_start"), 12
    )
    state_growth = quarterly_growth(all_weeks).selectExpr(
        *STATE_QUARTER_KEY, "growth AS state_growth"
    )
    with_growth = ranked.withColumn(
        "growth", safe_divide(weekly_mean, prior_year_mean) - 1
    )
    return with_growth.join(state_growth, list(STATE_QUARTER_KEY), "left").select(
        *quarters.columns,
        when(industry_count.isNotNull(), col("place")).alias("industry_rank"),
        "growth",
        (col("growth") - col("state_growth")).alias("excess_growth"),
    )
