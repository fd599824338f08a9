"""Compare lending with business formation, the best public proxy for credit demand.

Applications are filed in the owner's state, so loans are attributed to the borrower's state here.
Both sides are aggregated by state and period before they are compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    explode,
    last_day,
    year,
)

from lendmark.functions.numbers import sum_dollars, null_to_zero, safe_divide, total
from lendmark.functions.periods import month_sequence, period_start, lag_by_periods
from lendmark.operators.asof import join_readings_asof
from lendmark.operators.formation import state_weeks
from lendmark.operators.macro import ECONOMY
from lendmark.operators.volume import approval_month, aggregate_volume
from lendmark.scaling import checkpoint, union_all


def _by_borrower_state(loans: DataFrame) -> DataFrame:
    return loans.withColumn("state", col("borrower_state"))


def monthly_comparison(loans: DataFrame, weeks: DataFrame) -> DataFrame:
    """Aggregate applications and loans by state and month, filling a missing side with zeros."""
    lending = aggregate_volume(_by_borrower_state(loans), "state", approval_month())
    formation = state_weeks(weeks).withColumn(
        "month_start", period_start("end_date", "month")
    )
    combined = (
        union_all([formation, lending.filter(col("state").isNotNull())])
        .groupBy("state", "month_start")
        .agg(
            count("applications").alias("weeks"),
            total("applications").alias("applications"),
            total("loans").alias("loans"),
            sum_dollars().alias("amount"),
        )
    )
    return combined.withColumns(
        {
            "loans_per_1000": safe_divide(col("loans") * 1000, "applications"),
            "amount_per_application": safe_divide("amount", "applications"),
        }
    )


def underserved_scores(loans: DataFrame, weeks: DataFrame) -> DataFrame:
    """Score each state and calendar year as formation growth minus lending growth."""
    group_keys = ["state", "calendar_year"]
    approval_year = year("approval_date").alias("calendar_year")
    lending = checkpoint(
        aggregate_volume(_by_borrower_state(loans), "state", approval_year)
    )
    formation = state_weeks(weeks).withColumn("calendar_year", year("end_date"))
    annual = (
        union_all([formation, lending])
        .groupBy(*group_keys)
        .agg(avg("applications").alias("weekly_mean"), sum_dollars().alias("amount"))
    )
    growth_cols = {
        name: safe_divide(metric, lag_by_periods(metric, ["state"], "calendar_year"))
        - 1
        for name, metric in [
            ("formation_growth", "weekly_mean"),
            ("lending_growth", "amount"),
        ]
    }
    last_lending_year = lending.agg(F.max("calendar_year")).scalar()
    score = col("formation_growth") - col("lending_growth")
    return (
        annual.withColumns(growth_cols)
        .filter(
            col("weekly_mean").isNotNull() & (col("calendar_year") <= last_lending_year)
        )
        .select(
            *group_keys,
            "amount",
            *growth_cols,
            score.alias("score"),
            (score > 0).alias("underserved")
        )
    )


def state_quarters(
    loans: DataFrame, weeks: DataFrame, observations: DataFrame, states: DataFrame
) -> DataFrame:
    """Build a gap-free quarterly panel of lending, formation and macro data for all ``states``."""
    join_keys = ["state", "quarter_start"]
    lending = checkpoint(
        _by_borrower_state(loans)
        .groupBy(
            "state", period_start("approval_date", "quarter").alias("quarter_start")
        )
        .agg(
            count("*").alias("loans"),
            sum_dollars().alias("amount"),
            count_distinct("lender").alias("lenders"),
        )
    )
    formation = (
        state_weeks(weeks)
        .groupBy("state", period_start("end_date", "quarter").alias("quarter_start"))
        .agg(F.sum("applications").alias("applications"))
    )
    quarters = lending.agg(
        month_sequence(F.min("quarter_start"), F.max("quarter_start"), 3)
    ).scalar()
    grid = (
        states.withColumn("quarters", quarters)
        .select("state", "region", explode("quarters").alias("quarter_start"))
        .join(lending, join_keys, "left")
        .join(formation, join_keys, "left")
        .withColumns(
            {name: null_to_zero(name) for name in ("loans", "amount", "lenders")}
        )
    )
    return join_readings_asof(
        grid, last_day(add_months("quarter_start", 2)), observations, ECONOMY
    )
