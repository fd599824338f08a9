"""Compare lending by sector with quarterly credit, output and labor conditions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, explode, struct, when

from lendmark import feeds
from lendmark.functions.numbers import safe_divide
from lendmark.functions.periods import (
    month_number,
    month_sequence,
    period_start,
    lag_by_periods,
)
from lendmark.operators.observations import is_series
from lendmark.operators.volume import roll_up_volumes, aggregate_volume
from lendmark.scaling import checkpoint, union_all

SERIES = {
    "tightening": feeds.BANK_TIGHTENING,
    "participation": feeds.PARTICIPATION,
    "credit": feeds.BUSINESS_LOANS,
    "output": feeds.GDP,
    "employment": feeds.EMPLOYMENT,
    "openings": feeds.JOB_OPENINGS,
    "wage": feeds.HOURLY_WAGES,
    "prices": feeds.LABOR_CPI,
}
_GROWTH_SERIES = ("credit", "output", "employment", "openings", "real_wage")


def quarterly_conditions(observations: DataFrame) -> DataFrame:
    """Compute quarterly means and year-over-year growth. Missing values are not forward-filled."""
    values = {
        name: when(is_series(series), col("value")) for name, series in SERIES.items()
    }
    levels = checkpoint(
        observations.groupBy(period_start("obs_date", "quarter").alias("quarter_start"))
        .agg(
            *[
                safe_divide(F.sum(value), count(value)).alias(name)
                for name, value in values.items()
            ]
        )
        .withColumn("real_wage", safe_divide("wage", "prices"))
    )
    shifted_quarter = add_months("quarter_start", 12).alias("quarter_start")
    prior_year = levels.select(shifted_quarter, struct(*_GROWTH_SERIES).alias("before"))
    growth_cols = [
        (safe_divide(name, f"before.{name}") - 1).alias(f"{name}_growth")
        for name in _GROWTH_SERIES
    ]
    joined = levels.join(prior_year, "quarter_start", "left")
    return joined.select("quarter_start", "tightening", "participation", *growth_cols)


def lending_conditions(loans: DataFrame, observations: DataFrame) -> DataFrame:
    """Return lending volume, growth and economic conditions for every sector and quarter.

    ``credit_gap`` is the sector's lending growth minus the growth of total business credit.
    """
    quarter = period_start("approval_date", "quarter").alias("quarter_start")
    volumes = checkpoint(aggregate_volume(loans, "sector", quarter))
    quarters = volumes.agg(
        month_sequence(F.min("quarter_start"), F.max("quarter_start"), 3)
    ).scalar()
    sectors = volumes.select("sector").distinct().withColumn("quarters", quarters)
    grid = sectors.select("sector", explode("quarters").alias("quarter_start"))
    prior_year_amount = lag_by_periods(
        "amount", ["sector"], month_number("quarter_start"), 12
    )
    lending = roll_up_volumes(union_all([volumes, grid]), "sector", "quarter_start")
    lending = lending.withColumn(
        "lending_growth", safe_divide("amount", prior_year_amount) - 1
    )
    conditions = quarterly_conditions(observations)
    return lending.join(conditions, "quarter_start", "left").select(
        *lending.columns,
        *conditions.columns[1:],
        (col("lending_growth") - col("credit_growth")).alias("credit_gap"),
    )
