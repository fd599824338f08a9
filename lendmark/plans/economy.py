"""Jobs that compare lending with macroeconomic indicators and business formation."""

from pyspark.sql import DataFrame, SparkSession

from lendmark import feeds
from lendmark.operators import conditions, demand, macro, pricing
from lendmark.operators.constraints import NotNull, Unique, enforce_constraints
from lendmark.plans.inputs import Inputs
from lendmark.plans.registry import job
from lendmark.scaling import checkpoint
from lendmark.sources.warehouse import Warehouse

LENDING_CONDITIONS = "marts/lending_conditions"
STATE_QUARTERS = "marts/state_quarters"
STATE_QUARTER_RULES = (
    NotNull("state_not_null", "state"),
    NotNull("quarter_not_null", "quarter_start"),
    Unique("state_and_quarter_unique", ("state", "quarter_start")),
)


@job()
def loans_with_macro(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Enrich each loan with rates, unemployment and recession probability as of its approval."""
    inputs = Inputs(spark, data_dir, staged=staged)
    observations = inputs.observations_of(
        lookup.series for lookup in macro.APPROVAL_CONTEXT
    )
    return macro.with_approval_context(inputs.loans(), observations)


@job()
def rate_volume_correlation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 12, staged: str | None = None
) -> DataFrame:
    """Correlate monthly approvals with rate changes lagged by up to a given number of months."""
    inputs = Inputs(spark, data_dir, staged=staged)
    rate_series = [feeds.FUNDS_RATE, feeds.TREASURY_10Y]
    return macro.rate_correlations(
        inputs.loans(), inputs.observations_of(rate_series), rate_series, max_lag
    )


@job()
def rate_sensitivity_by_sector(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Estimate how each sector's approvals respond to rates and unemployment, net of a trend."""
    inputs = Inputs(spark, data_dir, staged=staged)
    observations = inputs.observations_of([feeds.FUNDS_RATE, feeds.UNEMPLOYMENT])
    return macro.sector_sensitivities(inputs.loans(), observations)


@job()
def lending_by_regime(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Aggregate lending by rate cycle, labor market regime and recession, with all subtotals."""
    inputs = Inputs(spark, data_dir, staged=staged)
    observations = inputs.observations_of(lookup.series for lookup in macro.ECONOMY)
    return macro.lending_by_regime(inputs.loans(), observations)


@job()
def rate_cycle_episodes(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Identify episodes of rising, flat and falling rates, and aggregate loans per episode."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return macro.rate_episodes(
        inputs.loans(), inputs.observations_of([feeds.FUNDS_RATE])
    )


@job()
def real_lending_growth(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Compute each state's annual lending in constant dollars and its real growth."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return macro.real_growth(inputs.loans(), inputs.observations_of([feeds.MACRO_CPI]))


@job()
def loan_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7(a) loan spreads over the funds rate by fiscal year and size class."""
    inputs = Inputs(spark, data_dir)
    rates = inputs.observations_of([feeds.FUNDS_RATE])
    return pricing.loan_pricing(inputs.loans_with(pricing.RAW_COLUMNS), rates)


@job()
def formation_vs_lending(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Compare new business applications with lending, by the borrower's state and month."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return demand.monthly_comparison(inputs.loans(), inputs.weeks())


@job()
def underserved_states(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Find the states and years in which business formation grew faster than lending."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return demand.underserved_scores(inputs.loans(), inputs.weeks())


@job()
def state_quarter_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    staged: str | None = None,
    warehouse: str | None = None
) -> DataFrame:
    """Publish lending, business formation and economic indicators for every state and quarter.

    Key constraints are checked before writing, so an invalid build never overwrites the table.
    """
    inputs = Inputs(spark, data_dir, staged=staged)
    observations = inputs.observations_of(lookup.series for lookup in macro.ECONOMY)
    states = inputs.read("state_regions")
    mart = checkpoint(
        demand.state_quarters(inputs.loans(), inputs.weeks(), observations, states)
    )
    enforce_constraints(mart, STATE_QUARTER_RULES, STATE_QUARTERS)
    return Warehouse(spark, warehouse).write(STATE_QUARTERS, mart)


@job()
def lending_conditions_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    staged: str | None = None,
    warehouse: str | None = None
) -> DataFrame:
    """Publish quarterly lending per sector with credit, output and labor indicators."""
    inputs = Inputs(spark, data_dir, staged=staged)
    observations = inputs.observations_of(conditions.SERIES.values())
    mart = conditions.lending_conditions(inputs.loans(), observations)
    return Warehouse(spark, warehouse).write(LENDING_CONDITIONS, mart)
