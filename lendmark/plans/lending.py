"""Jobs that analyze lending by lender, industry and geography."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmark.operators import (
    counties,
    geography,
    industries,
    linking,
    markets,
    portfolios,
    sketches,
    volume,
)
from lendmark.plans.defaults import LOAN_AS_OF
from lendmark.plans.inputs import Inputs
from lendmark.plans.registry import job


@job()
def loans_with_geography(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Enrich loans with county, metro and region, flagging unmatched loans."""
    inputs = Inputs(spark, data_dir, staged=staged)
    lookups = inputs.read("county_metros"), inputs.read("state_regions")
    return geography.enrich_loan_geography(inputs.loans(), *lookups)


@job()
def funding_by_industry_region(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Aggregate loan counts, amounts and jobs by sector and region."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return industries.funding_by_region(inputs.loans(), inputs.read("state_regions"))


@job()
def naics_rollup(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Roll up lending from six-digit NAICS industries to sectors and a grand total."""
    return industries.hierarchy_rollup(Inputs(spark, data_dir, staged=staged).loans())


@job()
def top_industries(spark: SparkSession, data_dir: str, *, k: int = 25) -> DataFrame:
    """Return the top k six-digit industries by funding, each with its most common description."""
    return industries.top_funded_industries(
        Inputs(spark, data_dir).loans_with(["naicsdescription"]), k
    )


@job()
def industry_specialization(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Compute lending location quotients by state and sector, relative to the national mix."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return industries.location_quotients(inputs.loans(), inputs.read("state_regions"))


@job()
def chargeoff_by_cohort(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Report charge-offs and time to disbursement for each fiscal-year cohort."""
    return industries.cohort_outcomes(Inputs(spark, data_dir, staged=staged).loans())


@job()
def approval_volume_by_period(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Aggregate program approvals by month, quarter and fiscal year, including empty periods."""
    return volume.volume_by_period(Inputs(spark, data_dir, staged=staged).loans())


@job()
def lender_shares(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Compute each lender's annual market share and rank by metro and sector."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return markets.yearly_shares(inputs.loans(), inputs.read("county_metros"))


@job()
def lender_concentration(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Measure lender market concentration for each metro and sector pair."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return markets.concentration(inputs.loans(), inputs.read("county_metros"))


@job()
def dominant_lenders(
    spark: SparkSession, data_dir: str, *, k: int = 5, staged: str | None = None
) -> DataFrame:
    """Return the k largest lenders for each metro and for each sector."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return markets.largest_lenders(inputs.loans(), inputs.read("county_metros"), k)


@job()
def market_momentum(
    spark: SparkSession,
    data_dir: str,
    *,
    through: date = LOAN_AS_OF,
    staged: str | None = None
) -> DataFrame:
    """Compute trailing 12-month growth and lender gains and losses by metro and sector."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return markets.momentum(inputs.loans(), inputs.read("county_metros"), through)


@job()
def similar_metros(
    spark: SparkSession, data_dir: str, *, k: int = 5, staged: str | None = None
) -> DataFrame:
    """Find the k most similar peers for each metro, based on the industry mix of its lending."""
    inputs = Inputs(spark, data_dir, staged=staged)
    return markets.peer_metros(inputs.loans(), inputs.read("county_metros"), k)


@job()
def county_industry_penetration(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Compare loans to establishment counts by county and industry at every NAICS level."""
    inputs = Inputs(spark, data_dir, staged=staged)
    lookups = inputs.read("county_metros"), inputs.read("county_patterns")
    return counties.penetration(inputs.loans(), *lookups)


@job()
def lending_per_payroll(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Measure lending per payroll dollar by sector in every county, metro and state."""
    inputs = Inputs(spark, data_dir, staged=staged)
    lookups = inputs.read("county_metros"), inputs.read("county_patterns")
    return counties.lending_per_payroll(inputs.loans(), *lookups)


@job()
def county_lending_inequality(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Measure inequality in lending per establishment across each state's counties."""
    inputs = Inputs(spark, data_dir, staged=staged)
    lookups = inputs.read("county_metros"), inputs.read("county_patterns")
    return counties.lending_inequality(inputs.loans(), *lookups)


@job()
def approx_distinct_borrowers(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Estimate distinct borrower counts by state and sector, including all subtotals."""
    return sketches.distinct_borrowers(Inputs(spark, data_dir, staged=staged).loans())


@job()
def approx_loan_size_quantiles(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Compute approximate loan size quantiles by program and sector."""
    return sketches.size_quantiles(Inputs(spark, data_dir, staged=staged).loans())


@job()
def borrower_groups(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Resolve loans to borrower entities by matching on name or address."""
    return linking.borrower_groups(Inputs(spark, data_dir, staged=staged).loans())


@job()
def lender_name_groups(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Map lender name variants to a canonical name to avoid splitting market share."""
    loans = Inputs(spark, data_dir, staged=staged).loans()
    return linking.lender_name_groups(volume.aggregate_volume(loans, "lender"))


@job()
def lender_scorecard(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Compare each lender's actual and expected charge-offs, given its year and sector mix."""
    return portfolios.lender_scorecard(Inputs(spark, data_dir, staged=staged).loans())


@job()
def repeat_borrowing(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Summarize repeat borrowing, time to next loan and lender switching by first-loan year."""
    return portfolios.repeat_borrowing(Inputs(spark, data_dir, staged=staged).loans())
