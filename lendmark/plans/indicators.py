"""Jobs for economic time series and business formation data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmark import feeds
from lendmark.operators import (
    file_checks,
    formation,
    industry_formation,
    observations,
    series,
)
from lendmark.plans import defaults, reports
from lendmark.plans.inputs import SERIES_TABLES, Inputs
from lendmark.plans.registry import job
from lendmark.scaling import union_all, checkpoint_to_parquet
from lendmark.sources.warehouse import Warehouse

INDUSTRY_WEEKS = "staged/industry_formation"
INDUSTRY_REJECTS = "staged/industry_formation_rejects"
INDUSTRY_VERDICTS = "quality/industry_files"
INDUSTRY_QUARTERS = "marts/industry_formation"


@job()
def labor_trailing_years(
    spark: SparkSession,
    data_dir: str,
    *,
    end_year: int = defaults.RUN_DATE.year,
    years: int = feeds.LABOR_WINDOW_YEARS,
) -> DataFrame:
    """Filter labor payloads to a trailing window of years and flag monthly periods."""
    payloads = Inputs(spark, data_dir).payloads(feeds.LABOR)
    return observations.trailing_years(payloads, end_year, years)


@job()
def series_latest(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Return the latest value, date range and observation count for each series."""
    return series.latest_readings(Inputs(spark, data_dir, staged=staged).observations())


@job()
def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observations whose value changed between consecutive pulls."""
    return observations.revisions(Inputs(spark, data_dir).series_items())


@job()
def series_changes(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Compute the change between consecutive values of each series."""
    return series.changes(Inputs(spark, data_dir, staged=staged).observations())


@job()
def series_monthly_grid(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Resample daily, weekly, monthly and quarterly series to a forward-filled monthly grid."""
    return series.monthly_grid(Inputs(spark, data_dir, staged=staged).observations())


@job()
def series_gaps(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Find missing months, quarters or years within each series' date range."""
    return series.find_gaps(Inputs(spark, data_dir, staged=staged).observations())


@job()
def series_point_in_time(
    spark: SparkSession,
    data_dir: str,
    *,
    known_on: Sequence[date] = defaults.QUARTER_ENDS,
) -> DataFrame:
    """Reconstruct point-in-time observations for the given dates and flag those revised later."""
    return observations.point_in_time(Inputs(spark, data_dir).series_items(), known_on)


@job()
def freshness_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each expected series' historical publication lag to tune its freshness threshold."""
    inputs = Inputs(spark, data_dir)
    ages = [
        observations.payload_ages(inputs.payloads(feed), feed) for feed in SERIES_TABLES
    ]
    return series.publication_lags(union_all(ages), inputs.manifest())


@job()
def formation_level_reconciliation(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Check each week that national applications equal the regions' sum and the states' sum."""
    return formation.reconcile_levels(Inputs(spark, data_dir, staged=staged).weeks())


@job()
def formation_growth(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Measure the growth and acceleration of business formation per state and quarter."""
    return formation.quarterly_growth(Inputs(spark, data_dir, staged=staged).weeks())


@job()
def formation_seasonal_adjustment(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Seasonally adjust the weekly formation counts, which are only published unadjusted."""
    return formation.seasonally_adjust(Inputs(spark, data_dir, staged=staged).weeks())


@job(
    report=reports.table_rows(
        "refused", INDUSTRY_VERDICTS, "run_date", "ord", where="NOT passed"
    )
)
def stage_industry_formation(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish typed weekly applications by industry and state, from the landed files that pass.

    Each file's verdict is kept, and so is every record that is left out, with its reason.
    """
    inputs = Inputs(spark, data_dir, store)
    wh = Warehouse(spark, warehouse)
    files = industry_formation.industry_files(inputs.landed().files())
    check_results = file_checks.check_formation(files, inputs.manifest(), None)
    valid_files = file_checks.passing_files(
        files, wh.write(INDUSTRY_VERDICTS, check_results)
    )
    records = checkpoint_to_parquet(
        industry_formation.read_records(valid_files, inputs.read("state_regions"))
    )
    wh.write(INDUSTRY_REJECTS, records.filter("problem IS NOT NULL"))
    weeks = industry_formation.clean_weeks(records, inputs.read("formation_weeks"))
    return wh.write(INDUSTRY_WEEKS, weeks)


@job()
def industry_formation_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    staged: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Build the mart of quarterly business formation metrics by state and industry."""
    inputs = Inputs(spark, data_dir, staged=staged)
    wh = Warehouse(spark, warehouse)
    if inputs.staged:
        weeks = inputs.staged.read_complete(INDUSTRY_WEEKS)
    else:
        weeks = stage_industry_formation(
            spark, data_dir, store=store, warehouse=wh.root
        )
    return wh.write(
        INDUSTRY_QUARTERS,
        industry_formation.quarterly_industry_metrics(weeks, inputs.weeks()),
    )
