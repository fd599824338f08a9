"""Jobs that publish and audit the typed staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lendmark import feeds
from lendmark.operators import counties, loan_audits, loan_history, loans, sketches
from lendmark.operators.constraints import (
    Constraint,
    ConstraintError,
    check_constraints,
)
from lendmark.plans import reports
from lendmark.plans.inputs import (
    LOAN_TABLES,
    STAGED_LOANS,
    STAGED_OBSERVATIONS,
    STAGED_WEEKS,
    Inputs,
)
from lendmark.plans.registry import job
from lendmark.scaling import ensure_parallelism, run_concurrently
from lendmark.sources.warehouse import Warehouse

LOAN_REJECTS = "staged/loan_rejects"
LOAN_HISTORY = "staged/loan_history"


@job()
def stage_loans(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish typed loans from each stem's latest file, and the rows that fail type conversion.

    Fails if an input lacks a core column or the output row counts do not reconcile with the input.
    """
    inputs = Inputs(spark, data_dir)
    house = Warehouse(spark, warehouse)
    for table in LOAN_TABLES.values():
        loans.require_core_columns(table, inputs.stored_columns(table))
    current = loans.current_rows(inputs.raw_loans())
    scan_metrics = Observation()
    observed = current.observe(scan_metrics, count("*").alias("n_rows"))
    staged, rejects = run_concurrently(
        spark,
        lambda: house.write(
            STAGED_LOANS, loans.clean_loans(ensure_parallelism(current, "row_id"))
        ),
        lambda: house.write(LOAN_REJECTS, loans.rejected_rows(observed)),
    )
    n_read = scan_metrics.get["n_rows"]
    n_written = staged.select("row_id").union(rejects.select("row_id")).count()
    if n_written != n_read:
        raise ConstraintError(
            f"{n_read} loan rows were read, but {n_written} staged or rejected"
        )
    return staged


@job()
def loan_rejects(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish the current loan rows that fail type conversion, with the reason and raw text."""
    current = loans.current_rows(Inputs(spark, data_dir).raw_loans())
    return Warehouse(spark, warehouse).write(LOAN_REJECTS, loans.rejected_rows(current))


@job()
def stage_observations(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish the latest vintage of each observation from both series feeds as one typed table.

    Files are sorted by series so that marts filtering on a few series can skip other Parquet pages.
    """
    observations = (
        Inputs(spark, data_dir).observations().sortWithinPartitions("series_id")
    )
    return Warehouse(spark, warehouse).write(STAGED_OBSERVATIONS, observations)


@job()
def stage_formation(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish the latest count per geography and week, with the week's calendar dates."""
    return Warehouse(spark, warehouse).write(
        STAGED_WEEKS, Inputs(spark, data_dir).weeks()
    )


@job()
def union_loan_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of both programs' current files, keeping all program-specific columns."""
    return loans.current_rows(Inputs(spark, data_dir).raw_loans())


@job()
def union_core_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of both programs' current files, keeping only columns required of both."""
    return loans.select_core_columns(union_loan_programs(spark, data_dir))


@job(fails_when="NOT passed", report=reports.all_rows("constraint"))
def loan_constraint_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Constraint] = loan_audits.STANDARD_CONSTRAINTS,
    staged: str | None = None,
) -> DataFrame:
    """Count each program's violations of not-null, value, range, lookup and uniqueness rules."""
    inputs = Inputs(spark, data_dir, staged=staged)
    lookups = {name: inputs.read(name) for name in ("state_regions", "county_metros")}
    return check_constraints(inputs.loans(), rules, "program", feeds.PROGRAMS, lookups)


@job()
def loan_program_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans that violate their program's business rules, one row per violation."""
    inputs = Inputs(spark, data_dir)
    return loan_audits.program_rule_violations(
        inputs.loans_with(loan_audits.PROGRAM_RULE_COLUMNS)
    )


@job()
def loan_fiscal_slices(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Map each loan to the file covering its fiscal year and flag source file mismatches."""
    return loan_audits.fiscal_slices(Inputs(spark, data_dir, staged=staged).loans())


@job()
def duplicate_loan_keys(
    spark: SparkSession, data_dir: str, *, staged: str | None = None
) -> DataFrame:
    """Find the current loans that share borrower, ZIP code and approval date."""
    return loan_audits.duplicate_keys(Inputs(spark, data_dir, staged=staged).loans())


@job()
def loan_vintage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans added, removed or restated in each stem's latest file."""
    return loan_history.vintage_changes(Inputs(spark, data_dir).raw_loans())


@job()
def loan_status_history(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish each loan's status, amount and lender across vintages, with validity dates."""
    versions = loan_history.with_previous_version(Inputs(spark, data_dir).raw_loans())
    return Warehouse(spark, warehouse).write(
        LOAN_HISTORY, loan_history.status_history(versions)
    )


@job()
def loan_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan status transition rates (roll rates) between vintages."""
    versions = loan_history.with_previous_version(Inputs(spark, data_dir).raw_loans())
    return loan_history.status_transitions(versions)


@job()
def loan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans that changed lenders between vintages, which restates past market shares."""
    versions = loan_history.with_previous_version(Inputs(spark, data_dir).raw_loans())
    return loan_history.lender_transfers(versions)


@job()
def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each loaded loan file's core columns to monitor missing values and cardinality drift."""
    return sketches.column_profile(Inputs(spark, data_dir).raw_loans())


@job()
def check_county_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile establishment counts across the industry hierarchy, allowing for suppressed values."""
    return counties.check_hierarchy(Inputs(spark, data_dir).read("county_patterns"))
