"""Text reports that summarize a job run for operators.

Output is never truncated. Rows are fetched one partition at a time to limit driver memory use.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row

from lendmark.plans.registry import Report
from lendmark.sources.warehouse import Warehouse


def _format_status(passed: bool) -> str:
    return "PASS" if passed else "FAIL"


def _format_rows(title: str, df: DataFrame) -> Iterator[str]:
    for row in df.toLocalIterator():
        yield f"{title}: " + ", ".join(
            f"{name}={value}" for name, value in row.asDict().items()
        )


def _format_verdict(verdict: Row) -> Iterator[str]:
    display_name = (
        f"{verdict.entity} ({verdict.label})" if verdict.label else verdict.entity
    )
    checks = verdict.checks if "checks" in verdict else []
    summary = f"{sum(check.passed for check in checks)} of {len(checks)} checks passed"
    yield f"{_format_status(verdict.passed)}  {display_name}: {summary if checks else verdict.message}"
    yield from (
        f"      {_format_status(check.passed)}  {check.check_name}: {check.message}"
        for check in checks
    )


def verdicts(table: str, entity_label: str) -> Report:
    """Report stored validation results and their checks in manifest order, then the pass count."""

    def report(_: DataFrame, warehouse: Warehouse) -> Iterator[str]:
        n_passed = n_entries = 0
        for verdict in warehouse.read(table).orderBy("ord", "entity").toLocalIterator():
            n_passed = n_passed + verdict.passed
            n_entries = n_entries + 1
            yield from _format_verdict(verdict)
        yield f"{n_passed} of {n_entries} {entity_label} passed"

    return report


def counts_by(*columns: str) -> Report:
    """Report the result's row counts, grouped by the given columns."""
    return lambda result, _: _format_rows(
        "rows", result.groupBy(*columns).count().orderBy(*columns)
    )


def all_rows(title: str) -> Report:
    """Report every row of the result. Intended for small results."""
    return lambda result, _: _format_rows(title, result)


def table_rows(title: str, table: str, *order_by: str, where: str = "true") -> Report:
    """Report the rows in one of the job's output tables."""

    def report(_: DataFrame, warehouse: Warehouse) -> Iterator[str]:
        df = warehouse.read(table).filter(where)
        return _format_rows(title, df.orderBy(*order_by) if order_by else df)

    return report


def combined(*reports: Report) -> Report:
    """Concatenate the given reports in order."""
    return lambda result, warehouse: (
        line for report in reports for line in report(result, warehouse)
    )
