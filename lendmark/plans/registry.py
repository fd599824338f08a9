"""Registry of the jobs available through the CLI."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendmark.sources.warehouse import Warehouse

JobFunction = Callable[..., DataFrame]
Report = Callable[[DataFrame, Warehouse], Iterable[str]]
FailureTest = Callable[[DataFrame, Warehouse], bool]


@dataclass(frozen=True)
class Job:
    """A job function with its optional failure conditions and run report."""

    run: JobFunction
    fails_when: str | None = None
    report: Report | None = None
    fails_if: FailureTest | None = None

    def exit_code(self, result: DataFrame, warehouse: Warehouse) -> int:
        """Return 1 if any result row matches ``fails_when`` or ``fails_if`` is true, else 0."""
        if self.fails_when and not result.filter(self.fails_when).isEmpty():
            return 1
        return int(self.fails_if is not None and self.fails_if(result, warehouse))


JOBS: dict[str, Job] = {}


def job(
    fails_when: str | None = None,
    report: Report | None = None,
    fails_if: FailureTest | None = None,
) -> Callable[[JobFunction], JobFunction]:
    """Register the decorated function as a CLI job under its own name, without modifying it."""

    def register(func: JobFunction) -> JobFunction:
        JOBS[func.__name__] = Job(func, fails_when, report, fails_if)
        return func

    return register
