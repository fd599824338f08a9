"""Command-line interface: ``python -m lendmark JOB --data FOLDER [options]``.

Each job's keyword-only parameters are exposed as options. The exit code is 0 on success and 1 if
the job's failure condition is met, such as a failed check or download.
"""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendmark.jobs import JOBS
from lendmark.operators.constraints import Constraint, build_constraints
from lendmark.plans.registry import Job
from lendmark.scaling import checkpoint
from lendmark.session import build_session
from lendmark.sources.warehouse import Warehouse

PREVIEW_ROWS = 20


class _TablePathArg(str):
    """Marker type for a Parquet table path that is read once the Spark session is available."""


def _load_constraints_file(path: str) -> list[Constraint]:
    try:
        return build_constraints(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_date(text: str) -> date:
    """Parse an ISO date or the yyMMdd format used in loan file names."""
    return date.fromisoformat(f"20{text}" if len(text) == 6 else text)


_DATE_ARG_KWARGS = {"type": _parse_date, "metavar": "YYYY-MM-DD"}
_ARG_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str | None: {"metavar": "PATH"},
    date: _DATE_ARG_KWARGS,
    date | None: _DATE_ARG_KWARGS,
    Sequence[int]: {"type": int, "nargs": "+", "metavar": "ID"},
    Sequence[date]: {**_DATE_ARG_KWARGS, "nargs": "+"},
    Sequence[str] | DataFrame: {"nargs": "+", "metavar": "TEXT"},
    Sequence[Constraint]: {"type": _load_constraints_file, "metavar": "JSON_FILE"},
    DataFrame | None: {"type": _TablePathArg, "metavar": "PARQUET_PATH"},
}
_OPTION_HELP = {
    "warehouse": "folder for the tables that the job publishes; default: a new scratch folder",
    "target": "folder whose input tables the job extends; default: 'tables' in the warehouse",
    "store": "root of the landed files, if they are real files and not rows of a table",
    "staged": "warehouse whose typed tables are read in place of the raw ones",
    "runs": "read only these extractor runs",
    "run_date": "the day of the pull",
    "as_of": "the vintage of the loan files, also as yyMMdd",
    "pulled": "load only this day's files",
    "redo": "do again what an earlier run has finished",
    "poll_seconds": "keep watching at this interval, instead of ending with the backlog",
    "buckets": "partitions of a new table; default: sized to the input",
    "k": "how many to keep",
}


def _build_help_text(name: str, default: object) -> str:
    show_default = isinstance(default, int | float | date) and not isinstance(
        default, bool
    )
    return "; ".join(
        filter(None, [_OPTION_HELP.get(name), show_default and f"default: {default}"])
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="folder of the input tables"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="write the result to this new folder"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    for name, parameter in inspect.signature(job.run).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        default = datetime.now(UTC).date() if name == "run_date" else parameter.default
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            required=default is parameter.empty,
            help=_build_help_text(name, default),
            **_ARG_KWARGS_BY_TYPE[parameter.annotation],
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lendmark", description="Lending analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        doc = inspect.getdoc(job.run)
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job, print its report or a preview of its result, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, output, master = map(
        options.pop, ("job", "data", "output", "master")
    )
    job = JOBS[job_name]
    spark = spark or build_session(master)
    for option, value in options.items():
        if isinstance(value, _TablePathArg):
            options[option] = spark.read.parquet(str(value))

    warehouse = Warehouse(spark, options.get("warehouse"))
    if "warehouse" in options:
        options["warehouse"] = warehouse.root
        print(f"warehouse: {warehouse.root}")

    result = job.run(spark, data_dir, **options)
    if job.fails_when:
        result = checkpoint(result)
    if output:
        result.write.parquet(output)
    if job.report:
        for line in job.report(result, warehouse):
            print(line)
    elif not output:
        result.show(PREVIEW_ROWS, truncate=60)
    return job.exit_code(result, warehouse)
