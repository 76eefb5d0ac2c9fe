"""Run a job by name on the tables of a data folder."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxsieve.catalog import JOBS
from rxsieve.session import build_session
from rxsieve.sources.folders import write_and_reload

Jobs = Mapping[str, Callable[..., DataFrame]]


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    summaries = (
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="rxsieve",
        description=__doc__,
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "settings",
        nargs="*",
        metavar="name=value",
        help="parameters of the job; JSON unless text",
    )
    parser.add_argument(
        "--write", metavar="PATH", help="also store the result as a new Parquet table"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="exit with 1 if a check that is not a warning fails",
    )
    return parser


def parse_job_arguments(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` pairs using the job's type hints. Dataclass parameters are built from JSON objects."""
    hints = typing.get_type_hints(job)
    arguments = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        hint = hints.get(name)
        if hint in (str, str | None):
            arguments[name] = raw_value
            continue
        settings_class = next(
            filter(is_dataclass, (hint, *typing.get_args(hint))), None
        )
        arguments[name] = (
            settings_class(**json.loads(raw_value))
            if settings_class
            else json.loads(raw_value)
        )
    return arguments


def has_failed_checks(result_df: DataFrame) -> bool:
    """Return whether ``result_df`` is a check report with at least one failure, ignoring warnings."""
    if "passed" not in result_df.columns:
        return False
    blocking_df = (
        result_df.filter(col("severity") != "warning")
        if "severity" in result_df.columns
        else result_df
    )
    return not blocking_df.filter(~col("passed")).isEmpty()


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run the CLI and return its exit code."""
    options = _build_parser(jobs).parse_intermixed_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rxsieve").setLevel(logging.INFO)

    job = jobs[options.job]
    arguments = parse_job_arguments(job, options.settings)
    result_df = job(build_session(), options.data_dir, **arguments)
    if options.write:
        result_df = write_and_reload(result_df, options.write)
    result_df.show(options.rows, truncate=40)
    return int(options.strict and has_failed_checks(result_df))
