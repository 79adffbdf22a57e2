"""Command-line interface to list jobs, run a job, or query the marts with SQL."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shareshift.config import DEFAULT, Comparison
from shareshift.operators.views import publish_views
from shareshift.plans import (
    checks,
    counties,
    estimates,
    findings,
    ingest,
    marts,
    revisions,
    states,
    streams,
)
from shareshift.plans.inputs import JobInputs
from shareshift.session import build_session

JOB_MODULES = (
    ingest,
    marts,
    states,
    counties,
    findings,
    checks,
    revisions,
    streams,
    estimates,
)
JOB_OPTIONS = {
    "output_dir": "where a job that stores tables keeps them",
    "state": "the one state that a county job reads",
    "release": "the CSV files of a release, if the data folder doesn't hold them",
    "schema": "the catalog schema that views are deployed in",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return

    focus, rival = sorted(
        DEFAULT.parties, key=lambda party: party.prefix != options.focus
    )
    comparison = Comparison(*options.years, focus, rival)
    if options.command == "sql":
        spark = build_session()
        publish_views(JobInputs(spark, options.source).returns, comparison)
        result = spark.sql(options.query)
    else:
        job = discover_jobs()[options.job]
        job_params = inspect.signature(job).parameters
        job_kwargs = {
            name: value
            for name in JOB_OPTIONS
            if (value := getattr(options, name)) is not None
        }
        for name in job_kwargs.keys() - job_params.keys():
            parser.error(f"{options.job} has no use for --{name.replace('_', '-')}")
        if "comparison" in job_params:
            job_kwargs["comparison"] = comparison
        result = job(build_session(), options.source, **job_kwargs)

    if options.where:
        result = result.filter(options.where)
    if options.save:
        result.write.save(options.save, options.format, header=True, escape='"')
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shareshift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name from the list"
    )
    for name, help_text in JOB_OPTIONS.items():
        run_parser.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    sql_parser = subparsers.add_parser(
        "sql", help="query election_data, stg_election and the two marts"
    )
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "source",
            help="a data folder, a CSV file, a folder of them, or table:<name>",
        )
        subparser.add_argument(
            "--years",
            nargs=2,
            type=int,
            default=DEFAULT.years,
            metavar=("BASE", "TARGET"),
        )
        subparser.add_argument(
            "--focus",
            choices=[party.prefix for party in DEFAULT.parties],
            default=DEFAULT.focus.prefix,
            help="the party whose gains are measured",
        )
        subparser.add_argument("--where", help="a SQL condition on the result")
        subparser.add_argument(
            "--save", help="write the result to this new folder instead of showing it"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=60, help="how many rows to show"
        )
    sql_parser.add_argument("query")
    return parser
