"""Run a job on the tables in a folder. A job's keyword parameters are its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from coverdesk.plans.accounts import queries as accounts
from coverdesk.plans.cases import queries as cases
from coverdesk.plans.dashboards import queries as dashboards
from coverdesk.plans.devices import queries as devices
from coverdesk.plans.models import queries as models
from coverdesk.plans.pricing import queries as pricing
from coverdesk.plans.quality import queries as quality
from coverdesk.plans.reports import queries as reports
from coverdesk.plans.requests import queries as requests
from coverdesk.plans.sheet import queries as sheet
from coverdesk.session import build_session
from coverdesk.streaming import queries as streams

JOB_MODULES = (
    reports,
    sheet,
    requests,
    pricing,
    dashboards,
    quality,
    accounts,
    cases,
    devices,
    models,
    streams,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: job
    for module in JOB_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

# The library defaults for these are for ad hoc runs only; scheduled runs must set them explicitly.
REQUIRED_OPTIONS = ("output_dir", "run_date", "run_time", "run_id")

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    required = (
        parameter.name in REQUIRED_OPTIONS or parameter.default is parameter.empty
    )
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=_CONVERTERS.get(option_type, option_type),
        nargs="*" if get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {parameter.default}",
    )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="coverdesk", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.add_argument(
            "input_dir", help="the source tables' folder, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder for the result; else it is shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coverdesk").setLevel(logging.INFO)
    result_df = jobs[name](build_session(f"coverdesk {name}"), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
