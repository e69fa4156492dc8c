"""Command-line interface: ``phreatic <job> --data-dir ... --out-dir ...``, with one option per job parameter."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from phreatic.catalog import JOBS
from phreatic.operators.envelopes import DEFAULT_PARTY
from phreatic.session import build_session
from phreatic.sources.stored import VersionedTable

PREVIEW_ROWS = 10


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="phreatic", description="Run a groundwater data job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(job_parser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to ``results/<job>`` and preview the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    master = options.pop("master")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("phreatic").setLevel(logging.INFO)
    spark = build_session(master)
    result_table = VersionedTable(spark, f"{options['out_dir']}/results/{job_name}")
    result_table.replace(JOBS[job_name](spark, **options)).show(PREVIEW_ROWS)
    print(f"The whole result is in {result_table.path}")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    # Production runs must not write to a temporary directory or submit on behalf of the placeholder party.
    if (
        parameter.default in (inspect.Parameter.empty, DEFAULT_PARTY)
        or parameter.name == "out_dir"
    ):
        parser.add_argument(
            flag,
            required=True,
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        )
    elif parameter.name == "run_time":
        now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        parser.add_argument(flag, default=now, help="default: now")
    elif parameter.name == "run_date":
        parser.add_argument(
            flag, default=datetime.date.today().isoformat(), help="default: today"
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag,
            type=_get_type_converter(parameter),
            default=parameter.default,
            help=help_text,
        )


def _get_type_converter(parameter: inspect.Parameter) -> Callable[[str], object]:
    if any(
        get_origin(type_arg) is Mapping for type_arg in get_args(parameter.annotation)
    ):
        return json.loads
    return int if parameter.annotation is int else str
