"""Command-line interface: ``python -m spanledger <job> --sources <folder> [options]``."""

import argparse
import inspect
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, date, datetime, timedelta
from typing import get_args, get_origin
from uuid import uuid4

from pyspark.sql import SparkSession

from spanledger.jobs import JOBS, Job
from spanledger.session import create_session, create_local_session
from spanledger.sources.layout import Layout
from spanledger.sources.table import save_table
from spanledger.sources.workspace import scratch_folder

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

# The job defaults for these options are only examples, so an omitted option must not silently fall back to them.
_REQUIRED_OPTIONS = {
    "first_day",
    "last_day",
    "changed_since",
    "loaded_since",
    "feeds_start",
    "wallet",
    "value",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as 90s, 30m, 4h or 14d."""
    if text[-1:] not in _UNITS:
        raise ValueError(text)
    return timedelta(**{_UNITS[text[-1]]: float(text[:-1])})


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry in key=value format."""
    key, value = text.split("=", 1)
    return key, value


def _get_keyword_params(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _writes_output(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, help_text: str
) -> None:
    flag = f"--{name.replace('_', '-')}"
    kwargs = (
        {"required": True}
        if name in _REQUIRED_OPTIONS
        else {"default": argparse.SUPPRESS, "help": help_text}
    )
    if annotation is bool:
        parser.add_argument(flag, action="store_true", **kwargs)
    elif get_origin(annotation) is tuple:
        parser.add_argument(flag, nargs="+", metavar="VALUE", **kwargs)
    else:
        base_type = next(iter(get_args(annotation)), annotation)
        converter = {
            timedelta: duration,
            datetime: instant,
            date: date.fromisoformat,
        }.get(base_type, base_type)
        parser.add_argument(
            flag, type=converter, metavar=base_type.__name__.upper(), **kwargs
        )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    output_help = (
        "the folder to write to"
        if _writes_output(job)
        else f"save the result there as the table {job.__name__}"
    )
    parser.add_argument(
        "--sources",
        required=True,
        metavar="FOLDER",
        help="the folder of the source tables",
    )
    parser.add_argument(
        "--output", required=_writes_output(job), metavar="FOLDER", help=output_help
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    for param in _get_keyword_params(job):
        if is_dataclass(param.default):
            field_help = dict(
                re.findall(r"^ +(\w+): (.*)$", param.default.__doc__, re.MULTILINE)
            )
            for field in fields(param.default):
                _add_option(parser, field.name, field.type, field_help[field.name])
        else:
            _add_option(
                parser, param.name, param.annotation, f"default: {param.default}"
            )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and keyword-only params as options."""
    parser = argparse.ArgumentParser(
        prog="spanledger", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments, defaulting ``run_time`` to now and ``run_id`` to a new UUID."""
    provided = {"run_time": datetime.now(UTC), "run_id": str(uuid4())}
    provided |= {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
    }
    job_kwargs = {}
    for param in _get_keyword_params(args.job):
        if is_dataclass(param.default):
            overrides = {
                field.name: provided[field.name]
                for field in fields(param.default)
                if field.name in provided
            }
            job_kwargs[param.name] = replace(param.default, **overrides)
        elif param.name in provided:
            job_kwargs[param.name] = provided[param.name]
    return job_kwargs


def run(
    spark: SparkSession, args: argparse.Namespace, job_kwargs: dict[str, object]
) -> None:
    """Run the selected job, then clean up its staging data."""
    job = args.job
    with scratch_folder(spark):
        dirs = (args.sources, args.output) if _writes_output(job) else (args.sources,)
        result_df = job(spark, *dirs, **job_kwargs)
        if args.output and not _writes_output(job):
            result_df = save_table(result_df, args.output, job.__name__, Layout())
        if args.show:
            result_df.show(args.show)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        job_kwargs = build_job_kwargs(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spanledger").setLevel(logging.INFO)
    spark_conf = {
        "spark.app.name": f"spanledger {args.job.__name__}",
        **dict(args.conf),
    }
    spark = (
        create_local_session(args.local, spark_conf)
        if args.local
        else create_session(spark_conf)
    )
    try:
        run(spark, args, job_kwargs)
    except FileNotFoundError as error:
        parser.exit(1, f"spanledger: {error}\n")
