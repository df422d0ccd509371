"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from simledger.catalog import Job, discover_jobs
from simledger.session import build_session
from simledger.sources.warehouse import Warehouse


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_VALUE_FORMATS = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DD[THH:MM:SS]"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    bool: {"action": argparse.BooleanOptionalAction},
}

# CLI-specific overrides of the job functions' defaults.
_SPECIAL_OPTIONS = {
    "target": {"required": True, "help": "warehouse folder to write to"},
    "load_time": {"default": None, "help": "audit time in UTC (default: now)"},
}


def _get_value_format(annotation) -> dict:
    if get_origin(annotation) is UnionType:
        return _get_value_format(
            next(a for a in get_args(annotation) if a is not NoneType)
        )
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"} | _get_value_format(get_args(annotation)[0])
    return _VALUE_FORMATS.get(annotation, {"type": annotation})


def _add_command(commands, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    parser = commands.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
            continue
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        kwargs |= _get_value_format(parameter.annotation) | _SPECIAL_OPTIONS.get(
            parameter.name, {}
        )
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    parser.add_argument(
        "--output", help="new folder for the whole result; else a part is shown"
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )


def query_warehouse(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query with the warehouse's tables and reports registered as views."""
    Warehouse(spark, warehouse_dir).register_views()
    return spark.sql(query)


def build_parser(commands: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="simledger", description="Mobile-data usage on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (commands or discover_jobs() | {"sql": query_warehouse}).items():
        _add_command(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, commands: dict[str, Job] | None = None
) -> None:
    """Parse arguments and run the selected command. ``commands`` defaults to the usage jobs."""
    arguments = vars(build_parser(commands).parse_args(argv))
    job, output, file_format = (
        arguments.pop(name) for name in ("job", "output", "format")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("simledger").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **arguments)
    if output:
        result.write.format(file_format).option("header", True).save(output)
    else:
        result.show(truncate=False)
