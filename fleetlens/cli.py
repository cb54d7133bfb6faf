"""Command-line interface for running jobs. Each job's keyword arguments are exposed as options."""

import argparse
import dataclasses
import inspect
import json
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.registry import discover_jobs
from fleetlens.session import build_session
from fleetlens.sources.exports import export_csv, export_json, export_parquet
from fleetlens.sources.scratch import staging_scope

EXPORTS = {"parquet": export_parquet, "csv": export_csv, "json": export_json}
VALUE_HELP = "Give times as 2025-03-01T00:30, lists and mappings as JSON, and Parquet tables as @PATH."


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: dict[str, Callable] | None = None,
) -> None:
    """Run the job named in ``argv`` and save or print its result. ``jobs`` defaults to the fleet jobs."""
    jobs = jobs or discover_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    job, spark = jobs[args["job"]], spark or build_session(f"fleetlens {args['job']}")
    job_kwargs = {
        param.name: _parse_value(spark, param.annotation, args[param.name])
        for param in _get_job_parameters(job)
        if args[param.name] is not None
    }
    with staging_scope(spark):
        result = job(spark, args["data_dir"], **job_kwargs)
        if args["save"]:
            print(EXPORTS[args["format"]](result, args["save"]))
        else:
            result.show(args["show"], truncate=60)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Analytics for fleets of managed computers."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, epilog=VALUE_HELP
        )
        command.add_argument(
            "data_dir",
            nargs="+",
            help="folders of tables; the first that has a table wins",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to FOLDER, replacing the last",
        )
        command.add_argument(
            "--format",
            choices=EXPORTS,
            default="parquet",
            help="how to save the result",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if not saving",
        )
        for param in _get_job_parameters(job):
            flag = "--" + param.name.replace("_", "-")
            if param.annotation is bool:
                command.add_argument(flag, action="store_const", const="true")
            elif param.default is param.empty:
                command.add_argument(flag, required=True)
            else:
                command.add_argument(
                    flag,
                    help=None if param.default is None else f"default: {param.default}",
                )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters after the Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _parse_value(spark: SparkSession, annotation: object, text: str) -> object:
    is_union = typing.get_origin(annotation) in (typing.Union, types.UnionType)
    accepted_types = typing.get_args(annotation) if is_union else (annotation,)
    if DataFrame in accepted_types and text.startswith("@"):
        return spark.read.parquet(text[1:])
    if str in accepted_types:
        return text
    if annotation in (date, datetime):
        return annotation.fromisoformat(text)
    value = json.loads(text)
    return annotation(**value) if dataclasses.is_dataclass(annotation) else value
