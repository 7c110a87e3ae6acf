"""Run a job from the command line: ``python -m pulsegrid <job> --data <folder>``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.models.networks import SequenceModel
from pulsegrid.plans import (
    analyst,
    baselines,
    build,
    corrections,
    datasets,
    forests,
    ingest,
    networks,
    profile,
    quality,
    refresh,
    tables,
    validation,
)
from pulsegrid.session import build_session
from pulsegrid.sources.database import Database
from pulsegrid.sources.scratch import cleanup_scratch_dir
from pulsegrid.sources.store import Store, Versions
from pulsegrid.streaming import aggregates, deliveries, lookback, risk

_JOB_MODULES = (
    *(ingest, tables, build, refresh, corrections, analyst, quality, profile),
    *(datasets, baselines, forests, networks, validation),
    *(deliveries, aggregates, lookback, risk),
)
# A job's parameters of these types become options.
_CLI_OPTION_TYPES = {"int": int, "float": float, "str": str, "str | None": str}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    return discover_jobs(_JOB_MODULES)


def discover_jobs(modules: Sequence[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of these modules that take a session and a data folder."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )

    parser = argparse.ArgumentParser(prog="pulsegrid")
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_command(job: Callable) -> argparse.ArgumentParser:
        text = inspect.getdoc(job)
        summary = text.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            job.__name__, help=summary, description=text, parents=[common]
        )
        command.add_argument(
            "--output",
            dest="output_dir",
            required="output_dir" in inspect.signature(job).parameters,
            help="folder for stored tables and models",
        )
        return command

    for job in get_jobs().values():
        command = add_command(job)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)

    for job in (ingest.import_tables, ingest.import_query):
        command = add_command(job)
        command.add_argument(
            "--url", required=True, help="JDBC address of the database"
        )
        command.add_argument(
            "--login", type=Path, help="JSON file of JDBC options, such as user"
        )
        command.add_argument("--connections", type=int, default=Database.connections)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation == "bool":
        command.add_argument(flag, action="store_true")
    elif parameter.annotation == "Sequence[int]":
        command.add_argument(flag, type=int, nargs="+", default=argparse.SUPPRESS)
    elif parameter.name == "model":
        command.add_argument(
            flag, help="a saved network, such as <output>/models/lstm_mortality"
        )
    elif parameter.annotation in _CLI_OPTION_TYPES and parameter.name != "output_dir":
        command.add_argument(
            flag,
            type=_CLI_OPTION_TYPES[parameter.annotation],
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
        )


def _run_job(spark: SparkSession, name: str, options: dict) -> DataFrame:
    if "url" in options:
        login = options.pop("login")
        jdbc_options = json.loads(login.read_text()) if login else {}
        database = Database(
            options.pop("url"), jdbc_options, options.pop("connections")
        )
        return getattr(ingest, name)(spark, database, **options)

    if options.get("model"):
        options["model"] = SequenceModel.load(Versions(spark, options["model"]))
    job = get_jobs()[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, **options)
    output_dir = options.pop("output_dir")
    result = job(spark, **options)
    return (
        Store(spark, output_dir).table(name).replace(result) if output_dir else result
    )


def run_command(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name and print the first rows of its result."""
    options = vars(_build_parser().parse_args(arguments))
    spark = build_session(options.pop("master"))
    rows = options.pop("show")
    _run_job(spark, options.pop("job"), options).show(rows)


def run_with_cleanup(command: Callable[[], None]) -> None:
    """Run a command, then remove the scratch files that it made, however it ended."""
    try:
        command()
    finally:
        if spark := SparkSession.getActiveSession():
            cleanup_scratch_dir(spark)


def main() -> None:
    run_with_cleanup(run_command)
