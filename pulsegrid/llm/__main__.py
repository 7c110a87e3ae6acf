"""Run a corpus job: ``python -m pulsegrid.llm <job> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pulsegrid.cli import discover_jobs, run_with_cleanup
from pulsegrid.llm import jobs
from pulsegrid.session import build_session


def run_command(arguments: Sequence[str] | None = None) -> None:
    """Run the job named in the arguments and write its result to a new Parquet directory."""
    available_jobs = discover_jobs([jobs])
    parser = argparse.ArgumentParser(prog="pulsegrid.llm")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in available_jobs.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
    args = parser.parse_args(arguments)
    available_jobs[args.job](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    run_with_cleanup(run_command)
