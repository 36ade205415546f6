"""Run a job from the command line: `python -m watchstats <job> --source <folder> [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from watchstats.jobs import (
    analytics,
    checks,
    cleanup,
    loads,
    models,
    reports,
    scripts,
    serving,
    streams,
    upkeep,
    weekly_loads,
)
from watchstats.session import build_session

Job = Callable[..., DataFrame]

_MODULES = (
    *(loads, scripts, weekly_loads, checks, upkeep, cleanup),
    *(reports, serving, analytics, streams, models),
)

# Parsers for non-string job arguments. All other arguments are directory paths or names.
_ARGUMENT_TYPES = {
    "as_of": date.fromisoformat,
    "cutoff": date.fromisoformat,
    "files_per_batch": int,
    "movie_id": int,
    "user_id": int,
    "director_id": int,
    "actor_id": int,
    "producer_id": int,
}


def find_jobs() -> dict[str, Job]:
    """Find public `(spark, source, ...) -> DataFrame` functions in `watchstats.jobs`."""
    return {
        name: job
        for module in _MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
        and job.__annotations__["return"] == "DataFrame"
    }


def build_parser(program: str, jobs: Iterable[Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each parameter after `spark`."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_ARGUMENT_TYPES.get(parameter.name, str),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def run_command(program: str, jobs: Iterable[Job], argv: Sequence[str] | None) -> None:
    """Run the job selected by the command-line arguments, and save or print its result."""
    arguments = vars(build_parser(program, jobs).parse_args(argv))
    job, save_path, num_rows = (arguments.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig()
    logging.getLogger("watchstats").setLevel(logging.INFO)
    result_df = job(build_session(), **arguments)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    run_command("watchstats", find_jobs().values(), argv)


if __name__ == "__main__":
    main()
