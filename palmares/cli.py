"""The command line: ``python -m palmares JOB PATH [options]`` runs a job and shows its result."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from palmares.jobs import (
    audits,
    databases,
    estimates,
    extracts,
    intake,
    loads,
    maintenance,
    people,
    reports,
    sheet_checks,
    streams,
)
from palmares.model import IdRanges
from palmares.operators.foreign_keys import KeyConflict
from palmares.plans.database import DatabaseExists
from palmares.plans.loading import IneligibleRegistration
from palmares.session import build_session
from palmares.sources.snapshots import StaleSnapshot
from palmares.streaming.runner import Pace

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        databases,
        loads,
        intake,
        extracts,
        reports,
        sheet_checks,
        audits,
        maintenance,
        people,
        estimates,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# User-correctable errors, reported as a one-line message instead of a traceback.
_EXPECTED_ERRORS = (
    DatabaseExists,
    FileNotFoundError,
    IneligibleRegistration,
    KeyConflict,
    StaleSnapshot,
)


def moment(text: str) -> datetime | None:
    return None if text == "now" else datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def id_scale(text: str) -> IdRanges:
    return IdRanges.scaled(int(text))


# argparse options for each job parameter annotation. Unlisted types are parsed as strings.
_ARGUMENT_TYPES: dict[str, dict[str, Any]] = {
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "date": {"type": day, "metavar": "YYYY-MM-DD"},
    "datetime | None": {"type": moment, "help": "an ISO date or time (UTC), or now"},
    "tuple[str, ...]": {"nargs": "+", "metavar": "COLUMN"},
    "tuple[int, ...]": {"nargs": "+", "type": int},
    "OnViolation": {"choices": ("quarantine", "abort")},
    "IdRanges": {
        "type": id_scale,
        "metavar": "SCALE",
        "help": "1 for teams 1-100 and athletes 1000-1500; the default is 1000000 times that",
    },
    "Pace": {
        "type": Pace,
        "metavar": "INTERVAL",
        "help": "keep running, as in '1 minute'",
    },
    "DataFrame | None": {"metavar": "PARQUET_PATH"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="palmares", description="Run a job on competition data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_options = _ARGUMENT_TYPES.get(parameter.annotation, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=argparse.SUPPRESS, **arg_options)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    n_rows = options.pop("show")
    output_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("palmares").setLevel(logging.INFO)
    spark = build_session()
    for name, parameter in inspect.signature(job).parameters.items():
        if name in options and parameter.annotation == "DataFrame | None":
            options[name] = spark.read.parquet(options[name])
    try:
        result_df = job(spark, **options)
    except _EXPECTED_ERRORS as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=100)
    return 0
