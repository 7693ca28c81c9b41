"""CLI that exposes each job in ``millwright.plans`` as a subcommand, with parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from millwright import plans
from millwright.ml.boosting import BoostingSettings
from millwright.session import get_session

Job = Callable[..., DataFrame]


def _function(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot import {name}: {error}") from error


def _boosting_settings(text: str) -> BoostingSettings:
    try:
        return BoostingSettings(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "datetime": {
        "type": datetime.fromisoformat,
        "help": "UTC, in ISO form (default: now)",
    },
    "Sequence[str]": {"nargs": "+"},
    "TextModel": {"type": _function, "metavar": "MODULE:FUNCTION"},
    "TextEncoder": {"type": _function, "metavar": "MODULE:FUNCTION"},
    "BoostingSettings": {
        "type": _boosting_settings,
        "help": 'JSON, such as {"trees": 50}',
    },
}


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first parameters are ``spark`` and ``source``."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
        and not name.startswith("_")
    }


def jobs() -> dict[str, Job]:
    """Return the jobs from all modules in ``millwright.plans``, keyed by name."""
    jobs_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs_by_name |= discover_jobs(import_module(module.name))
    return jobs_by_name


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the predictive-maintenance jobs."""
    return build_job_parser(
        jobs(), "millwright", "Predictive-maintenance jobs on Apache Spark."
    )


def build_job_parser(
    jobs_by_name: Mapping[str, Job], prog: str, prog_description: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=prog, description=prog_description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs_by_name.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder of input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            is_required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=is_required,
                default=argparse.SUPPRESS,
                **_OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
            )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a job and either print its first rows or write the full result to Parquet."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    try:
        result_df = job(get_session(), **options)
    except KeyboardInterrupt:
        raise SystemExit("Stopped.") from None
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)
