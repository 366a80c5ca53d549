"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.releases import Release

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("jobs", "analytics", "models", "streaming")

# argparse settings for parameters whose type cannot be inferred from a default value.
_OPTIONS: dict[str, dict[str, Any]] = {
    "source": {
        "nargs": "+",
        "help": "exports or job outputs; the first with a table supplies it",
    },
    "inbox": {
        "help": "folder in which Parquet files of the log arrive; without it, the source's own log is replayed"
    },
    "months": {"nargs": "+", "metavar": "YYYY-MM"},
    "tables": {"nargs": "+"},
    "since": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "searches": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "CATEGORY"),
        "help": "may be repeated",
    },
}


def discover_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's own public functions that take `spark` first and return a DataFrame, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters), None) == "spark"
        if inspect.signature(function).return_annotation is DataFrame
    }


def discover_all_jobs() -> dict[str, Job]:
    """Return all jobs in `JOB_PACKAGES`, keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"tallyhouse.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _add_database_options(subparser: argparse.ArgumentParser) -> None:
    key_value_options = {"type": _assignment, "action": "append", "default": []}
    subparser.add_argument("--url", required=True, help="JDBC URL of the database")
    subparser.add_argument(
        "--option",
        metavar="NAME=VALUE",
        help="JDBC option, such as user=reports",
        **key_value_options,
    )
    subparser.add_argument(
        "--table-name",
        metavar="TABLE=NAME",
        help="the database's own name for a table",
        **key_value_options,
    )
    subparser.add_argument(
        "--password-variable", help="environment variable that holds the password"
    )


def _pop_database_config(arguments: dict[str, Any]) -> Database:
    options = dict(arguments.pop("option"))
    if password_env_var := arguments.pop("password_variable"):
        options["password"] = os.environ[password_env_var]
    return Database(arguments.pop("url"), options, dict(arguments.pop("table_name")))


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one of these Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--target",
            help="folder to publish to; without it, the first rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "database":
                _add_database_options(subparser)
            elif parameter.name not in ("spark", "target"):
                default = parameter.default
                required = default is parameter.empty
                inferred_options = (
                    {}
                    if required or default is None
                    else {"type": type(default), "help": f"default: {default}"}
                )
                flag = f"--{parameter.name.replace('_', '-')}"
                options = _OPTIONS.get(parameter.name, inferred_options)
                options = inferred_options if parameter.annotation is str else options
                subparser.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **options
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run a job and show its result, or publish it if `--target` is given.

    If the job has no `target` parameter, its result is published as a table named after the job.
    """
    jobs = jobs or discover_all_jobs()
    arguments = vars(build_parser(jobs).parse_args(argv))
    name = arguments.pop("job")
    target = arguments.pop("target")
    if "url" in arguments:
        arguments["database"] = _pop_database_config(arguments)
    accepts_target = "target" in inspect.signature(jobs[name]).parameters
    if accepts_target:
        arguments["target"] = target

    spark = build_session()
    result = jobs[name](spark, **arguments)
    if target is None:
        result.show(truncate=60)
    elif not accepts_target:
        Release(spark, target).replace(name, result).publish()
