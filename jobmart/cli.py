"""Command-line interface: ``python -m jobmart <job> <folder> [options]``. Options come from the job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from pkgutil import iter_modules
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from jobmart import plans, streaming
from jobmart.session import build_session
from jobmart.streaming.runner import Pace

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}


def discover_jobs() -> dict[str, Callable]:
    """Return the public ``(spark, folder, ...)`` functions in the ``plans`` and ``streaming`` packages, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                required = [
                    p.name
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                ]
                if (
                    function.__module__ == module.name
                    and required == ["spark", "folder"]
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation) or annotation
    if origin is UnionType:
        return _argparse_options(get_args(annotation)[0])
    if origin is Sequence:
        return {"nargs": "*"} | _argparse_options(get_args(annotation)[0])
    return (
        {"action": "store_true"}
        if origin is bool
        else {"type": _PARSERS.get(origin, origin)}
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobmart", description="Run a job or report of the job-market lake."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder of the input tables")
        subparser.add_argument(
            "--save",
            help="a new folder to write the whole result to, instead of showing its start",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            options = (
                Pace.__annotations__
                if parameter.annotation is Pace
                else {parameter.name: parameter.annotation}
            )
            for option, annotation in options.items():
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **_argparse_options(annotation),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    if trigger_options := {
        field: options.pop(field) for field in Pace._fields if field in options
    }:
        options["pace"] = Pace(**trigger_options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("jobmart").setLevel(logging.INFO)
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=60)
