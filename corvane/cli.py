"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Collection, Sequence
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from corvane.plans import (
    books,
    movies,
    prices,
    ratings,
    routes,
    search,
    sentiment,
    trees,
    tweets,
)
from corvane.session import build_session
from corvane.sources.tables import write_table
from corvane.streaming import books as book_streams
from corvane.streaming import prices as price_streams
from corvane.streaming import routes as route_streams
from corvane.streaming import search as search_streams
from corvane.streaming import trend_feed
from corvane.streaming import tweets as tweet_streams
from corvane.streaming.runner import Target
from corvane.workspace import cleaned_up

_BATCH_MODULES = (
    books,
    movies,
    search,
    routes,
    tweets,
    sentiment,
    ratings,
    prices,
    trees,
)
_STREAM_MODULES = (
    trend_feed,
    price_streams,
    tweet_streams,
    route_streams,
    book_streams,
    search_streams,
)
_MODULES = _BATCH_MODULES + _STREAM_MODULES


def find_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take a SparkSession and return a DataFrame, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and job.__annotations__.get("spark") is SparkSession
        and job.__annotations__.get("return") is DataFrame
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="corvane", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument("--save", help="store the whole result here, as Parquet")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for a job parameter, skipping unsupported types such as callables."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType) and NoneType in get_args(param_type):
        param_type = get_args(param_type)[0]
    options: dict[str, Any]
    if param_type is Target:
        options = {"nargs": 2, "metavar": ("OUTPUT", "CHECKPOINT")}
        parser.add_argument(
            "--interval", help="start batches on a timer, such as '5 seconds'"
        )
        parser.add_argument(
            "--follow", action="store_true", help="keep watching for new files"
        )
        parser.add_argument(
            "--prune", action="store_true", help="delete superseded batches"
        )
    elif param_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    elif param_type in (str, int, float):
        options = {"type": param_type}
    elif get_origin(param_type) in (Sequence, Collection):
        options = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        return
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=parameter.default, **options)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one job. Its intermediate tables are deleted once the result is saved and shown."""
    parser = build_parser(modules)
    args = vars(parser.parse_args(argv))
    job, save_path, n_rows = (args.pop(name) for name in ("job", "save", "show"))
    if "target" in args:
        stream_options = [args.pop(name) for name in ("interval", "follow", "prune")]
        if args["target"]:
            args["target"] = Target(*args["target"], *stream_options)
        elif any(stream_options):
            parser.error("--interval, --follow and --prune need --target")
    spark = build_session(job.__name__)
    with cleaned_up(spark):
        result = job(spark, **args)
        (write_table(result, save_path) if save_path else result).show(
            n_rows, truncate=60
        )
