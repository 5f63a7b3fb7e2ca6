"""CLI to list queries or run one against a directory of source tables: ``python -m tripmart.query``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import build_session

PACKAGES = ("plans", "jobs", "quality", "reports", "maintenance", "streaming", "models")


def discover_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"tripmart.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    """Parse ``argv`` and run the selected query from ``packages``."""
    parser = argparse.ArgumentParser(
        prog="tripmart.query", description="Run a query over a folder of source tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries(packages).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="folder that holds each source table as NAME.parquet"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; otherwise its start is shown",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)

    result = args.query(build_session(args.master), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
