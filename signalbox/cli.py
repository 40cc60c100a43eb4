"""The ``signalbox`` command-line interface."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from signalbox.jobs import JOBS
from signalbox.plans import loading, publishing
from signalbox.schema import TABLES, TABLES_WITH_NULL_SAFE_TRANSFERS
from signalbox.session import build_session
from signalbox.sources.csv_export import CSV_DIALECT
from signalbox.sources.store import Store

logger = logging.getLogger("signalbox")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:<30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "run":
        try:
            args.options = dict(
                _parse_option(JOBS[args.job], option) for option in args.options
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        _write_or_show(args.action(build_session(args.master), args), args)
    except (loading.FeedRejected, FileNotFoundError, AnalysisException) as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).options(**CSV_DIALECT).save(args.output)
    else:
        df.show(args.rows, truncate=False)


def _create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.store)
    loading.create_tables(store)
    return loading.describe_store(store)


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    specs = TABLES_WITH_NULL_SAFE_TRANSFERS if args.null_safe_transfers else TABLES
    return loading.import_feed(spark, args.folder, args.store, specs=specs)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return publishing.run_sql_on_store(
        spark, args.store, sql_file=args.file, results=args.results
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return JOBS[args.job](spark, args.source, **args.options)


def _parse_option(job: Callable[..., DataFrame], option: str) -> tuple[str, Any]:
    """Parse a ``name=value`` job option, inferring its type from the option's default value."""
    name, _, value = option.partition("=")
    defaults = job.__kwdefaults__ or {}
    if name not in defaults:
        raise ValueError(
            f"{job.__name__} has no option {name}; it has {sorted(defaults)}"
        )
    default = defaults[name]
    if default is None or isinstance(default, str):
        return name, value
    if isinstance(default, datetime.date):
        return name, datetime.date.fromisoformat(value)
    if is_dataclass(default):
        return name, replace(default, **json.loads(value))
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    common.add_argument("--output", help="write the whole result to this new folder")
    common.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    common.add_argument(
        "--rows", type=int, default=100, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        "signalbox", description="Load and analyse GTFS timetables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[common], help=help_text)
        subparser.set_defaults(action=action)
        return subparser

    create_parser = add_command(
        "create", _create, "create or migrate the tables of a store"
    )
    create_parser.add_argument("store")

    import_parser = add_command(
        "import", _import, "import a folder of CSV files into a store"
    )
    import_parser.add_argument("folder")
    import_parser.add_argument("store")
    import_parser.add_argument(
        "--null-safe-transfers",
        action="store_true",
        help="from now on, also skip repeats of transfer rules that name no trips",
    )

    sql_parser = add_command("sql", _sql, "run a SQL file on a store")
    sql_parser.add_argument("store")
    sql_parser.add_argument("file")
    sql_parser.add_argument(
        "--results", help="write the rows of all but the last query to this folder"
    )

    run_parser = add_command(
        "run", _run, "run a job on a store, CSV files or raw tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("source")
    run_parser.add_argument(
        "options", nargs="*", metavar="name=value", help="text, a date or JSON"
    )
    return parser
