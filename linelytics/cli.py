"""Command-line interface: `linelytics JOB SOURCE [OUTPUT] [options]`, with one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, Plant, read_settings
from linelytics.maintenance.risk import RiskSettings
from linelytics.plans.catalog import JOBS
from linelytics.plans.diagnostics import READING_ORDERS, diagnostic_report
from linelytics.quality.reading_order import ReportSortOrder
from linelytics.reports.views import register_model_views
from linelytics.session import build_session
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.streaming.increments import Pacing
from linelytics.traceability.lookups import Pallet

SQL_COMMAND = "sql"
# Job defaults for dates and timestamps are hard-coded examples, so the CLI never falls back to them.
TEMPORAL_TYPES = (date, datetime)
# The standalone segment verdicts output has no log time to sort by.
DISPLAY_ORDERS = READING_ORDERS | {
    "segment_verdicts": ReportSortOrder("segment_id", event_time="reset_time")
}


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp or "now" into a naive UTC datetime. Input without a time zone is treated as UTC."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


PARSERS = {
    int: int,
    str: str,
    str | None: str,
    Pallet: Pallet.parse,
    date: date.fromisoformat,
    datetime: utc_time,
    Plant: lambda path: read_settings(Plant, path),
    RiskSettings: lambda path: read_settings(RiskSettings, path),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "source", help="folder of the input tables, or a JDBC URL"
    )
    common_parser.add_argument(
        "--master", help="Spark master, when not run through spark-submit"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )

    parser = argparse.ArgumentParser(
        "linelytics", description="Production-line analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    sql_parser = subparsers.add_parser(
        SQL_COMMAND,
        parents=[common_parser],
        help="Query the staging and reporting models in SQL.",
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--tables", metavar="OUTPUT", help="also offer the tables of this output folder"
    )
    sql_parser.add_argument("--as-of", type=utc_time, default="now")
    sql_parser.add_argument(
        "--plant", type=PARSERS[Plant], default=PLANT, metavar="JSON_FILE"
    )
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=job.__doc__.splitlines()[0],
            description=job.__doc__,
        )
        if _has_output_dir(job):
            job_parser.add_argument(
                "output", help="folder of the tables that the job maintains"
            )
        else:
            job_parser.add_argument(
                "output",
                nargs="?",
                help=f"folder in which to keep the result as table {name}",
            )
        for option in _get_job_options(job):
            _add_option(job_parser, option)
    return parser


def _has_output_dir(job: Callable) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    option_type = option.annotation
    if option_type is Pacing:
        parser.add_argument(
            "--interval", help='keep running with this trigger, such as "5 minutes"'
        )
        parser.add_argument(
            "--max-files", type=int, help="files of each table per increment"
        )
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif option_type in (Plant, RiskSettings):
        parser.add_argument(
            flag, type=PARSERS[option_type], default=option.default, metavar="JSON_FILE"
        )
    elif typing.get_origin(option_type) is tuple:
        item_type = typing.get_args(option_type)[0]
        parser.add_argument(
            flag,
            type=PARSERS[item_type],
            nargs="*",
            default=() if item_type in TEMPORAL_TYPES else option.default,
        )
    elif option_type in TEMPORAL_TYPES and option.name != "as_of":
        parser.add_argument(flag, type=PARSERS[option_type], required=True)
    else:
        default = "now" if option.name == "as_of" else option.default
        parser.add_argument(
            flag,
            type=PARSERS[option_type],
            default=default,
            help="default: %(default)s",
        )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by `args` and return its result."""
    if args.command == SQL_COMMAND:
        register_model_views(Source(spark, args.source), args.as_of, args.plant)
        if args.tables:
            Store(spark, args.tables).publish_views()
        return spark.sql(args.statement)
    job = JOBS[args.command]
    options = {
        option.name: (
            Pacing(args.interval, args.max_files)
            if option.annotation is Pacing
            else getattr(args, option.name)
        )
        for option in _get_job_options(job)
    }
    if _has_output_dir(job):
        return job(spark, args.source, args.output, **options)
    result_df = job(spark, args.source, **options)
    return (
        Store(spark, args.output).write(args.command, result_df)
        if args.output
        else result_df
    )


def show(spark: SparkSession, args: argparse.Namespace, result_df: DataFrame) -> None:
    """Print the first rows of a result. Diagnostic reports are sorted with the highest-priority rows first."""
    if args.command == diagnostic_report.__name__:
        store = Store(spark, args.output)
        for name in args.reports or READING_ORDERS:
            print(name)
            store.read(name).sort("line_no").show(args.show, truncate=False)
    else:
        sort_order = DISPLAY_ORDERS.get(args.command)
        (sort_order.sort(result_df) if sort_order else result_df).show(
            args.show, truncate=False
        )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("linelytics").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = run(spark, args)
    if args.show:
        show(spark, args, result_df)
