"""Command-line interface: ``python -m fillgauge``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from fillgauge.catalog import get_all_queries
from fillgauge.errors import DuplicateTradesError, SchemaError
from fillgauge.plans.backfill import backfill_report, daily_report_table
from fillgauge.plans.export import export_report
from fillgauge.session import build_session
from fillgauge.sources.csv_files import write_csv
from fillgauge.sources.published import write_parquet
from fillgauge.sources.schemas import CONTINUOUS_TRADING
from fillgauge.sources.tables import Tables


def _handle_report(options: argparse.Namespace) -> None:
    result = export_report(
        build_session(options.master),
        options.executions,
        options.marketdata,
        options.refdata,
        options.output,
        phase=options.phase,
        exact_neighbours=options.exact_neighbours,
        trade_time_pattern=options.trade_time_pattern,
        quote_time_pattern=options.quote_time_pattern,
    )
    print(result.report_folder)


def _handle_backfill(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    inputs = Tables(spark, options.data).report_inputs
    table = daily_report_table(spark, options.output)
    for day in backfill_report(
        *inputs,
        table,
        first_date=options.first,
        last_date=options.last,
        redo=options.redo,
    ):
        print(day)


def _handle_query(options: argparse.Namespace) -> None:
    query = get_all_queries()[options.name]
    if options.store and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"fillgauge: {options.name} has no tables of its own to store")
    spark = build_session(options.master)
    result = (
        query(spark, options.data, options.store)
        if options.store
        else query(spark, options.data)
    )
    if not options.output:
        result.show()
        return
    path = f"{options.output}/{options.name}"
    (write_csv if options.csv else write_parquet)(result, path)
    print(path)


def _handle_list(_: argparse.Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name:32}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fillgauge", description="Trade execution-quality analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one of spark-submit, or this machine",
    )
    subparsers = parser.add_subparsers(required=True)

    report = subparsers.add_parser(
        "report", help="check and score the trades and write the CSV report"
    )
    for table in ("executions", "marketdata", "refdata"):
        report.add_argument(f"--{table}", required=True, metavar="PARQUET")
    report.add_argument("--output", required=True, metavar="FOLDER")
    report.add_argument("--phase", default=CONTINUOUS_TRADING)
    report.add_argument(
        "--exact-neighbours",
        action="store_true",
        help="neighbour prices from exactly one second away",
    )
    for feed in ("trade", "quote"):
        report.add_argument(
            f"--{feed}-time-pattern",
            metavar="PATTERN",
            help="for text times that are not ISO",
        )
    report.set_defaults(run=_handle_report)

    backfill = subparsers.add_parser(
        "backfill", help="store one report per trading date, resuming after a stop"
    )
    backfill.add_argument("--data", required=True, metavar="FOLDER")
    backfill.add_argument("--output", required=True, metavar="FOLDER")
    backfill.add_argument("--first", type=date.fromisoformat, metavar="DATE")
    backfill.add_argument("--last", type=date.fromisoformat, metavar="DATE")
    backfill.add_argument(
        "--redo", action="store_true", help="also replace the dates that are complete"
    )
    backfill.set_defaults(run=_handle_backfill)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of input tables"
    )
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument("--data", required=True, metavar="FOLDER")
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="write Parquet to FOLDER/NAME instead of showing some rows",
    )
    query.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    query.add_argument(
        "--store",
        metavar="FOLDER",
        help="keep the job's own tables, model or checkpoint between runs",
    )
    query.set_defaults(run=_handle_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_handle_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. If input validation fails, print the error and exit with status 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fillgauge").setLevel(logging.INFO)
    try:
        options.run(options)
    except (FileExistsError, DuplicateTradesError, SchemaError) as error:
        parser.exit(1, f"fillgauge: {error}\n")
