"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import tempfile
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from innstar import hotel
from innstar.audits.integrity import check_integrity, count_quarantine_reasons
from innstar.catalog import discover_queries
from innstar.frontdesk.desk import FrontDesk
from innstar.functions.calendar import Calendar
from innstar.marts.refresh import Marts
from innstar.operators.frames import union_all
from innstar.operators.run_log import count_runs_since_watermark
from innstar.plans import backfill as reconciliation
from innstar.plans.end_to_end import headline_figures, load_and_publish, stage_new_rows
from innstar.plans.stage import Stage
from innstar.plans.warehouse import Warehouse
from innstar.session import build_session
from innstar.sources.feeds import Source
from innstar.sources.jdbc import Database
from innstar.sources.load_log import Load, utc_now
from innstar.sources.scratch import allow_local_scratch
from innstar.specs import Feed, HistoryDimension


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new rows from a feed folder or JDBC URL through staging, warehouse and marts."""
    source = _build_source(spark, args)
    time_args = (args.run_time, args.as_of, args.until)
    _show_summary(
        load_and_publish(spark, source, args.root, *time_args, _get_feeds(args))
    )


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and stage new rows from a feed folder or JDBC URL."""
    target = Stage(spark, args.root)
    source = _build_source(spark, args)
    _print_load_results(
        stage_new_rows(target, source, _get_feeds(args), args.run_time, args.until)
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage rows missed by earlier runs and orphan rows whose parent records have since arrived."""
    target = Stage(spark, args.root)
    source = _build_source(spark, args)
    _print_load_results(
        reconciliation.backfill(target, source, _get_feeds(args), args.run_time)
    )


def desk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply change requests, bill arrivals and settle bookings for the next staging run to load."""
    _print_load_results(
        [FrontDesk(spark, args.source, root=args.root).work(args.run_time)]
    )


def warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly staged rows into the warehouse."""
    target = Warehouse(spark, args.root, _get_feeds(args))
    target.create_calendar(hotel.CALENDAR)
    _print_load_results(target.catch_up(Stage(spark, args.root)))


def calendar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extend the stored calendar. The next mart refresh includes facts for the added dates."""
    Warehouse(spark, args.root, hotel.FEEDS).extend_calendar(
        Calendar(args.first, args.last)
    )


def marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and publish all marts."""
    target = Marts(spark, args.root)
    target.refresh(
        Warehouse(spark, args.root, hotel.FEEDS), args.as_of or utc_now().date()
    )
    _show_summary(headline_figures(target))


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the published marts to a database, atomically replacing the existing rows."""
    Marts(spark, args.root).export(_build_database(spark, args.target, args))


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each table's last successful load, subsequent failures and quarantine counts."""
    layers = [Stage(spark, args.root), Warehouse(spark, args.root, _get_feeds(args))]
    logs = [*(layer.log for layer in layers), Marts(spark, args.root).tables.log]
    runs = count_runs_since_watermark(union_all(log.events() for log in logs))
    _show_summary(runs.withColumnRenamed("watermark", "last_success"))
    _show_summary(
        count_quarantine_reasons(
            [layer.table(table) for layer in layers for table in hotel.FEEDS]
        )
    )


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check warehouse key and version integrity; exit with status 1 on any violation."""
    results = check_integrity(Warehouse(spark, args.root, _get_feeds(args))).collect()
    for table_name, check_name, checked_rows, violations in results:
        print(
            f"{table_name} {check_name}: {violations} violations in {checked_rows} rows"
        )
    if any(result.violations for result in results):
        raise SystemExit(1)


def queries(spark: SparkSession | None, args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a feed folder and show or save the result."""
    query_fn = discover_queries().get(args.name)
    if query_fn is None:
        raise SystemExit(f"there is no query named {args.name}; see 'innstar queries'")
    cli_options = {"root": args.root, "at": args.at}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := options.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    result = query_fn(spark, args.source, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


ARGUMENTS = {
    "name": {"help": "the name of the query"},
    "source": {"help": "where the source tables are"},
    "root": {"help": "the folder that holds stage, warehouse, marts and logs"},
    "first": {"type": date.fromisoformat, "help": "the first day"},
    "last": {"type": date.fromisoformat, "help": "the last day"},
    "target": {"help": "a JDBC URL"},
    "--root": {"help": "keep the tables that the query stores in this folder"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to show without --output",
    },
    "--with-text": {
        "action": "store_true",
        "help": "also load the revenue that comes as text",
    },
    "--restated": {
        "action": "store_true",
        "help": "the histories are restated, as by streams",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the time stamped on edited rows and bills",
    },
    "--output": {"help": "save the whole result as Parquet in this new folder"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "stamp of staged rows (default: now)",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "leave later rows to the next run",
    },
    "--as-of": {"type": date.fromisoformat, "help": "the day on which ages are taken"},
    "--namespace": {"help": "the database schema that holds the tables"},
    "--jdbc-options": {
        "type": Path,
        "help": "a JSON file of JDBC options, such as the login",
    },
}
SOURCE_ARGUMENTS = [
    "source",
    "root",
    "--run-time",
    "--with-text",
    "--namespace",
    "--jdbc-options",
]
COMMANDS = {
    run: [*SOURCE_ARGUMENTS, "--until", "--as-of"],
    stage: [*SOURCE_ARGUMENTS, "--until"],
    backfill: SOURCE_ARGUMENTS,
    desk: ["source", "root", "--run-time"],
    warehouse: ["root", "--with-text"],
    calendar: ["root", "first", "last"],
    marts: ["root", "--as-of"],
    export: ["root", "target", "--namespace", "--jdbc-options"],
    status: ["root", "--restated"],
    check: ["root", "--restated"],
    queries: [],
    query: ["name", "source", "--root", "--at", "--output", "--rows"],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="innstar", description="Load the hotel warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
        subparser.set_defaults(
            job=job, run_time=utc_now(), with_text=False, restated=False
        )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("innstar").setLevel(logging.INFO)
    allow_local_scratch(tempfile.gettempdir())
    spark = (
        None
        if args.job is queries
        else SparkSession.getActiveSession() or build_session()
    )
    args.job(spark, args)


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    """Return a JDBC source, or a feed folder combined with front desk rows under ``args.root``."""
    if args.source.startswith("jdbc:"):
        return _build_database(spark, args.source, args)
    return FrontDesk(spark, args.source, root=args.root)


def _get_feeds(args: argparse.Namespace) -> list[Feed]:
    return [
        (
            replace(table, restate=args.restated)
            if isinstance(table, HistoryDimension)
            else table
        )
        for table in (hotel.FEEDS_WITH_TEXT if args.with_text else hotel.FEEDS)
    ]


def _build_database(
    spark: SparkSession, url: str, args: argparse.Namespace
) -> Database:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return Database(spark, url, options, args.namespace)


def _print_load_results(loads: Sequence[Load]) -> None:
    for load in loads:
        print(
            f"run {load.run_number} {load.table_name}: {load.records_processed} {load.counts}"
        )


def _show_summary(summary: DataFrame) -> None:
    summary.orderBy(*summary.columns[:2]).show(summary.count(), truncate=False)
