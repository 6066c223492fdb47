"""The command line: run the nightly job, keep a stream going, or look at the results."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.plans import live
from tillhouse.plans.archive import Archive
from tillhouse.plans.feeds import FEEDS
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.nightly import run_nightly
from tillhouse.plans.quality import ChecksFailedError
from tillhouse.plans.refund_matches import refund_match_table
from tillhouse.plans.sql_functions import register_functions
from tillhouse.queries import dashboard, insights, orders, profiles, quality
from tillhouse.queries.rehearsal import land_feeds
from tillhouse.session import build_session
from tillhouse.sources.export import export_csv
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

# Exit code for a run that wrote all data but failed data quality checks. A retry would not help.
EXIT_CHECKS_FAILED = 3

# All queries that can run against a lakehouse's persisted tables.
REPORTS = {
    name: query
    for module in (dashboard, insights, orders, profiles, quality)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if inspect.getmodule(query) is module
    and not name.startswith("_")
    and "source" in inspect.signature(query).parameters
}
STREAMS = {
    **{
        f"bronze-{feed}": partial(live.start_bronze_stream, feed=feed) for feed in FEEDS
    },
    "customers": live.start_customer_stream,
    "sales": live.start_sales_stream,
    "refund-matches": live.start_refund_match_stream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    clean_source_options = {
        "cleanSource": "archive",
        "sourceArchiveDir": options.move_loaded_to,
    }
    lakehouse = Lakehouse(
        build_session(),
        options.namespace,
        options.root,
        landing_folders=dict(options.landing),
        stream_options=clean_source_options if options.move_loaded_to else {},
        range_widths={feed: int(width) for feed, width in options.range_width},
    )
    try:
        options.command(lakehouse, options)
    except ChecksFailedError as error:
        log.error("%s", error)
        return EXIT_CHECKS_FAILED
    return 0


def _run(lakehouse: Lakehouse, options: argparse.Namespace) -> None:
    """Run the nightly job, or some of its tasks."""
    run_nightly(
        lakehouse,
        only=options.only,
        run_time=options.run_time,
        retry_wait=options.retry_wait,
    )


def _stream(lakehouse: Lakehouse, options: argparse.Namespace) -> None:
    """Keep a table, and what follows from it, current between the nightly runs."""
    STREAMS[options.name](lakehouse, poll_every=options.every).awaitTermination()


def _replay(lakehouse: Lakehouse, options: argparse.Namespace) -> None:
    """Land archived deliveries as files again."""
    archive = Archive(lakehouse.spark, options.archive, options.since, options.before)
    log.info("Landed files: %s", land_feeds(archive, lakehouse))


def _report(lakehouse: Lakehouse, options: argparse.Namespace) -> None:
    """Show or export a report on the stored tables."""
    parameters = {name: json.loads(value) for name, value in options.set}
    _show_or_export(
        REPORTS[options.name](lakehouse.spark, lakehouse, **parameters), options
    )


def _sql(lakehouse: Lakehouse, options: argparse.Namespace) -> None:
    """Show or export the result of a statement, which may use the tables and SQL functions."""
    lakehouse.create_schemas()
    for table in _get_all_tables(lakehouse):
        table.attach()
    for schema in (lakehouse.schema_name("silver"), None):
        register_functions(lakehouse.spark, schema)
    _show_or_export(lakehouse.spark.sql(options.statement), options)


def _list_unused_folders(lakehouse: Lakehouse, options: argparse.Namespace) -> None:
    """List the folders of rows that earlier runs have replaced. Nothing is deleted."""
    for table in _get_all_tables(lakehouse):
        for folder in table.unused_folders():
            print(folder)


def _get_all_tables(lakehouse: Lakehouse) -> list[Table]:
    extra_tables = (lakehouse.quarantine_table(), refund_match_table(lakehouse))
    return [*lakehouse.nightly_tables().values(), *extra_tables]


def _show_or_export(df: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        export_csv(df, options.csv, single_file=options.single_file)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="the folder of tables and checkpoints"
    )
    parser.add_argument(
        "--namespace", default="shop", help="the prefix of the layers' schemas"
    )
    parser.add_argument(
        "--landing",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEED", "FOLDER"),
        help="where a feed's files land, if not in ROOT/landing/FEED",
    )
    parser.add_argument(
        "--move-loaded-to",
        metavar="FOLDER",
        help="have Spark move loaded files there, so that later loads need not list them",
    )
    parser.add_argument(
        "--range-width",
        nargs=2,
        action="append",
        default=[],
        metavar=("FEED", "IDS"),
        help="the ids per partition of a feed's Silver table; the same in every run",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_subcommand(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    output_parser.add_argument(
        "--csv", metavar="FOLDER", help="export all rows there instead"
    )
    output_parser.add_argument(
        "--single-file", action="store_true", help="for small exports only"
    )

    run_parser = add_subcommand("run", _run)
    run_parser.add_argument(
        "--only", nargs="+", default=(), metavar="TASK", help="such as silver_orders"
    )
    run_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="the audit log's time stamp"
    )
    run_parser.add_argument("--retry-wait", type=float, default=60, metavar="SECONDS")

    stream_parser = add_subcommand("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )

    replay_parser = add_subcommand("replay", _replay)
    replay_parser.add_argument("archive", help="the folder of the feed archive")
    replay_parser.add_argument(
        "--since", type=date.fromisoformat, help="the first day to land"
    )
    replay_parser.add_argument(
        "--before", type=date.fromisoformat, help="the first day not to land"
    )

    report_parser = add_subcommand("report", _report, output_parser)
    report_parser.add_argument("name", choices=sorted(REPORTS))
    report_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "JSON"),
        help="a parameter of the report's function, such as: count 25",
    )

    add_subcommand("sql", _sql, output_parser).add_argument("statement")
    add_subcommand("unused-folders", _list_unused_folders)
    return parser
