"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillwise.clustering.kmeans import DEFAULT_K
from tillwise.distributed.constants import literal_table
from tillwise.distributed.workspace import spill
from tillwise.operators.rfm import SEGMENT_RULES
from tillwise.paths import join_path, require_input
from tillwise.plans import analysis, campaign_lists, charts, exploration, preparation
from tillwise.plans.ingestion import LineStore, ingest_large_export, ingest_exports
from tillwise.plans.merges import MonthlySalesReport, SegmentReport
from tillwise.plans.report_run import ReportRun
from tillwise.schema import INVOICE_FEED_SCHEMA, INVOICE_LINES_SCHEMA, SchemaError
from tillwise.session import build_session
from tillwise.sources.csv_files import read_transactions
from tillwise.sources.tables import read_table, write_table
from tillwise.sources.till_exports import read_exports
from tillwise.streaming.customers import CustomerUpsert, OnlineClusters
from tillwise.streaming.exports import ExportLoad
from tillwise.streaming.feed import CleanFeed, FeedAudit, FeedJob
from tillwise.streaming.sales import DailySales, SegmentSales
from tillwise.streaming.sessions import FunnelSessions

MERGED_REPORTS = {"monthly-sales": MonthlySalesReport, "segments": SegmentReport}
STREAM_JOBS = {
    "exports": ExportLoad,
    "clean": CleanFeed,
    "audit": FeedAudit,
    "daily-sales": DailySales,
    "segment-sales": SegmentSales,
    "customers": CustomerUpsert,
    "clusters": OnlineClusters,
    "sessions": FunnelSessions,
}
STORES = {"ingest": LineStore, **MERGED_REPORTS, **STREAM_JOBS}

COMPACTION_INTERVAL_SECONDS = 3600


def _load_raw_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.table:
        return read_table(spark, args.table, INVOICE_LINES_SCHEMA)
    if args.csv:
        # Materialize once: every job scans its input several times, and CSV is slow to parse.
        return spill(read_transactions(spark, args.csv))
    return ingest_exports(read_exports(spark, args.exports), args.output)


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the whole analysis and write its six CSV results."""
    raw_df = _load_raw_lines(spark, args)
    result = analysis.run_analysis(
        raw_df, args.snapshot, args.clusters, _get_segment_labels(args)
    )
    return result.export(args.output).headline()


def _get_segment_labels(args: argparse.Namespace) -> dict[str, str]:
    return dict(zip(SEGMENT_RULES, args.labels, strict=True))


def _campaigns(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a CSV list of customers per segment, each with a product to offer them."""
    campaigns_df = campaign_lists.write_campaign_lists(
        _load_raw_lines(spark, args), args.output, _get_segment_labels(args)
    )
    return campaigns_df.groupBy("label").count()


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile a new data set and compare its segments with fitted clusters."""
    return exploration.explore(_load_raw_lines(spark, args), args.output).verdict()


def _charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the summary tables for the eight standard charts."""
    return charts.export_chart_tables(_load_raw_lines(spark, args), args.output)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split the lines into a clean table and a quarantine."""
    output_tables = preparation.split_history(_load_raw_lines(spark, args), args.output)
    return output_tables["rejected_lines"].groupBy("rule").count()


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the seven report tables, or resume an interrupted run."""
    report_run = ReportRun(spark, args.output)
    report_run.run(_load_raw_lines(spark, args))
    return report_run.manifest()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add new and corrected till exports to a typed table of lines, or load one large CSV."""
    if args.csv:
        output_tables = ingest_large_export(spark, args.csv, args.output)
        return output_tables["quarantine"].groupBy("reason").count()
    store = LineStore(spark, args.output)
    store.load(read_exports(spark, args.exports))
    superseded_df = store.superseded().selectExpr("'superseded' AS status")
    return store.files().select("status").union(superseded_df).groupBy("status").count()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact a store's incremental writes into one snapshot and list unused directories."""
    store = STORES[args.store](spark, args.output)
    store.compact()
    unused_dirs_df = literal_table(spark, zip(store.expire()), "unused_folder string")
    return write_table(unused_dirs_df, join_path(args.output, "unused_folders"))


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a table of feed lines into a stored report."""
    report = MERGED_REPORTS[args.report](spark, args.output)
    if args.history:
        report.build(read_table(spark, args.history, INVOICE_LINES_SCHEMA))
    report.merge(read_table(spark, args.feed, INVOICE_FEED_SCHEMA))
    return report.read()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over the Parquet files that arrive in a directory."""
    job = STREAM_JOBS[args.job](spark, args.output)
    if args.history and isinstance(job, FeedJob):
        job.build(read_table(spark, args.history, INVOICE_LINES_SCHEMA))
    inbox = require_input(spark, args.inbox)
    query = job.watch(inbox, args.every, args.state_partitions, args.files_per_batch)
    while not query.awaitTermination(COMPACTION_INTERVAL_SECONDS):
        # Expire first: readers of files the last compaction replaced had a full interval to finish.
        job.expire()
        job.compact()
    return job.result()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query and write its result as Parquet."""
    return write_table(
        args.name(spark, args.data), join_path(args.output, args.name.__name__)
    )


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        module_name, function_name = name.split(".")
        return getattr(import_module(f"tillwise.queries.{module_name}"), function_name)
    except (AttributeError, ModuleNotFoundError, ValueError):
        raise argparse.ArgumentTypeError(f"no such query: {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Customer-value analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    exports_help = "folder of till exports, or Parquet table of them"
    csv_help = "Latin-1 CSV of invoice lines, in one layout"
    history_help = (
        "Parquet table of invoice lines to start from; only the first run needs it"
    )

    def add_command(handler: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--output", required=True, help="folder for the results")
        return subparser

    for handler in (_analyze, _explore, _charts, _clean, _report, _campaigns):
        command = add_command(handler)
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--table", help="Parquet table of invoice lines")
        source_group.add_argument("--csv", help=csv_help)
        source_group.add_argument("--exports", help=exports_help)
        if handler in (_analyze, _campaigns):
            segment_names = tuple(SEGMENT_RULES)
            command.add_argument(
                "--labels",
                nargs=len(segment_names),
                default=segment_names,
                metavar=segment_names,
                help="segment names",
            )
        if handler is _analyze:
            command.add_argument(
                "--snapshot", type=datetime.fromisoformat, help="analysis time"
            )
            command.add_argument(
                "--clusters", type=int, default=DEFAULT_K, help="k for k-means"
            )

    source_group = add_command(_ingest).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--exports", help=exports_help)
    source_group.add_argument("--csv", help=csv_help)

    add_command(_compact).add_argument("store", choices=STORES)

    command = add_command(_merge)
    command.add_argument("report", choices=MERGED_REPORTS)
    command.add_argument("--feed", required=True, help="Parquet table of feed lines")
    command.add_argument("--history", help=history_help)

    command = add_command(_stream)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument(
        "--inbox", required=True, help="folder in which the messages arrive"
    )
    command.add_argument("--history", help=history_help)
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="work a backlog off in such batches"
    )
    command.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first run"
    )

    command = add_command(_query)
    command.add_argument(
        "name", type=_ready_made_query, help="such as segments.win_back_list"
    )
    command.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        args.run(build_session(), args).show(truncate=False)
    except (FileExistsError, FileNotFoundError, SchemaError) as error:
        parser.exit(1, f"tillwise: {error}\n")
