"""Build and maintain a retail warehouse from operational extracts."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillstar.functions.dates import end_of_day
from tillstar.jobs import fact_refresh
from tillstar.jobs.catch_up import catch_up
from tillstar.jobs.full_load import load_warehouse, quarantine_rejects
from tillstar.jobs.nightly import run_nightly
from tillstar.jobs.summaries import refresh_summaries
from tillstar.jobs.takeover import repair_and_rekey, take_over
from tillstar.jobs.warehouse import Warehouse
from tillstar.reports.loading import control_totals
from tillstar.reports.warehouse_quality import audit_warehouse_columns
from tillstar.session import open_session
from tillstar.sources.extracts import Extracts
from tillstar.star import layout
from tillstar.streaming.batches import Progress
from tillstar.streaming.trade import STREAMED_TABLES, TradeLoader


def _open_source(args: Namespace, warehouse: Warehouse) -> Extracts:
    source = Extracts(warehouse.spark, args.source)
    return source.through(args.through) if vars(args).get("through") else source


def _run_full_load(args: Namespace, warehouse: Warehouse) -> None:
    """Rebuild and publish the full star schema."""
    load_args = _open_source(args, warehouse), args.staging, args.warehouse
    load_warehouse(
        warehouse.spark,
        *load_args,
        end_of_day(args.date),
        layout.FULL_STAR,
        args.namespace
    )


def _run_nightly_refresh(args: Namespace, warehouse: Warehouse) -> None:
    """Update dimension history, load new and late-arriving facts, refresh summaries and publish."""
    load_args = _open_source(args, warehouse), args.staging, args.warehouse
    run_nightly(
        warehouse.spark, *load_args, args.date, args.placeholders, args.namespace
    )


def _run_daily_refresh(args: Namespace, warehouse: Warehouse) -> None:
    """Incrementally load transactions dated after the last load."""
    with warehouse.turn():
        fact_refresh.stage_daily_refresh(
            _open_source(args, warehouse), warehouse, end_of_day(args.date)
        )
        if not args.stage_only:
            warehouse.release()


def _run_rewind(args: Namespace, warehouse: Warehouse) -> None:
    """Shift fact load timestamps back so the next daily refresh reprocesses those days."""
    with warehouse.turn():
        warehouse[layout.FACT].rewind(args.days)


def _run_late_fact_load(args: Namespace, warehouse: Warehouse) -> None:
    """Compare the full source with the fact table and load any missing rows."""
    fact_refresh.refresh_late_facts(
        _open_source(args, warehouse), warehouse, end_of_day(args.date)
    )


def _run_catch_up(args: Namespace, warehouse: Warehouse) -> None:
    """Backfill facts for missed nightly runs as if each had run on schedule."""
    with warehouse.turn():
        catch_up(_open_source(args, warehouse), warehouse, args.first, args.date)


def _run_reprice(args: Namespace, warehouse: Warehouse) -> None:
    """Restate weekly rentals at the prices effective on their transaction dates and publish."""
    with warehouse.turn():
        fact_refresh.reprice_facts(_open_source(args, warehouse), warehouse)
        refresh_summaries(warehouse, end_of_day(args.date))
        warehouse.release()


def _run_stream(args: Namespace, warehouse: Warehouse) -> None:
    """Stream customers, headers and lines as their files arrive in the source directories."""
    source = _open_source(args, warehouse)
    streams = {
        table: source.stream(table, args.files_per_batch) for table in STREAMED_TABLES
    }
    progress = Progress(args.checkpoint, args.poll_every)
    TradeLoader(source, warehouse, args.date).run(streams, progress)


def _run_rekey(args: Namespace, warehouse: Warehouse) -> None:
    """Repair the legacy product history, rekey the legacy facts against it and publish both."""
    repair_and_rekey(
        Extracts(warehouse.spark, args.inherited), warehouse, end_of_day(args.date)
    )


def _run_takeover(args: Namespace, warehouse: Warehouse) -> None:
    """Merge legacy tables and extracts into one published product history and one fact table."""
    paths = args.inherited, args.source, args.staging, args.warehouse
    take_over(warehouse.spark, *paths, end_of_day(args.date))


def _run_quarantine(args: Namespace, warehouse: Warehouse) -> None:
    """Quarantine the lines that cannot be loaded, and count them by reason."""
    quarantine = quarantine_rejects(_open_source(args, warehouse), warehouse)
    quarantine.read().groupBy("feed", "reason").count().orderBy("feed", "reason").show()


def _run_checks(_args: Namespace, warehouse: Warehouse) -> None:
    """Show control totals and column constraint violations; fail on key violations."""
    control_totals(warehouse, warehouse.tables()).show(truncate=False)
    audit_warehouse_columns(warehouse).filter("null_count + oversize_count > 0").show(
        100, truncate=False
    )
    warehouse.check_keys()


def _run_compaction(_args: Namespace, warehouse: Warehouse) -> None:
    """Compact the small files produced by repeated loads."""
    with warehouse.turn():
        warehouse.compact()


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--staging", required=True, help="folder of the staging tables"
    )
    common_parser.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )
    common_parser.add_argument(
        "--namespace", help="catalog namespace in which to offer each release"
    )
    source_parser = ArgumentParser(add_help=False)
    source_parser.add_argument("--source", required=True, help="folder of the extracts")
    legacy_parser = ArgumentParser(add_help=False)
    legacy_parser.add_argument(
        "--inherited", required=True, help="folder of the inherited tables"
    )
    date_parser = ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--date", required=True, type=date.fromisoformat, help="day of the run"
    )
    load_parser = ArgumentParser(add_help=False, parents=[source_parser, date_parser])
    load_parser.add_argument(
        "--through", type=date.fromisoformat, help="last day of extracts to see"
    )

    parser = ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser, *parents], help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _run_full_load, load_parser)
    add_command("nightly", _run_nightly_refresh, load_parser).add_argument(
        "--placeholders",
        action="store_true",
        help="load trade with customers not yet extracted",
    )
    add_command("daily", _run_daily_refresh, load_parser).add_argument(
        "--stage-only", action="store_true", help="leave publishing to the next command"
    )
    add_command("rewind", _run_rewind).add_argument(
        "--days", type=int, default=1, help="days to go back"
    )
    add_command("late", _run_late_fact_load, load_parser)
    add_command("catch-up", _run_catch_up, load_parser).add_argument(
        "--first", required=True, type=date.fromisoformat, help="first missed night"
    )
    add_command("reprice", _run_reprice, load_parser)
    stream_parser = add_command("stream", _run_stream, source_parser)
    stream_parser.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="files per table in one batch"
    )
    stream_parser.add_argument(
        "--poll-every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--date", type=date.fromisoformat, help="business day to stamp rows with"
    )
    add_command("rekey", _run_rekey, legacy_parser, date_parser)
    add_command("take-over", _run_takeover, legacy_parser, source_parser, date_parser)
    add_command("rejects", _run_quarantine, source_parser)
    add_command("check", _run_checks)
    add_command("compact", _run_compaction)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, opening a Spark session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    paths = args.staging, args.warehouse
    args.run(args, Warehouse(spark or open_session(), *paths, namespace=args.namespace))
