"""Command-line interface with one subcommand per scheduled job, plus one to run any query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tapemart.jobs import ingest, merge, refresh, summaries, withdraw
from tapemart.registry import get_all_queries
from tapemart.session import build_session
from tapemart.sources.warehouse import Warehouse

_FEEDS = {"finwire": ingest.FINWIRE, "prices": ingest.PRICES}
_OPTIONS = {
    "warehouse": {
        "required": True,
        "help": "folder that holds the landing tables and all layers",
    },
    "prefix": {
        "default": "market",
        "help": "start of the names of the catalog namespaces (default: market)",
    },
    "finwire": {
        "required": True,
        "help": "landing folder of the fixed-width feed files",
    },
    "prices": {"required": True, "help": "landing folder of the price files"},
    "batch-no": {
        "required": True,
        "type": int,
        "help": "number of this delivery, stored with its rows",
    },
    "status-type": {"required": True, "help": "Parquet table of company status codes"},
    "industry": {"required": True, "help": "Parquet table of industry codes"},
    "strict": {
        "action": "store_true",
        "help": "fail on a malformed line instead of setting it aside",
    },
    "keep-padding": {
        "action": "store_true",
        "help": "leave the spaces around text fields",
    },
    "layer": {
        "choices": (refresh.GOLD_LAYER, merge.MERGED_LAYER),
        "default": refresh.GOLD_LAYER,
        "help": "which pair of reports",
    },
    "feed": {
        "required": True,
        "choices": _FEEDS,
        "help": "the feed that the files came with",
    },
    "files": {"required": True, "nargs": "+", "help": "names of the uploaded files"},
    "archive": {"required": True, "help": "folder of the five input tables"},
    "output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
}
_WAREHOUSE_OPTIONS = ("warehouse", "prefix")
_DELIVERY_OPTIONS = ("finwire", "prices", "batch-no")
_LOOKUP_OPTIONS = ("status-type", "industry")
_MAX_DISPLAY_ROWS = 100


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.prefix)


def _read_lookup_sources(args: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    spark = build_session()
    return spark.read.parquet(args.status_type), spark.read.parquet(args.industry)


def _ingest(args: argparse.Namespace) -> None:
    """Ingest new files from both feeds."""
    ingest.ingest_files(_open_warehouse(args), args.finwire, args.prices, args.batch_no)


def _lookups(args: argparse.Namespace) -> None:
    """Snapshot and publish the status and industry lookup tables."""
    refresh.snapshot_lookups(_open_warehouse(args), *_read_lookup_sources(args))


def _bronze(args: argparse.Namespace) -> None:
    """Rebuild the typed record tables."""
    refresh.run_bronze(
        _open_warehouse(args), strict=args.strict, trim=not args.keep_padding
    )


def _silver(args: argparse.Namespace) -> None:
    """Rebuild the history tables and the 52-week table."""
    refresh.run_silver(_open_warehouse(args))


def _gold(args: argparse.Namespace) -> None:
    """Rebuild the dimensions, the fact table and the reports."""
    refresh.run_gold(_open_warehouse(args))


def _run(args: argparse.Namespace) -> None:
    """Ingest new files, snapshot the lookup tables and rebuild all three layers."""
    refresh.run_all(
        _open_warehouse(args),
        args.finwire,
        args.prices,
        args.batch_no,
        *_read_lookup_sources(args),
    )


def _merge(args: argparse.Namespace) -> None:
    """Incrementally update a separate pair of reports from the batches ingested since the last merge."""
    merge.merge_deliveries(_open_warehouse(args))


def _withdraw(args: argparse.Namespace) -> None:
    """Remove the given files of a batch from their landing table and rebuild all three layers."""
    warehouse = _open_warehouse(args)
    uploads = warehouse.spark.createDataFrame(
        [(name, args.batch_no) for name in args.files], ingest.UPLOAD
    )
    withdraw.withdraw_uploads(warehouse, {_FEEDS[args.feed]: uploads})


def _adjust(args: argparse.Namespace) -> None:
    """Publish the price history, split-adjusted to match the bars from this batch onward."""
    warehouse = _open_warehouse(args)
    bars = ingest.PRICES.table(warehouse).read()
    is_new = f"(batch_no >= {args.batch_no}) IS TRUE"
    refresh.adjust_for_splits(
        warehouse, bars.filter(f"NOT {is_new}"), bars.filter(is_new)
    )


def _reports(args: argparse.Namespace) -> None:
    """Show the two published reports."""
    reports = summaries.published_reports(_open_warehouse(args), args.layer)
    reports.orderBy("report", "fifty_two_week_high_rank").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _retired(args: argparse.Namespace) -> None:
    """Print the folders of unused snapshots and loads for a retention job to delete."""
    warehouse = _open_warehouse(args)
    for layer in (
        refresh.REFERENCE_LAYER,
        refresh.BRONZE_LAYER,
        refresh.SILVER_LAYER,
        refresh.GOLD_LAYER,
        refresh.ADJUSTED_LAYER,
        merge.MERGED_LAYER,
    ):
        for folder in warehouse.retired_folders(layer):
            print(folder)
    for feed in _FEEDS.values():
        for folder in feed.table(warehouse).retired_folders():
            print(folder)


def _list(_: argparse.Namespace) -> None:
    """Print the name and summary of every query."""
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run one query against an archive."""
    result = get_all_queries()[args.name](build_session(), args.archive)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapemart", description="Securities feeds to histories, facts and reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("ingest", _ingest, *_WAREHOUSE_OPTIONS, *_DELIVERY_OPTIONS)
    add_command("lookups", _lookups, *_WAREHOUSE_OPTIONS, *_LOOKUP_OPTIONS)
    add_command("bronze", _bronze, *_WAREHOUSE_OPTIONS, "strict", "keep-padding")
    add_command("silver", _silver, *_WAREHOUSE_OPTIONS)
    add_command("gold", _gold, *_WAREHOUSE_OPTIONS)
    add_command("run", _run, *_WAREHOUSE_OPTIONS, *_DELIVERY_OPTIONS, *_LOOKUP_OPTIONS)
    add_command("merge", _merge, *_WAREHOUSE_OPTIONS)
    add_command("withdraw", _withdraw, *_WAREHOUSE_OPTIONS, "feed", "batch-no", "files")
    add_command("adjust", _adjust, *_WAREHOUSE_OPTIONS, "batch-no")
    add_command("reports", _reports, *_WAREHOUSE_OPTIONS, "layer")
    add_command("retired", _retired, *_WAREHOUSE_OPTIONS)
    add_command("list", _list)
    add_command("query", _query, "archive", "output").add_argument(
        "name", choices=get_all_queries(), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On failure, the process exits with a traceback and a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tapemart").setLevel(logging.INFO)
    args.run(args)
