"""Command-line interface: `python -m quayside <job> --warehouse <folder> ...`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from quayside.plans import (
    extract,
    forecast,
    merge,
    monitor,
    publish,
    retention,
    summary,
    update,
)
from quayside.plans.feeds import FeedSource, parquet_feed_source, zip_feed_source
from quayside.queries.catalog import discover_queries
from quayside.schemas import NATIONAL_FEEDS, TABLE_SCHEMAS
from quayside.session import get_session
from quayside.settings import ForecastSettings, Settings
from quayside.sources.archives import archive_lines
from quayside.sources.batches import read_batch_folder, read_batches
from quayside.sources.exports import write_csv
from quayside.sources.names import LabelLookups
from quayside.sources.store import Warehouse, read_store
from quayside.sources.tables import read_lines
from quayside.streaming.feeds import follow_archives
from quayside.streaming.runner import stream_table
from quayside.streaming.store import follow_batches

OPTIONS = {
    "--store": {
        "help": "read this Parquet file or folder instead of the warehouse's store"
    },
    "--names": {
        "help": "folder with hs_names.parquet and province_names.parquet (default: built-in labels)"
    },
    "--batches": {
        "help": "folder of Parquet batch files of any schema (default: the newly staged batches)"
    },
    "--parquet": {
        "required": True,
        "help": "Parquet file or folder of facts, in any accepted schema",
    },
    "--controls": {
        "required": True,
        "help": "Parquet table of the publisher's totals by month, flow and chapter",
    },
    "--old-site": {
        "required": True,
        "help": "a copy of the site folder as it was published earlier",
    },
    "--output": {
        "required": True,
        "help": "folder for the result; it must not exist yet",
    },
    "--kept": {"required": True, "help": "the folder that keep-forecasts wrote"},
    "--jobs": {
        "nargs": "*",
        "default": [],
        "help": "folders of streaming jobs that lie outside the warehouse",
    },
    "--inbox": {"required": True, "help": "folder in which files land"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run's date and time (default: now, in UTC)",
    },
    "--first-year": {
        "type": int,
        "help": f"first year of the history (default: {Settings.first_year})",
    },
    "--reprocess-all": {
        "action": "store_true",
        "help": "load every year, whatever the store holds",
    },
    "--top-n": {
        "type": int,
        "help": f"members of the top series (default: {Settings.top_n})",
    },
    "--partner": {
        "help": f"code of the partner to forecast (default: {Settings.partner})"
    },
    "--horizon": {
        "type": int,
        "help": f"months to forecast (default: {ForecastSettings.horizon})",
    },
    "--name-partners": {
        "action": "store_true",
        "help": "give the partner's name in a forecast, not its code",
    },
    "--all-partners": {
        "action": "store_true",
        "help": "write a document for every partner",
    },
}
LOAD_OPTIONS = ("--now", "--first-year", "--reprocess-all")
FORECAST_OPTIONS = ("--partner", "--horizon", "--name-partners")


def run_update(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Load the pending years, then publish the reports and the forecast."""
    update.run_monthly_update(
        _get_feed_source(args),
        warehouse,
        _load_names(args, warehouse),
        _build_settings(args),
    )


def run_extract(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Stage and reconcile the pending years without modifying the store."""
    extract.extract(
        _get_feed_source(args),
        warehouse,
        extract.get_years_to_load(_load_store(args, warehouse), _build_settings(args)),
    )


def run_backfill(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Backfill the years whose stored exports have no province."""
    update.backfill_provinces(_get_feed_source(args), warehouse, _build_settings(args))


def run_merge(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Upsert batches into the store; the last write wins."""
    if args.batches:
        merge.merge_batches(
            warehouse.store, read_batch_folder(warehouse.spark, args.batches)
        )
    else:
        merge.merge_staged(warehouse, _build_settings(args).now)


def run_import(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Initialise a store from existing facts, deduplicating by key and keeping the last row."""
    if warehouse.store.exists():
        raise SystemExit(
            f"There is a store at {warehouse.store.path} already; use merge to add to it."
        )
    merge.import_store(warehouse.store, read_batches(warehouse.spark, [args.parquet]))


def run_reports(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Publish the ten report datasets as JSON and CSV."""
    publish.publish_reports(
        _load_store(args, warehouse),
        _load_names(args, warehouse),
        warehouse.site_dir,
        _build_settings(args),
    )


def run_publish(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Incrementally publish the ten report datasets and the forecast, reading only months changed since the last run."""
    summary.publish_site(warehouse, _load_names(args, warehouse), _build_settings(args))


def run_snapshots(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Publish the two province snapshot datasets, reading only the latest twelve months."""
    publish.publish_snapshots(
        _load_store(args, warehouse),
        _load_names(args, warehouse),
        warehouse.site_dir,
        _build_settings(args),
    )


def run_changes(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Write the records that were added, revised or removed since an earlier publication, as Parquet."""
    monitor.diff_publications(
        warehouse.spark, args.old_site, warehouse.site_dir
    ).write.parquet(args.output)


def run_products(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Publish the chapter summary and the top 100 products as JSON and CSV."""
    reader = archive_lines if args.archives else read_lines
    lines = reader(warehouse.spark, args.archives or args.feeds, NATIONAL_FEEDS)
    publish.publish_product_reports(
        warehouse.facts(), lines, _load_names(args, warehouse).hs, warehouse.site_dir
    )


def run_reconcile(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Reconcile the store against the publisher's current control totals and write the discrepancies as CSV."""
    control_totals = warehouse.spark.read.schema(
        TABLE_SCHEMAS["store_controls"]
    ).parquet(args.controls)
    extract.reconcile_store(warehouse, control_totals)


def run_superseded(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """List the folders that tables, streams and forecasts no longer use, for a retention policy to remove."""
    for root in (args.warehouse, *args.jobs):
        for folder in retention.find_superseded_folders(warehouse.spark, root):
            print(folder)


def run_growth(_: argparse.Namespace, warehouse: Warehouse) -> None:
    """Write the number of rows and bytes that each merge added to the store directory, as CSV."""
    write_csv(
        retention.growth(warehouse.store).orderBy("commit_no"),
        f"{warehouse.audit_dir}/store_growth.csv",
    )


def run_forecast(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Publish the forecast for one partner or for all partners."""
    job = (
        forecast.publish_all_forecasts
        if args.all_partners
        else forecast.publish_forecast
    )
    job(_load_store(args, warehouse), warehouse.site_dir, _build_settings(args))


def run_keep_forecasts(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Save every partner's forecasts as Parquet, to be scored once actuals are available."""
    monitor.keep_forecasts(
        warehouse.facts(), args.output, _build_settings(args).forecast
    )


def run_score_forecasts(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Score saved forecasts against the store's current actuals and write the errors as Parquet."""
    monitor.score_forecasts(
        warehouse.spark.read.parquet(args.kept), warehouse.facts()
    ).write.parquet(args.output)


def run_follow_batches(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Upsert the batch files that landed under INBOX/staged_facts since the last run."""
    batches = stream_table(warehouse.spark, args.inbox, "staged_facts")
    follow_batches(batches, warehouse.store, f"{args.warehouse}/streams/batches")


def run_follow_archives(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Stage the ZIP archives that landed since the last run."""
    follow_archives(args.inbox, warehouse, f"{args.warehouse}/streams/archives")


def list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


def run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of input tables and write its result as Parquet."""
    discover_queries()[args.name](get_session(), args.tables).write.parquet(args.output)


JOBS = {
    "update": (run_update, (*LOAD_OPTIONS, "--names", "--top-n", *FORECAST_OPTIONS)),
    "extract": (run_extract, (*LOAD_OPTIONS, "--store")),
    "backfill": (run_backfill, ("--now",)),
    "merge": (run_merge, ("--batches", "--now")),
    "import": (run_import, ("--parquet",)),
    "reports": (run_reports, ("--store", "--names", "--now", "--top-n")),
    "publish": (run_publish, ("--names", "--now", "--top-n", *FORECAST_OPTIONS)),
    "snapshots": (run_snapshots, ("--store", "--names")),
    "changes": (run_changes, ("--old-site", "--output")),
    "products": (run_products, ("--names",)),
    "reconcile": (run_reconcile, ("--controls",)),
    "superseded": (run_superseded, ("--jobs",)),
    "growth": (run_growth, ()),
    "forecast": (
        run_forecast,
        ("--store", "--now", *FORECAST_OPTIONS, "--all-partners"),
    ),
    "keep-forecasts": (run_keep_forecasts, ("--horizon", "--output")),
    "score-forecasts": (run_score_forecasts, ("--kept", "--output")),
    "follow-batches": (run_follow_batches, ("--inbox",)),
    "follow-archives": (run_follow_archives, ("--inbox",)),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Merchandise-trade statistics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (run, options) in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        job_parser.set_defaults(run=partial(_run_with_warehouse, run))
        job_parser.add_argument(
            "--warehouse",
            required=True,
            help="folder for the store, staging, audits and site",
        )
        if run in (run_update, run_extract, run_backfill, run_products):
            source_group = job_parser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--archives", help="folder of landed ZIP archives"
            )
            source_group.add_argument(
                "--feeds", help="folder of feed tables in Parquet"
            )
        for option in options:
            job_parser.add_argument(option, **OPTIONS[option])

    subparsers.add_parser("queries", help=list_queries.__doc__).set_defaults(
        run=list_queries
    )
    query_parser = subparsers.add_parser(
        "query", help=run_query.__doc__, description=run_query.__doc__
    )
    query_parser.set_defaults(run=run_query)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that `queries` lists",
    )
    query_parser.add_argument(
        "--tables",
        required=True,
        help="folder with one <table>.parquet per input table",
    )
    query_parser.add_argument("--output", **OPTIONS["--output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    args.run(args)


def _run_with_warehouse(
    run: Callable[[argparse.Namespace, Warehouse], None], args: argparse.Namespace
) -> None:
    run(args, Warehouse.at(get_session(), args.warehouse))


def _build_settings(args: argparse.Namespace) -> Settings:
    def get_overrides(settings_cls: type) -> dict:
        values = {
            field.name: getattr(args, field.name, None)
            for field in fields(settings_cls)
        }
        return {name: value for name, value in values.items() if value is not None}

    return Settings(
        **get_overrides(Settings),
        forecast=ForecastSettings(**get_overrides(ForecastSettings)),
    )


def _get_feed_source(args: argparse.Namespace) -> FeedSource:
    return (
        zip_feed_source(args.archives)
        if args.archives
        else parquet_feed_source(args.feeds)
    )


def _load_store(args: argparse.Namespace, warehouse: Warehouse) -> DataFrame | None:
    return read_store(warehouse.spark, args.store or warehouse.store.path)


def _load_names(args: argparse.Namespace, warehouse: Warehouse) -> LabelLookups:
    return (
        LabelLookups.read(warehouse.spark, args.names)
        if args.names
        else LabelLookups.default(warehouse.spark)
    )
