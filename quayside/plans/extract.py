"""Extract job: load the publisher's feeds, zipped or unpacked, into staged batches of facts."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.operators.coverage import years_to_refresh
from quayside.operators.ingest import lines_to_facts
from quayside.operators.labels import build_country_lookup
from quayside.operators.reconcile import (
    monthly_gaps,
    national_totals,
    overall_gaps,
    store_gaps,
)
from quayside.plans.feeds import Feeds, FeedSource
from quayside.schemas import NATIONAL_FEEDS
from quayside.session import advisory_partition_bytes, run_concurrently, materialize
from quayside.settings import Settings
from quayside.sources.exports import write_csv
from quayside.sources.store import Warehouse, staged_batch_names

log = logging.getLogger(__name__)

# Estimated Spark row size of a line: one word for the null bitmap, one per field (seven), and three short strings.
LINE_BYTES = 88


@dataclass(frozen=True)
class Extraction:
    """The archive years that a run staged, and those it skipped because imports or total exports were missing."""

    staged_years: list[int]
    skipped_years: list[int]


def get_years_to_load(store: DataFrame | None, settings: Settings) -> list[int]:
    """Return the archive years to load in ascending order, or all years on an initial load or full reprocess."""
    if store is None or settings.reprocess_all:
        return list(range(settings.first_year, settings.now.year + 1))
    refresh_years = years_to_refresh(store, settings.first_year, settings.now.year)
    return sorted(row.trade_year for row in refresh_years.collect())


def extract(
    source: FeedSource, warehouse: Warehouse, years: Collection[int] | None = None
) -> Extraction:
    """Stage and reconcile the given archive years (default: all). Other staged years and the store are unchanged."""
    feeds = source(warehouse, years)
    extraction = plan_extraction(feeds, years)
    usable_feeds = feeds.of_years(extraction.staged_years)
    run_concurrently(
        warehouse.spark,
        lambda: stage_batches(usable_feeds, warehouse, extraction.staged_years),
        lambda: reconcile(
            usable_feeds.lines,
            usable_feeds.controls,
            f"{warehouse.audit_dir}/reconciliation.csv",
        ),
    )
    return extraction


def plan_extraction(feeds: Feeds, years: Collection[int] | None) -> Extraction:
    """Decide which years to stage and which to skip.

    Imports and total exports are required. A year without domestic exports is staged with its exports unsplit.
    """
    delivered = {
        (row.archive_year, row.feed) for row in feeds.releases.distinct().collect()
    }
    extraction = Extraction([], [])
    for year in sorted({year for year, _ in delivered} if years is None else years):
        if missing_feeds := [
            feed.name for feed in NATIONAL_FEEDS if (year, feed.name) not in delivered
        ]:
            log.warning(
                "Skipping archive year %d: no usable %s feed",
                year,
                " or ".join(missing_feeds),
            )
            extraction.skipped_years.append(year)
        else:
            extraction.staged_years.append(year)
    return extraction


def stage_batches(feeds: Feeds, warehouse: Warehouse, years: Collection[int]) -> None:
    """Overwrite the staged batches for the years in `feeds`.

    A batch identical to its staged version keeps its files and is only requeued for merging.
    """
    staging = warehouse.staging.without_rebalance()
    batch_names = set(staged_batch_names(years))
    facts = lines_to_facts(
        _range_partition_lines(feeds.lines), build_country_lookup(feeds.country_lines)
    )
    unchanged = set()
    if batch_names & staging.versions().keys():
        facts = materialize(facts)
        unchanged = staging.repeated_partitions(facts, batch_names)
        facts = facts.filter(~staging.partition_of_row().isin(unchanged))
    if changed := batch_names - unchanged:
        staging.replace(facts, changed)
    warehouse.requeue(unchanged)


def _range_partition_lines(lines: DataFrame) -> DataFrame:
    """Range-partition lines evenly so that one shuffle serves both the fact aggregation and the batch write.

    Lines are already aggregated by chapter, so even a high-volume partner has few rows per month.
    """
    num_partitions = 1 + lines.count() * LINE_BYTES // advisory_partition_bytes(
        lines.sparkSession
    )
    return lines.repartitionByRange(
        num_partitions, "archive_year", "ym", "country_code"
    )


def reconcile(lines: DataFrame, controls: DataFrame, path: str) -> DataFrame:
    """Write and return the monthly reconciliation, and log each flow's discrepancy. Discrepancies never fail a run."""
    totals = materialize(national_totals(lines, controls))
    report = monthly_gaps(totals)
    write_csv(report.orderBy("trade_type", "date", "archive_year"), path)
    if log.isEnabledFor(logging.INFO):
        for row in overall_gaps(totals).collect():
            log.info("Reconciliation: %s", row.asDict())
    return report


def reconcile_store(warehouse: Warehouse, controls: DataFrame) -> DataFrame:
    """Write and return the discrepancies between the store and the publisher's current control totals."""
    report = materialize(store_gaps(warehouse.facts(), controls))
    write_csv(
        report.orderBy("trade_type", "date"),
        f"{warehouse.audit_dir}/store_reconciliation.csv",
    )
    return report
