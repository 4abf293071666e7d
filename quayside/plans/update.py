"""Monthly update job: plan, ingest, reconcile, merge, then publish reports and the forecast.

To recover from a failure, rerun the job. The store is updated in one atomic commit, so a retry before that
commit plans the same years as the failed run. A retry after it reloads only the years that every run loads.
That reload is idempotent, because an older release never overwrites rows from a newer one.
"""

from __future__ import annotations

from collections.abc import Collection

from quayside.operators.coverage import years_missing_province
from quayside.plans.extract import Extraction, get_years_to_load, extract
from quayside.plans.feeds import FeedSource
from quayside.plans.merge import merge_staged
from quayside.plans.summary import product_sums, publish_site
from quayside.settings import Settings
from quayside.sources.names import LabelLookups
from quayside.sources.store import Warehouse


def run_monthly_update(
    source: FeedSource, warehouse: Warehouse, lookups: LabelLookups, settings: Settings
) -> Extraction:
    """Refresh the store and publish all outputs. The first run loads all years.

    Later runs scan only the months that they reload or that another job has changed, and use the rollups for the rest.
    """
    extraction = refresh_store(source, warehouse, settings)
    publish_site(warehouse, lookups, settings)
    return extraction


def refresh_store(
    source: FeedSource, warehouse: Warehouse, settings: Settings
) -> Extraction:
    """Load the years that need refreshing, or all years if `settings.reprocess_all` is set."""
    return load_years(
        source,
        warehouse,
        get_years_to_load(product_sums(warehouse).read(), settings),
        settings,
    )


def backfill_provinces(
    source: FeedSource, warehouse: Warehouse, settings: Settings
) -> list[int]:
    """Reload and return the years whose stored exports have no province breakdown."""
    years = sorted(
        row.trade_year
        for row in years_missing_province(product_sums(warehouse).read()).collect()
    )
    load_years(source, warehouse, years, settings)
    return years


def load_years(
    source: FeedSource, warehouse: Warehouse, years: Collection[int], settings: Settings
) -> Extraction:
    """Stage and reconcile the given archive years, then merge all pending batches into the store."""
    extraction = extract(source, warehouse, years)
    merge_staged(warehouse, settings.now)
    return extraction
