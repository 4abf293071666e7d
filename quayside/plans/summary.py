"""Monthly rollups persisted alongside the store so that planning and publishing avoid a full scan.

All published metrics, and the selection of years to load, derive from monthly totals by partner or by province
and chapter. These take a few thousand rows per month regardless of the number of facts. Refreshes are incremental:
only months that any job has overwritten since the last refresh are recomputed. The rollups contain only derived
data, so the next run rebuilds them if their folder is missing.
"""

from __future__ import annotations

import logging

from quayside.plans.forecast import publish_forecast
from quayside.plans.publish import MonthlyRollup, publish_rollups
from quayside.session import run_concurrently
from quayside.settings import Settings
from quayside.sources.names import LabelLookups
from quayside.sources.store import Warehouse

log = logging.getLogger(__name__)


def partner_sums(warehouse: Warehouse) -> MonthlyRollup:
    """Return the monthly rollup by partner name (the report key) and country code (the forecast key)."""
    return MonthlyRollup(
        warehouse.store,
        f"{warehouse.summary_dir}/partners",
        ("country_code", "partner"),
    )


def product_sums(warehouse: Warehouse) -> MonthlyRollup:
    """Return the monthly rollup by province and chapter.

    It also shows which months are stored and whether exports have a province breakdown.
    """
    return MonthlyRollup(
        warehouse.store, f"{warehouse.summary_dir}/products", ("province", "hs2")
    )


def publish_site(
    warehouse: Warehouse, lookups: LabelLookups, settings: Settings
) -> None:
    """Publish the ten datasets and the forecast, scanning only the months that changed since the last refresh.

    The output is identical to running `publish_reports` and `publish_forecast` on the full store.
    """
    if not warehouse.store.exists():
        log.warning("There is no store, so nothing is published")
        return
    spark = warehouse.spark
    site_dir = warehouse.site_dir
    partners_df, products_df = run_concurrently(
        spark, partner_sums(warehouse).refresh, product_sums(warehouse).refresh
    )
    run_concurrently(
        spark,
        lambda: publish_rollups(partners_df, products_df, lookups, site_dir, settings),
        lambda: publish_forecast(
            partners_df.withColumnRenamed("partner", "country_name"), site_dir, settings
        ),
    )
