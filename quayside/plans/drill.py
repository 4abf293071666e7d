"""Recovery drill: inject failures at the two most critical points of a store refresh and retry after each."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from quayside.plans.feeds import FeedSource
from quayside.plans.update import refresh_store
from quayside.settings import Settings
from quayside.sources.store import Warehouse
from quayside.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class InjectedFailure(Exception):
    """Raised by the drill to simulate a job failure."""


class PartialCommitTable(VersionedTable):
    """A table that commits half of the given partitions, then fails the job."""

    def replace(
        self, df: DataFrame, partitions: Collection[str], delivery: int | None = None
    ) -> None:
        subset = sorted(partitions)[::2]
        super().replace(df.filter(self.partition_of_row().isin(subset)), subset)
        raise InjectedFailure(
            f"after staging {len(subset)} of {len(partitions)} batches"
        )


class PartialWriteTable(VersionedTable):
    """A table that writes half of the given partitions, then fails before committing, leaving orphan files."""

    def replace(
        self, df: DataFrame, partitions: Collection[str], delivery: int | None = None
    ) -> None:
        subset = sorted(partitions)[::2]
        self._write(df.filter(self.partition_of_row().isin(subset)))
        raise InjectedFailure(
            f"after writing {len(subset)} of {len(partitions)} months of the store"
        )


def run_recovery_drill(
    source: FeedSource, warehouse: Warehouse, settings: Settings
) -> list[str]:
    """Refresh the store in three attempts, injecting failures into the first two, and return the failure messages."""
    failures = []
    for attempt_warehouse in (
        replace(warehouse, staging=PartialCommitTable(**vars(warehouse.staging))),
        replace(warehouse, store=PartialWriteTable(**vars(warehouse.store))),
        warehouse,
    ):
        try:
            refresh_store(source, attempt_warehouse, settings)
        except InjectedFailure as exc:
            log.warning("The drill stopped the update %s; starting it again", exc)
            failures.append(str(exc))
    return failures
