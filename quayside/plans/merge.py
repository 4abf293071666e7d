"""Jobs that modify the store: import, merge and cleanup. A merge rewrites only the affected month partitions."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif

from quayside.operators.conform import conform_facts
from quayside.operators.upsert import (
    latest_per_key,
    filter_newer_rows,
    filter_changed_release_rows,
    upsert_latest,
    upsert_newest,
    upsert_releases,
    with_merge_key,
)
from quayside.schemas import BATCH_ORDER, FACT_COLUMNS
from quayside.session import materialize
from quayside.settings import format_utc_timestamp
from quayside.sources.files import HadoopFileSystem
from quayside.sources.store import Warehouse, staged_batch_column
from quayside.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

Upsert = Callable[[DataFrame, DataFrame], DataFrame]


def import_store(store: VersionedTable, facts: DataFrame) -> None:
    """Overwrite the store with existing facts in any supported schema, deduplicated by key.

    Among duplicates, the last row by `batch_name` and `row_no` is kept; `as_batch_rows` adds these columns to a file's
    rows. Without them, the largest value is kept. Any batch merged later takes precedence over imported rows.
    """
    deduped = latest_per_key(
        _to_store_rows(store, conform_facts(facts)),
        *BATCH_ORDER,
        "value_cad",
        "country_name",
    )
    store.replace(deduped.select(*FACT_COLUMNS))


def merge_batches(
    store: VersionedTable, batches: DataFrame, upsert: Upsert = upsert_latest
) -> set[str]:
    """Upsert batch rows and return the affected months. No other month is read, and empty input writes nothing.

    The batches are read once and deduplicated by key before they are merged into the store.
    """
    return _rewrite_months(
        store,
        materialize(_deduplicate_rows(_to_store_rows(store, batches), upsert)),
        upsert,
    )


def merge_delivery(store: VersionedTable, batches: DataFrame) -> set[str]:
    """Upsert possibly late or redelivered batch rows with `upsert_newest` and return the changed months.

    A month with no newer rows is not rewritten. A stored row can take precedence only if its batch is no older
    than the oldest incoming batch. Usually no such row exists, which file statistics show without a scan.
    """
    deduped = materialize(
        _deduplicate_rows(_to_store_rows(store, batches), upsert_newest)
    )
    min_batch_by_month = dict(
        deduped.groupBy(store.partition_of_row())
        .agg(F.min(coalesce("batch_name", lit(""))))
        .collect()
    )
    possible_conflicts = store.read(min_batch_by_month).filter(
        col("batch_name") >= min(min_batch_by_month.values(), default="")
    )
    if possible_conflicts.isEmpty():
        return _rewrite_months(store, deduped, upsert_newest, set(min_batch_by_month))
    return _rewrite_months(
        store,
        materialize(filter_newer_rows(possible_conflicts, deduped)),
        upsert_newest,
    )


def merge_releases(store: VersionedTable, releases: DataFrame) -> set[str]:
    """Upsert batch rows that have an `archive_year` and return the changed months.

    A release restates its whole year, mostly with unchanged values. Unchanged rows are skipped:
    the stored row keeps its original batch name, and a month with no changes is not rewritten.

    Keys are unique within a staged release, so there are no hot keys to deduplicate before shuffling. One shuffle
    covers deduplication and the comparison with the store, and a second covers upserting and writing the changes.
    """
    releases = _to_store_rows(store, releases)
    incoming = _deduplicate_rows(
        with_merge_key(releases).repartition("key_order"), upsert_releases
    )
    if store.exists():
        incoming = filter_changed_release_rows(
            store.read(store.partitions_of(releases)), incoming
        )
    changes = materialize(incoming.select(releases.columns))
    return _rewrite_months(
        store.without_rebalance(), changes, partial(upsert_releases, by_range=True)
    )


def merge_staged(warehouse: Warehouse, now: datetime) -> set[str]:
    """Upsert the batches staged since the last merge. If two archive years share a key, the later year wins.

    A checkpoint of merged batch versions prevents an old batch from being reapplied and undoing later corrections.
    It is written last, so a failure just before that only causes this merge to be repeated.
    """
    fs = HadoopFileSystem(warehouse.spark)
    checkpoint_path = warehouse.merge_receipt
    merged = fs.read_record(checkpoint_path)
    staged = warehouse.staging.versions()
    pending = warehouse.staging.read(
        [batch for batch, version in staged.items() if merged.get(batch) != version]
    )
    order_cols = {
        "batch_name": concat_ws(
            "_", lit(format_utc_timestamp(now)), staged_batch_column()
        ),
        "row_no": lit(0),
    }
    changed_months = merge_releases(warehouse.store, pending.withColumns(order_cols))
    fs.write_record(checkpoint_path, staged)
    return changed_months


def remove_superseded_data(store: VersionedTable) -> list[str]:
    """Delete the data that this run wrote and has since superseded. The store's current rows are unaffected.

    Superseded directories from earlier runs are not deleted, only returned for a retention policy to handle.
    """
    store.drop_own_superseded()
    return store.superseded_folders()


def _deduplicate_rows(df: DataFrame, upsert: Upsert) -> DataFrame:
    return upsert(df.limit(0), df)


def _rewrite_months(
    store: VersionedTable, df: DataFrame, upsert: Upsert, months: set[str] | None = None
) -> set[str]:
    if months := months or store.partitions_of(df):
        store.replace(upsert(store.read(months), df), months)
    log.info("Merged batches for %d month(s) into %s", len(months), store.path)
    return months


def _to_store_rows(store: VersionedTable, df: DataFrame) -> DataFrame:
    """Conform rows to the store schema. Empty dates become null because partition paths cannot distinguish the two."""
    return store.typed(df).withColumn("date", nullif("date", lit("")))
