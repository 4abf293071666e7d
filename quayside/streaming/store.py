"""Streaming jobs that upsert batch files into the store, refresh reports and maintain an ingestion ledger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    regexp_replace,
)

from quayside.functions.money import sum_dollars
from quayside.operators.conform import conform_facts
from quayside.operators.revisions import run_day
from quayside.plans.merge import merge_delivery
from quayside.plans.publish import MonthlyRollup, publish_dataset
from quayside.session import materialize
from quayside.sources.store import Warehouse
from quayside.sources.versioned import VersionedTable
from quayside.streaming.runner import run_available_now

SEEN_ROWS_SCHEMA = "batch_name string, row_no bigint, date string, value_cad bigint, landed_at timestamp, copies bigint"
LEDGER_SCHEMA = (
    "batch_name string, delivered_rows bigint, distinct_rows bigint, first_date string, last_date string, "
    "value_cad bigint, landed_at timestamp, is_late boolean"
)


def follow_batches(
    stream_df: DataFrame,
    store: VersionedTable,
    job_dir: str,
    after_merge: Callable[[], None] | None = None,
) -> None:
    """Upsert a stream of batch rows, calling `after_merge` after each micro-batch, including retries.

    Stored rows track their source batch, so a late or duplicate batch never reverts or overwrites a newer one.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_delivery(store, conform_facts(batch_df))
        if after_merge:
            after_merge()

    run_available_now(stream_df, job_dir, process_batch)


def update_report(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_dir: str,
    name: str,
    build_report: Callable[[DataFrame], DataFrame],
    dimensions: tuple[str, ...] = (),
) -> None:
    """Upsert a stream of batch rows and republish one report after each micro-batch.

    `build_report` receives a rollup by `dimensions`. Only the months that changed in the store are
    reaggregated, regardless of which job changed them. A run with no new data also republishes the report.
    """
    rollup = MonthlyRollup(warehouse.store, f"{job_dir}/rollup", dimensions)
    is_published = False

    def republish() -> None:
        nonlocal is_published
        publish_dataset(build_report(rollup.refresh()), warehouse.site_dir, name)
        is_published = True

    follow_batches(stream_df, warehouse.store, job_dir, republish)
    if not is_published:
        republish()


def update_batch_ledger(stream_df: DataFrame, job_dir: str) -> DataFrame:
    """Update and return the ledger, with one row per source batch showing duplicates and late arrivals.

    Duplicates can arrive arbitrarily late, so every row seen is retained in a state table partitioned
    by run day. Each micro-batch rewrites only the partitions it touches.
    """
    spark = stream_df.sparkSession
    partition_col = regexp_replace(run_day(), r"[^\w-]", "_")
    seen_table = VersionedTable(
        spark, f"{job_dir}/seen", SEEN_ROWS_SCHEMA, partition_col
    )
    ledger = VersionedTable(spark, f"{job_dir}/ledger", LEDGER_SCHEMA)
    dedup_keys = ("batch_name", "row_no", "date", "value_cad")

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*dedup_keys).agg(
            F.min("landed_at").alias("landed_at"), F.sum("copies").alias("copies")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = seen_table.fold(
            materialize(count_copies(batch_df.withColumn("copies", lit(1)))),
            count_copies,
            batch_id,
        )
        unchanged_df = ledger.read().filter(~partition_col.isin(days)).drop("is_late")
        ledger.replace(
            _flag_late_batches(
                unchanged_df.unionByName(_aggregate_batch_totals(seen_table.read(days)))
            )
        )

    run_available_now(stream_df, job_dir, process_batch)
    return ledger.read()


def _aggregate_batch_totals(seen_df: DataFrame) -> DataFrame:
    return seen_df.groupBy("batch_name").agg(
        F.sum("copies").alias("delivered_rows"),
        count("*").alias("distinct_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        sum_dollars().alias("value_cad"),
        F.min("landed_at").alias("landed_at"),
    )


def _flag_late_batches(batches_df: DataFrame) -> DataFrame:
    """Flag batches that arrived after a batch with a later run day. The window sorts only one row per day."""
    dated_df = batches_df.select("*", run_day())
    later_days_window = Window.orderBy(desc("run_day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days_df = dated_df.groupBy("run_day").agg(
        F.min(F.min("landed_at")).over(later_days_window).alias("overtaken_at")
    )
    is_late = coalesce(col("overtaken_at") < col("landed_at"), lit(False))
    return dated_df.join(broadcast(days_df), "run_day").withColumn("is_late", is_late)
