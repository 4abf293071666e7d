"""Streaming jobs that replay the input tables as incremental file deliveries.

Each job stops after every delivery and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import reports
from quayside.plans.publish import read_dataset
from quayside.queries import sql
from quayside.queries.common import (
    empty_warehouse,
    province_names,
    create_seeded_warehouse,
)
from quayside.queries.ingest import (
    COUNTRY_LOOKUP_SQL,
    EXPORT_RESIDUAL_SPLIT_SQL,
    country_lookup,
)
from quayside.queries.jobs import MONTHLY_SCHEMA
from quayside.queries.quality import RECONCILE_MONTHLY_SQL
from quayside.queries.reports import monthly_sql, province_snapshot_sql
from quayside.schemas import DOMESTIC_EXPORTS, IMPORTS, NATIONAL_FEEDS, TOTAL_EXPORTS
from quayside.session import work_folder
from quayside.sources.tables import read_table
from quayside.streaming.feeds import (
    follow_archives,
    update_reconciliation_gaps,
    update_import_totals,
    update_reexport_residuals,
)
from quayside.streaming.replay import replay_archives, replay_tables
from quayside.streaming.runner import stream_lines, stream_table
from quayside.streaming.store import follow_batches, update_batch_ledger, update_report

SNAPSHOT_SCHEMA = (
    "code string, imports bigint, exports bigint, name string, total bigint, period_start string, "
    "period_end string"
)


def _simulate_deliveries(
    spark: SparkSession, data_dir: str, *tables: str
) -> Iterator[str]:
    """Replay the tables into a landing directory, yielding its path after each delivery."""
    landing_dir = work_folder(spark, "inbox")
    for _ in replay_tables(
        spark, {name: read_table(spark, data_dir, name) for name in tables}, landing_dir
    ):
        yield landing_dir


def _simulate_batch_deliveries(
    spark: SparkSession, data_dir: str
) -> Iterator[DataFrame]:
    for landing_dir in _simulate_deliveries(spark, data_dir, "staged_facts"):
        yield stream_table(spark, landing_dir, "staged_facts")


STREAM_STORE_REFRESH_SQL = sql.MERGED_STORE


def stream_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming batch files into a copy of the store, rerun with no new files and return the result."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    job_dir = work_folder(spark, "stream")
    for batches in _simulate_batch_deliveries(spark, data_dir):
        follow_batches(batches, warehouse.store, job_dir)
    follow_batches(batches, warehouse.store, job_dir)
    return warehouse.facts()


STREAM_MONTHLY_REPORT_SQL = monthly_sql(f"({sql.MERGED_STORE})")


def stream_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the national monthly report as revisions arrive and return the final version."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    job_dir = work_folder(spark, "stream")
    for batches in _simulate_batch_deliveries(spark, data_dir):
        update_report(batches, warehouse, job_dir, "monthly", reports.monthly)
    return read_dataset(spark, warehouse.site_dir, "monthly", MONTHLY_SCHEMA)


STREAM_PROVINCE_SNAPSHOT_SQL = province_snapshot_sql(f"({sql.MERGED_STORE})")


def stream_province_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the rolling 12-month province snapshot as batches arrive and return the final version."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    job_dir = work_folder(spark, "stream")
    build_snapshot = partial(
        reports.provinces, province_names=province_names(spark, data_dir)
    )
    for batches in _simulate_batch_deliveries(spark, data_dir):
        update_report(
            batches, warehouse, job_dir, "provinces", build_snapshot, ("province",)
        )
    return read_dataset(spark, warehouse.site_dir, "provinces", SNAPSHOT_SCHEMA)


STREAM_BATCH_LEDGER_SQL = f"""
    WITH batches AS (
        SELECT batch_name, sum(copies)::BIGINT AS delivered_rows, count(*) AS distinct_rows,
               min(date) AS first_date, max(date) AS last_date, {sql.VALUE_SUM} AS value_cad, min(landed) AS landed
        FROM (SELECT batch_name, row_no, date, value_cad, min(landed_at) AS landed, count(*) AS copies
              FROM staged_facts GROUP BY ALL)
        GROUP BY batch_name)
    SELECT * EXCLUDE (landed),
           EXISTS (FROM batches later WHERE later.batch_name[:10] > b.batch_name[:10] AND later.landed < b.landed)
               AS is_late
    FROM batches b"""


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ledger of received batches, tracking redelivered rows and late arrivals."""
    job_dir = work_folder(spark, "stream")
    for batches in _simulate_batch_deliveries(spark, data_dir):
        ledger = update_batch_ledger(batches, job_dir)
    return ledger.drop("landed_at")


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ZIP archives as they arrive and return the staged batches."""
    warehouse = empty_warehouse(spark)
    job_dir = work_folder(spark, "stream")
    landing_dir = work_folder(spark, "inbox")
    for _ in replay_archives(
        read_table(spark, data_dir, "trade_archives"), landing_dir
    ):
        follow_archives(landing_dir, warehouse, job_dir)
    return warehouse.staging.read()


STREAM_IMPORT_ROLLUP_SQL = f"""
    SELECT archive_year, date, hs2, country_code, {sql.NAME_OR_OTHER} AS country_name,
           {sql.CLEAN_PROVINCE} AS province, count(*) AS line_count, {sql.VALUE_SUM} AS value_cad
    FROM {sql.IMPORT_LINES} LEFT JOIN ({COUNTRY_LOOKUP_SQL}) USING (archive_year, country_code)
    GROUP BY ALL"""


def stream_import_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming import lines into monthly facts with partner names, including all late-arriving data."""
    job_dir = work_folder(spark, "stream")
    countries = country_lookup(spark, data_dir)
    for landing_dir in _simulate_deliveries(spark, data_dir, IMPORTS.table):
        import_totals = update_import_totals(
            stream_lines(spark, landing_dir, [IMPORTS]), countries, job_dir
        )
    return import_totals


STREAM_EXPORT_RESIDUAL_SQL = f"""
    SELECT archive_year, date, hs2, country_code, {sql.VALUE_SUM} AS total_exports,
           sum(if(is_residual, 0, value_cad))::BIGINT AS domestic_exports,
           sum(if(is_residual, value_cad, 0))::BIGINT AS residual
    FROM ({EXPORT_RESIDUAL_SPLIT_SQL}) GROUP BY ALL HAVING bool_or(is_residual)"""


def stream_export_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update re-export residuals as the total and domestic export feeds arrive independently."""
    job_dir = work_folder(spark, "stream")
    feeds = [TOTAL_EXPORTS, DOMESTIC_EXPORTS]
    for landing_dir in _simulate_deliveries(
        spark, data_dir, *(feed.table for feed in feeds)
    ):
        residuals = update_reexport_residuals(
            stream_lines(spark, landing_dir, feeds), job_dir
        )
    return residuals


STREAM_RECONCILIATION_ALERTS_SQL = (
    f"SELECT * EXCLUDE (gap_pct) FROM ({RECONCILE_MONTHLY_SQL}) WHERE gap_cad <> 0"
)


def stream_reconciliation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track months whose detail and control totals differ, clearing each alert once they reconcile."""
    job_dir = work_folder(spark, "stream")
    for landing_dir in _simulate_deliveries(
        spark, data_dir, "control_lines", *(feed.table for feed in NATIONAL_FEEDS)
    ):
        lines = stream_lines(spark, landing_dir, NATIONAL_FEEDS)
        controls = stream_table(spark, landing_dir, "control_lines")
        gaps = update_reconciliation_gaps(lines, controls, job_dir)
    return gaps
