"""Data quality queries that reconcile the feeds against the publisher's control totals and each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import reconcile
from quayside.operators.ingest import (
    lines_to_facts,
    split_exports,
    aggregate_lines_by_chapter,
)
from quayside.plans import extract
from quayside.plans.feeds import read_parquet_feeds
from quayside.plans.merge import merge_batches
from quayside.queries import sql
from quayside.queries.common import staged, create_seeded_warehouse
from quayside.queries.ingest import (
    COUNTRY_LOOKUP_SQL,
    EXPORT_RESIDUAL_SPLIT_SQL,
    INGEST_FEEDS_SQL,
    country_lookup,
)
from quayside.schemas import DOMESTIC_EXPORTS, IMPORTS, NATIONAL_FEEDS, TOTAL_EXPORTS
from quayside.session import materialize, work_folder
from quayside.sources.tables import read_lines, read_table

GAP_COLUMNS = """
    ref_total - detail_total AS gap_cad,
    round_even((ref_total - detail_total)::DOUBLE * 10000 / if(ref_total = 0, 1, ref_total), 0) / 100 AS gap_pct"""
MONTHLY_DETAIL_AND_CONTROL = f"""
    (SELECT archive_year, trade_type, date, {sql.VALUE_SUM} AS detail FROM {sql.NATIONAL_LINES} GROUP BY ALL)
    FULL JOIN (
        SELECT archive_year, trade_type, {sql.PERIOD_MONTH} AS date, {sql.VALUE_SUM} AS control
        FROM control_lines GROUP BY ALL) USING (archive_year, trade_type, date)"""
HAS_CONTROLS = "archive_year || trade_type IN (SELECT archive_year || trade_type FROM control_lines)"


def _read_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "control_lines")


RECONCILE_MONTHLY_SQL = f"""
    SELECT *, {GAP_COLUMNS}
    FROM (SELECT archive_year, trade_type, date, coalesce(detail, 0) AS detail_total,
                 CASE WHEN {HAS_CONTROLS} THEN coalesce(control, 0) END AS ref_total
          FROM {MONTHLY_DETAIL_AND_CONTROL})"""


def reconcile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile detail totals against control totals by month and trade flow, and write the result as CSV."""
    path = f"{work_folder(spark, 'audit')}/reconciliation.csv"
    return extract.reconcile(
        read_lines(spark, data_dir, NATIONAL_FEEDS),
        _read_controls(spark, data_dir),
        path,
    )


RECONCILE_SUMMARY_SQL = f"""
    SELECT trade_type, coalesce(sum(detail), 0)::BIGINT AS detail_total, sum(control)::BIGINT AS ref_total,
           CASE WHEN ref_total <> 0 THEN ref_total - detail_total END AS gap_cad,
           100 * gap_cad::DOUBLE / ref_total AS gap_pct,
           count(*) FILTER (control IS NULL) AS months_without_control
    FROM {MONTHLY_DETAIL_AND_CONTROL} GROUP BY trade_type"""


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall reconciliation gap for each trade flow."""
    lines = read_lines(spark, data_dir, NATIONAL_FEEDS)
    return reconcile.overall_gaps(
        reconcile.national_totals(lines, _read_controls(spark, data_dir))
    )


RECONCILE_PROVINCES_SQL = f"""
    WITH detail AS (
        SELECT trade_type, date, {sql.PROVINCE_CODE} AS code, {sql.VALUE_SUM} AS amount
        FROM (FROM {sql.IMPORT_LINES} UNION ALL FROM {sql.DOMESTIC_LINES}) WHERE {HAS_CONTROLS} GROUP BY ALL),
    control AS (
        SELECT trade_type, {sql.PERIOD_MONTH} AS date, {sql.PROVINCE_CODE} AS code, {sql.VALUE_SUM} AS amount
        FROM control_lines GROUP BY ALL)
    SELECT trade_type, date, code, coalesce(detail.amount, 0) AS detail_total,
           coalesce(control.amount, 0) AS ref_total, {GAP_COLUMNS}
    FROM detail FULL JOIN control USING (trade_type, date, code)
    WHERE code <> 'ZZ'"""


def reconcile_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile imports and domestic exports by province against the publisher's control totals."""
    lines = read_lines(spark, data_dir, [IMPORTS, DOMESTIC_EXPORTS])
    return reconcile.province_gaps(lines, _read_controls(spark, data_dir))


STORE_RECONCILIATION_SQL = f"""
    WITH chapters AS (
        SELECT trade_type, date, hs2, coalesce(sum(kept), 0) AS kept, coalesce(sum(control), 0) AS control
        FROM (SELECT *, value_cad AS kept FROM {sql.traded_facts(f"({sql.MERGED_STORE})")}
              UNION ALL BY NAME SELECT *, value_cad AS control FROM store_controls)
        GROUP BY trade_type, date, hs2),
    months AS (
        SELECT trade_type, date, sum(kept)::BIGINT AS detail_total, count(*) FILTER (kept <> control) AS differing,
               CASE WHEN date[:4] || trade_type IN (SELECT date[:4] || trade_type FROM store_controls)
                    THEN sum(control)::BIGINT END AS ref_total
        FROM chapters GROUP BY trade_type, date)
    SELECT trade_type, date, detail_total AS store_total, ref_total, {GAP_COLUMNS},
           CASE WHEN ref_total IS NOT NULL THEN differing END AS gap_chapters
    FROM months"""


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the merged store against current control totals to detect stale or double-counted values."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    merge_batches(warehouse.store, staged(spark, data_dir))
    return extract.reconcile_store(
        warehouse, read_table(spark, data_dir, "store_controls")
    )


ADDITIVITY_AUDIT_SQL = f"""
    WITH totals AS (SELECT date, {sql.VALUE_SUM} AS amount FROM {sql.EXPORT_LINES} GROUP BY date),
    domestic AS (SELECT date, {sql.VALUE_SUM} AS amount FROM {sql.DOMESTIC_LINES} GROUP BY date),
    split AS (
        SELECT date, {sql.VALUE_SUM} AS split_total,
               coalesce(sum(value_cad) FILTER ({sql.PROVINCE_CODE} <> 'ZZ'), 0)::BIGINT AS split_provinces
        FROM ({EXPORT_RESIDUAL_SPLIT_SQL}) GROUP BY date)
    SELECT date, coalesce(totals.amount, 0) AS total_feed, coalesce(domestic.amount, 0) AS domestic_feed,
           split_total, split_provinces, split_provinces - domestic_feed AS domestic_gap,
           split_total - total_feed AS total_gap
    FROM split LEFT JOIN totals USING (date) LEFT JOIN domestic USING (date)"""


def additivity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per month that province rows sum to domestic exports and, with re-exports added, to total exports."""
    lines = materialize(
        aggregate_lines_by_chapter(
            read_lines(spark, data_dir, [TOTAL_EXPORTS, DOMESTIC_EXPORTS])
        )
    )
    return reconcile.audit_additivity(lines, split_exports(lines))


LATE_LINE_OVERWRITES_SQL = f"""
    SELECT date, trade_type, count(*) FILTER (age = 2) AS overwritten_keys, {sql.VALUE_SUM} AS staged_value,
           (sum(value_cad) FILTER (age = 1))::BIGINT AS kept_value,
           (sum(value_cad) FILTER (age > 1))::BIGINT AS lost_value
    FROM (SELECT *, row_number() OVER (PARTITION BY {sql.FACT_KEY} ORDER BY archive_year DESC) AS age
          FROM ({INGEST_FEEDS_SQL}))
    GROUP BY date, trade_type HAVING overwritten_keys > 0"""


def late_line_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the value lost per month if late-arriving lines in the next release overwrite earlier aggregates."""
    feeds = read_parquet_feeds(spark, data_dir)
    loadable_feeds = feeds.of_years(extract.plan_extraction(feeds, None).staged_years)
    return reconcile.find_late_line_overwrites(
        lines_to_facts(loadable_feeds.lines, country_lookup(spark, data_dir))
    )


COMPLETENESS_AUDIT_SQL = f"""
    SELECT trade_type, date,
           CASE WHEN hs_code IS NULL THEN 'dropped_code'
                WHEN hs_code[:2] IN ('98', '99') THEN 'special_chapter'
                WHEN country_name IS NULL THEN 'unresolved_country'
                ELSE 'ordinary' END AS category,
           count(*) AS line_count, {sql.VALUE_SUM} AS value_cad
    FROM ({sql.RAW_IMPORT_LINES} UNION ALL {sql.RAW_EXPORT_LINES})
    LEFT JOIN ({COUNTRY_LOOKUP_SQL}) USING (archive_year, country_code)
    GROUP BY ALL"""


def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down total feed value by category: dropped for an invalid HS code, retained but flagged, or ordinary."""
    return reconcile.audit_completeness(
        read_lines(spark, data_dir, NATIONAL_FEEDS), country_lookup(spark, data_dir)
    )
