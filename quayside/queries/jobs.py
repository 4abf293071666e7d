"""End-to-end jobs. Each runs in a fresh warehouse, then reads back and returns its output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quayside.forecasting.document import parse_document_points, count_document_points
from quayside.operators import reports, revisions
from quayside.operators.coverage import count_rows_by_month
from quayside.plans import forecast, monitor, publish, update
from quayside.plans.drill import run_recovery_drill
from quayside.plans.feeds import parquet_feed_source, zip_feed_source
from quayside.plans.merge import merge_batches
from quayside.queries import sql
from quayside.queries.common import (
    PLANNING_SETTINGS,
    empty_warehouse,
    facts,
    hs_names,
    write_and_read_back,
    staged,
    create_seeded_warehouse,
    read_store_if_exists,
)
from quayside.queries.ingest import INGEST_FEEDS_SQL
from quayside.queries.products import PRODUCTS_TOP100_SQL
from quayside.queries.reports import HS2_SUMMARY_SQL, PUBLISHED_RECORDS, top_series_sql
from quayside.queries.store import YEARS_MISSING_PROVINCE_SQL, YEARS_TO_REFRESH_SQL
from quayside.schemas import NATIONAL_FEEDS
from quayside.session import work_folder
from quayside.settings import Settings, format_utc_timestamp
from quayside.sources.archives import write_archives
from quayside.sources.names import LabelLookups
from quayside.sources.store import Warehouse
from quayside.sources.tables import read_lines, read_table

MONTHLY_SCHEMA = "date string, imports bigint, exports bigint, balance bigint"
COUNTRIES_MONTHLY_SCHEMA = (
    "date string, partner string, imports bigint, exports bigint, total bigint"
)


def reloaded_store_sql(years_sql: str) -> str:
    """Build SQL for the store after upserting the given archive years; `archive_year` is null on untouched rows."""
    return f"""(
        SELECT *, bool_or(archive_year IS NULL) OVER same_key AS was_stored
        FROM (FROM trade_facts UNION ALL BY NAME FROM ({INGEST_FEEDS_SQL}) WHERE archive_year IN ({years_sql}))
        WINDOW same_key AS (PARTITION BY {sql.FACT_KEY})
        QUALIFY row_number() OVER (same_key ORDER BY archive_year DESC NULLS LAST) = 1)"""


UPDATED_STORE = reloaded_store_sql(f"SELECT trade_year FROM ({YEARS_TO_REFRESH_SQL})")


def _read_published_monthly_report(warehouse: Warehouse) -> DataFrame:
    """Read the published monthly report and add the fact row count for each month."""
    report = publish.read_dataset(
        warehouse.spark, warehouse.site_dir, "monthly", MONTHLY_SCHEMA
    )
    return report.join(
        count_rows_by_month(warehouse.facts()).select("date", "fact_rows"), "date"
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten datasets as JSON and CSV, and return metrics for the twenty output files."""
    site_dir = work_folder(spark, "site")
    schemas = publish.publish_reports(
        read_store_if_exists(spark, data_dir),
        LabelLookups.read(spark, data_dir),
        site_dir,
        Settings(),
    )
    return publish.compute_published_metrics(spark, site_dir, schemas)


PUBLISH_PRODUCT_REPORTS_SQL = f"""
    SELECT dataset, unnest(['json', 'csv']) AS file_format, position, hs2 AS code, hs2_name AS name,
           imports, exports, total
    FROM (SELECT 'hs2_summary' AS dataset, * FROM ({HS2_SUMMARY_SQL})
          UNION ALL SELECT 'products_top100', * FROM ({PRODUCTS_TOP100_SQL}))"""


def publish_product_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the HS chapter summary and the top 100 products as JSON and CSV, and return their records."""
    site_dir = work_folder(spark, "site")
    lines = read_lines(spark, data_dir, NATIONAL_FEEDS)
    schemas = publish.publish_product_reports(
        facts(spark, data_dir), lines, hs_names(spark, data_dir), site_dir
    )
    return publish.read_published_products(spark, site_dir, schemas)


PUBLISH_LEGACY_REPORTS_SQL = top_series_sql(
    f"(SELECT DISTINCT * FROM ({sql.LEGACY_ROWS}))", "country_name", "partner"
)


def publish_legacy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the datasets from a legacy-schema store and return the top partners' monthly series."""
    site_dir = work_folder(spark, "site")
    legacy_store = read_table(spark, data_dir, "legacy_rows").distinct()
    publish.publish_reports(
        legacy_store, LabelLookups.default(spark), site_dir, Settings()
    )
    return publish.read_dataset(
        spark, site_dir, "countries_monthly", COUNTRIES_MONTHLY_SCHEMA
    )


INCREMENTAL_REPORT_REFRESH_SQL = top_series_sql(
    f"({sql.MERGED_STORE})", "country_name", "partner"
)


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top partners' series, merge staged batches and republish, recomputing only affected months."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    dataset_name = "countries_monthly"
    rollup = publish.MonthlyRollup(
        warehouse.store, work_folder(spark, "rollup"), ("partner",)
    )
    publish.publish_dataset(
        reports.countries_monthly(rollup.refresh()), warehouse.site_dir, dataset_name
    )
    merge_batches(warehouse.store, staged(spark, data_dir))
    publish.publish_dataset(
        reports.countries_monthly(rollup.refresh()), warehouse.site_dir, dataset_name
    )
    return publish.read_dataset(
        spark, warehouse.site_dir, dataset_name, COUNTRIES_MONTHLY_SCHEMA
    )


PUBLICATION_CHANGES_SQL = f"""
    WITH merged AS MATERIALIZED ({sql.MERGED_STORE}),
    earlier AS ({PUBLISHED_RECORDS}),
    later AS (WITH trade_facts AS (FROM merged) {PUBLISHED_RECORDS})
    SELECT coalesce(e.dataset, l.dataset) AS dataset, coalesce(e.date, l.date) AS date,
           coalesce(e.member, l.member) AS member, coalesce(e.hs2, l.hs2) AS hs2,
           CASE WHEN e.dataset IS NULL THEN 'added' WHEN l.dataset IS NULL THEN 'removed' ELSE 'revised' END
               AS change_type,
           e.imports AS imports_before, e.exports AS exports_before,
           l.imports AS imports_after, l.exports AS exports_after
    FROM (FROM earlier EXCEPT FROM later) e FULL JOIN (FROM later EXCEPT FROM earlier) l
        ON {sql.same("e", "l", "dataset, date, member, hs2")}"""


def publication_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the datasets before and after merging the staged batches, and return the changed records."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    lookups = LabelLookups.read(spark, data_dir)
    settings = Settings()
    previous_site_dir = work_folder(spark, "site")
    publish.publish_reports(warehouse.facts(), lookups, previous_site_dir, settings)
    merge_batches(warehouse.store, staged(spark, data_dir))
    publish.publish_reports(warehouse.facts(), lookups, warehouse.site_dir, settings)
    return write_and_read_back(
        monitor.diff_publications(spark, previous_site_dir, warehouse.site_dir),
        "changes",
    )


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every partner's forecasts, merge the staged batches and score the forecasts against the new actuals."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    forecasts_path = work_folder(spark, "kept-forecasts")
    monitor.keep_forecasts(warehouse.facts(), forecasts_path, Settings().forecast)
    merge_batches(warehouse.store, staged(spark, data_dir))
    return monitor.score_forecasts(
        spark.read.parquet(forecasts_path), warehouse.facts()
    )


def publish_forecast(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the forecast document for the configured partner and return its data points."""
    store = read_store_if_exists(spark, data_dir)
    site_dir = work_folder(spark, "site")
    path = forecast.publish_forecast(store, site_dir, settings or Settings())
    return parse_document_points(forecast.read_documents(spark, path))


def publish_all_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a forecast document for every partner and return the documents with their point counts."""
    path = forecast.publish_all_forecasts(
        read_store_if_exists(spark, data_dir), work_folder(spark, "site"), Settings()
    )
    return count_document_points(forecast.read_documents(spark, path))


MONTHLY_UPDATE_SQL = f"""
    SELECT date, {sql.FLOW_SUMS}, exports - imports AS balance, count(*) AS fact_rows
    FROM {UPDATED_STORE} GROUP BY date"""


def monthly_update(
    spark: SparkSession, data_dir: str, settings: Settings = PLANNING_SETTINGS
) -> DataFrame:
    """Run the monthly update on a copy of the store, and return the published monthly report."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    update.run_monthly_update(
        parquet_feed_source(data_dir),
        warehouse,
        LabelLookups.read(spark, data_dir),
        settings,
    )
    return _read_published_monthly_report(warehouse)


MONTHLY_UPDATE_RESTART_SQL = f"SELECT {sql.FACT_COLUMNS} FROM {UPDATED_STORE}"


def monthly_update_restart(
    spark: SparkSession, data_dir: str, settings: Settings = PLANNING_SETTINGS
) -> DataFrame:
    """Interrupt the update during staging and again during the write, and return the store after the retries."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    run_recovery_drill(parquet_feed_source(data_dir), warehouse, settings)
    return warehouse.facts()


def first_load(
    spark: SparkSession, data_dir: str, settings: Settings = PLANNING_SETTINGS
) -> DataFrame:
    """Run the monthly update as an initial load from ZIP files, and return the published monthly report."""
    warehouse = empty_warehouse(spark)
    landing_dir = work_folder(spark, "landing")
    write_archives(read_table(spark, data_dir, "trade_archives"), landing_dir)
    update.run_monthly_update(
        zip_feed_source(landing_dir),
        warehouse,
        LabelLookups.read(spark, data_dir),
        settings,
    )
    return _read_published_monthly_report(warehouse)


FULL_REPROCESS_SQL = f"""
    WITH earlier AS (
        SELECT date[:4]::INT AS trade_year, trade_type, {sql.VALUE_SUM} AS amount FROM trade_facts GROUP BY ALL),
    later AS (
        SELECT date[:4]::INT AS trade_year, trade_type, count(archive_year) FILTER (was_stored) AS replaced_rows,
               count(*) FILTER (NOT was_stored) AS added_rows, count(*) FILTER (archive_year IS NULL) AS kept_rows,
               {sql.VALUE_SUM} AS value_after
        FROM {reloaded_store_sql("FROM range(2019, 2027)")} GROUP BY ALL)
    SELECT trade_year, trade_type, replaced_rows, added_rows, kept_rows, coalesce(amount, 0) AS value_before,
           value_after
    FROM later LEFT JOIN earlier USING (trade_year, trade_type)"""


def full_reprocess(
    spark: SparkSession, data_dir: str, settings: Settings = PLANNING_SETTINGS
) -> DataFrame:
    """Reload every year into a copy of the store and summarize the changes."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    facts_before = warehouse.facts()
    update.refresh_store(
        parquet_feed_source(data_dir), warehouse, replace(settings, reprocess_all=True)
    )
    return revisions.summarize_store_changes(
        facts_before, warehouse.store.read(), format_utc_timestamp(settings.now)
    )


UNSPLIT_YEARS = f"SELECT trade_year FROM ({YEARS_MISSING_PROVINCE_SQL})"

BACKFILL_EXPORT_PROVINCES_SQL = f"""
    WITH earlier AS (SELECT trade_year, code, {sql.EXPORTS_SUM} AS amount FROM {sql.TRADED_FACTS} GROUP BY ALL),
    later AS (
        SELECT trade_year, code, {sql.EXPORTS_SUM} AS exports_after FROM {sql.traded_facts(reloaded_store_sql(UNSPLIT_YEARS))}
        WHERE trade_type = 'Export' GROUP BY ALL)
    SELECT trade_year, code, coalesce(amount, 0) AS exports_before, exports_after
    FROM later LEFT JOIN earlier USING (trade_year, code)
    WHERE trade_year IN ({UNSPLIT_YEARS})"""


def backfill_export_provinces(
    spark: SparkSession, data_dir: str, settings: Settings = PLANNING_SETTINGS
) -> DataFrame:
    """Backfill the years whose exports have no province, and compare their exports before and after."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    facts_before = warehouse.facts()
    backfilled_years = update.backfill_provinces(
        parquet_feed_source(data_dir), warehouse, settings
    )
    return revisions.compare_province_exports(
        facts_before, warehouse.facts(), backfilled_years
    )
