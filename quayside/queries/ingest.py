"""Ingestion queries for ZIP archives, unpacked feeds and the extract job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quayside.functions.money import sum_dollars
from quayside.operators import ingest, labels
from quayside.operators.reconcile import monthly_gaps, national_totals
from quayside.plans.extract import get_years_to_load, extract
from quayside.plans.feeds import (
    digest_archives,
    feeds_from_digest,
    parquet_feed_source,
    zip_feed_source,
)
from quayside.queries import sql
from quayside.queries.common import (
    PLANNING_SETTINGS,
    empty_warehouse,
    hs_names,
    write_and_read_back,
    read_store_if_exists,
)
from quayside.queries.store import YEARS_TO_REFRESH_SQL
from quayside.schemas import DOMESTIC_EXPORTS, NATIONAL_FEEDS, TOTAL_EXPORTS
from quayside.session import materialize, work_folder
from quayside.settings import Settings
from quayside.sources import archives
from quayside.sources.tables import read_lines, read_table
from quayside.sources.unzip import DETAIL, ROW_COUNT


def archive_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the detail CSVs of all valid archives into one typed table, regardless of header layout."""
    chunks = materialize(
        archives.unpack(read_table(spark, data_dir, "trade_archives"), [DETAIL])
    )
    archives.quarantine_archives(
        archives.validate_archives(chunks), empty_warehouse(spark).quarantine
    )
    return write_and_read_back(
        archives.detail_rows(chunks), "archive-lines", "feed", "archive_year"
    )


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each archive and copy unloadable archives to quarantine."""
    chunks = archives.unpack(read_table(spark, data_dir, "trade_archives"), [ROW_COUNT])
    validation_results = materialize(archives.validate_archives(chunks))
    archives.quarantine_archives(validation_results, empty_warehouse(spark).quarantine)
    return validation_results.drop("path", "is_torn", "headers", "zip_bytes")


def archive_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives' header variants and the columns they map to, to detect schema drift."""
    return archives.summarize_header_layouts(
        archives.unpack(read_table(spark, data_dir, "trade_archives"), kinds=())
    )


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archives' monthly detail totals against their bundled control files."""
    feeds = feeds_from_digest(
        digest_archives(read_table(spark, data_dir, "trade_archives"))
    )
    return monthly_gaps(national_totals(feeds.lines, feeds.controls))


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ZIP archives to a landing directory, run the extract job and return the staged batches."""
    warehouse = empty_warehouse(spark)
    landing_dir = work_folder(spark, "landing")
    archives.write_archives(read_table(spark, data_dir, "trade_archives"), landing_dir)
    extract(zip_feed_source(landing_dir), warehouse)
    return warehouse.staging.read()


COUNTRY_LOOKUP_SQL = r"""
    SELECT archive_year, line[:2] AS country_code,
           arg_max(regexp_replace(name, '\s+$', ''), line_no) AS country_name
    FROM (SELECT *, regexp_extract(line, '^[A-Z]{2}\s+\d+\s+\d{6}\s+\d{6}\s+(\S.*?)(\s\s\s|$)', 1) AS name
          FROM country_lines)
    WHERE name <> ''
    GROUP BY ALL"""


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a code-to-name dimension table from each archive year's country description file."""
    return labels.build_country_lookup(read_table(spark, data_dir, "country_lines"))


CLEAN_DETAIL_LINES_SQL = f"""
    SELECT archive_year, date, trade_type, hs_code, hs2, {sql.hs_label("hs2")} AS commodity, country_code,
           {sql.NAME_OR_OTHER} AS country_name, {sql.CLEAN_PROVINCE} AS province, value_cad
    FROM {sql.NATIONAL_LINES} LEFT JOIN ({COUNTRY_LOOKUP_SQL}) USING (archive_year, country_code)"""


def clean_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-level imports and exports with zero-padded HS codes and partner and chapter names."""
    lines = read_lines(spark, data_dir, NATIONAL_FEEDS)
    cleaned_lines = ingest.clean_lines(
        lines, country_lookup(spark, data_dir), hs_names(spark, data_dir)
    )
    return write_and_read_back(
        cleaned_lines, "clean-lines", "archive_year", "trade_type"
    )


EXPORT_RESIDUAL_SPLIT_SQL = f"""
    WITH domestic AS (
        SELECT archive_year, date, hs2, country_code, {sql.CLEAN_PROVINCE} AS province, {sql.VALUE_SUM} AS value_cad
        FROM {sql.DOMESTIC_LINES} GROUP BY ALL),
    domestic_keys AS (
        SELECT archive_year, date, hs2, country_code, {sql.VALUE_SUM} AS value_cad FROM domestic GROUP BY ALL),
    total_keys AS (
        SELECT archive_year, date, hs2, country_code, {sql.VALUE_SUM} AS value_cad
        FROM {sql.EXPORT_LINES} GROUP BY ALL)
    SELECT archive_year, date, hs2, country_code, province, false AS is_residual, value_cad FROM domestic
    UNION ALL
    SELECT t.archive_year, t.date, t.hs2, t.country_code, NULL, true, t.value_cad - coalesce(d.value_cad, 0)
    FROM total_keys t
    LEFT JOIN domestic_keys d ON {sql.same("t", "d", "archive_year, date, hs2, country_code")}"""


def export_residual_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split total exports into domestic exports by province and re-export residuals, preserving the total."""
    return ingest.split_exports(
        read_lines(spark, data_dir, [TOTAL_EXPORTS, DOMESTIC_EXPORTS])
    )


INGEST_FEEDS_SQL = f"""
    WITH amounts AS (
        SELECT archive_year, date, trade_type, hs2, country_code, {sql.CLEAN_PROVINCE} AS province, value_cad
        FROM {sql.IMPORT_LINES}
        UNION ALL
        SELECT archive_year, date, 'Export', hs2, country_code, province, value_cad
        FROM ({EXPORT_RESIDUAL_SPLIT_SQL}))
    SELECT archive_year, date, trade_type, hs2, country_code, {sql.NAME_OR_OTHER} AS country_name, province,
           {sql.VALUE_SUM} AS value_cad
    FROM amounts LEFT JOIN ({COUNTRY_LOOKUP_SQL}) USING (archive_year, country_code)
    WHERE archive_year IN (SELECT archive_year FROM import_lines INTERSECT SELECT archive_year FROM export_lines)
    GROUP BY ALL"""


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on the unpacked feeds and return the staged batches."""
    warehouse = empty_warehouse(spark)
    extract(parquet_feed_source(data_dir), warehouse)
    return warehouse.staging.read()


INGEST_DUE_YEARS_SQL = f"""
    SELECT archive_year, trade_type, count(*) AS staged_rows, {sql.VALUE_SUM} AS value_cad,
           min(date) AS first_date, max(date) AS last_date
    FROM ({INGEST_FEEDS_SQL})
    WHERE archive_year IN (SELECT trade_year FROM ({YEARS_TO_REFRESH_SQL}))
    GROUP BY ALL"""


def ingest_due_years(
    spark: SparkSession, data_dir: str, settings: Settings = PLANNING_SETTINGS
) -> DataFrame:
    """Stage only the years that need loading and return summary statistics for each staged batch."""
    warehouse = empty_warehouse(spark)
    years = get_years_to_load(read_store_if_exists(spark, data_dir), settings)
    extract(parquet_feed_source(data_dir), warehouse, years)
    batches = warehouse.staging.read().groupBy("archive_year", "trade_type")
    return batches.agg(
        count("*").alias("staged_rows"),
        sum_dollars().alias("value_cad"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
