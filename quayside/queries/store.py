"""Fact store queries: data coverage, batch merges and revision tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from quayside.functions.money import sum_dollars
from quayside.operators import coverage, revisions
from quayside.operators.upsert import as_baseline_rows, upsert_latest
from quayside.plans.merge import remove_superseded_data, import_store, merge_batches
from quayside.plans.retention import growth
from quayside.queries import sql
from quayside.queries.common import (
    PLANNING_SETTINGS,
    empty_warehouse,
    facts,
    staged,
    create_seeded_warehouse,
    read_store_if_exists,
)
from quayside.schemas import FACT_SCHEMA
from quayside.settings import Settings
from quayside.sources.batches import read_batches
from quayside.sources.tables import empty_table, table_path
from quayside.sources.versioned import VersionedTable


def _read_store_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    store_df = read_store_if_exists(spark, data_dir)
    return empty_table(spark, FACT_SCHEMA) if store_df is None else store_df


BATCH_UNION_SQL = f"{sql.STAGED_ROWS} UNION ALL {sql.LEGACY_ROWS}"


def batch_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform current and legacy batches to the fact schema and union them for merging."""
    return read_batches(
        spark, [table_path(data_dir, name) for name in ("staged_facts", "legacy_rows")]
    )


MERGE_STAGED_BATCHES_SQL = sql.latest_per_key(
    sql.STORED_ROWS, sql.STAGED_ROWS, sql.LEGACY_ROWS
)


def merge_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current and legacy batches into a copy of the store and return the result."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    merge_batches(warehouse.store, batch_union(spark, data_dir))
    return warehouse.facts()


MERGE_IMPORTED_STORE_SQL = sql.latest_per_key(
    f"SELECT NULL::VARCHAR AS batch_name, NULL::BIGINT AS row_no, * FROM ({sql.latest_per_key(sql.LEGACY_ROWS)})",
    sql.STAGED_ROWS,
)


def merge_imported_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a legacy store with duplicate keys, upsert the staged batches and return the result."""
    warehouse = empty_warehouse(spark)
    import_store(
        warehouse.store, read_batches(spark, [table_path(data_dir, "legacy_rows")])
    )
    merge_batches(warehouse.store, staged(spark, data_dir))
    return warehouse.facts()


STORE_CLEANUP_SQL = f"""
    SELECT date, trade_type, count(*) AS fact_rows, {sql.VALUE_SUM} AS value_cad FROM ({sql.MERGED_STORE}) GROUP BY ALL"""


def _merge_by_run_day(spark: SparkSession, data_dir: str) -> VersionedTable:
    store = create_seeded_warehouse(spark, data_dir).store
    batches = staged(spark, data_dir)
    for (run_day,) in (
        batches.select(revisions.run_day()).distinct().orderBy("run_day").collect()
    ):
        merge_batches(store, batches.filter(revisions.run_day().eqNullSafe(run_day)))
    return store


def store_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches by run day into a copy of the store, remove superseded data and aggregate the rows left on disk."""
    store = _merge_by_run_day(spark, data_dir)
    remove_superseded_data(store)
    by_month_and_flow = store.read_all_files().groupBy("date", "trade_type")
    return by_month_and_flow.agg(
        count("*").alias("fact_rows"), sum_dollars().alias("value_cad")
    )


STORE_GROWTH_SQL = f"""
    WITH arrivals AS (
        SELECT 1 AS commit_no, {sql.FACT_COLUMNS} FROM trade_facts
        UNION ALL
        SELECT 1 + dense_rank() OVER (ORDER BY batch_name[:10]), {sql.FACT_COLUMNS} FROM staged_facts),
    months AS (
        SELECT commit_no, count(*) FILTER (is_first) AS added,
               sum(count(*) FILTER (is_first)) OVER (PARTITION BY date ORDER BY commit_no) AS held
        FROM (SELECT *, row_number() OVER (PARTITION BY {sql.MERGE_KEY} ORDER BY commit_no) = 1 AS is_first
              FROM arrivals)
        GROUP BY commit_no, date)
    SELECT commit_no, count(*) AS partitions_written, sum(held)::BIGINT AS rows_written,
           sum(held - added)::BIGINT AS rows_superseded, (sum(sum(added)) OVER so_far)::BIGINT AS rows_current,
           (sum(sum(held)) OVER so_far)::BIGINT AS rows_on_disk
    FROM months GROUP BY commit_no WINDOW so_far AS (ORDER BY commit_no)"""


def store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches by run day into a copy of the store and count the rows on disk after each commit."""
    commit_stats = growth(_merge_by_run_day(spark, data_dir))
    return commit_stats.drop(
        *(name for name in commit_stats.columns if name.startswith("bytes"))
    )


LEGACY_STORE_UPSERT_SQL = f"SELECT date, trade_type, country_name, value_cad FROM ({sql.latest_per_key(sql.LEGACY_ROWS)})"


def legacy_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store from legacy batches only, keeping the latest value per month, flow and partner."""
    warehouse = empty_warehouse(spark)
    merge_batches(
        warehouse.store, read_batches(spark, [table_path(data_dir, "legacy_rows")])
    )
    return warehouse.facts().select("date", "trade_type", "country_name", "value_cad")


LEGACY_OVERLAP_SQL = f"""
    WITH store AS ({MERGE_STAGED_BATCHES_SQL})
    SELECT date, trade_type, country_name, legacy.value_cad AS legacy_value,
           sum(detailed.value_cad)::BIGINT AS detailed_value, count(*) AS detailed_rows
    FROM store legacy JOIN store detailed USING (date, trade_type, country_name)
    WHERE coalesce(legacy.hs2, legacy.country_code) IS NULL
      AND coalesce(detailed.hs2, detailed.country_code) IS NOT NULL
    GROUP BY ALL"""


def legacy_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partner-months that the merged store would double count as both a legacy total and chapter-level rows."""
    merged = upsert_latest(
        as_baseline_rows(facts(spark, data_dir)), batch_union(spark, data_dir)
    )
    return revisions.find_schema_overlaps(merged)


STORE_MONTH_COVERAGE_SQL = """
    WITH months AS (
        SELECT printf('%d-%02d', 2019 + n // 12, n % 12 + 1) AS date FROM range(96) t(n)
        UNION SELECT date FROM trade_facts)
    SELECT date, count(trade_type) AS fact_rows, count(*) FILTER (trade_type = 'Import') AS import_rows,
           count(*) FILTER (trade_type = 'Export') AS export_rows, count(trade_type) > 0 AS is_present
    FROM months LEFT JOIN trade_facts USING (date)
    GROUP BY date"""


def store_month_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = PLANNING_SETTINGS
) -> DataFrame:
    """Count stored rows per month and flow, and flag missing months."""
    return coverage.month_coverage(
        _read_store_or_empty(spark, data_dir), settings.first_year, settings.now.year
    )


YEARS_MISSING_PROVINCE_SQL = f"""
    SELECT date[:4]::INT AS trade_year, count(*) AS export_rows, {sql.VALUE_SUM} AS exports
    FROM trade_facts WHERE trade_type = 'Export'
    GROUP BY 1
    HAVING count(*) FILTER ({sql.STRIPPED_PROVINCE} <> '' AND province <> 'None') = 0"""


def years_missing_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years whose stored exports have no province breakdown."""
    return coverage.years_missing_province(facts(spark, data_dir))


YEARS_TO_REFRESH_SQL = f"""
    WITH unsplit AS ({YEARS_MISSING_PROVINCE_SQL}),
    years AS (SELECT n::INT AS trade_year FROM range(2019, 2027) t(n) UNION SELECT trade_year FROM unsplit),
    status AS (
        SELECT trade_year,
               (12 - (SELECT count(DISTINCT date) FROM trade_facts WHERE date[:4]::INT = trade_year))::INT
                   AS missing_months,
               trade_year IN (SELECT trade_year FROM unsplit) AS needs_province,
               trade_year = 2026 AS is_current
        FROM years)
    SELECT * FROM status WHERE is_current OR needs_province OR missing_months > 0"""


def years_to_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = PLANNING_SETTINGS
) -> DataFrame:
    """Return the archive years that an incremental run must reload, with the reasons for each."""
    return coverage.years_to_refresh(
        _read_store_or_empty(spark, data_dir), settings.first_year, settings.now.year
    )


REVISION_IMPACT_SQL = f"""
    WITH winners AS (SELECT *, [{sql.MERGE_KEY}] AS merge_key FROM ({sql.latest_per_key(sql.STAGED_ROWS)})),
    stored AS (SELECT [{sql.MERGE_KEY}] AS merge_key, value_cad AS stored_value FROM trade_facts),
    counts AS (
        SELECT date, trade_type, count(*) FILTER (stored_value IS NULL) AS added_keys,
               count(*) FILTER (stored_value <> value_cad) AS revised_keys,
               count(*) FILTER (stored_value = value_cad) AS unchanged_keys
        FROM winners w LEFT JOIN stored s ON {sql.same("w", "s", "merge_key")} GROUP BY ALL),
    earlier AS (SELECT date, trade_type, {sql.VALUE_SUM} AS old_sum FROM trade_facts GROUP BY ALL),
    later AS (SELECT date, trade_type, {sql.VALUE_SUM} AS value_after FROM ({sql.MERGED_STORE}) GROUP BY ALL)
    SELECT counts.*, coalesce(old_sum, 0) AS value_before, value_after, value_after - value_before AS value_change
    FROM counts JOIN later USING (date, trade_type) LEFT JOIN earlier USING (date, trade_type)"""


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many keys the merge would add or revise and how each monthly total would change."""
    return revisions.preview_merge_impact(
        facts(spark, data_dir), staged(spark, data_dir)
    )


REVISION_HISTORY_SQL = f"""
    WITH keyed AS (SELECT *, [{sql.MERGE_KEY}] AS merge_key FROM ({sql.STORED_ROWS} UNION ALL {sql.STAGED_ROWS})),
    states AS (
        SELECT * FROM keyed
        QUALIFY row_number() OVER (PARTITION BY merge_key, batch_name ORDER BY row_no DESC) = 1
            AND count(batch_name) OVER (PARTITION BY merge_key) > 0),
    changes AS (
        SELECT * FROM states
        QUALIFY value_cad IS DISTINCT FROM
            lag(value_cad) OVER (PARTITION BY merge_key ORDER BY batch_name NULLS FIRST))
    SELECT {sql.FACT_COLUMNS}, (row_number() OVER in_order)::INT AS version, batch_name AS from_batch,
           lead(batch_name) OVER in_order AS to_batch
    FROM changes WINDOW in_order AS (PARTITION BY merge_key ORDER BY batch_name NULLS FIRST)"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value history of every staged key, for tracing revisions."""
    return revisions.build_value_history(
        facts(spark, data_dir), staged(spark, data_dir)
    )


MONTHLY_VINTAGES_SQL = f"""
    WITH runs AS (SELECT DISTINCT batch_name[:10] AS run_day FROM staged_facts),
    vintages AS (
        SELECT * FROM runs JOIN ({sql.STORED_ROWS} UNION ALL {sql.STAGED_ROWS})
            ON coalesce(batch_name[:10], '') <= run_day
        QUALIFY row_number() OVER (
            PARTITION BY run_day, {sql.MERGE_KEY} ORDER BY batch_name DESC NULLS LAST, row_no DESC) = 1)
    SELECT run_day, date, {sql.FLOW_SUMS} FROM vintages GROUP BY ALL"""


def monthly_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals as of each run day, to show the size of revisions."""
    return revisions.build_monthly_vintages(
        facts(spark, data_dir), staged(spark, data_dir)
    )


WITHDRAWN_KEYS_SQL = rf"""
    WITH latest AS (
        SELECT *, regexp_extract(batch_name, '_(\d{{4}}_(imp|exp))_', 1) AS restates, batch_name[:10] AS run_day
        FROM staged_facts
        QUALIFY run_day = max(run_day) OVER (PARTITION BY restates)),
    stored AS (SELECT *, date[:4] || '_' || lower(trade_type[:3]) AS restates FROM {sql.TRADED_FACTS})
    SELECT {sql.FACT_COLUMNS}, run_day
    FROM stored s JOIN (SELECT DISTINCT restates, run_day FROM latest) USING (restates)
    WHERE NOT EXISTS (SELECT 1 FROM latest b WHERE b.restates = s.restates AND {sql.same("b", "s", sql.FACT_KEY)})"""


def withdrawn_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows missing from the latest restatement of their year, which an upsert would not delete."""
    return revisions.find_withdrawn_rows(
        facts(spark, data_dir), staged(spark, data_dir)
    )
