"""One query per published dataset. The `position` column gives the published row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import reports
from quayside.queries import sql
from quayside.queries.common import facts, hs_names, province_names
from quayside.settings import utc_now

LABELLED_FACTS = f"(SELECT *, {sql.hs_label('hs2')} AS commodity FROM trade_facts)"
PROVINCE_NAME = (
    "coalesce((SELECT n.name FROM province_names n WHERE n.code = totals.code), code)"
)


def monthly_sql(store: str) -> str:
    """Build SQL for a store's monthly imports, exports and trade balance."""
    return f"SELECT date, {sql.FLOW_SUMS}, exports - imports AS balance FROM {store} GROUP BY date"


def top_series_sql(store: str, column: str, name: str) -> str:
    """Build SQL for the monthly totals of the top 20 `column` values by trade value, aliased as `name`."""
    return f"""
        SELECT date, {column} AS {name}, {sql.FLOW_TOTALS} FROM {store}
        WHERE {column} IN (
            SELECT {column} FROM {store} WHERE {column} IS NOT NULL
            GROUP BY 1 ORDER BY sum(value_cad) DESC, 1 LIMIT 20)
        GROUP BY ALL"""


def trailing_year_sql(store: str) -> str:
    """Build SQL for a store's trailing 12 months of imports and exports, with the period start and end."""
    return f"""(
        SELECT * FROM (
            SELECT *, max(date) OVER () AS period_end, {sql.add_months("max(date) OVER ()", -11)} AS period_start
            FROM {sql.traded_facts(store)})
        WHERE date >= period_start)"""


def province_snapshot_sql(store: str) -> str:
    """Build SQL for a store's province report, without the `position` column."""
    return f"""
        SELECT code, imports, exports, {PROVINCE_NAME} AS name, total, period_start, period_end
        FROM (SELECT code, period_start, period_end, {sql.FLOW_TOTALS}
              FROM {trailing_year_sql(store)} GROUP BY ALL) totals"""


def ranked_sql(totals_sql: str, tiebreakers: str, within: str = "") -> str:
    """Build SQL that adds a `position` rank by descending total, optionally partitioned by `within`."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    return f"SELECT *, (row_number() OVER ({partition_clause} ORDER BY total DESC, {tiebreakers}))::INT AS position FROM ({totals_sql})"


def _load_report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prepare_report_facts(facts(spark, data_dir))


REPORT_MONTHLY_SQL = monthly_sql("trade_facts")


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national imports, exports and the trade balance for each month."""
    return reports.monthly(_load_report_facts(spark, data_dir)).orderBy("date")


REPORT_COUNTRIES_SQL = ranked_sql(
    f"SELECT country_name AS partner, {sql.FLOW_TOTALS} FROM trade_facts WHERE partner IS NOT NULL GROUP BY 1",
    "partner",
)


def report_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time trade totals by partner, largest first."""
    return reports.countries(_load_report_facts(spark, data_dir))


REPORT_COUNTRIES_MONTHLY_SQL = ranked_sql(
    top_series_sql("trade_facts", "country_name", "partner"), "partner", within="date"
)


def report_countries_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly series for the top 20 partners by all-time trade value."""
    return reports.countries_monthly(_load_report_facts(spark, data_dir))


REPORT_COMMODITIES_SQL = ranked_sql(
    f"SELECT commodity, {sql.FLOW_TOTALS} FROM {LABELLED_FACTS} GROUP BY 1", "commodity"
)


def report_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time trade totals by HS chapter label, largest first."""
    return reports.commodities(
        _load_report_facts(spark, data_dir), hs_names(spark, data_dir)
    )


REPORT_COMMODITIES_MONTHLY_SQL = ranked_sql(
    top_series_sql(LABELLED_FACTS, "commodity", "commodity"), "commodity", within="date"
)


def report_commodities_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly series for the top 20 HS chapter labels by all-time trade value."""
    return reports.commodities_monthly(
        _load_report_facts(spark, data_dir), hs_names(spark, data_dir)
    )


REPORT_PROVINCES_SQL = ranked_sql(province_snapshot_sql("trade_facts"), "code")


def report_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 12-month trade totals by province, with re-exports in a separate bucket."""
    return reports.provinces(
        _load_report_facts(spark, data_dir), province_names(spark, data_dir)
    )


REPORT_PROVINCES_COMMODITIES_SQL = ranked_sql(
    f"""SELECT code, hs2, imports, exports, {sql.hs_label("hs2")} AS commodity, total
        FROM (SELECT code, hs2, {sql.FLOW_TOTALS} FROM {trailing_year_sql("trade_facts")}
              WHERE hs2 IS NOT NULL GROUP BY ALL)""",
    "code, hs2",
)


def report_provinces_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 12-month trade totals by province and HS chapter."""
    return reports.provinces_commodities(
        _load_report_facts(spark, data_dir), hs_names(spark, data_dir)
    )


REPORT_PROVINCES_MONTHLY_SQL = ranked_sql(
    f"""SELECT date, code, imports, exports, {PROVINCE_NAME} AS name, total
        FROM (SELECT date, code, {sql.FLOW_TOTALS} FROM {sql.TRADED_FACTS} GROUP BY ALL) totals""",
    "code",
    within="date",
)


def report_provinces_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full monthly trade history for each province."""
    return reports.provinces_monthly(
        _load_report_facts(spark, data_dir), province_names(spark, data_dir)
    )


REPORT_PROVINCES_COMMODITIES_MONTHLY_SQL = ranked_sql(
    f"""SELECT date, code, hs2, imports, exports, {sql.hs_label("hs2")} AS commodity, total
        FROM (SELECT date, code, hs2, {sql.FLOW_TOTALS} FROM {sql.TRADED_FACTS}
              WHERE hs2 IS NOT NULL GROUP BY ALL)""",
    "code, hs2",
    within="date",
)


def report_provinces_commodities_monthly(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the full monthly trade history by province and HS chapter."""
    return reports.provinces_commodities_monthly(
        _load_report_facts(spark, data_dir), hs_names(spark, data_dir)
    )


PUBLISHED_RECORDS = f"""
    SELECT * EXCLUDE (position), coalesce(partner, code, commodity) AS member FROM (
        SELECT 'monthly' AS dataset, * FROM ({REPORT_MONTHLY_SQL})
        UNION ALL BY NAME SELECT 'countries' AS dataset, * FROM ({REPORT_COUNTRIES_SQL})
        UNION ALL BY NAME SELECT 'countries_monthly' AS dataset, * FROM ({REPORT_COUNTRIES_MONTHLY_SQL})
        UNION ALL BY NAME SELECT 'commodities' AS dataset, * FROM ({REPORT_COMMODITIES_SQL})
        UNION ALL BY NAME SELECT 'commodities_monthly' AS dataset, * FROM ({REPORT_COMMODITIES_MONTHLY_SQL})
        UNION ALL BY NAME SELECT 'provinces' AS dataset, * FROM ({REPORT_PROVINCES_SQL})
        UNION ALL BY NAME SELECT 'provinces_commodities' AS dataset, * FROM ({REPORT_PROVINCES_COMMODITIES_SQL})
        UNION ALL BY NAME SELECT 'provinces_monthly' AS dataset, * FROM ({REPORT_PROVINCES_MONTHLY_SQL})
        UNION ALL BY NAME
        SELECT 'provinces_commodities_monthly' AS dataset, * FROM ({REPORT_PROVINCES_COMMODITIES_MONTHLY_SQL}))"""


def report_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's date range, size, and domestic export and re-export totals, with the current timestamp."""
    return reports.metadata(_load_report_facts(spark, data_dir), utc_now())


HS2_SUMMARY_SQL = ranked_sql(
    f"""SELECT hs2, commodity AS hs2_name, {sql.FLOW_TOTALS} FROM {LABELLED_FACTS}
        WHERE hs2 IS NOT NULL GROUP BY ALL""",
    "hs2",
)


def hs2_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time trade totals by HS chapter code, with the chapter name."""
    return reports.chapters(
        _load_report_facts(spark, data_dir), hs_names(spark, data_dir)
    )
