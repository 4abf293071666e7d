"""Dashboard queries over the trade fact store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import dashboard
from quayside.operators.common import filter_facts
from quayside.queries import sql
from quayside.queries.common import facts, hs_names, write_and_read_back
from quayside.queries.reports import REPORT_MONTHLY_SQL

OVERVIEW_SQL = f"""
    SELECT *, exports - imports AS balance,
           (row_number() OVER (PARTITION BY level ORDER BY total DESC, label))::INT AS position
    FROM (
        SELECT 'nation' AS level, 'All' AS label, {sql.FLOW_TOTALS} FROM {sql.TRADED_FACTS}
        UNION ALL
        (SELECT 'partner', country_name, {sql.FLOW_TOTALS} FROM {sql.TRADED_FACTS}
         WHERE country_name IS NOT NULL GROUP BY country_name ORDER BY total DESC, country_name LIMIT 10)
        UNION ALL
        SELECT 'province', code, {sql.FLOW_TOTALS} FROM {sql.TRADED_FACTS} GROUP BY code)"""


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked trade totals and balances for the nation, the top ten partners and each province."""
    return dashboard.build_overview(facts(spark, data_dir))


PERIOD_BREAKDOWNS_SQL = f"""
    WITH period AS (SELECT * FROM {sql.TRADED_FACTS} WHERE date BETWEEN '2023-07' AND '2025-06')
    SELECT 'partner' AS dimension, country_name AS member, {sql.FLOW_TOTALS} FROM period GROUP BY country_name
    UNION ALL SELECT 'chapter', hs2, {sql.FLOW_TOTALS} FROM period GROUP BY hs2
    UNION ALL SELECT 'province', code, {sql.FLOW_TOTALS} FROM period GROUP BY code"""


def period_breakdowns(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2023-07",
    last_month: str = "2025-06",
) -> DataFrame:
    """Return partner, chapter and province totals for an inclusive range of months."""
    period_df = filter_facts(
        facts(spark, data_dir), first_month=first_month, last_month=last_month
    )
    return dashboard.totals_by_dimension(period_df)


MONTHLY_TREND_SQL = f"""
    WITH months AS ({REPORT_MONTHLY_SQL})
    SELECT m.*, m.imports - p.imports AS imports_change, m.exports - p.exports AS exports_change,
           m.balance - p.balance AS balance_change,
           CASE WHEN y.imports > 0 THEN 100 * (m.imports - y.imports)::DOUBLE / y.imports END AS imports_yoy_pct,
           CASE WHEN y.exports > 0 THEN 100 * (m.exports - y.exports)::DOUBLE / y.exports END AS exports_yoy_pct
    FROM months m
    LEFT JOIN months p ON p.date = {sql.add_months("m.date", -1)}
    LEFT JOIN months y ON y.date = {sql.add_months("m.date", -12)}"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trade flows and balances with month-over-month changes and year-over-year flow growth."""
    return dashboard.build_monthly_trend(facts(spark, data_dir))


PARTNER_PROFILE_SQL = f"""
    WITH months AS (SELECT country_code, date, {sql.FLOW_TOTALS} FROM {sql.TRADED_FACTS} GROUP BY ALL),
    nation AS (SELECT date, sum(total) AS national_total FROM months GROUP BY date)
    SELECT m.*, exports - imports AS balance,
           (SELECT sum(e.total)::BIGINT FROM months e
            WHERE e.country_code = m.country_code AND e.date BETWEEN {sql.add_months("m.date", -11)} AND m.date)
               AS total_12m,
           CASE WHEN national_total > 0 THEN total / national_total END AS share
    FROM months m JOIN nation USING (date)
    WHERE country_code IS NOT NULL"""


def partner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's monthly trade, trailing 12-month total and share of national trade."""
    return dashboard.build_partner_profile(facts(spark, data_dir))


CHAPTER_SHARES_SQL = f"""
    SELECT trade_type, hs2, {sql.hs_label("hs2")} AS commodity, value_cad,
           (row_number() OVER ranking)::INT AS position,
           CASE WHEN sum(value_cad) OVER flow > 0 THEN value_cad / sum(value_cad) OVER flow END AS share,
           CASE WHEN sum(value_cad) OVER flow > 0 THEN sum(value_cad) OVER ranking / sum(value_cad) OVER flow END
               AS cumulative_share
    FROM (SELECT trade_type, hs2, {sql.VALUE_SUM} AS value_cad FROM {sql.TRADED_FACTS}
          WHERE hs2 IS NOT NULL GROUP BY ALL)
    WINDOW flow AS (PARTITION BY trade_type), ranking AS (PARTITION BY trade_type ORDER BY value_cad DESC, hs2)"""


def chapter_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each HS chapter's share of imports and exports."""
    return dashboard.compute_chapter_shares(
        facts(spark, data_dir), hs_names(spark, data_dir)
    )


OPPORTUNITY_MATRIX_SQL = f"""
    WITH imports AS (SELECT * FROM trade_facts WHERE trade_type = 'Import' AND hs2 IS NOT NULL),
    markets AS (SELECT hs2, {sql.VALUE_SUM} AS market FROM imports GROUP BY hs2 HAVING market > 0),
    supplied AS (
        SELECT country_code, hs2, {sql.VALUE_SUM} AS amount FROM imports SEMI JOIN markets USING (hs2)
        WHERE country_code IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT country_code, sum(amount) AS partner_total, unnest((SELECT list(hs2) FROM markets)) AS hs2
        FROM supplied GROUP BY country_code),
    cells AS (
        SELECT *, coalesce(amount, 0) AS partner_imports, (SELECT sum(market) FROM markets) AS all_markets,
               market >= (SELECT median(market) FROM markets) AS is_large
        FROM grid JOIN markets USING (hs2) LEFT JOIN supplied USING (country_code, hs2))
    SELECT country_code, hs2, market, partner_imports, partner_imports / market AS share,
           partner_total / all_markets AS overall_share,
           if(partner_imports * all_markets < partner_total * market,
              if(is_large, 'opportunity', 'marginal'), if(is_large, 'stronghold', 'niche')) AS quadrant
    FROM cells"""


def opportunity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each partner and chapter pair by import market size and the partner's market share."""
    return dashboard.build_opportunity_matrix(facts(spark, data_dir))


PARTNER_STRENGTHS_SQL = f"""
    SELECT country_code, hs2, {sql.hs_label("hs2")} AS commodity, exports, imports, exports - imports AS balance,
           (row_number() OVER (PARTITION BY country_code ORDER BY exports DESC, hs2))::INT AS position
    FROM (SELECT country_code, hs2, {sql.FLOW_SUMS} FROM {sql.TRADED_FACTS}
          WHERE country_code IS NOT NULL AND hs2 IS NOT NULL GROUP BY ALL)"""


def partner_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank chapters by exports to each partner, including the trade balance per chapter."""
    return dashboard.rank_partner_export_chapters(
        facts(spark, data_dir), hs_names(spark, data_dir)
    )


PROVINCE_DEMAND_SQL = f"""
    WITH bought AS (SELECT * FROM {sql.TRADED_FACTS} WHERE trade_type = 'Import'),
    provinces AS (
        SELECT code, {sql.VALUE_SUM} AS province_imports, sum(sum(value_cad)) OVER () AS all_imports
        FROM bought GROUP BY code),
    chapters AS (SELECT code, hs2, {sql.VALUE_SUM} AS imports FROM bought WHERE hs2 IS NOT NULL GROUP BY ALL)
    SELECT code, hs2, {sql.hs_label("hs2")} AS commodity, imports,
           (row_number() OVER (PARTITION BY code ORDER BY imports DESC, hs2))::INT AS position,
           CASE WHEN province_imports > 0 THEN imports / province_imports END AS chapter_share, province_imports,
           CASE WHEN all_imports > 0 THEN province_imports / all_imports END AS province_share
    FROM chapters JOIN provinces USING (code)
    QUALIFY position <= 5"""


def province_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's share of imports and its top five import chapters."""
    return dashboard.compute_province_demand(
        facts(spark, data_dir), hs_names(spark, data_dir)
    )


TRADE_CUBE_SQL = f"""
    SELECT grouping(trade_year, country_code, hs2, code)::INT AS summed_over, trade_year, country_code, hs2, code,
           {sql.FLOW_SUMS}
    FROM {sql.TRADED_FACTS} GROUP BY CUBE (trade_year, country_code, hs2, code) HAVING count(*) > 0"""


def trade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a cube over year, partner, chapter and province so that drill-downs need only a lookup."""
    return write_and_read_back(
        dashboard.trade_cube(facts(spark, data_dir)).sortWithinPartitions(
            "summed_over"
        ),
        "trade-cube",
    )


GROWTH_CONTRIBUTIONS_SQL = f"""
    WITH aged AS (
        SELECT *, date_diff('month', (date || '-01')::DATE, (max(date) OVER () || '-01')::DATE) AS age
        FROM {sql.TRADED_FACTS}),
    cells AS (
        SELECT trade_type, country_code, hs2, sum(if(age < 12, value_cad, 0))::BIGINT AS current_value,
               sum(if(age >= 12, value_cad, 0))::BIGINT AS prior_value
        FROM aged WHERE age < 24 GROUP BY ALL)
    SELECT *, current_value - prior_value AS value_change,
           CASE WHEN prior_value > 0 THEN 100 * value_change::DOUBLE / prior_value END AS growth_pct,
           CASE WHEN sum(prior_value) OVER flow > 0
                THEN 100 * value_change::DOUBLE / sum(prior_value) OVER flow END AS contribution_pct
    FROM cells WINDOW flow AS (PARTITION BY trade_type)"""


def growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributions to growth between the last two 12-month periods, by partner and chapter."""
    return dashboard.compute_growth_contributions(facts(spark, data_dir))


REEXPORT_SHARE_SQL = f"""
    WITH sold AS (SELECT * FROM {sql.TRADED_FACTS} WHERE trade_type = 'Export')
    SELECT *, CASE WHEN domestic + reexports > 0 AND trade_year IN (SELECT trade_year FROM sold WHERE code <> 'ZZ')
                   THEN reexports / (domestic + reexports) END AS reexport_share
    FROM (SELECT trade_year, country_code, hs2, sum(if(code <> 'ZZ', value_cad, 0))::BIGINT AS domestic,
                 sum(if(code = 'ZZ', value_cad, 0))::BIGINT AS reexports
          FROM sold GROUP BY ALL)"""


def reexport_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return re-exports of foreign goods as a share of total exports, by partner, chapter and year."""
    return dashboard.reexport_share(facts(spark, data_dir))
