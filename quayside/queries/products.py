"""Product-level queries over the detail lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import products, sketches
from quayside.plans.publish import publish_dataset
from quayside.queries import sql
from quayside.queries.common import hs_names
from quayside.schemas import IMPORTS, NATIONAL_FEEDS
from quayside.session import materialize, work_folder
from quayside.settings import FOCUS_PARTNER
from quayside.sources.tables import read_lines

PRODUCTS_TOP100_SQL = f"""
    SELECT hs, {sql.hs_label("hs6")} AS name, imports, exports, total,
           (row_number() OVER (ORDER BY total DESC, hs))::INT AS position
    FROM (SELECT rtrim(hs_code[:4] || '.' || hs_code[5:6] || '.' || hs_code[7:8] || ' ' || hs_code[9:]) AS hs,
                 hs6, {sql.FLOW_TOTALS}
          FROM {sql.NATIONAL_LINES} GROUP BY ALL)
    QUALIFY position <= 100"""


def products_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 full-length HS codes by total trade value, and publish them as JSON and CSV."""
    lines = read_lines(spark, data_dir, NATIONAL_FEEDS)
    top_products = materialize(products.top_products(lines, hs_names(spark, data_dir)))
    publish_dataset(top_products, work_folder(spark, "site"), "products_top100")
    return top_products


SUBHEADING_BALANCE_SQL = f"""
    SELECT date[:4]::INT AS trade_year, country_code, hs6, {sql.FLOW_SUMS}, exports - imports AS balance
    FROM {sql.NATIONAL_LINES} GROUP BY 1, 2, 3"""


def subheading_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly bilateral trade balances at the HS6 level, which import and export codes share."""
    return products.subheading_balance(read_lines(spark, data_dir, NATIONAL_FEEDS))


PARTNER_TOP_PRODUCTS_SQL = f"""
    SELECT country_code, trade_type, hs_code, {sql.hs_label("hs_code[:6]")} AS name, value_cad,
           CASE WHEN sum(value_cad) OVER lane > 0 THEN value_cad / sum(value_cad) OVER lane END AS share,
           (row_number() OVER (lane ORDER BY value_cad DESC, hs_code))::INT AS position
    FROM (SELECT country_code, trade_type, hs_code, {sql.VALUE_SUM} AS value_cad FROM {sql.NATIONAL_LINES}
          WHERE country_code IS NOT NULL GROUP BY ALL)
    WINDOW lane AS (PARTITION BY country_code, trade_type)
    QUALIFY position <= 10"""


def partner_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by value for each partner and trade flow."""
    return products.partner_top_products(
        read_lines(spark, data_dir, NATIONAL_FEEDS), hs_names(spark, data_dir)
    )


PRODUCT_MARKET_FINDER_SQL = f"""
    WITH markets AS (
        SELECT hs6, {sql.VALUE_SUM} AS market,
               coalesce(sum(value_cad) FILTER (country_code = 'BR'), 0)::BIGINT AS partner_imports
        FROM {sql.IMPORT_LINES} GROUP BY hs6),
    rivals AS (
        SELECT DISTINCT ON (hs6) hs6, country_code AS top_rival, {sql.VALUE_SUM} AS rival_imports
        FROM {sql.IMPORT_LINES} WHERE country_code <> 'BR' GROUP BY 1, 2 ORDER BY 3 DESC, 2),
    buyers AS (
        SELECT DISTINCT ON (hs6) hs6, {sql.PROVINCE_CODE} AS top_province, {sql.VALUE_SUM} AS province_imports
        FROM {sql.IMPORT_LINES} GROUP BY 1, 2 ORDER BY 3 DESC, 2)
    SELECT hs6, market, partner_imports, CASE WHEN market > 0 THEN partner_imports / market END AS partner_share,
           top_rival, rival_imports, top_province, province_imports
    FROM markets JOIN buyers USING (hs6) LEFT JOIN rivals USING (hs6)"""


def product_market_finder(
    spark: SparkSession, data_dir: str, partner: str = FOCUS_PARTNER
) -> DataFrame:
    """Return each imported product's market size and top province, plus the partner's share and top competitor."""
    return products.product_markets(read_lines(spark, data_dir, [IMPORTS]), partner)


SUPPLIER_CONCENTRATION_SQL = f"""
    WITH sums AS (
        SELECT date[:4]::INT AS trade_year, hs6, country_code, {sql.VALUE_SUM} AS amount FROM {sql.IMPORT_LINES}
        WHERE country_code IS NOT NULL GROUP BY ALL HAVING amount > 0),
    shares AS (SELECT *, amount / sum(amount) OVER (PARTITION BY trade_year, hs6) AS share FROM sums)
    SELECT trade_year, hs6, count(*)::INT AS suppliers, sum(amount)::BIGINT AS imports, sum(share * share) AS hhi,
           first(country_code ORDER BY amount DESC, country_code) AS top_supplier, max(share) AS top_share
    FROM shares GROUP BY ALL"""


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier country concentration (Herfindahl-Hirschman index) per imported product and year."""
    return products.supplier_concentration(read_lines(spark, data_dir, [IMPORTS]))


NEW_AND_LOST_PRODUCTS_SQL = f"""
    WITH aged AS (
        SELECT *, date_diff('month', (date || '-01')::DATE, (max(date) OVER () || '-01')::DATE) AS age
        FROM {sql.NATIONAL_LINES}),
    sums AS (
        SELECT country_code, trade_type, hs_code, age // 12 AS period, {sql.VALUE_SUM} AS amount FROM aged
        WHERE country_code IS NOT NULL GROUP BY ALL HAVING amount > 0)
    SELECT country_code, trade_type, count(*) FILTER (p.amount IS NULL) AS new_products,
           count(*) FILTER (c.amount IS NULL) AS lost_products, count(c.amount - p.amount) AS continuing_products,
           sum(if(p.amount IS NULL, c.amount, 0))::BIGINT AS new_value,
           sum(if(c.amount IS NULL, p.amount, 0))::BIGINT AS lost_value,
           coalesce(sum(c.amount - p.amount), 0)::BIGINT AS continuing_change
    FROM (FROM sums WHERE period = 0) c FULL JOIN (FROM sums WHERE period = 1) p
        USING (country_code, trade_type, hs_code)
    GROUP BY ALL"""


def new_and_lost_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the latest year-over-year change into new, lost and continuing products per partner and flow."""
    return products.product_turnover(read_lines(spark, data_dir, NATIONAL_FEEDS))


def approx_product_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct product counts for each partner, per year and across all years."""
    return sketches.product_variety(read_lines(spark, data_dir, NATIONAL_FEEDS))


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate line value quantiles per HS chapter, to show where a few large transactions dominate."""
    return sketches.line_value_quantiles(read_lines(spark, data_dir, NATIONAL_FEEDS))


DOMINANT_LANES_SQL = f"""
    SELECT hs_code, country_code, province, {sql.VALUE_SUM} AS value_estimate,
           (sum(sum(value_cad)) OVER ())::BIGINT AS total_imports
    FROM {sql.IMPORT_LINES} WHERE value_cad > 0 GROUP BY 1, 2, 3
    QUALIFY value_estimate::HUGEINT * 1000 >= total_imports"""


def dominant_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: product, partner and province combinations with at least 0.1% of import value."""
    return sketches.dominant_lanes(read_lines(spark, data_dir, [IMPORTS]))
