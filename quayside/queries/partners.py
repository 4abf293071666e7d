"""Queries for partner similarity, entity resolution and segmentation, plus provincial export estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.identity import resolve_identity_groups
from quayside.operators.raking import rake_export_provinces
from quayside.operators.rivals import find_closest_competitors
from quayside.operators.segments import segment_partners
from quayside.queries import sql
from quayside.queries.common import facts
from quayside.schemas import DOMESTIC_EXPORTS, IMPORTS, TOTAL_EXPORTS
from quayside.sources.tables import read_lines, read_table

COMPETING_PARTNERS_SQL = f"""
    WITH sums AS (
        SELECT country_code, hs6, sum(value_cad)::DOUBLE AS amount FROM {sql.IMPORT_LINES}
        WHERE country_code IS NOT NULL GROUP BY ALL HAVING amount > 0),
    baskets AS (SELECT *, amount / sqrt(sum(amount * amount) OVER (PARTITION BY country_code)) AS weight FROM sums),
    cosines AS (
        SELECT a.country_code, b.country_code AS rival_code, sum(a.weight * b.weight) AS similarity,
               count(*)::INT AS shared_products
        FROM baskets a JOIN baskets b ON a.hs6 = b.hs6 AND a.country_code <> b.country_code GROUP BY ALL)
    SELECT *, (row_number() OVER (PARTITION BY country_code ORDER BY round(similarity, 9) DESC, rival_code))::INT
                  AS position
    FROM cosines QUALIFY position <= 5"""


def competing_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's top five competitors by cosine similarity of the product mix they supply."""
    return find_closest_competitors(read_lines(spark, data_dir, [IMPORTS]))


PARTNER_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE named AS (FROM trade_facts WHERE country_code IS NOT NULL AND country_name IS NOT NULL),
    pairs AS (SELECT DISTINCT country_code, country_name FROM named),
    reach AS (
        SELECT country_name AS partner, country_code FROM pairs
        UNION
        SELECT partner, b.country_code
        FROM reach r JOIN pairs a ON a.country_code = r.country_code JOIN pairs b ON b.country_name = a.country_name),
    members AS (SELECT partner, min(country_code) AS group_code FROM reach GROUP BY partner),
    summaries AS (
        SELECT group_code, first(partner ORDER BY date DESC, partner) AS current_name,
               count(DISTINCT partner)::INT AS group_names, count(DISTINCT country_code)::INT AS group_codes,
               {sql.IMPORTS_SUM} + {sql.EXPORTS_SUM} AS group_total
        FROM named JOIN members ON country_name = partner GROUP BY group_code)
    SELECT * FROM members JOIN summaries USING (group_code)"""


def partner_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve partner identities across name and code changes, grouping entries that name-based reports split."""
    return resolve_identity_groups(facts(spark, data_dir))


def partner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster partners into eight segments by the mix of HS chapters they supply."""
    return segment_partners(facts(spark, data_dir))


def export_province_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use raking to estimate exports by HS chapter and province for years with no domestic feed."""
    lines = read_lines(spark, data_dir, [TOTAL_EXPORTS, DOMESTIC_EXPORTS])
    return rake_export_provinces(lines, read_table(spark, data_dir, "control_lines"))
