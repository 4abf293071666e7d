"""Product-level analytics. These read the detail lines because the store is at chapter grain.

Each query aggregates by product and partner first, so skewed partner or product keys are
reduced by map-side partial aggregation before any ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from quayside.functions.codes import (
    SUBHEADING_DIGITS,
    hs_display,
    format_hs_code,
    province_bucket,
)
from quayside.functions.money import sum_dollars, share
from quayside.functions.months import shift_period, year_of_period
from quayside.operators.common import balance, pivot_flows, leader, with_rank
from quayside.operators.ingest import (
    code_prefix,
    line_trade_type,
    padded_code,
    filter_valid_lines,
)
from quayside.operators.labels import with_product_name


def to_subheading_lines(lines: DataFrame) -> DataFrame:
    """Return valid lines with `trade_year` and `subheading`, the six-digit prefix common to both flows."""
    return filter_valid_lines(lines).withColumns(
        {
            "trade_year": year_of_period(col("ym")),
            "subheading": code_prefix(SUBHEADING_DIGITS),
        }
    )


def _hs6() -> Column:
    return format_hs_code("subheading", SUBHEADING_DIGITS).alias("hs6")


def _has_partner() -> Column:
    return col("country_code").isNotNull()


def top_products(lines: DataFrame, hs_names: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top full-length codes by value. Import and export codes differ in width and rank as separate rows."""
    totals = pivot_flows(filter_valid_lines(lines), "feed", "hs_raw").select(
        "*", padded_code()
    )
    top_totals = (
        totals.withColumn("hs", hs_display("hs_code"))
        .orderBy(desc("total"), "hs")
        .limit(limit)
    )
    labelled = with_product_name(with_rank(top_totals, "total", ["hs"]), hs_names)
    return labelled.select("hs", "name", "imports", "exports", "total", "position")


def partner_top_products(
    lines: DataFrame, hs_names: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by value per partner and flow, with each product's share of the group total."""
    partition_keys = ["country_code", "feed"]
    partner_lines = filter_valid_lines(lines).filter(_has_partner())
    products = partner_lines.groupBy(*partition_keys, "hs_raw").agg(
        sum_dollars().alias("value_cad")
    )
    with_totals = products.withColumn(
        "partner_total", F.sum("value_cad").over(Window.partitionBy(partition_keys))
    )
    ranked = with_rank(
        with_totals, "value_cad", ["hs_raw"], within=partition_keys, limit=limit
    )
    return with_product_name(ranked.select("*", padded_code()), hs_names).select(
        "country_code",
        line_trade_type(),
        "hs_code",
        "name",
        "value_cad",
        share(col("value_cad"), col("partner_total")).alias("share"),
        "position",
    )


def subheading_balance(lines: DataFrame) -> DataFrame:
    """Compute yearly imports, exports and trade balance per partner and six-digit subheading."""
    totals = pivot_flows(
        to_subheading_lines(lines), "trade_year", "country_code", "subheading"
    )
    return totals.select(
        "trade_year", "country_code", _hs6(), "imports", "exports", balance()
    )


def product_markets(import_lines: DataFrame, partner: str) -> DataFrame:
    """Compute total imports, the partner's market share, its top competitor and the top province per subheading."""
    subtotals = (
        to_subheading_lines(import_lines)
        .withColumn("code", province_bucket("province"))
        .groupingSets(
            [["subheading", "country_code"], ["subheading", "code"]],
            "subheading",
            "country_code",
            "code",
        )
        .agg(sum_dollars().alias("value_cad"))
    )
    is_province = col("code").isNotNull()
    markets = subtotals.groupBy("subheading").agg(
        sum_dollars(where=is_province).alias("market"),
        sum_dollars(where=col("country_code") == partner).alias("partner_imports"),
        leader("country_code", "value_cad", where=col("country_code") != partner).alias(
            "rival"
        ),
        leader("code", "value_cad", where=is_province).alias("buyer"),
    )
    return markets.select(
        _hs6(),
        "market",
        "partner_imports",
        share(col("partner_imports"), col("market")).alias("partner_share"),
        col("rival.country_code").alias("top_rival"),
        col("rival.value_cad").alias("rival_imports"),
        col("buyer.code").alias("top_province"),
        col("buyer.value_cad").alias("province_imports"),
    )


def aggregate_by_supplier(import_lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum imports by partner and subheading, keeping only positive totals."""
    partner_lines = to_subheading_lines(import_lines).filter(_has_partner())
    totals = partner_lines.groupBy(*extra_keys, "subheading", "country_code").agg(
        sum_dollars().alias("value_cad")
    )
    return totals.filter(col("value_cad") > 0)


def supplier_concentration(import_lines: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and the top supplier per subheading and year."""
    value = col("value_cad").cast("double")
    suppliers_by_market = aggregate_by_supplier(import_lines, "trade_year").groupBy(
        "subheading", "trade_year"
    )
    markets = suppliers_by_market.agg(
        count("*").cast("int").alias("suppliers"),
        sum_dollars().alias("imports"),
        F.sum(value * value).alias("squares"),
        leader("country_code", "value_cad").alias("top"),
    )
    return markets.select(
        "trade_year",
        _hs6(),
        "suppliers",
        "imports",
        (col("squares") / F.pow("imports", 2)).alias("hhi"),
        col("top.country_code").alias("top_supplier"),
        (col("top.value_cad") / col("imports")).alias("top_share"),
    )


def product_turnover(lines: DataFrame, months: int = 12) -> DataFrame:
    """Break down each partner's change between the last two periods by new, lost and continuing products."""
    valid_lines = filter_valid_lines(lines)

    def in_last_months(num_months: int) -> Column:
        return (
            col("ym") > valid_lines.agg(shift_period(F.max("ym"), -num_months)).scalar()
        )

    recent = valid_lines.filter(_has_partner() & in_last_months(2 * months)).withColumn(
        "is_current", in_last_months(months)
    )
    products = recent.groupBy("country_code", "trade_type", "hs_raw").agg(
        sum_dollars(where=col("is_current")).alias("current"),
        sum_dollars(where=~col("is_current")).alias("prior"),
    )
    current, prior = col("current"), col("prior")
    is_new = prior <= 0
    is_lost = current <= 0
    is_continuing = (current > 0) & (prior > 0)
    return (
        products.filter((current > 0) | (prior > 0))
        .groupBy("country_code", "trade_type")
        .agg(
            count_if(is_new).alias("new_products"),
            count_if(is_lost).alias("lost_products"),
            count_if(is_continuing).alias("continuing_products"),
            sum_dollars(current, where=is_new).alias("new_value"),
            sum_dollars(prior, where=is_lost).alias("lost_value"),
            sum_dollars(current - prior, where=is_continuing).alias(
                "continuing_change"
            ),
        )
    )
