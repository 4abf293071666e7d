"""Trade dashboard queries over the store, computed for all partners at once.

Each query takes facts; apply `filter_facts` first to restrict the month range. Each aggregates before
computing ranks or shares, so window sizes are bounded by dimension cardinality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    get,
    grouping,
    grouping_id,
    inline,
    lit,
    map_from_entries,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from quayside.functions.codes import NO_PROVINCE, province_bucket
from quayside.functions.money import sum_dollars, percent, share
from quayside.functions.months import month_index, shift_month, year_of
from quayside.operators.common import (
    balance,
    pivot_flows,
    flow_sums,
    is_flow,
    latest_month,
    with_rank,
    total,
    filter_trade_flows,
    trailing_window,
)
from quayside.operators.labels import with_chapter_name
from quayside.operators.reports import AMOUNT_COLUMNS, monthly
from quayside.schemas import EXPORT, IMPORT

CUBE_DIMENSIONS = ("trade_year", "country_code", "hs2", "code")


def _totals_by(facts: DataFrame, **dimensions: Column) -> DataFrame:
    """Compute flow totals per `dimension` and `member` for several dimensions in a single scan."""
    names = list(dimensions)
    dimension = coalesce(*(when(grouping(name) == 0, name) for name in names))
    return (
        filter_trade_flows(facts)
        .withColumns(dimensions)
        .groupingSets([[name] for name in names], *names)
        .agg(dimension.alias("dimension"), *flow_sums())
        .select("dimension", coalesce(*names).alias("member"), *AMOUNT_COLUMNS, total())
    )


def totals_by_dimension(facts: DataFrame) -> DataFrame:
    """Compute totals by partner, chapter and province. Null members are kept, so each sums to the national total."""
    return _totals_by(
        facts,
        partner=col("country_name"),
        chapter=col("hs2"),
        province=province_bucket("province"),
    )


def build_overview(facts: DataFrame, top_partners: int = 10) -> DataFrame:
    """Return totals for the nation, the top partners and all provinces, each ranked within its `level`."""
    totals = _totals_by(
        facts, partner=col("country_name"), province=province_bucket("province")
    )
    totals = totals.withColumnsRenamed({"dimension": "level", "member": "label"})
    ranked = with_rank(
        totals.filter(col("label").isNotNull()), "total", ["label"], within=["level"]
    )
    top_ranked = ranked.filter(
        (col("level") != "partner") | (col("position") <= top_partners)
    )
    national_totals = pivot_flows(facts).withColumns(
        {"level": lit("nation"), "label": lit("All"), "position": lit(1)}
    )
    return national_totals.unionByName(top_ranked).select(
        "level", "label", *AMOUNT_COLUMNS, "total", balance(), "position"
    )


def build_monthly_trend(facts: DataFrame) -> DataFrame:
    """Return the monthly report with month-over-month changes and year-over-year growth, by calendar month."""
    month_window = Window.orderBy(month_index("date"))

    def lag_months(name: str, months: int) -> Column:
        return first(name).over(month_window.rangeBetween(-months, -months))

    mom_changes = {
        f"{name}_change": col(name) - lag_months(name, 1)
        for name in (*AMOUNT_COLUMNS, "balance")
    }
    yoy_growth = {
        f"{name}_yoy_pct": percent(
            col(name) - lag_months(name, 12), lag_months(name, 12)
        )
        for name in AMOUNT_COLUMNS
    }
    return monthly(facts).withColumns(mom_changes | yoy_growth)


def build_partner_profile(facts: DataFrame) -> DataFrame:
    """Return monthly trade per partner code, with its trailing 12-month total and share of national trade."""
    national_total = F.sum("total").over(Window.partitionBy("date"))
    trailing_12m_window = (
        Window.partitionBy("country_code")
        .orderBy(month_index("date"))
        .rangeBetween(-11, 0)
    )
    monthly_totals = pivot_flows(
        filter_trade_flows(facts), "country_code", "date"
    ).withColumn("national", national_total)
    return monthly_totals.filter(col("country_code").isNotNull()).select(
        "country_code",
        "date",
        *AMOUNT_COLUMNS,
        "total",
        balance(),
        F.sum("total").over(trailing_12m_window).alias("total_12m"),
        share(col("total"), col("national")).alias("share"),
    )


def compute_chapter_shares(facts: DataFrame, hs_names: DataFrame) -> DataFrame:
    """Rank chapters within each flow and compute their share and cumulative share of the flow total."""
    value = col("value_cad")
    chapter_facts = filter_trade_flows(facts).filter(col("hs2").isNotNull())
    totals = chapter_facts.groupBy("trade_type", "hs2").agg(
        sum_dollars().alias("value_cad")
    )
    flow_window = Window.partitionBy("trade_type")
    flow_total = F.sum(value).over(flow_window)
    shares = with_rank(totals, "value_cad", ["hs2"], within=["trade_type"]).withColumns(
        {
            "share": share(value, flow_total),
            "cumulative_share": share(
                F.sum(value).over(flow_window.orderBy("position")), flow_total
            ),
        }
    )
    enriched = with_chapter_name(shares, hs_names)
    return enriched.select(
        "trade_type",
        "hs2",
        "commodity",
        "value_cad",
        "position",
        "share",
        "cumulative_share",
    )


def build_opportunity_matrix(facts: DataFrame) -> DataFrame:
    """Assign each (partner, chapter) pair to a quadrant by import market size and the partner's market share.

    Each partner's totals are collected into one map, and the market sizes into one array. Both are bounded by the
    100 possible two-digit chapters.
    """
    imports = facts.filter(is_flow(IMPORT) & col("hs2").isNotNull())
    markets = (
        imports.groupBy("hs2")
        .agg(sum_dollars().alias("market"))
        .filter(col("market") > 0)
    )
    sorted_markets = markets.agg(sort_array(collect_list(struct("market", "hs2"))))
    partners = (
        imports.filter(col("country_code").isNotNull())
        .groupBy("country_code", "hs2")
        .agg(sum_dollars().alias("value_cad"))
        .join(markets, "hs2", "left_semi")
        .groupBy("country_code")
        .agg(
            map_from_entries(collect_list(struct("hs2", "value_cad"))).alias(
                "supplied"
            ),
            sum_dollars().alias("partner_total"),
        )
        .withColumn("markets", sorted_markets.scalar())
    )
    zero = lit(0).cast("bigint")
    # No market lies strictly between the two middle values, so the upper median gives the same split as the median.
    partner_chapters = partners.withColumns(
        {
            "median_market": get("markets", shiftright(size("markets"), 1))["market"],
            "all_markets": aggregate(
                "markets.market", zero, lambda acc, market: acc + market
            ),
        }
    ).select(
        "country_code",
        "supplied",
        "partner_total",
        "median_market",
        "all_markets",
        inline("markets"),
    )
    partner_chapters = partner_chapters.withColumn(
        "partner_imports", coalesce(try_element_at("supplied", "hs2"), zero)
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        return col(left).cast("decimal(19,0)") * col(right).cast("decimal(19,0)")

    is_large_market = col("market") >= col("median_market")
    is_low_share = multiply_as_decimal(
        "partner_imports", "all_markets"
    ) < multiply_as_decimal("partner_total", "market")
    quadrant = when(
        is_large_market, when(is_low_share, "opportunity").otherwise("stronghold")
    ).otherwise(when(is_low_share, "marginal").otherwise("niche"))
    return partner_chapters.select(
        "country_code",
        "hs2",
        "market",
        "partner_imports",
        share(col("partner_imports"), col("market")).alias("share"),
        share(col("partner_total"), col("all_markets")).alias("overall_share"),
        quadrant.alias("quadrant"),
    )


def rank_partner_export_chapters(facts: DataFrame, hs_names: DataFrame) -> DataFrame:
    """Rank chapters by export value for each partner, including the trade balance per chapter."""
    valid_facts = filter_trade_flows(facts).filter(
        col("country_code").isNotNull() & col("hs2").isNotNull()
    )
    ranked = with_rank(
        pivot_flows(valid_facts, "country_code", "hs2"),
        "exports",
        ["hs2"],
        within=["country_code"],
    )
    enriched = with_chapter_name(ranked, hs_names)
    return enriched.select(
        "country_code", "hs2", "commodity", "exports", "imports", balance(), "position"
    )


def compute_province_demand(
    facts: DataFrame, hs_names: DataFrame, top_chapters: int = 5
) -> DataFrame:
    """Return each province's share of total imports and its top chapters by import value."""
    imports = facts.filter(is_flow(IMPORT))
    totals = (
        imports.groupBy(province_bucket("province").alias("code"), "hs2")
        .agg(sum_dollars().alias("imports"))
        .withColumn(
            "province_imports", F.sum("imports").over(Window.partitionBy("code"))
        )
        .filter(col("hs2").isNotNull())
    )
    top_ranked = with_rank(
        totals, "imports", ["hs2"], within=["code"], limit=top_chapters
    )
    return with_chapter_name(top_ranked, hs_names).select(
        "code",
        "hs2",
        "commodity",
        "imports",
        "position",
        share(col("imports"), col("province_imports")).alias("chapter_share"),
        "province_imports",
        share(col("province_imports"), imports.agg(sum_dollars()).scalar()).alias(
            "province_share"
        ),
    )


def trade_cube(facts: DataFrame) -> DataFrame:
    """Compute all subtotals by year, partner, chapter and province. `summed_over` is the grouping id.

    Facts are pre-aggregated to the finest grain, so the cube's 16x row expansion never applies to the raw facts.
    """
    trade_facts = filter_trade_flows(facts).withColumns(
        {"trade_year": year_of("date"), "code": province_bucket("province")}
    )
    return (
        pivot_flows(trade_facts, *CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            *(sum_dollars(name).alias(name) for name in AMOUNT_COLUMNS),
        )
        .select("summed_over", *CUBE_DIMENSIONS, *AMOUNT_COLUMNS)
    )


def compute_growth_contributions(facts: DataFrame, months: int = 12) -> DataFrame:
    """Compute the contribution of each (partner, chapter) pair to the change between the last two periods."""
    trade_facts = filter_trade_flows(facts)
    end_month = latest_month(trade_facts)
    recent_facts = trailing_window(trade_facts, 2 * months, end_month)
    recent_facts = recent_facts.withColumn(
        "is_current", col("date") >= shift_month(end_month, 1 - months)
    )
    current = sum_dollars(where=col("is_current"))
    prior = sum_dollars(where=~col("is_current"))
    period_totals = recent_facts.groupBy("trade_type", "country_code", "hs2").agg(
        current.alias("current_value"),
        prior.alias("prior_value"),
        (current - prior).alias("value_change"),
    )
    prior_flow_totals = broadcast(
        recent_facts.groupBy("trade_type").agg(prior.alias("flow_prior"))
    )
    return (
        period_totals.join(prior_flow_totals, "trade_type")
        .withColumn("growth_pct", percent(col("value_change"), col("prior_value")))
        .withColumn("contribution_pct", percent(col("value_change"), col("flow_prior")))
        .drop("flow_prior")
    )


def reexport_share(facts: DataFrame) -> DataFrame:
    """Compute domestic exports and re-exports per year, partner and chapter.

    The re-export share is null for years with no province breakdown, where it would be misreported as 100%.
    """
    exports = facts.filter(is_flow(EXPORT)).withColumns(
        {
            "trade_year": year_of("date"),
            "is_domestic": province_bucket("province") != NO_PROVINCE,
        }
    )
    is_domestic = col("is_domestic")
    year = col("trade_year")
    totals = exports.groupBy(year, "country_code", "hs2").agg(
        sum_dollars(where=is_domestic).alias("domestic"),
        sum_dollars(where=~is_domestic).alias("reexports"),
    )
    years_with_province = exports.agg(collect_set(when(is_domestic, year))).scalar()
    ratio = share(col("reexports"), col("domestic") + col("reexports"))
    return totals.withColumn(
        "reexport_share", when(array_contains(years_with_province, year), ratio)
    )
