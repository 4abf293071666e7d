"""Build the ten published datasets.

Every report takes the output of `prepare_report_facts`, or a `rollup` of it with the required dimensions.
Rankings are computed after aggregation, on one row per partner, chapter or province.
A report is empty if the store lacks its dimension.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, grouping, lit

from quayside.functions.codes import province_bucket
from quayside.functions.money import sum_dollars
from quayside.functions.months import shift_month
from quayside.operators.common import (
    balance,
    pivot_flows,
    is_flow,
    latest_month,
    with_rank,
    filter_to_top_n,
    filter_trade_flows,
    trailing_window,
)
from quayside.operators.conform import normalize_legacy_schema
from quayside.operators.labels import with_chapter_name, with_province_name
from quayside.schemas import EXPORT
from quayside.session import materialize
from quayside.settings import DATA_SOURCE, SNAPSHOT_MONTHS, TOP_N, format_utc_timestamp

AMOUNT_COLUMNS = ("imports", "exports")
# Placeholder values for stores with no partner or product breakdown.
UNKNOWN_PARTNER, ALL_PRODUCTS = "Unknown", "Total"


def prepare_report_facts(store: DataFrame) -> DataFrame:
    """Normalize any supported store schema to the current column names, with `partner` and `fact_rows` columns."""
    facts = normalize_legacy_schema(store).withColumn(
        "fact_rows", lit(1).cast("bigint")
    )
    if "partner" in facts.columns:
        return facts
    has_country_name = "country_name" in facts.columns
    return facts.withColumn(
        "partner", col("country_name") if has_country_name else lit(UNKNOWN_PARTNER)
    )


def rollup(facts: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate report facts by month, flow and the given dimensions, skipping any that are missing."""
    keys = [
        "date",
        "trade_type",
        *(column for column in dimensions if column in facts.columns),
    ]
    return facts.groupBy(keys).agg(*_rollup_aggregates())


def partner_and_product_rollups(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the partner and product rollups used by all datasets in a single scan of the facts."""
    base_keys = ["date", "trade_type"]
    product_keys = [
        column for column in ("province", "hs2", "commodity") if column in facts.columns
    ]
    grouped = facts.groupingSets(
        [[*base_keys, "partner"], [*base_keys, *product_keys]],
        *base_keys,
        "partner",
        *product_keys,
    )
    rollups = materialize(
        grouped.agg(
            (grouping("partner") == 0).alias("by_partner"), *_rollup_aggregates()
        )
    )
    return rollups.filter("by_partner").drop(*product_keys), rollups.filter(
        "NOT by_partner"
    ).drop("partner")


def monthly(facts: DataFrame) -> DataFrame:
    """Return national imports, exports and trade balance per month."""
    return _pivot(facts, "date").select("date", *AMOUNT_COLUMNS, balance())


def countries(facts: DataFrame) -> DataFrame:
    """Return all-time trade per partner name, ranked by descending total."""
    return with_rank(_pivot(facts, "partner"), "total", ["partner"])


def countries_monthly(facts: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return monthly trade for the `top_n` partners by all-time total."""
    return _top_series(facts, "partner", top_n)


def commodities(facts: DataFrame, hs_names: DataFrame) -> DataFrame:
    """Return all-time trade per chapter label, ranked by descending total. Chapters sharing a label are combined."""
    return with_rank(
        _pivot(_by_commodity(facts, hs_names), "commodity"), "total", ["commodity"]
    )


def commodities_monthly(
    facts: DataFrame, hs_names: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return monthly trade for the `top_n` chapter labels by all-time total."""
    return _top_series(_by_commodity(facts, hs_names), "commodity", top_n)


def chapters(facts: DataFrame, hs_names: DataFrame) -> DataFrame:
    """Return all-time trade per chapter code, ranked by descending total."""
    totals = with_rank(
        _pivot(_with_dimension_or_empty(facts, "hs2"), "hs2"), "total", ["hs2"]
    )
    labelled = with_chapter_name(totals, hs_names, "hs2_name")
    return labelled.select("hs2", "hs2_name", *AMOUNT_COLUMNS, "total", "position")


def provinces(
    facts: DataFrame, province_names: DataFrame, months: int = SNAPSHOT_MONTHS
) -> DataFrame:
    """Return trade per province over the trailing months. Re-exports are reported under province code `ZZ`."""
    province_facts = _by_province(facts)
    end_month = latest_month(province_facts)
    totals = with_rank(
        _pivot(trailing_window(province_facts, months, end_month), "code"),
        "total",
        ["code"],
    )
    return with_province_name(totals, province_names).select(
        "code",
        *AMOUNT_COLUMNS,
        "name",
        "total",
        shift_month(end_month, 1 - months).alias("period_start"),
        end_month.alias("period_end"),
        "position",
    )


def provinces_commodities(
    facts: DataFrame, hs_names: DataFrame, months: int = SNAPSHOT_MONTHS
) -> DataFrame:
    """Return trade per province and chapter over the trailing months."""
    recent_facts = trailing_window(
        _by_province(_with_dimension_or_empty(facts, "hs2")), months
    )
    totals = with_rank(_pivot(recent_facts, "code", "hs2"), "total", ["code", "hs2"])
    labelled = with_chapter_name(totals, hs_names)
    return labelled.select(
        "code", "hs2", *AMOUNT_COLUMNS, "commodity", "total", "position"
    )


def provinces_monthly(facts: DataFrame, province_names: DataFrame) -> DataFrame:
    """Return the full monthly trade history per province."""
    totals = with_rank(
        _pivot(_by_province(facts), "date", "code"), "total", ["code"], within=["date"]
    )
    labelled = with_province_name(totals, province_names)
    return labelled.select("date", "code", *AMOUNT_COLUMNS, "name", "total", "position")


def provinces_commodities_monthly(facts: DataFrame, hs_names: DataFrame) -> DataFrame:
    """Return the full monthly trade history per province and chapter."""
    province_facts = _by_province(_with_dimension_or_empty(facts, "hs2"))
    totals = with_rank(
        _pivot(province_facts, "date", "code", "hs2"),
        "total",
        ["code", "hs2"],
        within=["date"],
    )
    labelled = with_chapter_name(totals, hs_names)
    return labelled.select(
        "date", "code", "hs2", *AMOUNT_COLUMNS, "commodity", "total", "position"
    )


def metadata(
    facts: DataFrame, now: datetime, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Summarize the store in one row: date range, row count and, if it has provinces, the domestic/re-export split."""
    columns = [
        lit(format_utc_timestamp(now)).alias("last_updated"),
        lit(data_source).alias("data_source"),
        F.min("date").alias("first_period"),
        F.max("date").alias("last_period"),
        coalesce(F.sum("fact_rows"), lit(0)).alias("total_rows"),
    ]
    if "province" in facts.columns:
        is_allocated = col("province").isNotNull()
        columns += [
            sum_dollars(where=is_flow(EXPORT) & is_allocated).alias(
                "export_domestic_by_province_cad"
            ),
            sum_dollars(where=is_flow(EXPORT) & ~is_allocated).alias(
                "export_re_export_not_allocated_cad"
            ),
        ]
    return facts.agg(*columns)


def _rollup_aggregates() -> list[Column]:
    return [sum_dollars().alias("value_cad"), F.sum("fact_rows").alias("fact_rows")]


def _pivot(facts: DataFrame, *keys: str) -> DataFrame:
    """Pivot flows by the given keys. Unlike ingest, reports exclude rows with a null key or flow."""
    non_null_facts = facts
    for column in (*keys, "trade_type"):
        non_null_facts = non_null_facts.filter(col(column).isNotNull())
    return pivot_flows(non_null_facts, *keys)


def _top_series(facts: DataFrame, key: str, top_n: int) -> DataFrame:
    return with_rank(
        _pivot(filter_to_top_n(facts, key, top_n), "date", key),
        "total",
        [key],
        within=["date"],
    )


def _with_dimension_or_empty(facts: DataFrame, dimension: str) -> DataFrame:
    """Return `facts` if it has the dimension column, otherwise an empty DataFrame with that column added."""
    if dimension in facts.columns:
        return facts
    return facts.withColumn(dimension, lit(None).cast("string")).limit(0)


def _by_province(facts: DataFrame) -> DataFrame:
    return filter_trade_flows(_with_dimension_or_empty(facts, "province")).withColumn(
        "code", province_bucket("province")
    )


def _by_commodity(facts: DataFrame, hs_names: DataFrame) -> DataFrame:
    """Return monthly totals by `commodity`, or by chapter label if it is missing. Empty if it is always `Total`."""
    if "commodity" not in facts.columns:
        return with_chapter_name(
            rollup(_with_dimension_or_empty(facts, "hs2"), "hs2"), hs_names
        )
    monthly_totals = rollup(facts, "commodity")
    is_product = ~col("commodity").eqNullSafe(ALL_PRODUCTS)
    return monthly_totals.filter(monthly_totals.agg(bool_or(is_product)).scalar())
