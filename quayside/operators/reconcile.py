"""Checks that no value was lost or invented: against the publisher's totals and against the feeds.

Two sides are compared by stacking them and summing each into its own column. That is a full outer
join in a single shuffle of partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    nullif,
    when,
)

from quayside.functions.codes import (
    CHAPTER_DIGITS,
    NO_PROVINCE,
    SPECIAL_CHAPTERS,
    province_bucket,
)
from quayside.functions.money import sum_dollars
from quayside.functions.months import month_of_period, year_of
from quayside.operators.common import filter_trade_flows
from quayside.operators.ingest import (
    to_chapter_lines,
    code_prefix,
    has_valid_code,
    is_feed,
    line_trade_type,
    filter_valid_lines,
)
from quayside.operators.labels import lookup_countries
from quayside.schemas import DOMESTIC_EXPORTS, FACT_KEY, TOTAL_EXPORTS

RELEASE_KEY = ("archive_year", "trade_type")


def detail_and_control_totals(
    lines: DataFrame, controls: DataFrame, *extra_keys: str
) -> DataFrame:
    """`detail_total` and `ref_total` per archive year, flow and period; null where a side has no lines.

    Works on streams as well.
    """
    keys = (*RELEASE_KEY, "ym", *extra_keys)
    value = coalesce("value_cad", lit(0))
    detail = filter_valid_lines(lines).select(*keys, value.alias("detail"))
    stacked = detail.unionByName(
        controls.select(*keys, value.alias("control")), allowMissingColumns=True
    )
    # Streaming state is refused if a key turns nullable, as the flow would once control lines first arrive.
    groups = stacked.fillna({"trade_type": ""}).groupBy(*keys)
    return groups.agg(
        F.sum("detail").alias("detail_total"), F.sum("control").alias("ref_total")
    )


def national_totals(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """`side_totals` of imports and of total exports, as they are before the province split."""
    return detail_and_control_totals(lines.filter(~is_feed(DOMESTIC_EXPORTS)), controls)


def monthly_gaps(totals: DataFrame) -> DataFrame:
    """The gap of each month in `national_totals`; null in a release that has no controls at all."""
    months = totals.select(
        *RELEASE_KEY,
        month_of_period("ym").alias("date"),
        coalesce("detail_total", lit(0)).alias("detail_total"),
        when(_release_has_controls(), coalesce("ref_total", lit(0))).alias("ref_total"),
    )
    return _with_gaps(months)


def open_gaps(totals: DataFrame) -> DataFrame:
    """The months of `national_totals` whose two sides disagree."""
    return monthly_gaps(totals).filter(col("gap_cad") != 0).drop("gap_pct")


def overall_gaps(totals: DataFrame) -> DataFrame:
    """The gap of each flow. All detail counts, so `months_without_control` explains part of it."""
    flows = totals.groupBy("trade_type").agg(
        sum_dollars("detail_total").alias("detail_total"),
        F.sum("ref_total").alias("ref_total"),
        count_if(col("ref_total").isNull()).alias("months_without_control"),
    )
    control = nullif(col("ref_total"), lit(0))
    gap = control - col("detail_total")
    return flows.select(
        "trade_type",
        "detail_total",
        "ref_total",
        gap.alias("gap_cad"),
        (gap * 100.0 / control).alias("gap_pct"),
        "months_without_control",
    )


def province_gaps(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Monthly gaps of imports by province of clearance and of domestic exports by province of origin."""
    totals = detail_and_control_totals(
        lines.filter(~is_feed(TOTAL_EXPORTS)), controls, "province"
    )
    coded = totals.withColumns(
        {"is_checked": _release_has_controls(), "code": province_bucket("province")}
    )
    return _with_gaps(
        coded.filter(col("is_checked") & (col("code") != NO_PROVINCE))
        .groupBy("trade_type", month_of_period("ym").alias("date"), "code")
        .agg(
            sum_dollars("detail_total").alias("detail_total"),
            sum_dollars("ref_total").alias("ref_total"),
        )
    )


def store_gaps(facts: DataFrame, controls: DataFrame) -> DataFrame:
    """Per flow and month, the store's gap to the publisher's current totals, and how many chapters differ.

    The control side and the gaps are null in a calendar year and flow that has no control rows at all.
    """
    keys = ("trade_type", "date", "hs2")
    value = coalesce("value_cad", lit(0))
    stacked = filter_trade_flows(facts).select(*keys, value.alias("stored"))
    stacked = stacked.unionByName(
        controls.select(*keys, value.alias("control")), allowMissingColumns=True
    )
    chapters = stacked.groupBy(*keys).agg(
        sum_dollars("stored").alias("stored"), F.sum("control").alias("control")
    )
    months = chapters.groupBy("trade_type", "date").agg(
        sum_dollars("stored").alias("detail_total"),
        F.sum("control").alias("control"),
        count_if(col("stored") != coalesce("control", lit(0))).alias("differing"),
    )
    is_checked = (
        count("control").over(Window.partitionBy("trade_type", year_of("date"))) > 0
    )
    gaps = _with_gaps(
        months.withColumn("ref_total", when(is_checked, coalesce("control", lit(0))))
    )
    return (
        gaps.withColumn(
            "gap_chapters", when(col("ref_total").isNotNull(), col("differing"))
        )
        .withColumnRenamed("detail_total", "store_total")
        .drop("control", "differing")
    )


def _release_has_controls() -> Column:
    return count("ref_total").over(Window.partitionBy(*RELEASE_KEY)) > 0


def _with_gaps(totals: DataFrame) -> DataFrame:
    control = col("ref_total")
    gap = control - col("detail_total")
    divisor = when(control == 0, 1).otherwise(control)
    return totals.withColumns(
        {"gap_cad": gap, "gap_pct": bround(gap * 100.0 / divisor, 2)}
    )


def audit_additivity(lines: DataFrame, split: DataFrame) -> DataFrame:
    """Per month, how far split exports are from the two feeds that they were made from.

    Real provinces should add up to domestic exports, and all rows to total exports.
    """
    feeds = to_chapter_lines(lines).groupBy("ym")
    feed_sums = feeds.agg(
        sum_dollars(where=is_feed(TOTAL_EXPORTS)).alias("total_feed"),
        sum_dollars(where=is_feed(DOMESTIC_EXPORTS)).alias("domestic_feed"),
    ).withColumn("date", month_of_period("ym"))
    split_rows = split.select(
        "date",
        col("value_cad").alias("split_total"),
        when(province_bucket("province") != NO_PROVINCE, col("value_cad")).alias(
            "split_provinces"
        ),
    )
    sums = ("total_feed", "domestic_feed", "split_total", "split_provinces")
    return (
        feed_sums.unionByName(split_rows, allowMissingColumns=True)
        .groupBy("date")
        .agg(*(sum_dollars(name).alias(name) for name in sums))
        .withColumn("domestic_gap", col("split_provinces") - col("domestic_feed"))
        .withColumn("total_gap", col("split_total") - col("total_feed"))
    )


def find_late_line_overwrites(staged: DataFrame) -> DataFrame:
    """Per month and flow, the staged value that a merge drops because a later archive year has its key.

    A late line in the next year's release replaces the earlier sum of its key instead of adding to it.
    The monthly reconciliation cannot see this, as it checks each release on its own.
    """
    keys = staged.groupBy(*FACT_KEY).agg(
        count("*").alias("releases"),
        sum_dollars().alias("staged"),
        max_by("value_cad", "archive_year").alias("kept"),
    )
    months = keys.groupBy("date", "trade_type").agg(
        count_if(col("releases") > 1).alias("overwritten_keys"),
        sum_dollars("staged").alias("staged_value"),
        sum_dollars("kept").alias("kept_value"),
    )
    affected = months.filter(col("overwritten_keys") > 0)
    return affected.withColumn("lost_value", col("staged_value") - col("kept_value"))


def audit_completeness(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Where every line and dollar of a month goes: dropped, kept though odd, or ordinary."""
    by_code = when(~coalesce(has_valid_code(), lit(False)), "dropped_code").when(
        code_prefix(CHAPTER_DIGITS).isin(*SPECIAL_CHAPTERS), "special_chapter"
    )
    by_partner = when(col("country_name").isNull(), "unresolved_country").otherwise(
        "ordinary"
    )
    keys = ("trade_type", "archive_year", "ym", "country_code", "code_category")
    groups = (
        lines.select("*", line_trade_type(), by_code.alias("code_category"))
        .groupBy(*keys)
        .agg(count("*").alias("line_count"), sum_dollars().alias("value_cad"))
    )
    return (
        lookup_countries(groups, countries)
        .withColumns(
            {
                "date": month_of_period("ym"),
                "category": coalesce("code_category", by_partner),
            }
        )
        .groupBy("trade_type", "date", "category")
        .agg(F.sum("line_count").alias("line_count"), sum_dollars().alias("value_cad"))
    )
