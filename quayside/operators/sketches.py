"""Aggregations over detail lines that avoid shuffling the lines or their distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from quayside.functions.codes import CHAPTER_DIGITS, format_hs_code
from quayside.functions.money import sum_dollars
from quayside.functions.months import year_of_period
from quayside.operators.ingest import code_prefix, padded_code, filter_valid_lines
from quayside.session import materialize

# 2**14 hashes per sketch: exact up to that many products, and within about 0.8% beyond.
SKETCH_SIZE_LOG2 = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
MAX_EXACT_DOUBLE_INT = 2**53


def product_variety(lines: DataFrame) -> DataFrame:
    """Estimate the distinct product count per partner, flow and year. A null year marks the all-years rollup.

    Theta sketches are insensitive to input order and duplicates, and the yearly sketches
    are merged into the rollup without a second scan.
    """
    size_log2 = lit(SKETCH_SIZE_LOG2)
    group_keys = ("trade_type", "country_code")
    yearly_sketches = (
        filter_valid_lines(lines)
        .filter(col("country_code").isNotNull())
        .groupBy(
            "country_code", year_of_period(col("ym")).alias("trade_year"), "trade_type"
        )
        .agg(
            count("*").alias("line_count"),
            theta_sketch_agg("hs_raw", size_log2).alias("codes"),
        )
    )
    return yearly_sketches.groupingSets(
        [[*group_keys, "trade_year"], group_keys], *group_keys, "trade_year"
    ).agg(
        F.sum("line_count").alias("line_count"),
        theta_sketch_estimate(theta_union_agg("codes", size_log2)).alias("products"),
    )


def line_value_quantiles(lines: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of line values per flow and chapter, without interpolation.

    The sketch uses doubles, so values too large to represent exactly are collected separately and ranked exactly.
    Sums fit in 64 bits, which limits these outliers to about a thousand of each sign.
    """
    value = col("value_cad")
    in_range_value = when(
        value.between(-MAX_EXACT_DOUBLE_INT, MAX_EXACT_DOUBLE_INT), value
    )
    non_null_lines = filter_valid_lines(lines).filter(value.isNotNull())
    by_chapter = non_null_lines.withColumn(
        "chapter", code_prefix(CHAPTER_DIGITS)
    ).groupBy("chapter", "trade_type")
    summaries = by_chapter.agg(
        count("*").alias("line_count"),
        percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        ),
        F.max(value).alias("max_value"),
        F.min(in_range_value).alias("floor"),
        F.max(in_range_value).alias("ceiling"),
        sort_array(collect_list(when(value < -MAX_EXACT_DOUBLE_INT, value))).alias(
            "lowest"
        ),
        sort_array(
            collect_list(when(value > MAX_EXACT_DOUBLE_INT, value)), asc=False
        ).alias("highest"),
    )

    def build_quantile_column(index: int, name: str) -> Column:
        rank = ceil(col("line_count") * QUANTILES[name])
        num_below = (rank - 1).try_cast("int")
        num_above = (col("line_count") - rank).try_cast("int")
        exact_values = get("lowest", num_below), get("highest", num_above)
        return coalesce(
            *exact_values, greatest("floor", least(get("estimates", index), "ceiling"))
        ).alias(name)

    quantiles = (
        build_quantile_column(index, name) for index, name in enumerate(QUANTILES)
    )
    hs2 = format_hs_code("chapter", CHAPTER_DIGITS).alias("hs2")
    return summaries.select("trade_type", hs2, "line_count", *quantiles, "max_value")


def dominant_lanes(import_lines: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the (product, partner, province) lanes with at least 1 / `share_denominator` of positive import value.

    A lane's total never exceeds its product's, and at most `share_denominator` products reach the threshold. Those
    are broadcast and only their lanes are aggregated, giving exact values at a cost comparable to a sketch.
    """
    positive_lines = filter_valid_lines(import_lines).filter(col("value_cad") > 0)
    product_totals = materialize(
        positive_lines.groupBy("hs_raw").agg(sum_dollars().alias("value_estimate"))
    )
    grand_total = product_totals.agg(sum_dollars("value_estimate")).scalar()
    is_dominant = (
        col("value_estimate").cast("decimal(19,0)") * share_denominator >= grand_total
    )
    candidates = positive_lines.join(
        broadcast(product_totals.filter(is_dominant)), "hs_raw", "left_semi"
    )
    totals = candidates.groupBy("feed", "hs_raw", "country_code", "province").agg(
        sum_dollars().alias("value_estimate")
    )
    lanes = totals.filter(is_dominant)
    return lanes.select(
        padded_code(),
        "country_code",
        "province",
        "value_estimate",
        grand_total.alias("total_imports"),
    )
