"""Transform detail lines into facts: clean the codes, aggregate by chapter and split out re-exports.

Every step preserves total value. A line is dropped only for an invalid product code; special
chapters, unknown partners and null keys are retained, so every breakdown sums to the national total.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, substring, when

from quayside.functions.codes import (
    CHAPTER_DIGITS,
    clean_province,
    hs_fits_width,
    hs_prefix,
    format_hs_code,
)
from quayside.functions.money import sum_dollars
from quayside.functions.months import month_of_period
from quayside.operators.labels import with_chapter_name, with_country_name
from quayside.schemas import DOMESTIC_EXPORTS, FACT_COLUMNS, FEEDS, TOTAL_EXPORTS, Feed


def is_feed(feed: Feed) -> Column:
    """Return a predicate that matches lines from the given feed."""
    return col("feed") == feed.name


def by_feed(value_fn: Callable[[Feed], Any]) -> Column:
    """Build a CASE expression that evaluates to `value_fn(feed)` for the line's feed."""
    first_feed, *other_feeds = FEEDS
    case_expr = when(is_feed(first_feed), value_fn(first_feed))
    for feed in other_feeds:
        case_expr = case_expr.when(is_feed(feed), value_fn(feed))
    return case_expr


def line_trade_type() -> Column:
    """Derive `trade_type` from the line's feed."""
    return by_feed(lambda feed: feed.flow).alias("trade_type")


def has_valid_code() -> Column:
    """Check that the product code fits the feed's code width. Evaluates to null for a null code."""
    return by_feed(lambda feed: hs_fits_width(col("hs_raw"), feed.digits))


def code_prefix(digits: int) -> Column:
    """Return the leading digits of the product code as an integer."""
    return by_feed(
        lambda feed: hs_prefix(col("hs_raw"), feed.digits, min(digits, feed.digits))
    )


def padded_code() -> Column:
    """Return the full product code, zero-padded to the feed's code width."""
    return by_feed(lambda feed: format_hs_code("hs_raw", feed.digits)).alias("hs_code")


def chapter_start_code() -> Column:
    """Return the lowest product code in the line's chapter, or null if the line's code is invalid."""
    scale = by_feed(lambda feed: 10 ** (feed.digits - CHAPTER_DIGITS))
    return when(has_valid_code(), code_prefix(CHAPTER_DIGITS) * scale).alias("hs_raw")


def aggregate_lines_by_chapter(lines: DataFrame) -> DataFrame:
    """Sum lines by feed, release, month, chapter, partner and province. Invalid codes form a null chapter.

    Chapter-level operations give the same result on this smaller aggregate as on the original lines.
    """
    keys = (
        "feed",
        "archive_year",
        "ym",
        chapter_start_code(),
        "country_code",
        "province",
    )
    return lines.groupBy(*keys).agg(F.sum("value_cad").alias("value_cad"))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid product code and add `trade_type`."""
    return lines.filter(has_valid_code()).select("*", line_trade_type())


def clean_lines(
    lines: DataFrame, countries: DataFrame, hs_names: DataFrame
) -> DataFrame:
    """Return valid lines at product grain, with zero-padded codes and partner and chapter names."""
    valid_lines = filter_valid_lines(lines).select("*", padded_code())
    valid_lines = valid_lines.withColumn("hs2", substring("hs_code", 1, CHAPTER_DIGITS))
    return with_chapter_name(
        with_country_name(valid_lines, countries), hs_names
    ).select(
        "archive_year",
        month_of_period("ym").alias("date"),
        "trade_type",
        "hs_code",
        "hs2",
        "commodity",
        "country_code",
        "country_name",
        clean_province(col("province")).alias("province"),
        "value_cad",
    )


def to_chapter_lines(lines: DataFrame) -> DataFrame:
    """Project valid lines onto the fact dimensions. Month and chapter remain integers for grouping."""
    return filter_valid_lines(lines).select(
        "feed",
        "archive_year",
        "ym",
        "trade_type",
        code_prefix(CHAPTER_DIGITS).alias("chapter"),
        "country_code",
        clean_province(col("province")).alias("province"),
        coalesce("value_cad", lit(0)).alias("value_cad"),
    )


def with_string_keys(df: DataFrame) -> DataFrame:
    """Replace the integer `ym` and `chapter` columns with string `date` and `hs2`, preserving column order."""
    string_columns = {
        "ym": month_of_period("ym"),
        "chapter": format_hs_code("chapter", CHAPTER_DIGITS),
    }
    return df.withColumns(string_columns).withColumnsRenamed(
        {"ym": "date", "chapter": "hs2"}
    )


def split_exports(lines: DataFrame) -> DataFrame:
    """Split export lines into domestic rows by province and one re-export residual per total-export key.

    Zero residuals are kept intentionally: a merge never deletes, so they are needed to overwrite stale values.
    """
    return _aggregate_postings(_build_postings(lines), "is_residual").drop("trade_type")


def lines_to_facts(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate lines from all three feeds into facts, with one row per archive year and fact key."""
    return with_country_name(
        _aggregate_postings(_build_postings(lines)), countries
    ).select("archive_year", *FACT_COLUMNS)


def _build_postings(lines: DataFrame) -> DataFrame:
    """Explode each line into a province row, a residual row or, for domestic exports, both.

    Emitting domestic lines twice avoids joining total to domestic exports. The split becomes a single
    sum with map-side partial aggregation, so it is unaffected by key skew and null keys.
    """
    residual_flags = (
        when(is_feed(DOMESTIC_EXPORTS), lit([False, True]))
        .when(is_feed(TOTAL_EXPORTS), lit([True]))
        .otherwise(lit([False]))
    )
    postings = to_chapter_lines(lines).withColumn(
        "is_residual", explode(residual_flags)
    )
    return postings.withColumn("province", when(~col("is_residual"), col("province")))


def _aggregate_postings(postings: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum postings by fact key. Residuals are computed only for keys that have total-export lines."""
    value = col("value_cad")
    is_residual = col("is_residual")
    direct_value = F.sum(when(~is_residual, value))
    total_exports = F.sum(when(is_feed(TOTAL_EXPORTS), value))
    residual = total_exports - sum_dollars(
        where=is_residual & is_feed(DOMESTIC_EXPORTS)
    )
    keys = (
        "archive_year",
        "ym",
        "trade_type",
        "chapter",
        "country_code",
        "province",
        *extra_keys,
    )
    totals = postings.groupBy(*keys).agg(
        coalesce(direct_value + residual, direct_value, residual).alias("value_cad")
    )
    return with_string_keys(totals.filter(value.isNotNull()))
