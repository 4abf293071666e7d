"""Name lookups for partners, products and provinces. Unknown codes get a fallback label and are never dropped.

Product and province lookups are supplied by the caller, so their joins have no broadcast hint: Spark
broadcasts them if they are small enough and shuffles otherwise. Reports join labels after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    length,
    lit,
    max_by,
    regexp_extract,
    split,
    struct,
    substring,
)

from quayside.functions.codes import CHAPTER_DIGITS, SUBHEADING_DIGITS
from quayside.functions.text import strip

# Country line format: code, number, valid from, valid to, then fields separated by 3+ whitespace characters.
COUNTRY_LINE_PATTERN = r"(?sU)^[A-Z]{2}\s+\d+\s+\d{6}\s+\d{6}\s+(\S.*)"
FIELD_SEPARATOR_PATTERN = r"(?U)\s{3}"


def build_country_lookup(country_lines: DataFrame) -> DataFrame:
    """Parse partner names per archive year, keeping each code's last well-formed line regardless of its dates.

    If `archive_id` is present, later archive volumes take precedence over earlier ones.
    """
    order_columns = [
        column
        for column in ("archive_id", "line_no", "line")
        if column in country_lines.columns
    ]
    country_name = strip(
        split(
            regexp_extract("line", COUNTRY_LINE_PATTERN, 1), FIELD_SEPARATOR_PATTERN, 2
        )[0]
    )
    return (
        country_lines.filter(col("line").rlike(COUNTRY_LINE_PATTERN))
        .groupBy("archive_year", substring("line", 1, 2).alias("country_code"))
        .agg(max_by(country_name, struct(*order_columns)).alias("country_name"))
    )


def lookup_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country_name` from `build_country_lookup` output, or null if the archive year does not list the code.

    Codes are two uppercase letters, so the lookup has at most 676 rows per year and is safe to broadcast.
    """
    return df.join(broadcast(countries), ["archive_year", "country_code"], "left")


def with_country_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country_name` by archive year and country code, falling back to `Other (<code>)`."""
    fallback = concat(lit("Other ("), coalesce("country_code", lit("nan")), lit(")"))
    return lookup_countries(df, countries).withColumn(
        "country_name", coalesce("country_name", fallback)
    )


def with_chapter_name(
    df: DataFrame, hs_names: DataFrame, output_column: str = "commodity"
) -> DataFrame:
    """Add the label for `hs2`, falling back to `HS <hs2>` (`HS None` if the chapter is null)."""
    chapters = hs_names.filter(length("code") == CHAPTER_DIGITS)
    fallback = concat(lit("HS "), coalesce("hs2", lit("None")))
    return _with_label(df, chapters, col("hs2"), output_column, fallback)


def with_product_name(df: DataFrame, hs_names: DataFrame) -> DataFrame:
    """Add the subheading label for `hs_code` as `name`, falling back to `HS <subheading>`."""
    subheadings = hs_names.filter(length("code") == SUBHEADING_DIGITS)
    subheading = substring("hs_code", 1, SUBHEADING_DIGITS)
    return _with_label(
        df, subheadings, subheading, "name", concat(lit("HS "), subheading)
    )


def with_province_name(df: DataFrame, province_names: DataFrame) -> DataFrame:
    """Add the province label for `code` as `name`, falling back to the code itself."""
    return _with_label(df, province_names, col("code"), "name", col("code"))


def _with_label(
    df: DataFrame,
    lookup: DataFrame,
    join_key: Column,
    output_column: str,
    fallback: Column,
) -> DataFrame:
    labels = lookup.select(
        col("code").alias("label_code"), col("name").alias("label_text")
    )
    joined = df.join(labels, join_key == col("label_code"), "left")
    return joined.withColumn(output_column, coalesce("label_text", fallback)).drop(
        "label_code", "label_text"
    )
