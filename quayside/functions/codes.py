"""Harmonized System (HS) product codes and province codes.

The feeds store HS codes as integers, so leading zeros are lost and must be restored before
extracting a prefix. The integer helpers let jobs aggregate first and format only the results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)

from quayside.functions.text import strip

CHAPTER_DIGITS = 2
SUBHEADING_DIGITS = 6

# Special transactions and confidential trade. These represent real trade value, so every total includes them.
SPECIAL_CHAPTERS = (98, 99)

# Placeholder code for trade with no province, which is mostly re-exports.
NO_PROVINCE = "ZZ"
# Captures the value without surrounding whitespace, unless it is "none" or "nan" (case-insensitive).
NAMED_PROVINCE = r"(?isU)^\s*+(?!(?:none|nan)\s*+\z)(.*\S)"


def hs_fits_width(code: Column, width: int) -> Column:
    """Check that an integer code is non-negative and has at most `width` digits. Returns null for a null code."""
    return code.between(0, 10**width - 1)


def hs_prefix(code: Column, width: int, prefix_length: int) -> Column:
    """Return the first `prefix_length` digits of a `width`-digit code as an integer."""
    return call_function("div", code, lit(10 ** (width - prefix_length)))


def format_hs_code(code: Column | str, width: int) -> Column:
    """Zero-pad a code to `width` digits. The code must fit that width."""
    return lpad(code, width, "0")


def hs_display(code: Column | str) -> Column:
    """Format a padded code for display: `dddd.dd.dd` for eight digits and `dddd.dd.dd dd` for ten."""
    return rtrim(regexp_replace(code, r"^(\d{4})(\d\d)(\d\d)", "$1.$2.$3 "))


def clean_province(province: Column) -> Column:
    """Replace `nan` and `<NA>`, the missing-value markers that export tools leave in the feeds, with null."""
    return when(~province.isin("nan", "<NA>"), province)


def province_bucket(province: Column | str) -> Column:
    """Normalize a province into the grouping key for reports: strip whitespace and map missing values to `ZZ`."""
    code = regexp_extract(province, NAMED_PROVINCE, 1)
    return coalesce(nullif(code, lit("")), lit(NO_PROVINCE))


def has_province(province: Column) -> Column:
    """Check whether a stored export row has a province, which indicates that its year was broken down by province."""
    return coalesce((strip(province) != "") & (province != "None"), lit(False))
