"""Month expressions. Months are stored as `YYYY-MM` strings, which sort chronologically; arithmetic uses integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, substring


def month_of_period(ym: Column | str) -> Column:
    """Convert a feed period such as `202601` to a month such as `2026-01`."""
    digits = lpad(ym, 6, "0")
    return concat(substring(digits, 1, 4), lit("-"), substring(digits, 5, 2))


def year_of_period(ym: Column) -> Column:
    """Extract the year from a period such as `202601`."""
    return (ym / 100).cast("int")


def year_of(month: Column | str) -> Column:
    """Extract the year from a month string, or return null if it cannot be parsed."""
    return substring(month, 1, 4).try_cast("int")


def month_index(month: Column | str) -> Column:
    """Return the number of months since January of year 0, so that differences are in calendar months."""
    return year_of(month) * 12 + substring(month, 6, 2).try_cast("int") - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` value back to a `YYYY-MM` string."""
    return month_of_period((index / 12).cast("int") * 100 + index % 12 + 1)


def shift_month(month: Column | str, n_months: Column | int) -> Column:
    """Add `n_months` calendar months to a month. Negative values shift it backward."""
    return month_from_index(month_index(month) + n_months)


def shift_period(ym: Column, n_months: int) -> Column:
    """Like `shift_month`, but for feed periods, so that filters on them can be pushed down to the Parquet scan."""
    index = year_of_period(ym) * 12 + ym % 100 + (n_months - 1)
    return (index / 12).cast("int") * 100 + index % 12 + 1
