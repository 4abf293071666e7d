"""Column expressions for monetary amounts and their ratios. Amounts are always whole dollars in 64-bit integers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    length,
    lit,
    ltrim,
    nanvl,
    nullif,
    regexp_extract,
    rint,
    rpad,
    when,
)

# Matches a decimal number without an exponent and captures its signed integer part.
PLAIN_NUMBER = r"^\s*+([+-]?\d++)(?:\.\d*+)?\s*+\z"
# Matches scientific notation and captures the sign, integer digits, fractional digits and exponent.
SCIENTIFIC_NUMBER = r"^\s*+([+-]?)(\d*+)(?:\.(\d*+))?[eE]([+-]?\d++)\s*+\z"
# Any number with this many digits overflows a bigint.
OVERFLOW_DIGITS = 20
MAX_AMOUNT = math.nextafter(2.0**63, 0)


def parse_dollars(value: Column) -> Column:
    """Parse a value of any type as whole dollars, truncating toward zero. Returns 0 if non-numeric or on overflow.

    The decimal point is shifted with string operations, because a double loses precision on large amounts
    and a decimal cast would round `0.999...` to 1.
    """
    text = value.cast("string")
    plain = nullif(regexp_extract(text, PLAIN_NUMBER, 1), lit(""))

    sign, integer_part, fraction, exponent = (
        regexp_extract(text, SCIENTIFIC_NUMBER, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    width = exponent.try_cast("int").cast("bigint") + length(digits) - length(fraction)
    integer_digits = rpad(
        digits, least(greatest(width, lit(0)), lit(OVERFLOW_DIGITS)).cast("int"), "0"
    )
    scientific = when(exponent != "", concat(sign, integer_digits))
    return coalesce(coalesce(plain, scientific).try_cast("bigint"), lit(0))


def sum_dollars(
    value: Column | str = "value_cad", where: Column | None = None
) -> Column:
    """Sum a group's values, optionally filtered by `where`. Returns 0 if there are no values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def clamp_dollars(estimate: Column) -> Column:
    """Clamp an estimate to [0, `MAX_AMOUNT`] and round half to even for publishing. NaN becomes 0."""
    non_negative = greatest(nanvl(estimate.cast("double"), lit(0.0)), lit(0.0))
    return rint(least(non_negative, lit(MAX_AMOUNT))).cast("bigint")


def share(part: Column, total: Column) -> Column:
    """Return `part / total`, or null if `total` is not positive."""
    return when(total > 0, part / total)


def percent(part: Column, total: Column) -> Column:
    """Return `share` as a percentage."""
    return share(part * 100.0, total)
