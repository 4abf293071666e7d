"""Column expressions for text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    substr,
    substring,
    upper,
)

# Matches from the first to the last non-whitespace character.
STRIP_PATTERN = r"(?sU)\S(?:.*\S)?"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace. Spark's `trim` removes only spaces."""
    return regexp_extract(text, STRIP_PATTERN, 0)


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest. Spark's `initcap` would capitalize every word."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))
