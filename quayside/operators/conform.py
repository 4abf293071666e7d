"""Conform legacy batch and store schemas to the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from quayside.functions.money import parse_dollars
from quayside.functions.text import capitalize
from quayside.schemas import FACT_COLUMNS

TEXT_COLUMNS = tuple(name for name in FACT_COLUMNS if name != "value_cad")
LEGACY_NAMES = {"month": "date", "flow": "trade_type", "partner": "country_name"}


def normalize_legacy_schema(df: DataFrame) -> DataFrame:
    """Rename the legacy columns (month, flow, partner) and cast all fact columns to their current types.

    Missing columns are not added, so reports can still detect which columns a store lacks.
    """
    dtypes = dict(df.dtypes)
    renames = {
        old: new
        for old, new in LEGACY_NAMES.items()
        if old in dtypes and new not in dtypes
    }
    non_string_cols = {name for name, dtype in dtypes.items() if dtype != "string"}
    conversions = {
        name: col(name).cast("string")
        for name in (*TEXT_COLUMNS, *renames)
        if name in non_string_cols
    }
    if "flow" in renames:
        conversions["flow"] = capitalize("flow")
    value = col("value_cad")
    is_integer = dtypes["value_cad"].endswith("int")
    conversions["value_cad"] = (
        coalesce(value.cast("bigint"), lit(0)) if is_integer else parse_dollars(value)
    )
    return df.withColumns(conversions).withColumnsRenamed(renames).drop("row_type")


def conform_facts(df: DataFrame) -> DataFrame:
    """Apply `normalize_legacy_schema`, then add any missing dimension columns as nulls."""
    df = normalize_legacy_schema(df)
    missing_cols = [name for name in TEXT_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_cols, lit(None).cast("string")))
