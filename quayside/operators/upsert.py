"""Last-write-wins upserts of batches into the store. Values are never summed and keys are never deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    shiftleft,
    struct,
    when,
)

from quayside.functions.months import month_index
from quayside.operators.common import join_null_safe
from quayside.schemas import BATCH_ORDER, FACT_KEY

MERGE_KEY = ("key_order", *FACT_KEY, "name_key")


def is_legacy_row() -> Column:
    """Return a predicate matching rows from the legacy schema, which had neither chapters nor partner codes."""
    return col("hs2").isNull() & col("country_code").isNull()


def with_merge_key(df: DataFrame) -> DataFrame:
    """Add the two derived `MERGE_KEY` columns unless they are already present.

    Legacy rows have no chapter or partner code, so `name_key` distinguishes them by country name. `key_order`
    is only a sort optimization: Spark compares an eight-byte key prefix without reading the row, and
    this prefix is nearly unique while preserving month order. It is never null.
    """
    if set(MERGE_KEY) <= set(df.columns):
        return df
    name_key = when(is_legacy_row(), col("country_name"))
    month = coalesce(month_index("date"), lit(0))
    sort_prefix = shiftleft(month.cast("bigint"), 32) + F.hash(*FACT_KEY, name_key)
    return df.withColumns({"key_order": sort_prefix, "name_key": name_key})


def as_baseline_rows(facts: DataFrame) -> DataFrame:
    """Add null `batch_name` and `row_no` columns so that the facts precede every batch in the merge order."""
    return facts.withColumns(
        {"batch_name": lit(None).cast("string"), "row_no": lit(None).cast("bigint")}
    )


def latest_per_key(
    df: DataFrame, *order_cols: str, by_range: bool = False
) -> DataFrame:
    """Return the latest row per merge key, ordered by `order_cols` with nulls treated as oldest.

    Spark keeps only each task's latest row per key before the shuffle, so hot keys do not cause skew.
    Use `by_range` when keys have few duplicates: it range-partitions all rows by key instead, producing
    evenly sized partitions that each hold a few months or part of one.
    """
    if by_range:
        df = df.repartitionByRange(*FACT_KEY)
    window = Window.partitionBy(*MERGE_KEY).orderBy(*map(desc_nulls_last, order_cols))
    ranked = with_merge_key(df).withColumn("age", row_number().over(window))
    return ranked.filter(col("age") == 1).select(df.columns)


def upsert_latest(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Upsert batches into the stored rows, in order of batch name and then row number."""
    return latest_per_key(
        _union_stored_and_batches(stored, batches), "is_new", *BATCH_ORDER
    ).drop("is_new")


def upsert_releases(
    stored: DataFrame, batches: DataFrame, by_range: bool = False
) -> DataFrame:
    """Upsert like `upsert_latest`, but give precedence to the row with the later `archive_year`.

    Reloading an old release therefore cannot undo later revisions. Stored rows without a year have lowest precedence.
    """
    order_cols = "archive_year", "is_new", *BATCH_ORDER
    return latest_per_key(
        _union_stored_and_batches(stored, batches), *order_cols, by_range=by_range
    ).drop("is_new")


def filter_changed_release_rows(stored: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the rows for which `upsert_releases` would insert a key or update its value, name or archive year.

    Rows that match the stored row or are superseded by a later release are excluded. Both sides
    have one row per key, so the join has no hot key.
    """
    incoming = struct("archive_year", "country_name", "value_cad")
    existing = col("before")
    stored_values = with_merge_key(stored).select(*MERGE_KEY, incoming.alias("before"))
    is_superseded = struct(existing["archive_year"].alias("archive_year")) > struct(
        "archive_year"
    )
    joined = join_null_safe(
        with_merge_key(releases), stored_values, MERGE_KEY, "left", hash_key="key_order"
    )
    return joined.filter(~incoming.eqNullSafe(existing) & ~is_superseded).select(
        releases.columns
    )


def upsert_newest(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Upsert like `upsert_latest`, but never overwrite a stored row with one from an older batch.

    The upsert is idempotent and independent of the order in which batches arrive.
    """
    return latest_per_key(stored.unionByName(batches), *BATCH_ORDER)


def filter_newer_rows(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the batch rows that have a new key or come after the stored row in the merge order.

    Only these rows affect `upsert_newest`. Both sides have one row per key, so the join has no hot key.
    """
    merge_order = struct(*BATCH_ORDER)
    stored_order = with_merge_key(stored).select(
        *MERGE_KEY, merge_order.alias("before")
    )
    joined = join_null_safe(with_merge_key(batches), stored_order, MERGE_KEY, "left")
    return joined.filter(col("before").isNull() | (merge_order > col("before"))).select(
        batches.columns
    )


def _union_stored_and_batches(stored: DataFrame, batches: DataFrame) -> DataFrame:
    existing = stored.withColumn("is_new", lit(False))
    incoming = batches.withColumn("is_new", lit(True))
    return existing.unionByName(incoming, allowMissingColumns=True)
