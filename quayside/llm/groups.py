"""Per-group aggregates, lookups and row numbers that avoid window functions sending a skewed key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    row_number,
)

from quayside.session import materialize

SALTS = 1024
MAX_BROADCAST_KEYS = 500_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Materialize narrow, fixed-width rows and hint a broadcast join if there are few, else a sort-merge join."""
    keys_df = materialize(keys_df)
    return (
        broadcast(keys_df)
        if keys_df.count() <= MAX_BROADCAST_KEYS
        else keys_df.hint("merge")
    )


def with_group_totals(
    df: DataFrame, key: str, salt_source: Column, **aggregations: Column
) -> DataFrame:
    """Add aggregates grouped by `key` to every row. The key must not be null.

    Aggregates are combined map-side, then replicated for each salt present in the group, with salts hashed from
    `salt_source`. The join back distributes a skewed key over up to `SALTS` tasks without replicating single-row groups.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(salt_source), lit(SALTS)))
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    totals_df = salted_df.groupBy(key).agg(
        collect_set("salt").alias("salt"), *agg_exprs
    )
    return salted_df.join(
        totals_df.withColumn("salt", explode("salt")), [key, "salt"]
    ).drop("salt")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_source: Column
) -> DataFrame:
    """Left join a lookup table with unique keys, salting the join key as in `with_group_totals`."""
    salted_df = df.withColumn("salt", pmod(F.hash(salt_source), lit(SALTS)))
    return salted_df.join(
        salted_df.select(key, "salt").distinct().join(lookup_df, key),
        [key, "salt"],
        "left",
    ).drop("salt")


def with_row_numbers(
    df: DataFrame, name: str, key: str, lane: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add consecutive zero-based row numbers per `key`, ordered by `lane` and then `order_by`.

    The key must not be null. `lane` splits each group into buckets, which are numbered independently and then
    offset by the total row count of the preceding buckets.
    """
    bucketed_df = df.withColumn("lane", lane)
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("lane")) - col("count")
    offsets_df = (
        bucketed_df.groupBy(key, "lane").count().select(key, "lane", offset.alias(name))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(key, "lane").orderBy(*order_by)) - 1
    )
    return (
        bucketed_df.join(offsets_df, [key, "lane"])
        .withColumn(name, col(name) + index_in_bucket)
        .drop("lane")
    )
