"""Shared report helpers for trade flow columns, rankings and month ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    desc,
    least,
    lit,
    row_number,
    struct,
    when,
)

from quayside.functions.money import sum_dollars
from quayside.functions.months import shift_month
from quayside.schemas import EXPORT, FLOWS, IMPORT, PARTITION_VALUES


def is_flow(flow: str) -> Column:
    """Return whether `trade_type` exactly matches `flow`."""
    return col("trade_type") == flow


def filter_trade_flows(df: DataFrame) -> DataFrame:
    """Keep only imports and exports, dropping the nonstandard flows found in legacy batches."""
    return df.filter(col("trade_type").isin(*FLOWS))


def filter_facts(
    facts: DataFrame,
    *,
    partner: str | None = None,
    flow: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Filter facts by partner code, flow and an inclusive month range.

    All predicates are pushed down to the scan. The store is partitioned by month, so the range also prunes partitions.
    """
    if partner is not None:
        facts = facts.filter(col("country_code") == partner)
    if flow is not None:
        facts = facts.filter(is_flow(flow))
    if first_month is not None:
        facts = facts.filter(col("date") >= first_month)
    if last_month is not None:
        facts = facts.filter(col("date") <= last_month)
    return facts


def flow_sums() -> list[Column]:
    """Return the `imports` and `exports` aggregates. Conditional sums need one shuffle, whereas a pivot needs two."""
    return [
        sum_dollars(where=is_flow(IMPORT)).alias("imports"),
        sum_dollars(where=is_flow(EXPORT)).alias("exports"),
    ]


def total() -> Column:
    """Return imports plus exports."""
    return (col("imports") + col("exports")).alias("total")


def balance() -> Column:
    """Return exports minus imports, so a surplus is positive."""
    return (col("exports") - col("imports")).alias("balance")


def pivot_flows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate to one row per key with `imports`, `exports` and `total`. A missing flow defaults to 0."""
    return df.groupBy(*keys).agg(*flow_sums()).select("*", total())


def with_rank(
    df: DataFrame,
    order_by: str,
    tiebreakers: Sequence[str],
    within: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based `position`, ranked by `order_by` descending. Intended for pre-aggregated rows.

    With a limit, Spark truncates each group before the shuffle, so groups can be of any size.
    """
    window = Window.partitionBy(*within).orderBy(desc(order_by), *tiebreakers)
    ranked = df.withColumn("position", row_number().over(window))
    return ranked if limit is None else ranked.filter(col("position") <= limit)


def top_n(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the top `n` non-null keys by total value across all flows, breaking ties by ascending key."""
    totals = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(sum_dollars().alias("value_cad"))
    )
    return totals.orderBy(desc("value_cad"), key).limit(n).select(key)


def filter_to_top_n(df: DataFrame, key: str, n: int) -> DataFrame:
    """Keep the rows whose key is in `top_n`. At most `n` keys are broadcast."""
    return df.join(broadcast(top_n(df, key, n)), key, "left_semi")


def leader(key: str, amount: str, where: Column | None = None) -> Column:
    """Aggregate each group to a struct with the `key` and `amount` of its top row, breaking ties by ascending key."""
    candidate = struct(bitwise_not(amount).alias("rank"), key, amount)
    return F.min(candidate if where is None else when(where, candidate))


def latest_month(df: DataFrame) -> Column:
    """Return the latest `date`, or null if the DataFrame is empty.

    DataFrames read from the store list its month partitions in their column metadata. These are probed newest first
    until one has rows, so older partitions are not scanned and the result is a literal that prunes later scans. The
    list is only a hint: the result is the same if it is missing or stale.
    """
    remaining = df
    for month in sorted(
        df.schema["date"].metadata.get(PARTITION_VALUES, ()), reverse=True
    ):
        if (
            max_date := remaining.filter(col("date") >= month)
            .agg(F.max("date"))
            .first()[0]
        ) is not None:
            return lit(max_date)
        remaining = df.filter(col("date") < month)
    return remaining.agg(F.max("date")).scalar()


def trailing_window(
    df: DataFrame, months: int, end_month: Column | None = None
) -> DataFrame:
    """Filter to the last `months` calendar months, relative to the latest month in the data rather than today.

    Pass the result of `latest_month` as `end_month` if it has already been computed.
    """
    return df.filter(
        col("date")
        >= shift_month(latest_month(df) if end_month is None else end_month, 1 - months)
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    hash_key: str | None = None,
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side.

    `hash_key` optionally names a join key that is a non-null hash of the others. Spark then shuffles and sorts on that
    key alone, possibly reusing the existing partitioning and sort order, and checks the full key on each matched pair.
    """
    right_aliases = {key: f"right_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    if hash_key:
        # `least` acts as a logical AND. With a real AND, Spark would use every equality as a shuffle and sort key.
        join_conditions = [
            col(hash_key) == col(right_aliases[hash_key]),
            least(*join_conditions),
        ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
