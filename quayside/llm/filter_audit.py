"""Count the documents each filter removes under every filter order, in a single pass.

Each document is reduced to a bitmask of its failed filters and its labels. Each mask maps to one packed integer with
a counter for every outcome of every step of every order, so a single addition updates all counters. Identical masks
are pre-aggregated on the map side, which reduces each `part` to a few rows regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    split_part,
    substring,
    unhex,
    when,
)

from quayside.llm.groups import with_group_totals
from quayside.session import materialize

OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
COUNTER_DTYPE = np.dtype("<i8")
# Seven filters have 5,040 permutations, which is as many as a report can usefully list.
MAX_FILTERS, MAX_LABELS = 7, 8


@dataclass(frozen=True)
class CounterLayout:
    """Layout of the packed counters: by filter order, then by step, then one `COUNTER_DTYPE` per entry in `measures`.

    Bit `i` of a mask is set if filter `i` fails. The filter bits are followed by one bit per label in `losses`.
    """

    filters: tuple[str, ...]
    losses: tuple[str, ...] = ()

    def measures(self) -> tuple[str, ...]:
        return *OUTCOMES, *self.losses, "shapley"

    def orders(self) -> np.ndarray:
        return np.array(list(permutations(range(len(self.filters)))))

    def pack(self, mask: int) -> int:
        """Pack the counters for one document's mask into a single integer."""
        orders = self.orders()
        fails = mask >> orders & 1
        cumulative_fails = fails.cumsum(axis=1)
        n_failures = fails[0].sum()
        removed = fails * (cumulative_fails == 1)
        losses = (
            removed * (mask >> bit & 1)
            for bit, _ in enumerate(self.losses, len(self.filters))
        )
        shapley = np.bincount(orders.ravel(), removed.ravel())[orders]
        counters = (
            cumulative_fails == 0,
            removed,
            fails - removed,
            fails * (n_failures == 1),
            *losses,
            shapley,
        )
        return int.from_bytes(
            np.stack(counters, axis=-1).astype(COUNTER_DTYPE).tobytes(), "little"
        )

    def add_up(self, mask_counts: Mapping[int, int]) -> int:
        """Sum the packed counters, weighted by each mask's document count. Raises if a counter could overflow."""
        if (
            sum(mask_counts.values()) * math.factorial(len(self.filters))
            > np.iinfo(COUNTER_DTYPE).max
        ):
            raise OverflowError("There are more documents than a counter can hold.")
        return sum(count * self.pack(mask) for mask, count in mask_counts.items())

    def unpack(self, packed: int) -> dict[str, np.ndarray]:
        """Unpack the counters into one array per measure, arranged by filter order and then by step."""
        n_counters = self.orders().size * len(self.measures())
        counters = np.frombuffer(
            packed.to_bytes(n_counters * COUNTER_DTYPE.itemsize, "little"),
            COUNTER_DTYPE,
        )
        return dict(zip(self.measures(), counters.reshape(-1, len(self.measures())).T))


def audit_filters(
    docs_df: DataFrame,
    failure_conditions: Mapping[str, Column],
    part: Column,
    loss_conditions: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row of counts per `part`, `filter_order` and `step`, given each named filter's failure condition.

    `filter_order` is the filter names joined by `separator`, applied left to right. The columns count documents that:

        kept           pass this step and all earlier steps
        removed        fail this step and no earlier step
        redundant      fail this step but were already removed
        unique_fails   fail this step's filter and no other
        <each loss>    are removed at this step and meet the condition of that name in `loss_conditions`
        shapley        are removed by this step's filter, summed over all orders (Shapley value times order count)

    A null condition is treated as false, and a null part as the empty string. Duplicate rows are each counted, steps
    that remove nothing still get a row with zero counts, other columns are ignored, and empty input produces no rows.
    """
    loss_conditions = loss_conditions or {}
    if (
        not 0 < len(failure_conditions) <= MAX_FILTERS
        or len(loss_conditions) > MAX_LABELS
    ):
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters and at most {MAX_LABELS} losses."
        )
    layout = CounterLayout(tuple(failure_conditions), tuple(loss_conditions))

    def build_report(mask_counts: pa.Table) -> pa.Table:
        packed = layout.add_up(
            dict(zip(mask_counts["mask"].to_pylist(), mask_counts["count"].to_pylist()))
        )
        steps = [
            {
                "part": mask_counts["part"][0].as_py(),
                "filter_order": separator.join(order),
                "step": step,
            }
            for order in permutations(layout.filters)
            for step in np.arange(1, len(order) + 1, dtype=np.int32)
        ]
        steps_table = pa.Table.from_pylist(steps)
        return pa.table(
            dict(zip(steps_table.column_names, steps_table.columns))
            | layout.unpack(packed)
        )

    bits = (
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(
            [*failure_conditions.values(), *loss_conditions.values()]
        )
    )
    masks_df = docs_df.select(
        coalesce(part.cast("string"), lit("")).alias("part"), sum(bits).alias("mask")
    )
    schema = "part string, filter_order string, step int" + "".join(
        f", {name} bigint" for name in layout.measures()
    )
    return (
        masks_df.groupBy("part", "mask")
        .count()
        .groupBy("part")
        .applyInArrow(build_report, schema)
    )


def rank_orders(
    audit_df: DataFrame, costs: Mapping[str, int], separator: str = ""
) -> DataFrame:
    """Return the `cost` of each `part` and `filter_order` from `audit_filters`, and its `position`, cheapest first.

    All orders keep the same documents, but a filter only incurs its cost for documents that reach it. `costs` are
    per document, in integer units such as microseconds. Ties are broken by order name. A filter without a cost
    raises an error, other columns are ignored, and empty input produces no rows. Without a `separator`, filter
    names must be single characters.
    """
    order, step = col("filter_order"), col("step")
    step_filter = (
        split_part(order, lit(separator), step)
        if separator
        else substring(order, step, 1)
    )
    cost_cases = (
        when(step_filter == filter_name, lit(cost))
        for filter_name, cost in costs.items()
    )
    unit_cost = coalesce(
        *cost_cases,
        raise_error(concat(lit("No cost is given for filter "), step_filter)),
    )
    costs_df = audit_df.groupBy("part", "filter_order").agg(
        F.sum(unit_cost * expr("kept + removed")).alias("cost")
    )
    return costs_df.withColumn(
        "position", row_number().over(Window.partitionBy("part").orderBy("cost", order))
    )


def with_filter_outcomes(
    docs_df: DataFrame, failure_conditions: Mapping[str, Column], order: Sequence[str]
) -> DataFrame:
    """Add each row's outcome under one filter `order`, to trace audit counts back to individual documents.

    `failed` lists the row's failed filters in that order, and `removed_by` is the first, or null if the row is kept.
    A null condition is treated as false. Existing columns with those names are replaced; other columns and duplicate
    rows are preserved, and empty input produces no rows. Does not shuffle.
    """
    failed_filters = array_compact(
        array(*(when(failure_conditions[name], name) for name in order))
    ).cast("array<string>")
    return docs_df.withColumns(
        {"failed": failed_filters, "removed_by": get(failed_filters, 0)}
    )


def compute_text_signals(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **extra_cols: Column,
) -> DataFrame:
    """Return each row's `id`, the `extra_cols` expressions and the document-level signals used by common filters.

    The signals are `n_words` and `n_distinct` (split on ASCII whitespace, case-sensitive), `n_capitals` (A to Z),
    `n_chars` (code points), `has_symbols` (any of `#$%&*|`) and `is_copy` (a smaller id has the same text).
    Null text is treated as empty. Rows with the minimum id for their text, or a null id, are not flagged as
    duplicates. Texts are read once, and only their SHA-256 digests are shuffled.
    """
    text = coalesce(col(text_col), lit(""))
    words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    signals_df = docs_df.select(
        col(id_col).alias("id"),
        *(column.alias(name) for name, column in extra_cols.items()),
        size(words).cast("bigint").alias("n_words"),
        size(array_distinct(words)).cast("bigint").alias("n_distinct"),
        regexp_count(text, lit("[A-Z]")).cast("bigint").alias("n_capitals"),
        length(text).cast("bigint").alias("n_chars"),
        text.rlike("[#$%&*|]").alias("has_symbols"),
        unhex(sha2(text, 256)).alias("digest"),
        monotonically_increasing_id().alias("row_no"),
    )
    with_first_id_df = with_group_totals(
        materialize(signals_df), "digest", col("row_no"), first_id=F.min("id")
    )
    is_duplicate = coalesce(col("first_id") < col("id"), lit(False))
    return with_first_id_df.withColumn("is_copy", is_duplicate).drop(
        "digest", "row_no", "first_id"
    )


def common_failure_conditions() -> dict[str, Column]:
    """Return the failure conditions of five common filters over the output of `compute_text_signals`.

    A: too short, B: repetitive, C: excessive uppercase, D: markup symbols, E: exact duplicate.
    """
    return {
        "A": col("n_words") < 100,
        "B": 100 * col("n_distinct") < 80 * col("n_words"),
        "C": 100 * col("n_capitals") > 10 * col("n_chars"),
        "D": col("has_symbols"),
        "E": col("is_copy"),
    }
