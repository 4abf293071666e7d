"""Compute a forest's subtree totals by parallel tree contraction (Miller and Reif, 1985), in a few passes of joins.

Invariant: a node's total is its own values plus the totals of its remaining children. The compress step splices out
a node with a single child, and the rake step removes a leaf; both add the removed node's values to its parent.
Each pass removes all leaves and about half of every chain, so even very deep trees need few passes. Expansion undoes
the passes in reverse order, computing each spliced node's total as its own values plus its child's total.

Children are aggregated into their parent with map-side partial sums, and all join keys are unique, so a node may
have any number of children.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    when,
)

from quayside.session import materialize

RAKED, SPLICED, STAYS = range(3)
RANK_BITS = 6
MAX_RANK = (1 << RANK_BITS) - 1


def generate_node_id(depth: Column) -> Column:
    """Generate a unique id per row, with the node's rank in the low bits. The ids must be materialized before use.

    The rank is the number of trailing zero bits in the node's depth. Along a chain, every second node therefore
    ranks below both of its neighbours, and the same holds again after those nodes are removed.
    """
    rank = least(
        bit_count(depth.bitwiseAND(-depth) - lit(1).cast("bigint")), lit(MAX_RANK)
    )
    return shiftleft(monotonically_increasing_id(), RANK_BITS) + rank


def compute_subtree_totals(
    forest_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Sum `value_cols` over the subtree of each `node`, including the node itself.

    `node` and `parent` must be ids from `generate_node_id`. A root's parent is null.
    """
    return expand(contract(forest_df, value_cols), value_cols)


def contract(forest_df: DataFrame, value_cols: Sequence[str]) -> list[DataFrame]:
    """Compress and rake until no nodes remain.

    Returns one materialized DataFrame per pass, with each node's action (`fate`) and, if spliced, its only `child`.
    """
    passes = []
    remaining_df = forest_df.select("node", "parent", *value_cols)
    while not passes or not passes[-1].filter(col("fate") == STAYS).isEmpty():
        passes.append(materialize(_compress(_with_contraction_actions(remaining_df))))
        remaining_df = _rake(passes[-1], value_cols)
    return passes


def _rank(id_col: str) -> Column:
    return col(id_col).bitwiseAND(MAX_RANK)


def _with_contraction_actions(nodes_df: DataFrame) -> DataFrame:
    """Mark leaves as raked, and an independent set of single-child nodes as spliced so they can be removed together."""
    children_df = nodes_df.groupBy(col("parent").alias("key")).agg(
        count("*").alias("n"), F.min("node").alias("child")
    )
    in_chain = (col("n") == 1) & col("parent").isNotNull()
    has_lowest_rank = _rank("node") < least(_rank("parent"), _rank("child"))
    action = (
        when(col("n").isNull(), RAKED)
        .when(in_chain & has_lowest_rank, SPLICED)
        .otherwise(STAYS)
    )
    marked_df = nodes_df.join(
        children_df, col("node") == col("key"), "left"
    ).withColumn("fate", action)
    return marked_df.withColumn(
        "child", when(col("fate") == SPLICED, col("child"))
    ).drop("key", "n")


def _compress(nodes_df: DataFrame) -> DataFrame:
    """Reparent the child of each spliced node to that node's parent."""
    new_parents_df = nodes_df.filter(col("fate") == SPLICED).select(
        col("child").alias("node"), col("parent").alias("above")
    )
    return (
        nodes_df.join(new_parents_df, "node", "left")
        .withColumn("parent", coalesce("above", "parent"))
        .drop("above")
    )


def _rake(nodes_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the remaining nodes, with the values of their raked and spliced children added to their own."""
    is_retained = col("fate") == STAYS
    target_node = when(is_retained, col("node")).otherwise(col("parent"))
    contributions_df = nodes_df.select(
        target_node.alias("node"),
        when(is_retained, col("parent")).alias("parent"),
        *value_cols,
    )
    sums = (F.sum(name).alias(name) for name in value_cols)
    return (
        contributions_df.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(F.max("parent").alias("parent"), *sums)
    )


def expand(passes: Sequence[DataFrame], value_cols: Sequence[str]) -> DataFrame:
    """Undo the passes of `contract`. Each pass references the known totals once, so the query plan grows linearly."""
    totals_df = passes[0].select("node", *value_cols).limit(0)
    for nodes_df in reversed(passes):
        resolved_df = totals_df.union(
            nodes_df.filter(col("fate") == RAKED).select("node", *value_cols)
        )
        node_row = struct("node", *value_cols)
        spliced_df = nodes_df.filter(col("fate") == SPLICED).select(
            col("child").alias("node"), node_row.alias("above")
        )
        parent_row = struct(
            "above.node",
            *((col(f"above.{name}") + col(name)).alias(name) for name in value_cols),
        )
        output_rows = when(col("above").isNull(), array(node_row)).otherwise(
            array(node_row, parent_row)
        )
        totals_df = resolved_df.join(spliced_df, "node", "left").select(
            inline(output_rows)
        )
    return totals_df
