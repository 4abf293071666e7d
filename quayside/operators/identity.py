"""Entity resolution for partners that name-based reports split, linking them across name and code changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    posexplode,
    when,
)

from quayside.functions.money import sum_dollars
from quayside.functions.months import month_index
from quayside.operators.common import leader
from quayside.schemas import FLOWS
from quayside.session import materialize


def resolve_identity_groups(facts: DataFrame) -> DataFrame:
    """Return one row per partner name with its identity group: all names connected to it through shared codes."""
    valid_facts = facts.filter(
        col("country_code").isNotNull() & col("country_name").isNotNull()
    )
    code_name_pairs = materialize(
        valid_facts.groupBy(
            col("country_code").alias("node"), col("country_name").alias("partner")
        ).agg(
            F.max(month_index("date")).alias("last_seen"),
            sum_dollars(where=col("trade_type").isin(*FLOWS)).alias("value_cad"),
        )
    )
    min_codes = code_name_pairs.groupBy("partner").agg(F.min("node").alias("parent"))
    edges = code_name_pairs.join(min_codes, "partner").filter(
        col("node") != col("parent")
    )
    members = code_name_pairs.join(
        connected_components(edges.select("node", "parent")), "node", "left"
    )
    members = members.withColumn("group_code", coalesce("parent", "node"))
    groups = members.groupBy("group_code").agg(
        leader("partner", "last_seen")["partner"].alias("current_name"),
        count_distinct("partner").cast("int").alias("group_names"),
        count_distinct("node").cast("int").alias("group_codes"),
        sum_dollars().alias("group_total"),
    )
    partner_groups = members.select("partner", "group_code").distinct()
    return partner_groups.join(groups, "group_code").select("partner", *groups.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a `node` to a smaller `parent`, return edges from each node to its component's minimum node.

    This alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), so the number of iterations is logarithmic in the path length.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Run a large-star step: connect each node to the minimum parent of its parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Run a small-star step: connect each node and all its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    is_non_leaf_child = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_non_leaf_child.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )
