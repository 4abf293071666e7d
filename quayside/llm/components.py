"""Connected components of a large graph by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, least, struct

from quayside.llm.groups import with_group_totals
from quayside.session import materialize

EDGE_SCHEMA = "node bigint, other bigint"
MAX_EDGES_IN_MEMORY = 1 << 20


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, as `root`. The roots themselves are omitted.

    `edges_df` must match `EDGE_SCHEMA`. Iterates without a limit until every component is a single star. Each
    iteration is checkpointed to truncate the query plan and tolerate executor loss.
    """
    stars_df = materialize(edges_df.mapInArrow(_contract_partition, EDGE_SCHEMA))
    while not _has_converged(stars_df):
        large_star_df = _with_min_neighbour(_symmetrise_edges(stars_df)).filter(
            col("other") > col("node")
        )
        small_star_df = _with_min_neighbour(
            large_star_df.select(
                col("other").alias("node"), col("least").alias("other")
            )
        )
        rewired_df = small_star_df.select(
            explode(array("node", "other")).alias("node"), col("least").alias("other")
        )
        stars_df = materialize(
            rewired_df.distinct().mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
    return stars_df.withColumnRenamed("other", "root")


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges_df.select(inline(array(struct("node", "other"), reverse_edge)))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_totals(
        edges_df, "node", col("other"), least=F.min(least("node", "other"))
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    degrees_df = (
        _symmetrise_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("other").alias("least"))
    )
    return degrees_df.filter(
        (col("links") > 1) & (col("least") < col("node"))
    ).isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite a partition's edges as stars with the same components, reducing dense clusters to one edge per node."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += len(batch)
        if n_buffered >= MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[root[is_non_root]]}
    )
