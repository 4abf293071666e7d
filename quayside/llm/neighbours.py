"""Approximate nearest neighbour search by inner product over balanced posting lists (after Chen et al., 2021).

Each vector is assigned to its nearest centroid, and replicated to a few more if it is near a cluster boundary. A
query runs a beam search over the centroid graph and probes the lists whose distance is within a ratio of the nearest.
The ratio and the beam width are tuned against a brute-force search on a sample of the queries.

Distances are computed after adding a coordinate that gives all vectors the same norm, so the nearest vector is the
one with the largest inner product. Scores always come from the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from quayside.llm.blocks import block_udf, lists, records
from quayside.llm.centroids import CentroidGraph, fit_balanced_centroids, iter_chunks
from quayside.llm.training import bounded_sample
from quayside.session import materialize

MAX_SAMPLE_VALUES = 4 << 20
MIN_SAMPLE_PER_LIST = 8
TUNING_QUERIES = 256
TILE_VECTORS, TILE_QUERIES = 4096, 1024
MERGE_FAN_IN = 16
TOP_K_TYPE = "array<struct<distance double, id bigint>>"


@dataclass(frozen=True)
class Router:
    """Routes queries to posting lists. `width` and `norm` are the indexed vectors' dimension and maximum norm."""

    graph: CentroidGraph
    width: int
    norm: float

    def probe(
        self, queries: pa.ListArray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's candidate posting lists and the ratios of their distances to the smallest distance."""
        points = np.pad(
            _normalise_rows(_to_matrix(queries, self.width)), [(0, 0), (0, 1)]
        )
        list_ids, distances = map(
            np.vstack,
            zip(
                *(self.graph.search(chunk, beam_width) for chunk in iter_chunks(points))
            ),
        )
        return list_ids, (distances + 1e-9) / (distances[:, :1] + 1e-9)


@dataclass(frozen=True)
class VectorIndex:
    """Inverted vector index. `rows` holds each `id`, its `vector` and its posting `lists`, nearest first. `sizes`
    counts all vectors in each list, and `homes` counts only primary (nearest-centroid) assignments.
    """

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    homes: np.ndarray


@dataclass(frozen=True)
class ProbeSettings:
    """Beam width and distance ratio for a search, with the `recall` they achieved on the tuning queries."""

    beam: int
    ratio: float
    recall: float


def select_valid_vectors(
    df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return the valid rows as `id` and `vector`, deduplicated by id.

    A valid row has a non-null id and a vector that is not null, empty or zero and has only finite components. For
    duplicate ids, the lexicographically smallest vector is kept. Other columns are ignored.
    """
    vector_col = F.col("vector")
    is_finite = forall(
        vector_col, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    rows = df.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    valid_rows = rows.filter(
        isnotnull("id") & is_finite & exists(vector_col, lambda value: value != 0)
    )
    return valid_rows.groupBy("id").agg(F.min(vector_col).alias("vector"))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding or truncating them to `width`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _project_to_sphere(
    vectors: pa.ListArray, width: int, max_norm: float
) -> np.ndarray:
    scaled = _to_matrix(vectors, width) / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def build_index(
    vectors: DataFrame,
    n_lists: int | None = None,
    max_replicas: int = 3,
    boundary_slack: float = 0.1,
    max_sample_values: int = MAX_SAMPLE_VALUES,
) -> VectorIndex:
    """Index the output of `select_valid_vectors`. `n_lists` defaults to the square root of the row count.

    Centroids are fitted on a sample of at most `max_sample_values` components in total, with at most one centroid
    per eight sampled vectors. They are normalised to unit length, because centroids of diffuse clusters would
    otherwise appear close to every vector.
    """
    vectors = materialize(vectors)
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    n_rows, width, max_norm = vectors.agg(
        count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm))
    ).first()
    width, max_norm = width or 1, max_norm or 1.0
    sample = (
        bounded_sample(vectors, "id", max(1, max_sample_values // width))
        .toArrow()["vector"]
        .combine_chunks()
    )
    points = (
        _project_to_sphere(sample, width, max_norm)
        if len(sample)
        else np.zeros((1, width + 1))
    )
    n_lists = max(
        1, min(n_lists or math.isqrt(n_rows), len(points) // MIN_SAMPLE_PER_LIST)
    )
    graph = CentroidGraph(_normalise_rows(fit_balanced_centroids(points, n_lists)))

    def assign_lists(block: pa.ListArray) -> pa.ListArray:
        chunks = iter_chunks(_project_to_sphere(block, width, max_norm))
        list_ids = np.vstack(
            [graph.closure(chunk, max_replicas, boundary_slack) for chunk in chunks]
        )
        return lists(
            np.nonzero(list_ids >= 0)[0],
            list_ids[list_ids >= 0].astype(np.int32),
            len(block),
        )

    rows = materialize(
        vectors.withColumn(
            "lists", block_udf(assign_lists, "array<int>", block_size=1 << 19)("vector")
        )
    )
    postings_by_list = rows.select(
        posexplode("lists").alias("replica", "list")
    ).groupBy("list")
    sizes, primary_counts = np.zeros((2, n_lists), np.int64)
    for list_id, size, n_primary in postings_by_list.agg(
        count("*"), count_if(F.col("replica") == 0)
    ).collect():
        sizes[list_id], primary_counts[list_id] = size, n_primary
    return VectorIndex(rows, Router(graph, width, max_norm), sizes, primary_counts)


def _find_top_k(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> pa.Table:
    """Return each query's top `k` candidates as a sorted list of (negated score, id), excluding self-matches.

    A matrix product shortlists the candidates. Scores are then recomputed component by component, so that a pair
    gets the same score in every tile and identical vectors tie exactly.
    """
    query_ids = queries["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    left, right = (
        _to_matrix(table["vector"].combine_chunks(), width)
        for table in (queries, candidates)
    )
    tolerance = (
        1e-12
        * np.linalg.norm(left, axis=1, keepdims=True)
        * np.linalg.norm(right, axis=1).max()
    )
    results = []
    for chunk in iter_chunks(np.arange(len(left))):
        not_self = query_ids[chunk, None] != ids
        approx_scores = np.where(not_self, left[chunk] @ right.T, -np.inf)
        kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, [-min(k, len(ids))]
        ]
        row, col = np.nonzero(
            not_self & (approx_scores >= kth_score - tolerance[chunk])
        )
        scores = sum(x[row] * y[col] for x, y in zip(left[chunk].T, right.T))
        order = np.lexsort([ids[col], -scores, row])
        top_k = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        results.append(
            lists(
                row[top_k],
                records(distance=-scores[top_k], id=ids[col[top_k]]),
                len(chunk),
            )
        )
    return pa.table({"query_id": query_ids, "best": pa.concat_arrays(results)})


def tune_probing(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    n_queries: int = TUNING_QUERIES,
) -> ProbeSettings:
    """Find the narrowest probe settings that reach `target_recall` on a sample of at most `n_queries` queries.

    The ground truth is computed in one brute-force pass over all indexed rows.
    """
    sample = bounded_sample(queries, "id", n_queries).toArrow().sort_by("id")
    width = index.router.width
    if not len(sample):
        return ProbeSettings(len(index.sizes), math.inf, 1.0)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in pa.Table.from_batches([batch]).to_batches(TILE_VECTORS):
                yield from _find_top_k(
                    sample, pa.Table.from_batches([tile]), k, width
                ).to_batches()

    partial_top_k = index.rows.drop("lists").mapInArrow(
        search_partition, f"query_id bigint, best {TOP_K_TYPE}"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    nearest = (
        partial_top_k.select("query_id", inline("best"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )
    ground_truth = (
        index.rows.join(broadcast(nearest), "id").select("query_id", "lists").collect()
    )
    row_by_query_id = {
        query_id: row for row, query_id in enumerate(sample["id"].to_pylist())
    }
    beam_width = 8
    while True:
        probed_lists, ratios = index.router.probe(
            sample["vector"].combine_chunks(), beam_width
        )
        ratio_matrix = np.full((len(sample), len(index.sizes)), np.inf)
        np.put_along_axis(ratio_matrix, probed_lists, ratios, 1)
        min_ratios = np.array(
            [
                ratio_matrix[row_by_query_id[query_id], list_ids].min()
                for query_id, list_ids in ground_truth
            ]
            or [1.0]
        )
        if np.isfinite(min_ratios).mean() >= (1 + target_recall) / 2:
            ratio = np.quantile(min_ratios, target_recall, method="higher")
            return ProbeSettings(
                beam_width, float(ratio), float((min_ratios <= ratio).mean())
            )
        beam_width *= 2


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probe_settings: ProbeSettings,
    tile_vectors: int = TILE_VECTORS,
    tile_queries: int = TILE_QUERIES,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query as `query_id`, `rank`, `vec_id` and `score`.

    `queries` is the output of `select_valid_vectors`. A query never matches its own id, and ties go to the smaller
    id. Enough lists are always probed to return `k` results, or all candidates if there are fewer. The result is
    empty if there are no queries or no candidates.

    Posting lists and their queries are cogrouped in tiles of bounded size, which spreads skew from identical vectors
    across tasks. Each tile emits at most `k` results per query, and these are merged by tree aggregation.
    """
    router, primary_counts = index.router, index.homes

    def select_lists(block: pa.ListArray) -> pa.ListArray:
        list_ids, ratios = router.probe(block, probe_settings.beam)
        should_probe = (ratios <= probe_settings.ratio) | (
            np.cumsum(primary_counts[list_ids], axis=1) - primary_counts[list_ids] <= k
        )
        selected = (
            row[mask] if primary_counts[row].sum() > k else range(len(primary_counts))
            for row, mask in zip(list_ids, should_probe)
        )
        return pa.array(map(list, selected), pa.list_(pa.int32()))

    def search_tile(
        key: tuple[pa.Scalar, ...], query_batch: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        if not len(query_batch) or not len(candidates):
            return pa.table({})
        return _find_top_k(query_batch, candidates, k, router.width).append_column(
            "piece", pa.repeat(key[1], len(query_batch))
        )

    routed = materialize(
        queries.withColumn(
            "lists", block_udf(select_lists, "array<int>", 1 << 16)("vector")
        )
    )
    query_counts = dict(
        routed.select(explode("lists").alias("list")).groupBy("list").count().collect()
    )
    n_shards = np.maximum(1, -(-index.sizes // tile_vectors))
    grid_data = np.array(
        [
            list(query_counts),
            n_shards[list(query_counts)],
            [-(-n // tile_queries) for n in query_counts.values()],
        ],
        np.int32,
    )
    grid = queries.sparkSession.createDataFrame(
        pa.table(list(grid_data), ["list", "piece", "crowd"])
    )
    tiles = _group_by_tile(routed, grid, "crowd", "piece").cogroup(
        _group_by_tile(index.rows, grid, "piece", "crowd")
    )
    top_k = tiles.applyInArrow(
        search_tile, f"query_id bigint, best {TOP_K_TYPE}, piece int"
    )
    for _ in range(max(1, math.ceil(math.log(n_shards.max(), MERGE_FAN_IN) + 1e-9))):
        merge_key = floor(F.col("piece") / MERGE_FAN_IN).alias("piece")
        top_k = top_k.groupBy("query_id", merge_key).agg(
            sort_array(flatten(collect_list("best"))).alias("best")
        )
        top_k = top_k.withColumn(
            "best", F.slice(_deduplicate_hits(F.col("best")), 1, k)
        )
    ranked = top_k.select("query_id", posexplode("best").alias("place", "hit"))
    return ranked.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("hit.id").alias("vec_id"),
        (-F.col("hit.distance")).alias("score"),
    )


def _group_by_tile(
    df: DataFrame, grid: DataFrame, shard_col: str, replicate_col: str
) -> GroupedData:
    """Group rows by tile. `grid` holds each list's number of vector shards (`piece`) and query shards (`crowd`).

    Each row is hashed to one shard of `shard_col` and replicated across all shards of `replicate_col`.
    """
    postings = df.select("id", "vector", explode("lists").alias("list")).join(
        broadcast(grid), "list"
    )
    sharded = postings.withColumn(shard_col, pmod(F.hash("id"), F.col(shard_col)))
    replicated = sharded.withColumn(
        replicate_col, explode(sequence(lit(0), F.col(replicate_col) - 1))
    )
    # Both sides of the cogroup may derive from one DataFrame, so recreate the columns to avoid ambiguous references.
    reprojected = replicated.select(inline(array(struct("*"))))
    return reprojected.groupBy("list", "piece", "crowd")


def _deduplicate_hits(hits: Column) -> Column:
    """Remove the duplicates caused by replication from a sorted array of hits."""
    return F.filter(hits, lambda hit, i: ~hit["id"].eqNullSafe(get(hits, i - 1)["id"]))
