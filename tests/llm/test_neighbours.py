"""Test approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.llm import queries
from quayside.llm.centroids import CentroidGraph, fit_balanced_centroids
from quayside.llm.neighbours import (
    ProbeSettings,
    build_index,
    search,
    tune_probing,
    select_valid_vectors,
)
from tests.llm.support import add_conflicting_columns


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return select_valid_vectors(
        add_conflicting_columns(
            spark.createDataFrame(table), "id", "vector", "lists", "score"
        )
    )


def hits_by_query(result_df) -> dict[int, list[tuple[int, float]]]:
    hits = defaultdict(list)
    for query_id, rank, vec_id, score, *_ in sorted(result_df.collect()):
        hits[query_id].append((vec_id, score))
        assert rank == len(hits[query_id])
    return hits


def recall(
    hits: dict[int, list[tuple[int, float]]], vectors: np.ndarray, k: int
) -> float:
    """Return recall@k, asserting that each query has `k` hits in ranked order with exact scores."""
    true_positives = 0
    for query_id, query_hits in hits.items():
        ids, scores = zip(*query_hits)
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        assert len(set(ids) - {query_id}) == k and query_hits == sorted(
            query_hits, key=lambda hit: (-hit[1], hit[0])
        )
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12, abs=1e-12)
        exact_scores[query_id] = -np.inf
        true_positives += len(
            set(ids) & set(np.argsort(-exact_scores, kind="stable")[:k])
        )
    return true_positives / (k * len(hits))


def test_graph_search_finds_nearest_centroids():
    rng = np.random.default_rng(0)
    graph = CentroidGraph(rng.normal(size=(1_000, 12)))
    points = rng.normal(size=(50, 12))
    approx_ids = graph.search(points, 16)[0]
    exact_ids = graph.nearest(points, 8)[0]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact_ids, approx_ids)
            ]
        )
        > 0.98
    )
    assert (
        np.sort(graph.search(points[:2], 5_000)[0]).tolist() == [list(range(1_000))] * 2
    )


def test_centroids_follow_density_and_only_boundary_points_are_replicated():
    sample = np.concatenate([np.linspace(0, 1, 300), np.linspace(100, 101, 100)])[
        :, None
    ]
    assert np.sort(fit_balanced_centroids(sample, 4).ravel()) == pytest.approx(
        [1 / 6, 1 / 2, 5 / 6, 100.5], abs=0.01
    )
    graph = CentroidGraph(np.array([[0.0], [-0.01], [2.0]]))
    assert graph.closure(np.array([[0.2], [0.99]]), 3, 0.1).tolist() == [
        [0, -1, -1],
        [0, -1, 2],
    ]


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=3_000)] + rng.normal(
        0, 0.3, (3_000, 16)
    )
    vectors *= rng.lognormal(0, 0.3, (3_000, 1))
    index = build_index(create_vectors_df(spark, list(enumerate(vectors))))
    queries_df = index.rows.filter("id % 6 = 0").drop("lists")
    probe_settings = tune_probing(index, queries_df, 10, n_queries=100)
    hits = hits_by_query(search(index, queries_df, 10, probe_settings))
    assert index.homes.sum() == 3_000 < index.sizes.sum() and probe_settings.beam < len(
        index.sizes
    )
    assert len(hits) == 500 and recall(hits, vectors, 10) >= 0.9


def test_tiles_duplicate_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    index = build_index(create_vectors_df(spark, list(enumerate(vectors))), n_lists=3)
    result_df = search(
        index,
        index.rows.filter("id % 20 = 0"),
        5,
        ProbeSettings(3, math.inf, 1.0),
        12,
        tile_queries=20,
    )
    assert recall(hits_by_query(result_df), vectors, 5) == 1


def test_handles_duplicate_centroids_and_empty_posting_lists(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::2] = vectors[0]
    index = build_index(create_vectors_df(spark, list(enumerate(vectors))))
    queries_df = index.rows.filter("id % 5 = 0")
    hits = hits_by_query(
        search(index, queries_df, 20, tune_probing(index, queries_df, 20))
    )
    assert (
        index.sizes.min() == 0 and len(hits) == 180 and recall(hits, vectors, 20) >= 0.9
    )


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-1.0]),
        (3, [0.0, 1.0, 5.0]),
        (3, [9.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [1.0, math.nan]),
        (9, [-math.inf, 1.0]),
    ]
    valid_df = create_vectors_df(spark, rows)
    index = build_index(valid_df)
    assert hits_by_query(
        search(index, valid_df, 20, tune_probing(index, valid_df, 20))
    ) == {
        1: [(3, 2.0), (2, -1.0)],
        2: [(3, 0.0), (1, -1.0)],
        3: [(1, 2.0), (2, 0.0)],
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    valid_df = create_vectors_df(spark, rows)
    index = build_index(valid_df)
    assert search(index, valid_df, 3, tune_probing(index, valid_df, 3)).collect() == []


def test_nearest_vectors_meets_recall_target(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    hits = hits_by_query(queries.nearest_vectors(spark, sample_dir))
    assert sorted(hits) == list(range(0, len(table), 20))
    assert recall(hits, np.array(table["embedding"].to_pylist()), 20) >= 0.9
