"""In-memory part of the vector index, held by every task: balanced centroids and a graph for searching them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GRAPH_DEGREE = 24
CHUNK_ROWS = 256


def fit_balanced_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Return the centroids of equal-sized clusters, using recursive size-constrained 2-means splits."""
    if n_centroids == 1:
        return sample.mean(axis=0, keepdims=True)
    split_idx = len(sample) * (n_centroids // 2) // n_centroids
    direction = sample[np.argmax(np.square(sample - sample[0]).sum(axis=1))] - sample[0]
    for _ in range(10):
        lower, upper = np.split(
            sample[np.argpartition(sample @ direction, split_idx)], [split_idx]
        )
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(lower, n_centroids // 2),
            fit_balanced_centroids(upper, (n_centroids + 1) // 2),
        ]
    )


def iter_chunks(points: np.ndarray) -> Iterator[np.ndarray]:
    return (
        points[start : start + CHUNK_ROWS]
        for start in range(0, len(points), CHUNK_ROWS)
    )


class CentroidGraph:
    """Centroid graph with nearest-neighbour edges, reverse edges and skip edges at index offsets 1, 2, 4, ...

    Skip edges keep the graph connected and shorten long search paths.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        knn_edges = np.vstack(
            [
                self.nearest(chunk, GRAPH_DEGREE + 1)[0]
                for chunk in iter_chunks(centroids)
            ]
        )
        node_ids = np.arange(len(centroids))[:, None]
        reverse_edges = np.tile(node_ids, GRAPH_DEGREE)
        for neighbours in knn_edges.T[::-1]:
            reverse_edges[neighbours, node_ids[:, 0] % GRAPH_DEGREE] = node_ids[:, 0]
        skip_edges = (node_ids + 2 ** np.arange(len(centroids).bit_length())) % len(
            centroids
        )
        edges = np.sort(np.hstack([knn_edges, reverse_edges, skip_edges]), axis=1)
        self.links = np.where(np.diff(edges, axis=1, prepend=-1) == 0, node_ids, edges)

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's exact `k` nearest centroids, nearest first, and their squared distances."""
        squared_norms = np.square(points).sum(axis=1, keepdims=True) + np.square(
            self.centroids
        ).sum(axis=1)
        distances = np.maximum(squared_norms - 2 * points @ self.centroids.T, 0)
        top_k = np.argpartition(distances, min(k, len(self.centroids)) - 1, axis=1)[
            :, :k
        ]
        top_k = np.take_along_axis(
            top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
        )
        return top_k, np.take_along_axis(distances, top_k, 1)

    def closure(
        self, points: np.ndarray, max_replicas: int, slack: float
    ) -> np.ndarray:
        """Assign each point to its nearest centroid and to others within `1 + slack` times that distance.

        A centroid is skipped if it is closer to an already selected centroid than to the point, since queries
        that reach it would also reach the selected one. Unselected slots are filled with -1.
        """
        candidates, distances = self.nearest(points, 4 * max_replicas)
        selected = np.zeros(candidates.shape, bool)
        selected[:, 0] = True
        candidate_vectors = self.centroids[candidates]
        for rank in range(1, candidates.shape[1]):
            pair_distances = np.square(
                candidate_vectors[:, :rank] - candidate_vectors[:, rank, None]
            ).sum(axis=2)
            is_redundant = (
                selected[:, :rank] & (pair_distances < distances[:, rank, None])
            ).any(axis=1)
            on_boundary = distances[:, rank] <= (1 + slack) ** 2 * distances[:, 0]
            selected[:, rank] = (
                on_boundary & ~is_redundant & (selected.sum(axis=1) < max_replicas)
            )
        return np.where(selected, candidates, -1)

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's approximate `beam_width` nearest centroids and their distances, using beam search.

        All points are searched in lockstep. Each keeps its candidates sorted by distance and expands the nearest
        one that has not been expanded yet.
        """
        beam_width = min(beam_width, len(self.centroids))
        beam = np.zeros((len(points), beam_width), np.intp)
        distances = np.full((len(points), beam_width), np.inf)
        distances[:, 0] = np.linalg.norm(points - self.centroids[0], axis=1)
        visited, expanded = np.zeros((2, len(points), len(self.centroids)), bool)
        visited[:, 0] = True
        active = np.arange(len(points))
        while len(active):
            rows = active[:, None]
            node = beam[active, expanded[rows, beam[active]].argmin(axis=1)]
            expanded[active, node] = True
            neighbours = self.links[node]
            unvisited = np.nonzero(~visited[rows, neighbours])
            visited[rows, neighbours] = True
            new_distances = np.full(neighbours.shape, np.inf)
            new_distances[unvisited] = np.linalg.norm(
                points[active[unvisited[0]]] - self.centroids[neighbours[unvisited]],
                axis=1,
            )
            pool = np.hstack([beam[active], neighbours])
            pool_distances = np.hstack([distances[active], new_distances])
            top_k = pool_distances.argsort(axis=1, kind="stable")[:, :beam_width]
            beam[active] = np.take_along_axis(pool, top_k, 1)
            distances[active] = np.take_along_axis(pool_distances, top_k, 1)
            active = active[~expanded[rows, beam[active]].all(axis=1)]
        return beam, distances
