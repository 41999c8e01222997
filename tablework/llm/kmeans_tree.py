"""Hierarchical k-means tree with best-bin-first traversal for inner product search, following Muja and Lowe (2014)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """An array-backed tree rooted at node 0. The children of node i are `range(first_child[i], first_child[i + 1])`.

    A node's `slack` is the expected margin by which its best vector exceeds its centroid along a unit direction.
    """

    centres: np.ndarray
    slack: np.ndarray
    first_child: list[int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int
    ) -> "KMeansTree":
        """Recursively split a sample with k-means until each leaf has at most `leaf_rows` rows or only identical rows."""
        rng = np.random.default_rng(seed)
        centroids = [sample.mean(axis=0)]
        slack = [0.0]
        first_child = []
        queue = deque([sample])
        while queue:
            vectors = queue.popleft()
            first_child.append(len(centroids))
            clusters = _split(
                vectors, min(branching, math.ceil(len(vectors) / leaf_rows)), rng
            )
            for cluster in clusters if len(clusters) > 1 else ():
                # A leaf has too few rows to estimate out-of-sample variance, so use its parent's rows instead.
                std_dev = math.sqrt(
                    (cluster if len(cluster) > leaf_rows else vectors)
                    .var(axis=0)
                    .mean()
                )
                centroids.append(cluster.mean(axis=0))
                slack.append(
                    std_dev * math.sqrt(2 * math.log(max(len(cluster), leaf_rows)))
                )
                queue.append(cluster)
        return cls(np.array(centroids), np.array(slack), [*first_child, len(centroids)])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            start, end = self.first_child[node : node + 2]
            if start == end:
                leaves[indices] = node
            else:
                nearest = _find_nearest_centroids(
                    vectors[indices], self.centres[start:end]
                )
                stack += [
                    (start + child, indices[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves in best-bin-first order, keeping unexplored branches in a priority queue."""
        query_norm = math.sqrt(query @ query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start = self.first_child[node]
            end = self.first_child[node + 1]
            if start == end:
                yield node
            else:
                scores = (
                    self.centres[start:end] @ query + query_norm * self.slack[start:end]
                )
                for entry in zip((-scores).tolist(), range(start, end)):
                    heapq.heappush(queue, entry)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids * centroids).sum(axis=1) / 2).argmax(
        axis=1
    )


def _split(vectors: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Split vectors into at most `k` clusters using Lloyd's algorithm with k-means++ initialization."""
    centroids = [vectors[rng.integers(len(vectors))]]
    distances = np.inf
    while (
        len(centroids) < k
        and (
            distances := np.minimum(
                distances, ((vectors - centroids[-1]) ** 2).sum(axis=1)
            )
        ).any()
    ):
        centroids.append(
            vectors[rng.choice(len(vectors), p=distances / distances.sum())]
        )
    clusters = [vectors]
    for _ in range(_ITERATIONS if len(centroids) > 1 else 0):
        nearest = _find_nearest_centroids(vectors, np.array(centroids))
        clusters = [vectors[nearest == cluster_id] for cluster_id in np.unique(nearest)]
        centroids = [cluster.mean(axis=0) for cluster in clusters]
    return clusters
