"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009).

The tree uses Euclidean distance. To support maximum inner product search, vectors are augmented
with a component that gives them equal norms (Bachrach et al., 2014), and queries are zero-padded.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored as the child ids and child centroids of each internal node.

    The root is node 0. A negative child id `~n` encodes leaf `n`; leaves are numbered depth first.
    """

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: float, seed: int = 0
    ) -> "KMeansTree":
        """Fit the tree on a non-empty sample.

        Nodes are split until they have at most `leaf_rows` vectors or only identical vectors.
        """
        rng = np.random.default_rng(seed)
        radius = float(np.linalg.norm(sample, axis=1).max())
        centroids, children, num_leaves = [], [], 0
        stack = [(_lift_to_unit_sphere(sample, radius), [])]
        while stack:
            points, siblings = stack.pop()
            num_clusters = min(branching, int(np.ceil(len(points) / leaf_rows)))
            node_centroids, labels = _kmeans(points, num_clusters, rng)
            if centroids and len(node_centroids) == 1:
                siblings.append(~num_leaves)
                num_leaves += 1
                continue
            siblings.append(len(centroids))
            centroids.append(node_centroids)
            children.append([])
            for cluster in reversed(range(len(node_centroids))):
                stack.append((points[labels == cluster], children[-1]))
        return cls(centroids, children, num_leaves, radius)

    @property
    def dimensions(self) -> int:
        """The vector dimensionality, excluding the augmented component."""
        return self.centres[0].shape[1] - 1

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at each level."""
        points = _lift_to_unit_sphere(vectors, self.radius)
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaf_ids[indices] = ~node
            elif len(indices):
                labels = _assign_clusters(points[indices], self.centres[node])
                for cluster, child in enumerate(self.children[node]):
                    stack.append((child, indices[labels == cluster]))
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves in best-bin-first order, expanding the nearest centroid first."""
        point = np.append(query / np.linalg.norm(query), 0)
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if node < 0:
                yield ~node
                continue
            distances = np.square(self.centres[node] - point).sum(axis=1)
            for branch in zip(distances.tolist(), self.children[node]):
                heapq.heappush(heap, branch)


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means with k-means++ initialisation and return the centroids and point labels.

    Empty clusters are dropped, so there may be fewer than `num_clusters` centroids.
    """
    seeds = [points[rng.integers(len(points))]]
    distances = np.inf
    while len(seeds) < num_clusters:
        distances = np.minimum(distances, np.square(points - seeds[-1]).sum(axis=1))
        if not distances.any():
            break
        seeds.append(rng.choice(points, p=distances / distances.sum()))
    centroids = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS if len(seeds) > 1 else 1):
        cluster_ids, labels = np.unique(
            _assign_clusters(points, centroids), return_inverse=True
        )
        membership = labels == np.arange(len(cluster_ids))[:, None]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids, labels
