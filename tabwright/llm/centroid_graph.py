"""Balanced clustering and an in-memory nearest-neighbour graph for centroid search within tasks."""

from dataclasses import dataclass

import numpy as np

SPLIT_ITERATIONS = 12
NUM_NEAREST_EDGES = 22
NUM_ENTRY_POINTS = 32
DISTANCES_PER_BATCH = 1 << 21


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows of ``a`` and ``b``, up to rounding error."""
    return np.maximum(
        (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0
    )


def balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Compute centroids of equal-sized clusters by bisecting with size-constrained 2-means."""
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    split_idx = len(points) * (n_clusters // 2) // n_clusters
    direction = points[0] - points.mean(axis=0)
    for _ in range(SPLIT_ITERATIONS):
        low, high = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    halves = balanced_centroids(low, n_clusters // 2), balanced_centroids(
        high, n_clusters - n_clusters // 2
    )
    return np.concatenate(halves)


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph of centroids, with ring edges that guarantee connectivity."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph, replacing duplicate edges with self-loops."""
        node_ids = np.arange(len(centroids))[:, None]
        degree = min(NUM_NEAREST_EDGES + 1, len(centroids))
        batches = np.array_split(
            centroids, len(centroids) ** 2 // DISTANCES_PER_BATCH + 1
        )
        nearest = [
            np.argpartition(squared_distances(batch, centroids), degree - 1)[
                :, :degree
            ].copy()
            for batch in batches
        ]
        edges = np.sort(
            np.hstack((np.concatenate(nearest), (node_ids + [-1, 1]) % len(centroids)))
        )
        return cls(
            centroids, np.where(np.diff(edges, prepend=-1) == 0, node_ids, edges)
        )

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search for the ``width`` nearest centroids and their distances, nearest first."""
        width = min(width, len(self.centroids))
        n_entries = min(max(width, NUM_ENTRY_POINTS), len(self.centroids))
        entry_points = np.arange(n_entries) * len(self.centroids) // n_entries
        distances = squared_distances(points, self.centroids[entry_points])
        order = np.argsort(distances, kind="stable")[:, :width]
        beam = entry_points[order]
        distances = np.take_along_axis(distances, order, 1)
        unvisited = np.full(beam.shape, n_entries < len(self.centroids))

        while len(rows := np.flatnonzero(unvisited.any(axis=1))):
            slots = unvisited[rows].argmax(axis=1)
            unvisited[rows, slots] = False
            neighbours = self.edges[beam[rows, slots]]
            deltas = self.centroids[neighbours] - points[rows, None]
            in_beam = (neighbours[:, :, None] == beam[rows, None]).any(axis=2)
            new_distances = np.where(
                in_beam, np.inf, np.einsum("ijk,ijk->ij", deltas, deltas)
            )
            order = np.argsort(
                np.hstack((distances[rows], new_distances)), kind="stable"
            )[:, :width]
            for state, added in (
                (beam, neighbours),
                (distances, new_distances),
                (unvisited, ~in_beam),
            ):
                state[rows] = np.take_along_axis(
                    np.hstack((state[rows], added)), order, 1
                )
        return beam, np.sqrt(distances)

    def within_ratio(
        self, points: np.ndarray, ratio: float, sizes: np.ndarray, least: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, centroid) index pairs within ``ratio`` times the point's nearest distance.

        The beam is widened until it extends past that radius, so the number of pairs is unbounded.
        Farther centroids are added until the selected centroids' ``sizes`` sum to ``least`` or more.
        """
        rows = np.arange(len(points))
        width = NUM_ENTRY_POINTS
        pairs = []
        while len(rows):
            beam, distances = self.nearest(points[rows], width)
            selected = distances / ratio <= distances[:, :1]
            selected |= sizes[beam].cumsum(axis=1) - sizes[beam] < least
            too_narrow = selected[:, -1] & (width < len(self.centroids))
            row_idx, slots = np.nonzero(selected & ~too_narrow[:, None])
            pairs.append(np.stack((rows[row_idx], beam[row_idx, slots])))
            rows, width = rows[too_narrow], 4 * width
        return tuple(np.hstack(pairs))

    def homes(
        self, points: np.ndarray, most: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point to up to ``most`` centroids, returning (point, centroid) index pairs.

        A point is assigned to its nearest centroid and replicated to others within ``ratio`` times
        that distance. A centroid is pruned if a closer selected one lies in roughly the same
        direction, since the two would be searched together.
        """
        beam, distances = self.nearest(points, 4 * most)
        deltas = self.centroids[beam] - points[:, None]
        squared_norms = np.einsum("ijk,ijk->ij", deltas, deltas)
        # occludes[i, a, b] is true if centroid b lies behind centroid a as seen from point i.
        occludes = deltas @ deltas.transpose(0, 2, 1) >= squared_norms[:, :, None]
        selected = distances <= ratio * distances[:, :1]
        for slot in range(1, beam.shape[1]):
            prev_selected = selected[:, :slot]
            is_occluded = (prev_selected & occludes[:, :slot, slot]).any(axis=1)
            selected[:, slot] &= ~is_occluded & (prev_selected.sum(axis=1) < most)
        rows, slots = np.nonzero(selected)
        return rows, beam[rows, slots]
