"""Locality-sensitive hashing on the E8 lattice (Jegou et al., ICASSP 2008).

E8 is the set of 8-dimensional points whose coordinates have an even sum and are all integers or
all half-integers. Its Voronoi cells are more spherical than cubes, so nearby vectors collide more
often than on a cubic grid of the same resolution.
"""

import math
from dataclasses import dataclass
from itertools import count, product

import numpy as np

# The 240 root vectors: offsets from a lattice point to its nearest neighbors.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)
# Typical distance per projected coordinate between two vectors at the similarity threshold.
PROJECTED_GAP = 0.125
MIN_DISTANCE = 1e-3
# Measured collision probabilities in one table of four lattices, for a pair at the threshold (NEAR)
# and an unrelated pair at a threshold of 0.95 (FAR), with their decay factors per extra lattice.
NEAR_CHANCE, NEAR_FACTOR = 0.39, 0.6
FAR_CHANCE, FAR_FACTOR = 1.1e-6, 0.021
VECTORS_PER_BATCH = 32


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the E8 point nearest to each row (Conway and Sloane, IEEE Trans. Inf. Theory 1982)."""
    integers = _nearest_with_even_sum(points)
    half_integers = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` random projections, each onto ``lattices`` copies of E8.

    In each table, a vector probes its own cell and the ``probes`` nearest neighboring cells. More
    tables or probes increase recall; more lattices reduce false positives on larger inputs.
    """

    tables: int = 16
    lattices: int = 4
    probes: int = 3
    seed: int = 0

    @classmethod
    def sized_for(cls, n_vectors: int, miss_rate: float = 5e-4) -> "LatticeHash":
        """Size the hash for ``miss_rate`` and at most one expected false positive per vector."""
        for extra_lattices in count():
            tables = math.ceil(
                math.log(miss_rate)
                / math.log(1 - NEAR_CHANCE * NEAR_FACTOR**extra_lattices)
            )
            if n_vectors * tables * FAR_CHANCE * FAR_FACTOR**extra_lattices <= 1:
                return cls(tables, cls.lattices + extra_lattices)

    def cells(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return the cell keys each unit vector probes, with cells sized for a cosine threshold."""
        rng = np.random.default_rng(self.seed)
        shape = self.tables, self.lattices, 8
        scale = PROJECTED_GAP / max(math.sqrt(2 - 2 * threshold), MIN_DISTANCE)
        projection = scale * rng.standard_normal(
            (unit_vectors.shape[1], math.prod(shape))
        )
        shift = rng.uniform(0, 2, math.prod(shape))
        multipliers = rng.integers(0, 2**63, shape) | 1
        table_salts = rng.integers(0, 2**63, (self.tables, 1))
        root_keys = (multipliers @ (2 * E8_ROOTS.T).astype(np.int64)).reshape(
            self.tables, -1
        )

        def hash_batch(vectors: np.ndarray) -> np.ndarray:
            points = (vectors @ projection + shift).reshape(-1, 8)
            centers = nearest_lattice_points(points)
            base_keys = (
                (2 * centers).astype(np.int64).reshape(-1, *shape) * multipliers
            ).sum(axis=(2, 3))
            # The larger the residual's dot product with a root, the closer that neighboring cell.
            probe_scores = ((points - centers) @ E8_ROOTS.T).reshape(
                len(vectors), self.tables, -1
            )
            keys = [base_keys]
            for _ in range(self.probes):
                best_roots = probe_scores.argmax(axis=2)
                np.put_along_axis(probe_scores, best_roots[..., None], -np.inf, axis=2)
                keys.append(base_keys + root_keys[np.arange(self.tables), best_roots])
            return (np.stack(keys, axis=2) + table_salts).reshape(len(vectors), -1)

        starts = range(0, len(unit_vectors), VECTORS_PER_BATCH)
        return np.concatenate(
            [
                hash_batch(unit_vectors[start : start + VECTORS_PER_BATCH])
                for start in starts
            ]
        )


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each coordinate; if the sum is odd, round the largest-error one the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = (points - rounded)[odd_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        errors[np.arange(len(odd_rows)), max_error_dims] < 0, -1, 1
    )
    return rounded
