"""Brute-force reference implementations of the neighbour-based algorithms, comparing all pairs."""

import numpy as np


def distances(query: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return NaN-aware Euclidean distances over shared features, or NaN if none are shared."""
    squared_diffs = (points - query) ** 2
    n_shared = (~np.isnan(squared_diffs)).sum(axis=1)
    total = np.nansum(squared_diffs, axis=1)
    return np.sqrt(total * (points.shape[1] / np.where(n_shared, n_shared, np.nan)))


def nearest(ids, dists, candidate_mask, k: int, decimals: int) -> np.ndarray:
    """Return the row indices of the ``k`` nearest candidates, breaking ties by lowest id."""
    rows = np.flatnonzero(candidate_mask & ~np.isnan(dists))
    return rows[np.lexsort((ids[rows], dists[rows].round(decimals)))][:k]


def local_outlier_factors(ids: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the negative local outlier factor of each point."""
    neighbors, neighbor_dists = [], []
    for point_id, point in zip(ids, points):
        dists = distances(point, points)
        neighbors.append(nearest(ids, dists, ids != point_id, k, 9))
        neighbor_dists.append(dists[neighbors[-1]])
    neighbors = np.array(neighbors)
    neighbor_dists = np.array(neighbor_dists)
    density = 1 / (
        np.maximum(neighbor_dists, neighbor_dists.max(axis=1)[neighbors]).mean(axis=1)
        + 1e-10
    )
    return -density[neighbors].mean(axis=1) / density


def scaled(values: np.ndarray) -> np.ndarray:
    """Min-max scale each column to [0, 1]; constant columns become 0."""
    low = np.fmin.reduce(values)
    high = np.fmax.reduce(values)
    return (values - low) / np.where(high > low, high - low, 1)


def knn_imputations(
    ids: np.ndarray, values: np.ndarray, column_names: list[str], k: int
) -> list[tuple]:
    """Return (id, column name, imputed value, sorted donor ids) for each missing cell."""
    points, imputations = scaled(values), []
    for row, column in np.argwhere(np.isnan(values)):
        has_value = ~np.isnan(values[:, column])
        donors = nearest(ids, distances(points[row], points), has_value, k, 12)
        donor_values = values[donors if len(donors) else has_value, column]
        fill_value = float(donor_values.mean()) if len(donor_values) else None
        imputations.append(
            (
                int(ids[row]),
                column_names[column],
                fill_value,
                sorted(ids[donors].tolist()),
            )
        )
    return imputations


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )
