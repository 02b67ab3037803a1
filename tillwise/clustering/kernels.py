"""NumPy kernels that clustering tasks apply to a batch of points.

This module is pickled by value with each task, so executors do not need the package installed.
"""

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTANCES_PER_BLOCK = 16_000


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to ``centre``, broadcasting over multiple centres."""
    return sum((points[:, axis] - value) ** 2 for axis, value in enumerate(centre))


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre (lowest index on ties) and its squared distance to it."""
    labels = np.zeros(len(points), dtype=np.intp)
    min_distances = squared_distances(points, centres[0])
    for cluster_id in range(1, len(centres)):
        distances = squared_distances(points, centres[cluster_id])
        labels[distances < min_distances] = cluster_id
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


def cluster_totals(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return one row per cluster with its total weight, inertia and weighted coordinate sums."""
    labels, distances = nearest(points, centres)
    columns = [1.0, distances, *points.T]
    return np.column_stack(
        [np.bincount(labels, weights * col, len(centres)) for col in columns]
    )


def cluster_means(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute each cluster's mean from ``cluster_totals``. Empty clusters keep their centres."""
    sizes = totals[:, :1]
    return np.divide(totals[:, 2:], sizes, out=centres.astype(float), where=sizes > 0)


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run Lloyd's algorithm until the centres converge or ``max_iter`` is reached."""
    for _ in range(max_iter):
        centres, previous = (
            cluster_means(cluster_totals(points, weights, centres), centres),
            centres,
        )
        if np.array_equal(centres, previous):
            break
    return centres


def kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Pick ``k`` of the distinct ``points`` by greedy k-means++ (Arthur and Vassilvitskii 2007)."""
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_distances = squared_distances(points, points[centre_indices[0]])
    while len(centre_indices) < k:
        costs = weights * min_distances
        candidates = rng.choice(
            len(points), size=2 + int(np.log(k)), p=costs / costs.sum()
        )
        trial_distances = [
            np.minimum(min_distances, squared_distances(points, points[i]))
            for i in candidates
        ]
        best_trial = np.argmin(
            [(weights * distances).sum() for distances in trial_distances]
        )
        centre_indices.append(candidates[best_trial])
        min_distances = trial_distances[best_trial]
    return points[centre_indices]


def distance_sums(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Sum the distances from each source to all targets, in blocks that fit the CPU cache."""
    sums = np.empty(len(sources))
    targets = np.asfortranarray(targets)
    block_size = max(1, _DISTANCES_PER_BLOCK // len(targets))
    for start in range(0, len(sums), block_size):
        block = slice(start, start + block_size)
        sums[block] = np.sqrt(
            squared_distances(targets, sources[block].T[:, :, None])
        ).sum(axis=1)
    return sums


def mean_distances(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's mean intra-cluster distance and mean nearest-cluster distance.
    The first is NaN for singleton clusters, and the second when there is no other cluster.
    """
    intra_distances, inter_distances = np.full((2, len(points)), np.nan)
    for label in np.unique(labels):
        mask = labels == label
        sums = distance_sums(points, points[mask])
        size = mask.sum()
        if size > 1:
            intra_distances[mask] = sums[mask] / (size - 1)
        inter_distances[~mask] = np.fmin(inter_distances[~mask], sums[~mask] / size)
    return intra_distances, inter_distances
