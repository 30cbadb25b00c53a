"""K-means initialisation from a small weighted summary of the points."""

from typing import NamedTuple

import numpy as np
import pandas as pd

RESTARTS = 10
SEED = 42
_MAX_STEPS = 25

# A summary is too coarse if within-cell variance exceeds this fraction of the cost.
_MAX_HIDDEN_SHARE = 0.2

# Squared distances below this are rounding noise.
NOISE_FLOOR = 1e-24


class Seeds(NamedTuple):
    """Initial centres, each cluster's RMS spread per feature, and whether to refine the summary."""

    centers: np.ndarray
    radii: np.ndarray
    is_coarse: bool


def choose_seeds(cells: pd.DataFrame, features: list[str], k: int) -> Seeds:
    """Return the lowest-cost centres from several k-means++ restarts on the grid cells.

    Each cell has a `weight`, a `variance` and its feature means. The result does not depend on the
    order of the cells, and is sorted by the first feature.
    """
    if cells.empty:
        return Seeds(np.zeros((k, len(features))), np.ones(k), is_coarse=False)
    cells = cells.sort_values("cell")
    means = cells[features].to_numpy(float)
    weights = cells["weight"].to_numpy(float)
    rng = np.random.default_rng(SEED)
    inits = (_kmeans_plus_plus_init(means, weights, k, rng) for _ in range(RESTARTS))
    _, best = min(
        (_run_weighted_lloyd(means, weights, init) for init in inits),
        key=lambda fit: fit[0],
    )
    centers = best[np.argsort(best[:, 0], kind="stable")]

    labels = _nearest_center_indices(means, centers)
    variances = cells["variance"].to_numpy(float)
    costs = weights * (
        variances + np.square(means - centers[labels]).sum(axis=1) + NOISE_FLOOR
    )
    sizes = np.maximum(np.bincount(labels, weights, k), 1)
    radii = np.sqrt(np.bincount(labels, costs, k) / sizes / len(features) + NOISE_FLOOR)
    return Seeds(
        centers, radii, bool(weights @ variances > _MAX_HIDDEN_SHARE * costs.sum())
    )


def _kmeans_plus_plus_init(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k cells in proportion to weight times squared distance to the nearest chosen one."""
    centers = []
    sampling_weights = weights
    min_sq_dists = np.inf
    for _ in range(k):
        centers.append(
            means[rng.choice(len(means), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(means - centers[-1]).sum(axis=1)
        )
        sampling_weights = weights * min_sq_dists if min_sq_dists.any() else weights
    return np.array(centers)


def _run_weighted_lloyd(
    means: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's iterations to convergence or `_MAX_STEPS`; return cost and centres."""
    labels = None
    for _ in range(_MAX_STEPS):
        previous_labels = labels
        labels = _nearest_center_indices(means, centers)
        if np.array_equal(labels, previous_labels):
            break
        member_weights = (labels == np.arange(len(centers))[:, None]) * weights
        totals = member_weights.sum(axis=1, keepdims=True)
        centers = np.where(
            totals > 0, member_weights @ means / np.maximum(totals, 1), centers
        )
    return float(weights @ np.square(means - centers[labels]).sum(axis=1)), centers


def _nearest_center_indices(means: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (np.square(centers).sum(axis=1) - 2 * means @ centers.T).argmin(axis=1)
