"""K-means on standardised features, implemented with DataFrame aggregations.

MLlib's estimator cannot start from given centres or fit one model per group, and needs dozens of
passes for each restart. Here one pass aggregates all points into a grid, the restarts run on that
bounded summary, and Lloyd's iterations over all points refine the best result, usually in one or
two passes. Each pass shuffles only partial sums and evaluates multiple models at once.

Extreme outliers concentrate all other points in a few cells. In that case the summary is
recomputed with finer grids around the current centres.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.operators import cluster_sums
from hydrolake.operators.seeding import NOISE_FLOOR, choose_seeds

MAX_SUMMARIES = 4
MAX_ITERATIONS = 20
# Convergence threshold: stop when an iteration would reduce the cost by less than this fraction.
TOLERANCE = 0.002


@dataclass(frozen=True)
class Clustering:
    """Cluster centres with the sizes, means and mean squared distance of their assigned points."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float

    @property
    def gain(self) -> float:
        """The cost reduction from moving every centre to the mean of its assigned points."""
        squared_shifts = np.square(self.means - self.centers).sum(axis=1)
        return float(self.sizes @ squared_shifts) / max(self.sizes.sum(), 1)

    @property
    def wastes_a_center(self) -> bool:
        """Whether a cluster is empty while the cost is still above the noise floor."""
        return not self.sizes.all() and self.cost > NOISE_FLOOR


def fit(points: DataFrame, cluster_counts: Sequence[int]) -> dict[int, Clustering]:
    """Fit one model per cluster count, using every column of `points` as a feature."""
    centers_by_k = _initial_centers(points, cluster_counts)
    results = {}
    for _ in range(MAX_ITERATIONS):
        latest = dict(
            zip(centers_by_k, assign_clusters(points, list(centers_by_k.values())))
        )
        results |= latest
        centers_by_k = {
            k: _update_centers(points, clustering)
            for k, clustering in latest.items()
            if clustering.wastes_a_center
            or clustering.gain > TOLERANCE * clustering.cost + NOISE_FLOOR
        }
        if not centers_by_k:
            break
    return results


def run_lloyd_iterations(
    points: DataFrame, centers: np.ndarray, iterations: int
) -> Clustering:
    """Run up to `iterations` steps of Lloyd's algorithm. Empty clusters keep their centres."""
    [clustering] = assign_clusters(points, [centers])
    for _ in range(iterations):
        if clustering.gain <= NOISE_FLOOR:
            break
        [clustering] = assign_clusters(points, [clustering.means])
    return clustering


def assign_clusters(
    points: DataFrame, models: Sequence[np.ndarray]
) -> list[Clustering]:
    """Assign points to each model's nearest centre in one pass, breaking ties by lowest index."""
    df = cluster_sums.with_models(points, models)
    k = max(map(len, models))
    totals = cluster_sums.cluster_totals(df, "model", points.columns, k).collect()
    clusterings = []
    for model_index, centers in enumerate(models):
        sizes = np.zeros(len(centers), int)
        means = centers.astype(float)
        sse = 0.0
        for row in (row for row in totals if row.model == model_index):
            sizes[row.cluster], means[row.cluster] = row.size, row.mean
            sse += row.squares
        clusterings.append(
            Clustering(centers, sizes, means, float(sse / max(sizes.sum(), 1)))
        )
    return clusterings


def _initial_centers(
    points: DataFrame, cluster_counts: Sequence[int]
) -> dict[int, np.ndarray]:
    """Choose initial centres for each k from a grid summary refined for the largest k."""
    features = points.columns
    max_k = max(cluster_counts)
    summary = cluster_sums.coarse_grid_summary(points, [], features)
    for _ in range(MAX_SUMMARIES):
        cells = summary.toArrow().to_pandas()
        seeds_by_k = {k: choose_seeds(cells, features, k) for k in cluster_counts}
        if not seeds_by_k[max_k].is_coarse:
            break
        points_with_seeds = cluster_sums.with_seeds(points, seeds_by_k[max_k])
        summary = cluster_sums.refined_grid_summary(
            points_with_seeds, [], features, max_k
        )
    return {k: seeds.centers for k, seeds in seeds_by_k.items()}


def _update_centers(points: DataFrame, clustering: Clustering) -> np.ndarray:
    """Move centres to their cluster means and reseed one empty cluster at the farthest point."""
    centers = clustering.means.copy()
    if clustering.wastes_a_center:
        non_empty = centers[clustering.sizes > 0]
        sq_dist = F.expr(
            cluster_sums.nearest_center_sql(points.columns, len(non_empty))
        )["square"]
        sorted_df = cluster_sums.with_models(points, [non_empty]).orderBy(
            sq_dist.desc(), *points.columns
        )
        centers[clustering.sizes.argmin()] = sorted_df.select(*points.columns).first()
    return centers
