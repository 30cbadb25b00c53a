"""Brute-force NumPy implementations of standardisation and k-means, used to verify the Spark jobs."""

import numpy as np
import pandas as pd

from hydrolake.schema import READING_COLUMNS
from hydrolake.sources.snapshot_duckdb import SILVER
from tests.compare import run_duckdb


def read_silver(snapshot_dir: str) -> pd.DataFrame:
    """Read a snapshot's Silver rows into pandas."""
    return run_duckdb(f"SELECT * FROM {SILVER}", snapshot_dir).to_pandas()


class Scaler:
    """Standardises each reading using the mean and sample standard deviation of its finite values."""

    def __init__(self, rows: pd.DataFrame):
        values = rows[list(READING_COLUMNS)].replace([np.inf, -np.inf], np.nan)
        self.means = values.mean().fillna(0).to_numpy()
        self.stds = values.std().where(values.nunique() > 1, 0).to_numpy()

    def __call__(self, rows: pd.DataFrame, prefix: str = "") -> np.ndarray:
        """Return the z-scores of the reading columns, looked up with an optional name prefix."""
        values = rows[[prefix + name for name in READING_COLUMNS]].to_numpy(float)
        valid_mask = np.isfinite(values) & (self.stds > 0)
        return np.divide(
            values - self.means, self.stds, out=np.zeros(values.shape), where=valid_mask
        )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the distance to it."""
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def sizes(points: np.ndarray, centroids: np.ndarray) -> list[int]:
    """Return the number of points in each cluster."""
    return np.bincount(
        find_nearest_centroids(points, centroids)[0], minlength=len(centroids)
    ).tolist()


def cost(points: np.ndarray, centroids: np.ndarray) -> float:
    """Return the mean squared distance to the nearest centroid."""
    return float(np.square(find_nearest_centroids(points, centroids)[1]).mean())


def run_lloyd_iterations(
    points: np.ndarray, centroids: np.ndarray, iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm, leaving the centroids of empty clusters unchanged."""
    centroids = centroids.copy()
    for _ in range(iterations):
        labels, _ = find_nearest_centroids(points, centroids)
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return centroids


def compute_best_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost of ten independent k-means++ fits."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = np.square(find_nearest_centroids(points, centroids)[1]) + 1e-300
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        costs.append(cost(points, run_lloyd_iterations(points, centroids, 30)))
    return min(costs)


def classify_risk(distances: np.ndarray) -> np.ndarray:
    """Return the risk class for each distance."""
    risk_classes = ["RISCO_CRITICO_ANOMALIA", "RISCO_MODERADO"]
    return np.select(
        [distances > 2.5, distances > 1.5], risk_classes, "OPERACAO_NORMAL"
    )


def compute_centroid_distances(rows: pd.DataFrame, model: pd.DataFrame) -> np.ndarray:
    """Return each row's distance to each centroid in a model table, using that centroid's scaling."""
    centroids, means, stds = (
        model[[f"{prefix}_{name}" for name in READING_COLUMNS]].to_numpy(float)
        for prefix in ("center", "mean", "std")
    )
    values = rows[list(READING_COLUMNS)].to_numpy(float)[:, None]
    diffs = np.where(np.isfinite(values), values, means) - centroids
    return np.linalg.norm(diffs / np.where(stds == 0, np.inf, stds), axis=2)
