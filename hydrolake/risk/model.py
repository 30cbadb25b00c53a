"""The anomaly model, stored as a small Parquet table that any engine can read."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hydrolake.risk.scaling import Scaling
from hydrolake.schema import CENTER_COLUMNS, RISK_MODEL_SCHEMA
from hydrolake.sources.catalog import MODEL_TABLE, is_registered
from hydrolake.sources.frames import create_small_df
from hydrolake.sources.versions import VERSION_COL, read_versions, save_version

OPERATING_PROFILES = 3
# Centroids are inlined into query plans. A larger table is rejected as not a plausible model.
MAX_CENTROIDS = 256


@dataclass(frozen=True)
class Centroid:
    """An operating profile: a cluster centre in the readings' original units, with its scaling."""

    id: int
    center: tuple[float, ...]
    scaling: Scaling

    @classmethod
    def from_row(cls, row: Row) -> "Centroid":
        """Build a centroid from a row of the model table."""
        center = tuple(row[name] for name in CENTER_COLUMNS)
        return cls(row["centroid_id"], center, Scaling.from_row(row))

    def as_row(self) -> tuple:
        """Return the centroid as a row of the model table."""
        return (self.id, *self.center, *self.scaling.means, *self.scaling.stds)


@dataclass(frozen=True)
class RiskModel:
    """A k-means model, represented by its centroids in ascending id order."""

    centroids: tuple[Centroid, ...]

    @classmethod
    def from_centers(
        cls, centers: np.ndarray, scaling: Scaling, ids: Iterable[int] | None = None
    ) -> "RiskModel":
        """Build a model from centres in original units, numbered from 1 unless `ids` is given."""
        id_center_pairs = zip(
            ids or range(1, len(centers) + 1), centers.tolist(), strict=True
        )
        return cls(
            tuple(
                Centroid(centroid_id, tuple(center), scaling)
                for centroid_id, center in id_center_pairs
            )
        )

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> "RiskModel":
        """Build a model from model table rows, one per centroid."""
        if not 1 <= len(rows) <= MAX_CENTROIDS:
            raise ValueError(f"a model needs between 1 and {MAX_CENTROIDS} centroids")
        return cls(
            tuple(
                sorted(map(Centroid.from_row, rows), key=lambda centroid: centroid.id)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load the latest model version from `path`, including its stored scaling."""
        versions_df = read_versions(spark, path, RISK_MODEL_SCHEMA).orderBy(
            F.desc_nulls_last(VERSION_COL)
        )
        rows = versions_df.take(MAX_CENTROIDS + 1)
        return cls.from_rows(
            [row for row in rows if row[VERSION_COL] == rows[0][VERSION_COL]]
        )

    @property
    def ids(self) -> list[int]:
        return [centroid.id for centroid in self.centroids]

    @property
    def centers(self) -> np.ndarray:
        return np.array([centroid.center for centroid in self.centroids], float)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per centroid."""
        return create_small_df(
            spark, (centroid.as_row() for centroid in self.centroids), RISK_MODEL_SCHEMA
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centres and scaling to a single file as the latest version under `path`."""
        save_version(self.to_table(spark), path)
        if is_registered(spark, MODEL_TABLE, path):
            spark.catalog.refreshTable(MODEL_TABLE)
