"""Training and validation experiments for the network-wide anomaly model."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake.functions.clock import timestamp_literal
from hydrolake.operators import kmeans
from hydrolake.risk.model import OPERATING_PROFILES, RiskModel
from hydrolake.risk.monitoring import count_risk_class
from hydrolake.risk.scaling import Scaling
from hydrolake.risk.scoring import CRITICAL, MODERATE, with_nearest_centroid
from hydrolake.schema import (
    CENTER_COLUMNS,
    DOUBLE,
    EVENT_TIME_COL,
    INT,
    LONG,
    RISK_MODEL_SCHEMA,
    build_schema,
)
from hydrolake.sources.frames import create_small_df
from hydrolake.sources.storage import cached

log = logging.getLogger(__name__)

_FIT_SUMMARY_SCHEMA = StructType(
    [
        *build_schema(k=INT),
        *RISK_MODEL_SCHEMA,
        *build_schema(row_count=LONG, model_cost=DOUBLE),
    ]
)


@dataclass(frozen=True)
class ModelFit:
    """A fitted model with its cluster sizes and cost (mean squared distance to the centroid)."""

    model: RiskModel
    row_counts: tuple[int, ...]
    cost: float

    @classmethod
    def of(
        cls,
        clustering: kmeans.Clustering,
        scaling: Scaling,
        ids: Sequence[int] | None = None,
    ) -> "ModelFit":
        """Build a fit from a clustering of z-scores, converting centers to the original scale."""
        model = RiskModel.from_centers(
            scaling.restore(clustering.centers), scaling, ids
        )
        return cls(model, tuple(clustering.sizes.tolist()), clustering.cost)


def fit_models(readings: DataFrame, cluster_counts: Sequence[int]) -> list[ModelFit]:
    """Fit one model per cluster count on all rows, sharing each pass over the data."""
    scaling = Scaling.fit(readings)
    clusterings = kmeans.fit(readings.select(*scaling.z_scores()), cluster_counts)
    return [ModelFit.of(clusterings[k], scaling) for k in cluster_counts]


def retrain_model(
    readings: DataFrame, path: str, clusters: int = OPERATING_PROFILES
) -> ModelFit:
    """Train a model from scratch and save it, replacing the previous one."""
    [fit] = fit_models(readings, [clusters])
    fit.model.save(readings.sparkSession, path)
    log.info("trained %s on %d rows at cost %.4f", path, sum(fit.row_counts), fit.cost)
    return fit


def retrain_with_warm_start(
    readings: DataFrame,
    deployed: RiskModel,
    path: str,
    iterations: int = kmeans.MAX_ITERATIONS,
) -> ModelFit:
    """Refit the scaling, warm-start k-means from the deployed centers and save the model.

    Centroid IDs are preserved, so a cluster ID refers to the same profile across runs.
    """
    scaling = Scaling.fit(readings)
    with cached(readings.select(*scaling.z_scores())) as points:
        clustering = kmeans.run_lloyd_iterations(
            points, scaling.standardize(deployed.centers), iterations
        )
    fit = ModelFit.of(clustering, scaling, deployed.ids)
    fit.model.save(readings.sparkSession, path)
    return fit


def summarize_fits(spark: SparkSession, fits: Sequence[ModelFit]) -> DataFrame:
    """Return one row per fit and centroid: `k`, the model columns, `row_count` and `model_cost`."""
    rows = (
        (len(fit.row_counts), *centroid.as_row(), row_count, fit.cost)
        for fit in fits
        for centroid, row_count in zip(fit.model.centroids, fit.row_counts)
    )
    return create_small_df(spark, rows, _FIT_SUMMARY_SCHEMA)


def compute_centroid_shifts(
    spark: SparkSession, initial_model: RiskModel, fit: ModelFit
) -> DataFrame:
    """Return each retrained center, its row count and its standardized shift distance."""
    scaling = fit.model.centroids[0].scaling
    shifts = scaling.standardize(fit.model.centers) - scaling.standardize(
        initial_model.centers
    )
    rows = (
        (centroid.id, *centroid.center, row_count, float(np.linalg.norm(shift)))
        for centroid, row_count, shift in zip(
            fit.model.centroids, fit.row_counts, shifts
        )
    )
    center_fields = dict.fromkeys(CENTER_COLUMNS, DOUBLE)
    schema = build_schema(
        centroid_id=LONG, **center_fields, row_count=LONG, moved_distance=DOUBLE
    )
    return create_small_df(spark, rows, schema)


def backtest(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on rows before `cutoff` and count risk classes per centroid and train/test split.

    Both splits get a row for every centroid. The result is empty if there are no training rows.
    """
    is_train = F.col(EVENT_TIME_COL) < timestamp_literal(cutoff)
    [fit] = fit_models(readings.filter(is_train), [OPERATING_PROFILES])
    split = F.when(is_train, "train").otherwise("test").alias("split_name")
    counts = (
        with_nearest_centroid(readings.filter(F.isnotnull(EVENT_TIME_COL)), fit.model)
        .groupBy(split, "nearest.centroid_id")
        .agg(
            F.count("*").alias("row_count"),
            count_risk_class(CRITICAL).alias("critical_count"),
            count_risk_class(MODERATE).alias("moderate_count"),
        )
    )
    centroids = fit.model.to_table(readings.sparkSession).filter(
        F.lit(any(fit.row_counts))
    )
    count_columns = ["row_count", "critical_count", "moderate_count"]
    return (
        centroids.withColumn("split_name", F.explode(F.lit(["train", "test"])))
        .join(counts, ["split_name", "centroid_id"], "left")
        .fillna(0, count_columns)
        .withColumn(
            "split_rows", F.sum("row_count").over(Window.partitionBy("split_name"))
        )
        .select(
            "split_name", "centroid_id", "split_rows", *CENTER_COLUMNS, *count_columns
        )
    )
