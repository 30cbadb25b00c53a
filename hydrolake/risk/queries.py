"""Training, scoring and monitoring of the anomaly model on a snapshot."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hydrolake.risk import features, monitoring, training, unit_models
from hydrolake.risk.early_warning import early_warning
from hydrolake.risk.model import RiskModel
from hydrolake.risk.scoring import score_risk
from hydrolake.schema import CENTER_COLUMNS, UNIT_COL
from hydrolake.sources.snapshot import Snapshot


def risk_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, and return its centroids, scaling and cluster sizes."""
    snapshot = Snapshot(spark, folder)
    fit = training.retrain_model(snapshot.silver(), snapshot.lakehouse.model)
    return training.summarize_fits(spark, [fit]).drop("k", "model_cost")


def risk_model_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on Silver, warm-starting from the deployed model, and return the centroid shifts."""
    snapshot = Snapshot(spark, folder)
    deployed = RiskModel.load(spark, snapshot.path("risk_model"))
    fit = training.retrain_with_warm_start(
        snapshot.silver(), deployed, snapshot.lakehouse.model
    )
    return training.compute_centroid_shifts(spark, deployed, fit)


def risk_model_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the model and count risk class changes relative to the deployed model."""
    snapshot = Snapshot(spark, folder)
    deployed = RiskModel.load(spark, snapshot.path("risk_model"))
    fit = training.retrain_with_warm_start(
        snapshot.silver(), deployed, snapshot.lakehouse.model
    )
    return monitoring.class_changes(snapshot.silver(), deployed, fit.model)


def cluster_count_sweep(
    spark: SparkSession, folder: str, cluster_counts: Sequence[int] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Return the centres and cost for each cluster count, to check whether three profiles fit."""
    fits = training.fit_models(Snapshot(spark, folder).silver(), cluster_counts)
    output_cols = ("k", "centroid_id", *CENTER_COLUMNS, "row_count", "model_cost")
    return training.summarize_fits(spark, fits).select(*output_cols)


def risk_model_backtest(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on the readings before `cutoff` and evaluate the risk classes on later readings."""
    return training.backtest(Snapshot(spark, folder).silver(), cutoff)


def risk_model_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save one model per unit, and return their centres."""
    output_cols = (
        UNIT_COL,
        "centroid_id",
        "unit_rows",
        *CENTER_COLUMNS,
        "row_count",
        "model_cost",
    )
    return _train_and_load_unit_models(spark, folder).select(*output_cols)


def unit_model_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each reading with its unit's model, falling back to the deployed model."""
    silver, deployed = _load_silver_and_deployed_model(spark, folder)
    return unit_models.score_by_unit(
        silver, _train_and_load_unit_models(spark, folder), deployed
    )


def stored_model_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's profile, anomaly score and risk class under the deployed model."""
    return score_risk(
        *_load_silver_and_deployed_model(spark, folder), keep=["event_id"]
    )


def nearest_centroid_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return every reading's distance to each deployed centroid, ranked nearest first."""
    return monitoring.centroid_distances(
        *_load_silver_and_deployed_model(spark, folder)
    )


def risk_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate risk classes and device alerts per unit and day."""
    return monitoring.daily_summary(*_load_silver_and_deployed_model(spark, folder))


def risk_status_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate risk classes and device statuses."""
    return monitoring.status_agreement(*_load_silver_and_deployed_model(spark, folder))


def risk_early_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often a normal reading is followed by an alert within a day, per risk class."""
    return early_warning(*_load_silver_and_deployed_model(spark, folder))


def top_risk_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most anomalous readings for each unit."""
    return monitoring.top_readings(*_load_silver_and_deployed_model(spark, folder))


def risk_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well each deployed cluster fits the current readings."""
    return monitoring.cluster_evaluation(
        *_load_silver_and_deployed_model(spark, folder)
    )


def approx_risk_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distance percentiles per cluster to calibrate the risk thresholds."""
    return monitoring.distance_percentiles(
        *_load_silver_and_deployed_model(spark, folder)
    )


def feature_standardization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the z-scores of every reading."""
    return features.standardized(Snapshot(spark, folder).silver())


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of each pair of readings per unit."""
    return features.correlations(Snapshot(spark, folder).silver())


def feature_drift_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Measure month-over-month distribution drift per reading and state."""
    return features.monthly_drift(Snapshot(spark, folder).silver())


def _load_silver_and_deployed_model(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, RiskModel]:
    snapshot = Snapshot(spark, folder)
    return snapshot.silver(), RiskModel.load(spark, snapshot.path("risk_model"))


def _train_and_load_unit_models(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    unit_models.retrain_unit_models(snapshot.silver(), snapshot.lakehouse.unit_models)
    return unit_models.load_unit_models(spark, snapshot.lakehouse.unit_models)
