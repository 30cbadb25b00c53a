"""Monitoring reports for a deployed model's predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.clock import utc_date
from hydrolake.functions.numbers import finite
from hydrolake.functions.readings import alert_count
from hydrolake.operators.ranking import prefilter_top_n, top_n_per_group
from hydrolake.risk.model import RiskModel
from hydrolake.risk.scoring import (
    CRITICAL,
    CRITICAL_DISTANCE,
    MODERATE,
    MODERATE_DISTANCE,
    NORMAL,
    RISK_CLASS_SQL,
    centroid_deviations_sql,
    with_nearest_centroid,
    with_prediction,
)
from hydrolake.schema import (
    EVENT_TIME_COL,
    METER_COL,
    READING_COLUMNS,
    STATUS_COL,
    UNIT_COL,
)

# The relative rank error of an approximate distance percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def count_risk_class(risk_class: str) -> Column:
    """Build an aggregate that counts the rows in `risk_class`. Requires the `nearest` column."""
    return F.count_if(F.expr(RISK_CLASS_SQL) == risk_class)


def centroid_distances(silver: DataFrame, model: RiskModel) -> DataFrame:
    """Return every reading's distance to each centroid, ranked nearest first."""
    ranked_centroids = F.posexplode("nearest_centroids_distance").alias(
        "position", "centroid"
    )
    return (
        with_prediction(silver, model)
        .select("event_id", METER_COL, EVENT_TIME_COL, ranked_centroids)
        .selectExpr(
            "event_id",
            METER_COL,
            EVENT_TIME_COL,
            "position + 1 AS centroid_rank",
            "centroid.centroid_id",
            "centroid.distance",
        )
    )


def daily_summary(silver: DataFrame, model: RiskModel) -> DataFrame:
    """Aggregate risk classes, device alerts and centroid distances per unit and UTC day."""
    return (
        with_nearest_centroid(silver, model)
        .groupBy(
            "estado", "cidade", UNIT_COL, utc_date(EVENT_TIME_COL).alias("data_leitura")
        )
        .agg(
            count_risk_class(CRITICAL).alias("critical_count"),
            count_risk_class(MODERATE).alias("moderate_count"),
            count_risk_class(NORMAL).alias("normal_count"),
            alert_count().alias("alert_count"),
            F.avg("nearest.distance").alias("avg_distance"),
            F.max("nearest.distance").alias("max_distance"),
        )
    )


def status_agreement(silver: DataFrame, model: RiskModel) -> DataFrame:
    """Count rows per device status and risk class, with their share of the status and class totals."""
    counts_df = (
        with_nearest_centroid(silver, model)
        .groupBy(STATUS_COL, F.expr(RISK_CLASS_SQL).alias("classificacao_risco"))
        .agg(F.count("*").alias("row_count"))
    )

    def compute_share(partition_col: str) -> Column:
        return F.col("row_count") / F.sum("row_count").over(
            Window.partitionBy(partition_col)
        )

    return counts_df.withColumns(
        {
            "status_share": compute_share(STATUS_COL),
            "class_share": compute_share("classificacao_risco"),
        }
    )


def class_changes(
    silver: DataFrame, deployed: RiskModel, candidate: RiskModel
) -> DataFrame:
    """Count readings and alerts for each pair of deployed and candidate risk classes.

    This shows the impact on crew workload before the candidate model is deployed.
    """
    classified_df = silver
    for class_col, model in {
        "deployed_class": deployed,
        "candidate_class": candidate,
    }.items():
        scored_df = with_nearest_centroid(classified_df, model)
        classified_df = scored_df.withColumn(class_col, F.expr(RISK_CLASS_SQL)).drop(
            "nearest"
        )
    return classified_df.groupBy("deployed_class", "candidate_class").agg(
        F.count("*").alias("row_count"), alert_count().alias("alert_count")
    )


def top_readings(silver: DataFrame, model: RiskModel, per_unit: int = 10) -> DataFrame:
    """Return each unit's most anomalous distinct readings, with the feature that deviates most."""
    order_by = [
        F.desc("distance"),
        *map(F.asc_nulls_last, (EVENT_TIME_COL, "event_id", METER_COL)),
    ]
    scored_df = with_nearest_centroid(
        silver.filter(F.isnotnull(UNIT_COL)), model
    ).select("*", "nearest.*")
    output_cols = ["event_id", METER_COL, EVENT_TIME_COL, "distance", "main_reading"]
    candidates_df = (
        prefilter_top_n(scored_df, [UNIT_COL], order_by, per_unit)
        .withColumn("main_reading", _most_deviant_reading(model))
        .select(UNIT_COL, *output_cols)
        .distinct()
    )
    ranked_df = top_n_per_group(
        candidates_df,
        [UNIT_COL],
        [*order_by, F.asc("main_reading")],
        per_unit,
        "risk_rank",
    )
    return ranked_df.select(UNIT_COL, "risk_rank", *output_cols)


def cluster_evaluation(silver: DataFrame, model: RiskModel) -> DataFrame:
    """Compute fit metrics and mean readings per cluster, including empty clusters.

    `separation` is the simplified silhouette: 0 for a row midway between its two nearest
    centroids and 1 for a row on a centroid.
    """
    nearest_dist = F.expr("nearest_centroids_distance[0].distance")
    second_dist = F.expr("get(nearest_centroids_distance, 1).distance")
    metrics_df = (
        with_prediction(silver, model)
        .groupBy("centroid_id")
        .agg(
            F.count("*").alias("row_count"),
            alert_count().alias("alert_count"),
            F.avg(nearest_dist * nearest_dist).alias("mean_squared_distance"),
            F.avg(
                F.zeroifnull(F.try_divide(second_dist - nearest_dist, second_dist))
            ).alias("separation"),
            *(F.avg(finite(name)).alias(f"avg_{name}") for name in READING_COLUMNS),
        )
    )
    centroids_df = model.to_table(silver.sparkSession).select("centroid_id")
    return centroids_df.join(metrics_df, "centroid_id", "left").fillna(
        0, ["row_count", "alert_count"]
    )


def distance_percentiles(silver: DataFrame, model: RiskModel) -> DataFrame:
    """Count rows above each risk threshold and estimate upper distance percentiles per cluster."""
    distance = F.col("nearest.distance")
    percentiles = {"p75": 0.75, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        distance, list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        with_nearest_centroid(silver, model)
        .groupBy("nearest.centroid_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(distance > MODERATE_DISTANCE).alias("above_moderate"),
            F.count_if(distance > CRITICAL_DISTANCE).alias("above_critical"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def _most_deviant_reading(model: RiskModel) -> Column:
    """Return the name of the reading farthest from the row's centroid, breaking ties by column order."""
    when_clauses = []
    for centroid in model.centroids:
        abs_deviations = ", ".join(
            f"abs({deviation})" for deviation in centroid_deviations_sql(centroid)
        )
        when_clauses.append(f"WHEN {centroid.id} THEN array({abs_deviations})")
    abs_deviations = F.expr(f"CASE centroid_id {' '.join(when_clauses)} END")
    position = F.array_position(abs_deviations, F.array_max(abs_deviations)).cast("int")
    return F.element_at(F.lit(list(READING_COLUMNS)), position)
