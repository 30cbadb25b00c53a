"""Score readings by their distance to the model's centroids.

The model is inlined into the query plan as literals. Scoring is therefore a code-generated
projection with no join, shuffle or Python UDF, and the same SQL works for batch and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hydrolake.functions.numbers import double_sql, finite_sql
from hydrolake.risk.model import OPERATING_PROFILES, Centroid, RiskModel
from hydrolake.schema import (
    CENTER_COLUMNS,
    FLOW_COL,
    MEAN_COLUMNS,
    PRESSURE_COL,
    READING_COLUMNS,
    STATUS_COL,
    STD_COLUMNS,
    UNIT_COL,
)

# Risk classes and their standardized distance thresholds (exclusive lower bounds).
CRITICAL = "RISCO_CRITICO_ANOMALIA"
CRITICAL_DISTANCE = 2.5
MODERATE = "RISCO_MODERADO"
MODERATE_DISTANCE = 1.5
NORMAL = "OPERACAO_NORMAL"

# Input columns included alongside the scoring results.
RISK_CONTEXT_COLUMNS = (
    UNIT_COL,
    "cidade",
    FLOW_COL,
    PRESSURE_COL,
    "ph_agua",
    STATUS_COL,
)

# Output expressions derived from `nearest`. The risk class uses the unrounded distance.
RISK_CLASS_SQL = f"""CASE
    WHEN nearest.distance > {CRITICAL_DISTANCE} THEN '{CRITICAL}'
    WHEN nearest.distance > {MODERATE_DISTANCE} THEN '{MODERATE}'
    ELSE '{NORMAL}' END"""
RISK_RESULTS_SQL = (
    "nearest.centroid_id AS cluster_perfil_operacao",
    "round(nearest.distance, 2) AS score_anomalia_distancia",
    f"{RISK_CLASS_SQL} AS classificacao_risco",
)


def centroid_deviations_sql(centroid: Centroid) -> list[str]:
    """Build SQL for each reading's offset from the centroid, in standard deviations.

    Null and non-finite readings are imputed with the mean. Zero variance gives a deviation of 0.
    """
    stats = (centroid.center, centroid.scaling.means, centroid.scaling.stds)
    return _deviations_sql(*([*map(double_sql, values)] for values in stats))


def nearest_centroid_sql(model: RiskModel) -> str:
    """Build SQL for the nearest centroid's `distance` and `centroid_id`; ties use the lowest ID."""
    return f"array_min({_distances_sql(model)})"


def nearest_centroid_from_array_sql(centroids: str) -> str:
    """Like `nearest_centroid_sql`, but read the model from an array column of centroid structs."""

    def distance_to(centroid: str) -> str:
        column_groups = (CENTER_COLUMNS, MEAN_COLUMNS, STD_COLUMNS)
        stats = ([f"{centroid}.{name}" for name in names] for names in column_groups)
        return _distance_sql(_deviations_sql(*stats), f"{centroid}.centroid_id")

    # Spark has no codegen for higher-order functions, so unroll the default number of centroids.
    unrolled = ", ".join(
        distance_to(f"{centroids}[{i}]") for i in range(OPERATING_PROFILES)
    )
    fallback = f"array_min(transform({centroids}, c -> {distance_to('c')}))"
    return (
        f"if(size({centroids}) = {OPERATING_PROFILES}, least({unrolled}), {fallback})"
    )


def with_nearest_centroid(readings: DataFrame, model: RiskModel) -> DataFrame:
    """Add `nearest`, a struct of `distance` and `centroid_id`."""
    return readings.selectExpr("*", f"{nearest_centroid_sql(model)} AS nearest")


def with_prediction(readings: DataFrame, model: RiskModel) -> DataFrame:
    """Add `nearest_centroids_distance` (all centroids, nearest first) and the top `centroid_id`."""
    ranked = f"sort_array({_distances_sql(model)}) AS nearest_centroids_distance"
    return readings.selectExpr("*", ranked).selectExpr(
        "*", "nearest_centroids_distance[0].centroid_id AS centroid_id"
    )


def score_risk(
    readings: DataFrame, model: RiskModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` and context columns with each row's profile, anomaly score and class."""
    return with_nearest_centroid(readings, model).selectExpr(
        *keep, *RISK_CONTEXT_COLUMNS, *RISK_RESULTS_SQL
    )


def _distances_sql(model: RiskModel) -> str:
    distances = (
        _distance_sql(centroid_deviations_sql(centroid), str(centroid.id))
        for centroid in model.centroids
    )
    return f"array({', '.join(distances)})"


def _distance_sql(deviations: Sequence[str], centroid_id: str) -> str:
    """Build SQL for a (`distance`, `centroid_id`) struct, which sorts by distance and then ID."""
    sum_of_squares = " + ".join(f"pow({deviation}, 2)" for deviation in deviations)
    return f"struct(sqrt({sum_of_squares}) AS distance, bigint({centroid_id}) AS centroid_id)"


def _deviations_sql(
    centers: Sequence[str], means: Sequence[str], stds: Sequence[str]
) -> list[str]:
    return [
        f"coalesce(try_divide(coalesce({finite_sql(reading)}, {mean}) - {center}, {std}), 0D)"
        for reading, center, mean, std in zip(READING_COLUMNS, centers, means, stds)
    ]
