"""One anomaly model per operating unit, since water and sewage plants have different baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake.operators.group_kmeans import GroupKMeans
from hydrolake.operators.joins import Lookup
from hydrolake.risk.model import OPERATING_PROFILES, RiskModel
from hydrolake.risk.scaling import scaling_aggregates, z_scores
from hydrolake.risk.scoring import (
    RISK_CONTEXT_COLUMNS,
    RISK_RESULTS_SQL,
    nearest_centroid_from_array_sql,
    nearest_centroid_sql,
)
from hydrolake.schema import (
    CENTER_COLUMNS,
    DOUBLE,
    LONG,
    MEAN_COLUMNS,
    RISK_MODEL_SCHEMA,
    STD_COLUMNS,
    STRING,
    UNIT_COL,
    build_schema,
)
from hydrolake.sources.storage import materialized
from hydrolake.sources.versions import read_latest_version, save_version

MIN_UNIT_ROWS = 30

UNIT_MODELS_SCHEMA = StructType(
    [
        *build_schema(unidade_operacional=STRING),
        *RISK_MODEL_SCHEMA,
        *build_schema(unit_rows=LONG, row_count=LONG, model_cost=DOUBLE),
    ]
)


def retrain_unit_models(
    readings: DataFrame, path: str, min_rows: int = MIN_UNIT_ROWS
) -> None:
    """Train and save a separately scaled model for each unit with at least `min_rows` rows.

    All units share a few passes over the data, and large units are distributed like any other.
    """
    unit_stats = (
        readings.filter(F.isnotnull(UNIT_COL))
        .groupBy(UNIT_COL)
        .agg(F.count("*").alias("unit_rows"), *scaling_aggregates())
        .filter(F.col("unit_rows") >= min_rows)
    )
    with materialized(unit_stats) as scalings:
        points = (
            Lookup.of(scalings, UNIT_COL)
            .join(readings, "inner")
            .select(UNIT_COL, *z_scores())
        )
        with GroupKMeans(UNIT_COL, points.columns[1:], OPERATING_PROFILES).fitted(
            points
        ) as fits:
            save_version(_to_centroid_rows(fits.join(scalings, UNIT_COL)), path)


def load_unit_models(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest saved models, with one row per unit and centroid."""
    return read_latest_version(spark, path, UNIT_MODELS_SCHEMA)


def score_by_unit(
    readings: DataFrame, unit_models: DataFrame, fallback: RiskModel
) -> DataFrame:
    """Score every reading with its unit's model, or with `fallback` if the unit has none.

    `model_scope` indicates which model was used: `unit` or `network`.
    """
    centroid = F.struct(*RISK_MODEL_SCHEMA.names)
    models = unit_models.groupBy(UNIT_COL).agg(
        F.collect_list(centroid).alias("centroids")
    )
    nearest_expr = f"coalesce({nearest_centroid_from_array_sql('centroids')}, {nearest_centroid_sql(fallback)})"
    scope_expr = "if(centroids IS NULL, 'network', 'unit') AS model_scope"
    return (
        Lookup.of(models, UNIT_COL)
        .join(readings, "left")
        .withColumn("nearest", F.expr(nearest_expr))
        .selectExpr("event_id", *RISK_CONTEXT_COLUMNS, scope_expr, *RISK_RESULTS_SQL)
    )


def _to_centroid_rows(fits: DataFrame) -> DataFrame:
    """Explode per-unit fits into `UNIT_MODELS_SCHEMA` rows, unscaling the z-score centers."""
    center_columns = {
        center: F.expr(f"center[{index}] * {std} + {mean}")
        for index, (center, mean, std) in enumerate(
            zip(CENTER_COLUMNS, MEAN_COLUMNS, STD_COLUMNS)
        )
    }
    metadata_columns = {
        "centroid_id": F.expr("bigint(cluster + 1)"),
        "row_count": F.expr("sizes[cluster]"),
        "model_cost": F.col("cost"),
    }
    clusters = fits.select("*", F.posexplode("centers").alias("cluster", "center"))
    return clusters.withColumns(center_columns | metadata_columns).select(
        *UNIT_MODELS_SCHEMA.names
    )
