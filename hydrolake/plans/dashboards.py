"""Summary metrics of the published views, for comparison between loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolake.operators.joins import null_safe_join
from hydrolake.plans.views import ALERT_VIEW, DETAIL_VIEW, KPI_VIEW, RISK_VIEW
from hydrolake.risk.model import RiskModel
from hydrolake.risk.scoring import CRITICAL, MODERATE
from hydrolake.schema import CENTER_COLUMNS, EVENT_TIME_COL, UNIT_COL
from hydrolake.sources.storage import stored


def unit_totals(spark: SparkSession) -> DataFrame:
    """Return detail and KPI row counts, last event time, and reading and alert totals per unit."""
    detail, kpis, alerts = (
        spark.table(view).groupBy(UNIT_COL)
        for view in (DETAIL_VIEW, KPI_VIEW, ALERT_VIEW)
    )
    totals = detail.agg(
        F.count("*").alias("detail_rows"), F.max(EVENT_TIME_COL).alias("last_event")
    )
    for metrics_df in (
        kpis.agg(
            F.sum("total_leituras").alias("total_leituras"),
            F.count("*").alias("kpi_rows"),
        ),
        alerts.agg(F.sum("quantidade_ocorrencias").alias("alert_count")),
    ):
        totals = null_safe_join(totals, metrics_df, [UNIT_COL], "left")
    count_cols = ["total_leituras", "alert_count", "kpi_rows"]
    return totals.select(UNIT_COL, "detail_rows", "last_event", *count_cols).fillna(
        0, count_cols
    )


def profile_totals(spark: SparkSession, model_path: str) -> DataFrame:
    """Return each centre of the saved model with its row and risk class counts in the risk view."""
    risk_class = F.col("classificacao_risco")
    count_exprs = {
        "row_count": F.count("*"),
        "critical_count": F.count_if(risk_class == CRITICAL),
        "moderate_count": F.count_if(risk_class == MODERATE),
    }
    grouped = spark.table(RISK_VIEW).groupBy(
        F.col("cluster_perfil_operacao").alias("centroid_id")
    )
    counts_df = grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    centers_df = RiskModel.load(spark, model_path).to_table(spark)
    total_rows = F.sum("row_count").over(Window.partitionBy()).alias("stage_rows")
    return (
        centers_df.join(counts_df, "centroid_id", "left")
        .fillna(0, list(count_exprs))
        .select("centroid_id", total_rows, *CENTER_COLUMNS, *count_exprs)
    )


def snapshot_totals(stage: int, totals: DataFrame) -> DataFrame:
    """Materialise the totals with a stage number, so that later loads do not change them."""
    return stored(totals.select(F.lit(stage).alias("stage"), "*"), "answer")
