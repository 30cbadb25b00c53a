"""The four dashboard views. Each `publish_*_view` creates or replaces one and returns its rows."""

from pyspark.sql import DataFrame, SparkSession

from hydrolake.functions.clock import utc_date_sql
from hydrolake.functions.figures import Figure
from hydrolake.functions.numbers import rounded_mean, rounded_percent_sql
from hydrolake.functions.readings import IS_ALERT_SQL
from hydrolake.risk.scoring import (
    RISK_CONTEXT_COLUMNS,
    RISK_RESULTS_SQL,
    nearest_centroid_from_array_sql,
)
from hydrolake.schema import (
    DAILY_KPIS_SCHEMA,
    EVENT_COLUMNS,
    EVENT_TIME_COL,
    FLOW_COL,
    PRESSURE_COL,
    RISK_MODEL_SCHEMA,
    STATUS_COL,
    UNIT_COL,
)
from hydrolake.sources.catalog import (
    GOLD_TABLE,
    MODEL_TABLE,
    SILVER_TABLE,
    register_external_table,
    replace_view,
)
from hydrolake.sources.storage import required
from hydrolake.sources.versions import VERSION_COL, build_versioned_schema

DETAIL_VIEW = "vw_telemetria_detalhada"
KPI_VIEW = "vw_kpis_qualidade_operacao"
ALERT_VIEW = "vw_resumo_alertas_manutencao"
RISK_VIEW = "vw_predicao_risco_vazamento"

# Alert summary definition, shared by the view and the streaming job.
ALERT_SUMMARY_KEYS = (UNIT_COL, "cidade", STATUS_COL)
ALERT_SUMMARY_METRICS = {
    "quantidade_ocorrencias": Figure.of("count", "*"),
    "pressao_media_psi": rounded_mean(PRESSURE_COL),
    "vazao_media_lps": rounded_mean(FLOW_COL),
    "ultima_ocorrencia": Figure.of("max", EVENT_TIME_COL),
}


def publish_detail_view(spark: SparkSession) -> DataFrame:
    """Publish the view of every Silver reading with its UTC date."""
    base_columns = [
        name for name in EVENT_COLUMNS if name not in ("event_id", "estado")
    ]
    columns = [*base_columns, f"{utc_date_sql(EVENT_TIME_COL)} AS data_evento"]
    return replace_view(spark, DETAIL_VIEW, _select_sql(columns, SILVER_TABLE))


def publish_kpi_view(spark: SparkSession) -> DataFrame:
    """Publish the view of daily Gold KPIs with the anomaly percentage."""
    base_columns = [
        name
        for name in DAILY_KPIS_SCHEMA.names
        if name not in ("estado", "max_pressao_psi")
    ]
    anomaly_percent_sql = rounded_percent_sql(
        "total_alertas_anomalia", "total_leituras"
    )
    columns = [*base_columns, f"{anomaly_percent_sql} AS pct_anomalias"]
    return replace_view(spark, KPI_VIEW, _select_sql(columns, GOLD_TABLE))


def publish_alert_view(spark: SparkSession) -> DataFrame:
    """Publish the view of alerts per unit, city and status for maintenance teams."""
    metric_exprs = (
        f"{metric.sql} AS {name}" for name, metric in ALERT_SUMMARY_METRICS.items()
    )
    columns = [*ALERT_SUMMARY_KEYS, *metric_exprs]
    alerts_sql = (
        f"{SILVER_TABLE} WHERE {IS_ALERT_SQL} GROUP BY {', '.join(ALERT_SUMMARY_KEYS)}"
    )
    return replace_view(spark, ALERT_VIEW, _select_sql(columns, alerts_sql))


def publish_risk_view(spark: SparkSession, model_path: str) -> DataFrame:
    """Publish the view of Silver readings with operating profile, anomaly score and leak-risk class.

    Readings are scored at query time with the latest model saved under `model_path`.
    """
    register_external_table(
        spark,
        MODEL_TABLE,
        required(spark, model_path),
        build_versioned_schema(RISK_MODEL_SCHEMA),
    )
    return replace_view(spark, RISK_VIEW, risk_view_sql())


def publish_views(spark: SparkSession, model_path: str | None = None) -> None:
    """Create or replace the views over the registered tables; the risk view needs `model_path`."""
    publish_detail_view(spark)
    publish_kpi_view(spark)
    publish_alert_view(spark)
    if model_path:
        publish_risk_view(spark, model_path)


def risk_view_sql(*extra_columns: str) -> str:
    """Build the risk view query, optionally selecting extra Silver columns."""
    latest_model_sql = f"""
        SELECT collect_list(struct({", ".join(RISK_MODEL_SCHEMA.names)}))
        FROM {MODEL_TABLE} GROUP BY {VERSION_COL} ORDER BY {VERSION_COL} DESC NULLS LAST LIMIT 1"""
    with_model_sql = (
        f"(SELECT *, ({latest_model_sql}) AS centroids FROM {SILVER_TABLE})"
    )
    scored_sql = f"(SELECT *, {nearest_centroid_from_array_sql('centroids')} AS nearest FROM {with_model_sql})"
    return _select_sql(
        [*RISK_CONTEXT_COLUMNS, *RISK_RESULTS_SQL, *extra_columns], scored_sql
    )


def _select_sql(columns: list[str], source: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {source}"
