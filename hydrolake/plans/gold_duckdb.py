"""DuckDB SQL queries for the Gold table and the published views."""

from hydrolake.plans.silver_duckdb import (
    BACKFILLED_SILVER,
    LOADED_SILVER,
    MERGED_SILVER,
)
from hydrolake.schema import EVENT_COLUMNS
from hydrolake.sources.snapshot_duckdb import (
    ALERT_COUNT,
    BRONZE_EVENTS,
    EVENT_DATE,
    IS_ALERT,
    SILVER,
    TOPIC_EVENTS,
    expand_template,
    deduplicate_events,
    rounded_mean,
    to_decimal,
    round_quotient,
    nullify_empty_state,
)


def daily_kpis(source: str, *extra_columns: str) -> str:
    """Return SQL that aggregates the events in `source` into daily KPIs per unit."""
    return f"""
    SELECT estado, cidade, unidade_operacional, {EVENT_DATE} AS data_leitura,
        count(event_id) AS total_leituras,
        {rounded_mean("vazao_lps")} AS avg_vazao_lps,
        round(max({to_decimal("vazao_lps")}), 2)::DOUBLE AS max_vazao_lps,
        {rounded_mean("pressao_psi")} AS avg_pressao_psi,
        round(max({to_decimal("pressao_psi")}), 2)::DOUBLE AS max_pressao_psi,
        {rounded_mean("ph_agua")} AS avg_ph_agua,
        {rounded_mean("turbidez_unt")} AS avg_turbidez_unt,
        {rounded_mean("cloro_residual_mg_l")} AS avg_cloro_residual,
        {", ".join([f"{ALERT_COUNT} AS total_alertas_anomalia", *extra_columns])}
    FROM {source}
    GROUP BY 1, 2, 3, 4
    """


def kpi_view_sql(silver: str) -> str:
    """Return SQL for the KPI view over the Gold rows computed from `silver`."""
    return f"""
    SELECT * EXCLUDE (estado, max_pressao_psi),
        {round_quotient("(100 * total_alertas_anomalia)", "total_leituras")} AS pct_anomalias
    FROM ({daily_kpis(nullify_empty_state(silver))})
    """


def alert_summary_sql(source: str) -> str:
    """Return SQL that summarises the alerts in `source` by unit, city and status."""
    return f"""
    SELECT unidade_operacional, cidade, status_sistema,
        count(*) AS quantidade_ocorrencias,
        {rounded_mean("pressao_psi")} AS pressao_media_psi,
        {rounded_mean("vazao_lps")} AS vazao_media_lps,
        max(timestamp_evento) AS ultima_ocorrencia
    FROM {source}
    WHERE {IS_ALERT}
    GROUP BY 1, 2, 3
    """


REBUILT_GOLD = daily_kpis(
    nullify_empty_state(SILVER),
    "TIMESTAMP '2026-02-19 03:00:00' AS data_processamento_gold",
)

REFRESHED_GOLD = daily_kpis(
    nullify_empty_state(SILVER),
    "max(data_processamento) = (SELECT max(data_processamento) FROM silver_readings) AS refreshed",
)

BACKFILLED_GOLD = daily_kpis(
    f"({BACKFILLED_SILVER})",
    "data_leitura IS NOT DISTINCT FROM DATE '2026-01-30' AS refreshed",
)

CORRECTED_GOLD = daily_kpis(f"({MERGED_SILVER})")

DETAIL_VIEW = f"""
SELECT hidrometro_id, unidade_operacional, cidade, timestamp_evento, {expand_template("@")},
    status_sistema, operador_responsavel, {EVENT_DATE} AS data_evento
FROM {SILVER}
"""

KPI_VIEW = kpi_view_sql(SILVER)

ALERT_VIEW = alert_summary_sql(SILVER)

END_TO_END_CHECK = f"""
SELECT cidade, unidade_operacional, total_leituras, avg_vazao_lps, pct_anomalias
FROM ({kpi_view_sql(f"({LOADED_SILVER})")})
"""


def _unit_totals_sql(*sources: str) -> str:
    events = " UNION ALL ".join(
        f"SELECT {expand_template('@', EVENT_COLUMNS)} FROM {s}" for s in sources
    )
    return f"""
    SELECT {len(sources)} AS stage, unidade_operacional, count(*) AS detail_rows,
        max(timestamp_evento) AS last_event, count(event_id) AS total_leituras,
        {ALERT_COUNT} AS alert_count, count(DISTINCT (estado, cidade, {EVENT_DATE})) AS kpi_rows
    FROM {deduplicate_events(nullify_empty_state(f"({events})"))}
    GROUP BY unidade_operacional
    """


UNIT_TOTALS_BY_STAGE = "UNION ALL".join(
    _unit_totals_sql(*(SILVER, BRONZE_EVENTS, TOPIC_EVENTS)[:stage])
    for stage in (1, 2, 3)
)
