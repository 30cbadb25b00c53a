"""DuckDB SQL for scoring with the deployed model and reporting on the results."""

from hydrolake.sources.snapshot_duckdb import (
    ALERT_COUNT,
    EVENT_DATE,
    SILVER,
    expand_template,
    finite_or_null,
)

_IMPUTED_VALUE = f"coalesce({finite_or_null('@')}, m.mean_@)"
_CENTROID_DEVIATION = (
    f"CASE WHEN m.std_@ = 0 THEN 0 ELSE ({_IMPUTED_VALUE} - m.center_@) / m.std_@ END"
)

RISK_COLUMNS = """
    unidade_operacional, cidade, vazao_lps, pressao_psi, ph_agua, status_sistema,
    centroid_id AS cluster_perfil_operacao, round(distance, 2) AS score_anomalia_distancia,
    classificacao_risco"""


def scored_rows_sql(source: str) -> str:
    """Build SQL adding `ranked` centroids and the nearest one's ID, distance, terms and class."""
    return f"""(
        SELECT *, ranked[1].centroid_id AS centroid_id, ranked[1].distance AS distance,
            ranked[1].terms AS terms,
            CASE
                WHEN ranked[1].distance > 2.5 THEN 'RISCO_CRITICO_ANOMALIA'
                WHEN ranked[1].distance > 1.5 THEN 'RISCO_MODERADO'
                ELSE 'OPERACAO_NORMAL'
            END AS classificacao_risco
        FROM (
            SELECT * EXCLUDE (model),
                list_sort([
                    struct_pack(
                        distance := sqrt({expand_template(f"pow({_CENTROID_DEVIATION}, 2)", separator=" + ")}),
                        centroid_id := m.centroid_id,
                        terms := [{expand_template(f"abs({_CENTROID_DEVIATION})")}]
                    )
                    FOR m IN model
                ]) AS ranked
            FROM (SELECT *, (SELECT list(risk_model) FROM risk_model) AS model FROM {source})
        )
    )"""


_SCORED_SILVER = scored_rows_sql(SILVER)

RISK_SCORES = f"SELECT event_id, {RISK_COLUMNS} FROM {_SCORED_SILVER}"

CENTROID_DISTANCES = f"""
SELECT event_id, hidrometro_id, timestamp_evento,
    generate_subscripts(ranked, 1)::INTEGER AS centroid_rank,
    unnest(ranked).centroid_id AS centroid_id, unnest(ranked).distance AS distance
FROM {_SCORED_SILVER}
"""

DAILY_RISK_SUMMARY = f"""
SELECT estado, cidade, unidade_operacional, {EVENT_DATE} AS data_leitura,
    count(*) FILTER (distance > 2.5) AS critical_count,
    count(*) FILTER (distance > 1.5 AND distance <= 2.5) AS moderate_count,
    count(*) FILTER (distance <= 1.5) AS normal_count,
    {ALERT_COUNT} AS alert_count, avg(distance) AS avg_distance, max(distance) AS max_distance
FROM {_SCORED_SILVER}
GROUP BY 1, 2, 3, 4
"""

STATUS_AGREEMENT = f"""
SELECT status_sistema, classificacao_risco, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY status_sistema) AS status_share,
    count(*) / sum(count(*)) OVER (PARTITION BY classificacao_risco) AS class_share
FROM {_SCORED_SILVER}
GROUP BY 1, 2
"""

TOP_RISK_READINGS = f"""
WITH readings AS (
    SELECT DISTINCT unidade_operacional, event_id, hidrometro_id, timestamp_evento, distance,
        [{expand_template("'@'")}][list_position(terms, list_max(terms))] AS main_reading
    FROM {_SCORED_SILVER}
    WHERE unidade_operacional IS NOT NULL
)
SELECT unidade_operacional,
    row_number() OVER (
        PARTITION BY unidade_operacional
        ORDER BY distance DESC, timestamp_evento NULLS LAST, event_id NULLS LAST,
            hidrometro_id NULLS LAST, main_reading
    )::INTEGER AS risk_rank,
    * EXCLUDE (unidade_operacional)
FROM readings
QUALIFY risk_rank <= 10
"""

CLUSTER_EVALUATION = f"""
SELECT centroid_id, count(distance) AS row_count, {ALERT_COUNT} AS alert_count,
    avg(distance * distance) AS mean_squared_distance,
    avg(coalesce(1 - distance / nullif(ranked[2].distance, 0), 0)) FILTER (distance IS NOT NULL)
        AS separation,
    {expand_template(f"avg({finite_or_null('@')}) AS avg_@")}
FROM (SELECT centroid_id FROM risk_model) LEFT JOIN {_SCORED_SILVER} USING (centroid_id)
GROUP BY 1
"""

EARLY_WARNING = f"""
WITH followed AS (
    SELECT classificacao_risco, status_sistema, count(*) OVER next_day AS followers,
        min(epoch_us(timestamp_evento)) FILTER (status_sistema <> 'NORMAL') OVER next_day
            - epoch_us(timestamp_evento) AS lead_micros
    FROM {_SCORED_SILVER}
    WHERE hidrometro_id IS NOT NULL AND timestamp_evento IS NOT NULL AND status_sistema IS NOT NULL
    WINDOW next_day AS (
        PARTITION BY hidrometro_id ORDER BY epoch_us(timestamp_evento)
        RANGE BETWEEN 1 FOLLOWING AND 86400000000 FOLLOWING
    )
)
SELECT classificacao_risco, count(*) AS case_count, count(lead_micros) AS hit_count,
    hit_count / case_count AS hit_rate,
    hit_rate / nullif(sum(hit_count) OVER () / sum(case_count) OVER (), 0) AS lift,
    avg(lead_micros) / 1e6 AS avg_lead_seconds
FROM followed
WHERE status_sistema = 'NORMAL' AND followers > 0
GROUP BY 1
"""
