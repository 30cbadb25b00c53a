"""DuckDB SQL for the operating unit and range compliance reports."""

from hydrolake.sources.snapshot_duckdb import (
    ALERT_COUNT,
    EVENT_DATE,
    EVENT_MONTH,
    IS_ALERT,
    SILVER,
    TIMESTAMPED_SILVER,
    expand_template,
    finite_or_null,
    unpivot_readings,
)

DAILY_COVERAGE = f"""
WITH calendar AS (SELECT list(DISTINCT {EVENT_DATE}) AS days FROM {TIMESTAMPED_SILVER}),
expected AS (
    SELECT unidade_operacional, unnest((SELECT days FROM calendar)) AS data_leitura
    FROM operating_units
),
counted AS (
    SELECT unidade_operacional, data_leitura,
        count(timestamp_evento) AS row_count, count(DISTINCT hidrometro_id) AS meter_count
    FROM expected
    LEFT JOIN (SELECT *, {EVENT_DATE} AS data_leitura FROM {TIMESTAMPED_SILVER})
        USING (unidade_operacional, data_leitura)
    GROUP BY ALL
)
SELECT *,
    max(data_leitura) FILTER (row_count > 0)
        OVER (PARTITION BY unidade_operacional ORDER BY data_leitura) AS last_reported
FROM counted
"""

MONTHLY_ROLLUP = f"""
SELECT
    CASE grouping(estado, cidade, unidade_operacional)
        WHEN 0 THEN 'unit' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'network'
    END AS rollup_level,
    month_start, estado, cidade, unidade_operacional,
    count(event_id) AS total_leituras,
    {ALERT_COUNT} AS total_alertas_anomalia,
    100 * {ALERT_COUNT} / nullif(count(event_id), 0) AS pct_anomalias,
    {expand_template(f"avg({finite_or_null('@')}) AS avg_@")}
FROM (SELECT *, {EVENT_MONTH} AS month_start FROM {TIMESTAMPED_SILVER})
GROUP BY month_start, ROLLUP (estado, cidade, unidade_operacional)
"""

ROLLING_WEEK = f"""
WITH days AS (
    SELECT DISTINCT unidade_operacional, {EVENT_DATE} AS data_leitura FROM {TIMESTAMPED_SILVER}
),
fortnights AS (
    SELECT *, data_leitura - {EVENT_DATE} <= 6 AS this_week
    FROM days JOIN {TIMESTAMPED_SILVER} USING (unidade_operacional)
    WHERE data_leitura - {EVENT_DATE} BETWEEN 0 AND 13
)
SELECT unidade_operacional, data_leitura,
    count(*) FILTER (this_week) AS rows_7d,
    avg({finite_or_null("vazao_lps")}) FILTER (this_week) AS avg_vazao_7d,
    avg({finite_or_null("pressao_psi")}) FILTER (this_week) AS avg_pressao_7d,
    100 * count(*) FILTER (this_week AND {IS_ALERT}) / count(*) FILTER (this_week) AS alert_pct_7d,
    100 * count(*) FILTER (NOT this_week AND {IS_ALERT})
        / nullif(count(*) FILTER (NOT this_week), 0) AS prior_alert_pct_7d
FROM fortnights
GROUP BY 1, 2
"""

ANOMALY_RANKING = f"""
WITH figures AS (
    SELECT listed.estado, {EVENT_MONTH} AS month_start, unidade_operacional,
        count(event_id) AS total_leituras,
        {ALERT_COUNT} AS total_alertas_anomalia,
        100 * {ALERT_COUNT} / count(event_id) AS pct_anomalias
    FROM {TIMESTAMPED_SILVER} JOIN operating_units listed USING (unidade_operacional)
    GROUP BY 1, 2, 3
    HAVING count(event_id) > 0
)
SELECT estado, month_start,
    row_number() OVER (
        PARTITION BY estado, month_start
        ORDER BY pct_anomalias DESC, total_leituras DESC, unidade_operacional
    )::INTEGER AS unit_rank,
    unidade_operacional, total_leituras, total_alertas_anomalia, pct_anomalias
FROM figures
QUALIFY unit_rank <= 3
"""

HOURLY_PROFILE = f"""
SELECT unidade_operacional, hour(timestamp_evento)::INTEGER AS hour_utc,
    count(*) AS row_count,
    count(DISTINCT {EVENT_DATE}) AS day_count,
    {ALERT_COUNT} AS alert_count,
    avg({finite_or_null("vazao_lps")}) AS avg_vazao_lps,
    max({finite_or_null("vazao_lps")}) AS max_vazao_lps,
    avg({finite_or_null("pressao_psi")}) AS avg_pressao_psi,
    min({finite_or_null("pressao_psi")}) AS min_pressao_psi
FROM {TIMESTAMPED_SILVER}
GROUP BY 1, 2
"""

OPERATOR_LOAD = f"""
SELECT
    nullif(regexp_replace(trim(lower(operador_responsavel), ' '), ' +', ' ', 'g'), '')
        AS operator_name,
    count(*) AS row_count,
    {ALERT_COUNT} AS alert_count,
    count(*) FILTER (status_sistema = 'MANUTENCAO_REQUERIDA') AS maintenance_count,
    count(DISTINCT unidade_operacional) AS unit_count,
    count(DISTINCT {EVENT_DATE}) AS day_count
FROM {SILVER}
GROUP BY 1
"""

_RANGES = """(
    SELECT reading_name, low::DOUBLE AS low, high::DOUBLE AS high
    FROM (VALUES
        ('vazao_lps', 10, 150), ('pressao_psi', 25, 75), ('ph_agua', 6.5, 8.5),
        ('turbidez_unt', 0.1, 5), ('cloro_residual_mg_l', 0.2, 2)
    ) ranges(reading_name, low, high)
)"""

RANGE_COMPLIANCE = f"""
SELECT unidade_operacional, {EVENT_MONTH} AS month_start, reading_name,
    count(*) FILTER (reading_value IS NULL) AS missing_count,
    count(*) FILTER (reading_value < low) AS below_count,
    count(*) FILTER (reading_value BETWEEN low AND high) AS within_count,
    count(*) FILTER (reading_value > high) AS above_count,
    100 * within_count / nullif(count(reading_value), 0) AS pct_within
FROM {unpivot_readings(TIMESTAMPED_SILVER)} JOIN {_RANGES} USING (reading_name)
GROUP BY 1, 2, 3
"""

UNFLAGGED_VIOLATIONS = f"""
SELECT event_id, hidrometro_id, unidade_operacional, timestamp_evento, reading_name, reading_value,
    CASE WHEN reading_value < low THEN 'below' ELSE 'above' END AS side,
    CASE WHEN reading_value < low THEN low ELSE high END AS limit_value
FROM {unpivot_readings(SILVER)} JOIN {_RANGES} USING (reading_name)
WHERE status_sistema = 'NORMAL' AND reading_value NOT BETWEEN low AND high
"""
