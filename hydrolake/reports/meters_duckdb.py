"""DuckDB SQL for the per-meter reports, using plain window functions partitioned by meter."""

from hydrolake.sources.snapshot_duckdb import (
    IS_ALERT,
    SILVER,
    TIMESTAMPED_SILVER,
    expand_template,
    finite_or_null,
    unpivot_readings,
    seconds_diff,
    to_decimal,
)

_METER_READINGS = (
    f"(SELECT * FROM {TIMESTAMPED_SILVER} WHERE hidrometro_id IS NOT NULL)"
)
_METER_WINDOW = "(PARTITION BY hidrometro_id ORDER BY timestamp_evento)"

MAINTENANCE_WORKLIST = f"""
WITH alerts AS (
    SELECT DISTINCT unidade_operacional, hidrometro_id, event_id, timestamp_evento, status_sistema
    FROM {SILVER}
    WHERE {IS_ALERT} AND unidade_operacional IS NOT NULL AND hidrometro_id IS NOT NULL
)
SELECT unidade_operacional,
    row_number() OVER (
        PARTITION BY unidade_operacional
        ORDER BY count(*) DESC, max(timestamp_evento) DESC NULLS LAST, hidrometro_id
    )::INTEGER AS meter_rank,
    hidrometro_id, count(*) AS alert_count,
    count(*) FILTER (status_sistema = 'ALERTA_PRESSAO') AS pressure_alerts,
    count(*) FILTER (status_sistema = 'ALERTA_VAZAO') AS flow_alerts,
    count(*) FILTER (status_sistema = 'MANUTENCAO_REQUERIDA') AS maintenance_alerts,
    max(timestamp_evento) AS last_alert_at
FROM alerts
GROUP BY unidade_operacional, hidrometro_id
QUALIFY meter_rank <= 5
"""

ALERT_EPISODES = f"""
WITH points AS (
    SELECT hidrometro_id, timestamp_evento, bool_or({IS_ALERT}) AS alerting
    FROM {_METER_READINGS}
    WHERE status_sistema IS NOT NULL
    GROUP BY ALL
),
recoveries AS (
    SELECT *,
        min(timestamp_evento) FILTER (NOT alerting)
            OVER (PARTITION BY hidrometro_id ORDER BY timestamp_evento DESC) AS recovered_at
    FROM points
)
SELECT hidrometro_id, min(timestamp_evento) AS started_at, max(timestamp_evento) AS last_alert_at,
    count(*) AS point_count, recovered_at,
    {seconds_diff("min(timestamp_evento)", "recovered_at")} AS recovery_seconds
FROM recoveries
WHERE alerting
GROUP BY hidrometro_id, recovered_at
"""

STATUS_TRANSITIONS = f"""
WITH points AS (
    SELECT hidrometro_id, timestamp_evento, min(status_sistema) AS status
    FROM {_METER_READINGS}
    WHERE status_sistema IS NOT NULL
    GROUP BY ALL
),
steps AS (SELECT status AS from_status, lead(status) OVER {_METER_WINDOW} AS to_status FROM points)
SELECT from_status, to_status, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS from_share
FROM steps
WHERE to_status IS NOT NULL
GROUP BY 1, 2
"""

ALERTS_WITH_LAST_NORMAL = f"""
WITH normals AS (
    SELECT hidrometro_id AS meter, timestamp_evento AS normal_at,
        max({finite_or_null("vazao_lps")}) AS normal_vazao_lps,
        max({finite_or_null("pressao_psi")}) AS normal_pressao_psi
    FROM {_METER_READINGS}
    WHERE status_sistema = 'NORMAL'
    GROUP BY ALL
)
SELECT event_id, hidrometro_id, timestamp_evento, status_sistema, vazao_lps, pressao_psi,
    normal_at, normal_vazao_lps, normal_pressao_psi
FROM (SELECT * FROM {SILVER} WHERE {IS_ALERT})
ASOF LEFT JOIN normals ON hidrometro_id = meter AND timestamp_evento > normal_at
"""

NIGHT_FLOW = f"""
SELECT hidrometro_id, date_trunc('week', timestamp_evento)::DATE AS week_start,
    count(*) FILTER (night) AS night_count,
    count(*) FILTER (NOT night) AS day_count,
    avg(vazao_lps) FILTER (night) AS night_avg_lps,
    avg(vazao_lps) FILTER (NOT night) AS day_avg_lps,
    CASE WHEN day_avg_lps > 0 THEN night_avg_lps / day_avg_lps END AS night_ratio
FROM (SELECT *, hour(timestamp_evento) BETWEEN 5 AND 7 AS night FROM {_METER_READINGS})
WHERE isfinite(vazao_lps)
GROUP BY 1, 2
HAVING night_count > 0 AND day_count > 0
"""

REPORTING_GAPS = f"""
SELECT hidrometro_id, timestamp_evento AS gap_start,
    lead(timestamp_evento) OVER {_METER_WINDOW} AS gap_end,
    {seconds_diff("gap_start", "gap_end")} AS gap_seconds
FROM {_METER_READINGS}
QUALIFY gap_seconds > 3600
"""

STUCK_RUNS = f"""
WITH points AS (
    SELECT hidrometro_id, reading_name, timestamp_evento, max(reading_value) AS stuck_value
    FROM {unpivot_readings(_METER_READINGS)}
    WHERE reading_value IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY hidrometro_id, reading_name ORDER BY timestamp_evento)
        - row_number() OVER (
            PARTITION BY hidrometro_id, reading_name, stuck_value ORDER BY timestamp_evento
        ) AS island
    FROM points
)
SELECT hidrometro_id, reading_name, min(timestamp_evento) AS started_at,
    max(timestamp_evento) AS ended_at, count(*) AS point_count, stuck_value
FROM islands
GROUP BY hidrometro_id, reading_name, stuck_value, island
HAVING count(*) >= 6
"""

_PRESSURE_POINTS = f"""(
    SELECT hidrometro_id, timestamp_evento, max(pressao_psi) AS pressao_psi,
        max({to_decimal("pressao_psi")}) AS exact_psi, max({finite_or_null("vazao_lps")}) AS flow
    FROM {_METER_READINGS}
    WHERE isfinite(pressao_psi)
    GROUP BY ALL
)"""

PRESSURE_DROPS = f"""
SELECT hidrometro_id, timestamp_evento, lag(timestamp_evento) OVER timeline AS previous_at,
    pressao_psi, (lag(exact_psi) OVER timeline - exact_psi)::DOUBLE AS drop_psi,
    flow > lag(flow) OVER timeline AS flow_rose
FROM {_PRESSURE_POINTS}
WINDOW timeline AS {_METER_WINDOW}
QUALIFY drop_psi >= 15 AND timestamp_evento <= previous_at + INTERVAL 30 MINUTE
"""

PRESSURE_BASELINE = f"""
SELECT hidrometro_id, timestamp_evento, pressao_psi,
    count(*) OVER previous_day AS baseline_count,
    avg(exact_psi) OVER previous_day AS baseline_psi,
    pressao_psi / nullif(baseline_psi, 0) AS pressure_ratio
FROM {_PRESSURE_POINTS}
WINDOW previous_day AS (
    PARTITION BY hidrometro_id ORDER BY epoch_us(timestamp_evento)
    RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
)
"""

DAILY_VOLUME = f"""
WITH holds AS (
    SELECT hidrometro_id, max(vazao_lps) AS flow, timestamp_evento AS held_from,
        least(lead(timestamp_evento) OVER {_METER_WINDOW}, timestamp_evento + INTERVAL 30 MINUTE)
            AS held_to
    FROM {_METER_READINGS}
    WHERE isfinite(vazao_lps)
    GROUP BY hidrometro_id, timestamp_evento
),
pieces AS (
    SELECT *, greatest(held_from, data_leitura::TIMESTAMP) AS piece_from,
        least(held_to, (data_leitura + 1)::TIMESTAMP) AS piece_to
    FROM (SELECT *, unnest([held_from::DATE, held_from::DATE + 1]) AS data_leitura FROM holds)
)
SELECT hidrometro_id, data_leitura,
    sum(epoch_us(piece_to) - epoch_us(piece_from)) / 1e6 AS covered_seconds,
    sum(flow * {seconds_diff("piece_from", "piece_to")}) / 1000 AS volume_m3
FROM pieces
WHERE piece_to > piece_from
GROUP BY 1, 2
"""

BUSIEST_METERS = """
SELECT estado, hidrometro_id,
    (sum(count(*)) OVER (PARTITION BY estado))::BIGINT AS state_rows, count(*) AS estimated_rows
FROM silver_readings
WHERE estado IS NOT NULL AND hidrometro_id IS NOT NULL
GROUP BY 1, 2
QUALIFY 100 * estimated_rows >= state_rows
"""

REGULAR_SERIES = f"""
WITH points AS (
    SELECT hidrometro_id, reading_name, timestamp_evento AS point_at, max(reading_value) AS value
    FROM {unpivot_readings(_METER_READINGS)}
    WHERE reading_value IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT *, lead(point_at) OVER series AS next_at, lead(value) OVER series AS next_value
    FROM points
    WINDOW series AS (PARTITION BY hidrometro_id, reading_name ORDER BY point_at)
),
slots AS (
    SELECT hidrometro_id, reading_name,
        time_bucket(INTERVAL 15 MINUTE, point_at) + to_minutes(later) AS slot_at,
        {seconds_diff("point_at", "slot_at")} / {seconds_diff("point_at", "next_at")} AS progress,
        if(slot_at = point_at, value, value + (next_value - value) * progress) AS slot_value
    FROM (SELECT *, unnest([0, 15, 30, 45, 60]) AS later FROM lines)
    WHERE slot_at = point_at
        OR (slot_at > point_at AND slot_at < next_at AND next_at <= point_at + INTERVAL 1 HOUR)
)
SELECT hidrometro_id, slot_at, {expand_template("max(slot_value) FILTER (reading_name = '@') AS @")}
FROM slots
GROUP BY 1, 2
"""
