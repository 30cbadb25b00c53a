"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from hydrolake.plans.gold_duckdb import alert_summary_sql, daily_kpis
from hydrolake.risk.scoring_duckdb import RISK_COLUMNS, scored_rows_sql
from hydrolake.schema import EVENT_COLUMNS
from hydrolake.sources.snapshot_duckdb import (
    IS_ALERT,
    MESSAGES,
    TIMESTAMPED_SILVER,
    TOPIC_EVENTS,
    expand_template,
    deduplicate_events,
    seconds_diff,
    nullify_empty_state,
)

_ON_TIME_EVENTS = f"""(
    SELECT * FROM {TOPIC_EVENTS} WHERE publish_time <= timestamp_evento + INTERVAL 24 HOUR
)"""

LANDED_LINES = f"""
SELECT publish_time::DATE AS publish_date, translate(payload, chr(13) || chr(10), '  ') AS raw_line
FROM {MESSAGES}
"""

DECODED_EVENTS = f"SELECT message_id, publish_time, {expand_template('@', EVENT_COLUMNS)} FROM {TOPIC_EVENTS}"

LATE_EVENTS = f"""
SELECT message_id, publish_time, event_id, timestamp_evento,
    CASE WHEN timestamp_evento IS NULL THEN 'no_time' ELSE 'late' END AS reason,
    {seconds_diff("timestamp_evento", "publish_time")} AS delay_seconds, payload
FROM {TOPIC_EVENTS}
WHERE timestamp_evento IS NULL OR publish_time > timestamp_evento + INTERVAL 24 HOUR
"""

LIVE_DAILY_KPIS = daily_kpis(_ON_TIME_EVENTS)

LIVE_GOLD = daily_kpis(deduplicate_events(nullify_empty_state(TOPIC_EVENTS)))

# A day is closed once the latest plausible event time is at least four days past its end.
CLOSED_DAYS = daily_kpis(f"""(
    SELECT * FROM {_ON_TIME_EVENTS}
    WHERE timestamp_evento <= publish_time + INTERVAL 2 DAY
    QUALIFY timestamp_evento::DATE + INTERVAL 5 DAY <= max(timestamp_evento) OVER ()
)""")

LIVE_ALERT_SUMMARY = alert_summary_sql(TOPIC_EVENTS)

LIVE_RISK_SCORES = f"""
SELECT message_id, hidrometro_id, timestamp_evento, {RISK_COLUMNS} FROM {scored_rows_sql(TOPIC_EVENTS)}
"""

METER_STATE = f"""
SELECT hidrometro_id, timestamp_evento AS last_seen,
    unidade_operacional, status_sistema, vazao_lps, pressao_psi,
    count(*) OVER meter AS message_count,
    max(timestamp_evento) FILTER ({IS_ALERT}) OVER meter AS last_alert_at
FROM {TOPIC_EVENTS}
WHERE hidrometro_id IS NOT NULL AND timestamp_evento IS NOT NULL
WINDOW meter AS (PARTITION BY hidrometro_id)
QUALIFY row_number() OVER (meter ORDER BY timestamp_evento DESC, message_id DESC) = 1
"""

SLIDING_PRESSURE = f"""
SELECT unidade_operacional,
    time_bucket(INTERVAL 15 MINUTE, timestamp_evento) - to_minutes(earlier) AS window_start,
    count(*) AS reading_count, min(pressao_psi) AS min_pressao_psi,
    avg(pressao_psi) AS avg_pressao_psi, max(pressao_psi) AS max_pressao_psi
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {_ON_TIME_EVENTS})
WHERE unidade_operacional IS NOT NULL AND pressao_psi IS NOT NULL
GROUP BY 1, 2
"""

ALERT_BURSTS = f"""
WITH alerts AS (
    SELECT *, timestamp_evento > lag(timestamp_evento) OVER unit + INTERVAL 30 MINUTE AS opens
    FROM {TIMESTAMPED_SILVER}
    WHERE {IS_ALERT} AND unidade_operacional IS NOT NULL
    WINDOW unit AS (PARTITION BY unidade_operacional ORDER BY timestamp_evento)
),
numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY unidade_operacional ORDER BY timestamp_evento)
            AS burst
    FROM alerts
)
SELECT unidade_operacional, min(timestamp_evento) AS started_at, max(timestamp_evento) AS ended_at,
    count(*) AS alert_count, count(DISTINCT hidrometro_id) AS meter_count
FROM numbered
GROUP BY unidade_operacional, burst
"""
