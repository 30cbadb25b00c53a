"""DuckDB SQL for the feature reports."""

from itertools import combinations

from hydrolake.schema import READING_COLUMNS
from hydrolake.sources.snapshot_duckdb import (
    EVENT_MONTH,
    SILVER,
    TIMESTAMPED_SILVER,
    expand_template,
    finite_or_null,
    unpivot_readings,
)

_FINITE_VALUE = finite_or_null("@")
_Z_SCORE = f"""
    CASE WHEN isfinite(@) AND min({_FINITE_VALUE}) OVER () < max({_FINITE_VALUE}) OVER ()
        THEN (@ - avg({_FINITE_VALUE}) OVER ()) / stddev_samp({_FINITE_VALUE}) OVER ()
        ELSE 0
    END AS z_@"""

Z_SCORES = f"SELECT event_id, hidrometro_id, timestamp_evento, {expand_template(_Z_SCORE)} FROM {SILVER}"

_READING_PAIRS = " UNION ALL ".join(f"""
    SELECT unidade_operacional, '{a}' AS reading_a, '{b}' AS reading_b,
        CASE WHEN isfinite({b}) THEN {finite_or_null(a)} END AS a,
        CASE WHEN isfinite({a}) THEN {finite_or_null(b)} END AS b
    FROM silver_readings""" for a, b in combinations(READING_COLUMNS, 2))

CORRELATIONS = f"""
SELECT unidade_operacional, reading_a, reading_b, count(a) AS pair_count,
    CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END AS correlation
FROM ({_READING_PAIRS})
GROUP BY 1, 2, 3
"""

MONTHLY_DRIFT = f"""
WITH measured AS (
    SELECT estado, reading_name, {EVENT_MONTH} AS month_start, reading_value
    FROM {unpivot_readings(TIMESTAMPED_SILVER)}
    WHERE estado IS NOT NULL AND reading_value IS NOT NULL
),
two_months AS (
    SELECT *, true AS own FROM measured
    UNION ALL
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start), false FROM measured
),
shares AS (
    SELECT *,
        count(*) FILTER (own) OVER up_to / nullif(count(*) FILTER (own) OVER whole, 0)
        - count(*) FILTER (NOT own) OVER up_to / nullif(count(*) FILTER (NOT own) OVER whole, 0)
            AS gap
    FROM two_months
    WINDOW whole AS (PARTITION BY estado, reading_name, month_start),
        up_to AS (PARTITION BY estado, reading_name, month_start ORDER BY reading_value)
)
SELECT estado, reading_name, month_start,
    count(*) FILTER (own) AS value_count, avg(reading_value) FILTER (own) AS avg_value,
    count(*) FILTER (NOT own) AS prior_count, avg(reading_value) FILTER (NOT own) AS prior_avg,
    max(abs(gap)) AS ks_distance
FROM shares
WHERE gap IS NOT NULL
GROUP BY 1, 2, 3
"""
