"""DuckDB SQL for the Silver data quality checks and cross-layer reconciliation."""

from hydrolake import schema
from hydrolake.sources.snapshot_duckdb import (
    ALERT_COUNT,
    BRONZE_EVENTS,
    EVENT_DATE,
    SILVER,
    TOPIC_EVENTS,
    expand_template,
    finite_or_null,
    deduplicate_events,
)


def _column_profile_sql(column: str) -> str:
    text_sql = (
        column
        if schema.SILVER_SCHEMA[column].dataType == schema.STRING
        else "NULL::VARCHAR"
    )
    empty_count_sql = (
        f"count(*) FILTER ({column} = '')" if text_sql == column else "NULL::BIGINT"
    )
    number_sql = (
        finite_or_null(column) if column in schema.READING_COLUMNS else "NULL::DOUBLE"
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        {empty_count_sql} AS empty_count, max(length({text_sql}))::INTEGER AS max_length,
        min({number_sql}) AS min_value, max({number_sql}) AS max_value, avg({number_sql}) AS mean_value
    FROM silver_readings
    """


def _unit_day_metrics_sql(relation: str) -> str:
    return f"""(
        SELECT estado, cidade, unidade_operacional, {EVENT_DATE} AS data_leitura, count(*) AS n,
            count(event_id) AS leituras, {ALERT_COUNT} AS alertas, avg({finite_or_null("vazao_lps")}) AS vazao
        FROM {relation}
        GROUP BY ALL
    )"""


COLUMN_PROFILE = "UNION ALL".join(map(_column_profile_sql, schema.SILVER_SCHEMA.names))

_PAYLOAD_COLUMNS = schema.EVENT_COLUMNS[1:]

DUPLICATE_EVENTS = f"""
SELECT event_id, count(*) AS copy_count,
    count(DISTINCT row({expand_template("@", _PAYLOAD_COLUMNS)})) AS version_count,
    concat_ws(',', {expand_template("CASE WHEN count(DISTINCT [@]) > 1 THEN '@' END", _PAYLOAD_COLUMNS)})
        AS differing_columns,
    count(DISTINCT data_processamento) AS load_count,
    min(data_processamento) AS first_load,
    max(data_processamento) AS last_load
FROM silver_readings
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
"""

DUPLICATE_INFLATION = f"""
SELECT {expand_template("whole.@", schema.UNIT_DAY_KEY)},
    whole.leituras AS stored_leituras, coalesce(clean.leituras, 0) AS clean_leituras,
    whole.alertas AS stored_alertas, coalesce(clean.alertas, 0) AS clean_alertas,
    whole.vazao AS stored_avg_vazao_lps, clean.vazao AS clean_avg_vazao_lps
FROM {_unit_day_metrics_sql(SILVER)} whole
LEFT JOIN {_unit_day_metrics_sql(deduplicate_events(SILVER))} clean
    ON {expand_template("whole.@ IS NOT DISTINCT FROM clean.@", schema.UNIT_DAY_KEY, " AND ")}
WHERE whole.n > coalesce(clean.n, 0)
"""

UNMATCHED_LOCATIONS = """
WITH places AS (
    SELECT unidade_operacional AS name, cidade, estado,
        count(*) AS row_count, count(DISTINCT hidrometro_id) AS meter_count
    FROM silver_readings
    GROUP BY ALL
)
SELECT name AS unidade_operacional, cidade, estado,
    CASE
        WHEN name IS NULL OR cidade IS NULL OR estado IS NULL THEN 'missing_value'
        WHEN name IN (SELECT u.unidade_operacional FROM operating_units u) THEN 'wrong_place'
        ELSE 'unknown_unit'
    END AS problem,
    (
        SELECT u.unidade_operacional FROM operating_units u
        WHERE lower(trim(u.unidade_operacional, ' ')) = lower(trim(name, ' '))
        ORDER BY u.unidade_operacional <> name, u.unidade_operacional
        LIMIT 1
    ) AS suggested_unit,
    row_count, meter_count
FROM places
WHERE NOT EXISTS (
    SELECT 1 FROM operating_units u
    WHERE u.unidade_operacional = name AND u.cidade = places.cidade AND u.estado = places.estado
)
"""

RECONCILED_LAYERS = f"""
WITH sightings AS (
    SELECT event_id, timestamp_evento, 'topic' AS layer FROM {TOPIC_EVENTS}
    UNION ALL SELECT event_id, timestamp_evento, 'bronze' FROM {BRONZE_EVENTS}
    UNION ALL SELECT event_id, timestamp_evento, 'silver' FROM {SILVER}
),
ids AS (
    SELECT max(timestamp_evento)::DATE AS event_date,
        {expand_template("bool_or(layer = '@') AS in_@", ("topic", "bronze", "silver"))}
    FROM sightings
    WHERE event_id IS NOT NULL
    GROUP BY event_id
)
SELECT event_date, in_topic, in_bronze, in_silver, count(*) AS id_count FROM ids GROUP BY ALL
"""
