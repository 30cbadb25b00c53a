"""DuckDB reference queries for the output of the Silver jobs."""

from hydrolake.schema import EVENT_COLUMNS
from hydrolake.sources.snapshot_duckdb import (
    BRONZE_EVENTS,
    EVENT_DATE,
    LINES,
    SILVER,
    expand_template,
    is_blank,
    is_event,
    deduplicate_events,
    nullify_empty_state,
)

_EVENT_COLUMNS_SQL = expand_template("@", EVENT_COLUMNS)
_LOCATION_COLUMNS = ("unidade_operacional", "cidade", "estado")
_DATE_PARTS = """
    year(timestamp_evento)::INTEGER AS ano,
    strftime(timestamp_evento, '%m') AS mes,
    strftime(timestamp_evento, '%d') AS dia"""
_NORMALIZED_SILVER = (
    f"(SELECT * REPLACE (nullif(mes, '') AS mes) FROM {nullify_empty_state(SILVER)})"
)

LOADED_SILVER = f"""
SELECT {_EVENT_COLUMNS_SQL}, DATE '2026-02-19' AS data_processamento, {_DATE_PARTS}
FROM {deduplicate_events(nullify_empty_state(BRONZE_EVENTS))}
"""

TOP_LEVEL_EVENTS = rf"""
SELECT split_part(file_path, '/', 2) AS file_name, {_EVENT_COLUMNS_SQL}
FROM {BRONZE_EVENTS}
WHERE regexp_full_match(file_path, 'telemetry/[^/]*\.json')
"""

QUARANTINED_LINES = rf"""
SELECT *,
    CASE WHEN regexp_matches(raw_line, '^\s*\{{') THEN 'broken_object' ELSE 'not_an_object' END
        AS reason
FROM {LINES}
WHERE NOT {is_event("raw_line")} AND NOT {is_blank("raw_line")}
"""

APPENDED_ROWS = f"""
SELECT * FROM ({LOADED_SILVER}) incoming
WHERE NOT EXISTS (
    SELECT 1 FROM silver_readings old WHERE old.event_id IS NOT DISTINCT FROM incoming.event_id
)
"""

MERGED_SILVER = f"""
WITH accepted AS (
    SELECT * FROM ({LOADED_SILVER}) incoming
    WHERE NOT EXISTS (
        SELECT 1 FROM {_NORMALIZED_SILVER} old
        WHERE old.event_id IS NOT DISTINCT FROM incoming.event_id
            AND (incoming.timestamp_evento IS NULL
                OR old.timestamp_evento >= incoming.timestamp_evento)
    )
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM {_NORMALIZED_SILVER} old
WHERE NOT EXISTS (SELECT 1 FROM accepted WHERE accepted.event_id IS NOT DISTINCT FROM old.event_id)
"""

BACKFILLED_SILVER = f"""
SELECT * FROM ({LOADED_SILVER}) WHERE {EVENT_DATE} = DATE '2026-01-30'
UNION ALL
SELECT * FROM {_NORMALIZED_SILVER} WHERE {EVENT_DATE} IS DISTINCT FROM DATE '2026-01-30'
"""

DEDUPLICATED_SILVER = f"""
SELECT {_EVENT_COLUMNS_SQL}, data_processamento, {_DATE_PARTS}
FROM {deduplicate_events(_NORMALIZED_SILVER, then_by="data_processamento")}
"""

PARTITION_INVENTORY = f"""
SELECT estado, ano, mes, count(*) AS row_count,
    min(timestamp_evento) AS first_event,
    max(timestamp_evento) AS last_event,
    max(data_processamento) AS last_load
FROM {_NORMALIZED_SILVER}
GROUP BY ALL
"""

STATE_MONTH_ROWS = (
    f"SELECT * FROM {SILVER} WHERE estado = 'VA' AND ano = 2026 AND mes = '01'"
)

REPAIRED_SILVER = f"""
WITH matched AS (
    SELECT *, (
        SELECT unit FROM {nullify_empty_state("operating_units")} unit
        WHERE lower(trim(unit.unidade_operacional, ' ')) = lower(trim(old.unidade_operacional, ' '))
        ORDER BY unit.unidade_operacional <> old.unidade_operacional, unit.unidade_operacional
        LIMIT 1
    ) AS listed
    FROM {_NORMALIZED_SILVER} old
)
SELECT * EXCLUDE (listed) REPLACE ({expand_template("if(listed IS NULL, @, listed.@) AS @", _LOCATION_COLUMNS)}),
    CASE
        WHEN listed IS NULL THEN 'unlisted'
        WHEN {expand_template("listed.@ IS DISTINCT FROM matched.@", _LOCATION_COLUMNS, " OR ")} THEN 'repaired'
        ELSE 'unchanged'
    END AS outcome
FROM matched
"""
