"""DuckDB reference queries for the Bronze audits."""

from hydrolake.schema import STRING_FIELDS
from hydrolake.sources.snapshot_duckdb import (
    BRONZE_EVENTS,
    LINES,
    as_timestamp,
    as_reading,
    expand_template,
    is_blank,
    is_event,
    parse_json_objects,
    seconds_diff,
)

FILE_COUNTS = f"""
WITH marked AS (
    SELECT file_path, {is_event("raw_line")} AS is_event, {is_blank("raw_line")} AS is_blank,
        CASE WHEN {is_event("raw_line")} THEN [raw_line ->> 'event_id'] END AS id
    FROM bronze_lines
)
SELECT file_path, count(*) AS line_count,
    count(*) FILTER (is_blank) AS blank_count,
    count(*) FILTER (is_event) AS event_count,
    count(*) FILTER (NOT is_event AND NOT is_blank) AS reject_count,
    count(DISTINCT id) AS unique_events
FROM marked
GROUP BY ROLLUP (file_path)
"""

DISCOVERED_FIELDS = f"""
WITH RECURSIVE members(line_id, landed_at, field_path, doc) AS (
    SELECT line_id, landed_at, NULL::VARCHAR, doc FROM {parse_json_objects(LINES, "raw_line")}
    UNION ALL
    SELECT line_id, landed_at, concat_ws('.', field_path, member.key), member.value
    FROM members, json_each(members.doc) AS member
    WHERE json_type(members.doc) = 'OBJECT'
)
SELECT field_path,
    CASE json_type(doc)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE coalesce(lower(json_type(doc)), 'null')
    END AS json_type,
    count(DISTINCT line_id) AS line_count,
    min(landed_at) AS first_landed,
    max(landed_at) AS last_landed,
    field_path IN ({expand_template("'@'", STRING_FIELDS)}, 'timestamp', 'leitura', {expand_template("'leitura.@'")})
        AS declared
FROM members
WHERE field_path IS NOT NULL
GROUP BY 1, 2
"""

_TEXT_VALUES = "SELECT landed_at, '@', doc ->> '@', (doc ->> '@') IS NOT NULL FROM docs"
_READING = "(doc ->> '$.leitura.@')"
_READING_VALUES = (
    f"SELECT landed_at, '@', {_READING}, {as_reading(_READING)} IS NOT NULL FROM docs"
)

FIELD_VALIDATION = f"""
WITH docs AS {parse_json_objects(LINES, "raw_line")},
fields(landed_at, field_name, text, is_valid) AS (
    SELECT landed_at, 'timestamp', doc ->> 'timestamp',
        {as_timestamp("(doc ->> 'timestamp')")} IS NOT NULL
    FROM docs
    UNION ALL {expand_template(_TEXT_VALUES, STRING_FIELDS, " UNION ALL ")}
    UNION ALL {expand_template(_READING_VALUES, separator=" UNION ALL ")}
)
SELECT landed_at::DATE AS landed_date, field_name,
    count(*) FILTER (text IS NULL) AS missing_count,
    count(*) FILTER (text IS NOT NULL AND NOT is_valid) AS unreadable_count,
    count(*) FILTER (is_valid) AS valid_count
FROM fields
GROUP BY ALL
"""

ARRIVAL_DELAYS = f"""
WITH delays AS (
    SELECT unidade_operacional, {seconds_diff("timestamp_evento", "landed_at")} AS delay
    FROM {BRONZE_EVENTS}
    WHERE timestamp_evento IS NOT NULL
)
SELECT unidade_operacional, count(*) AS event_count,
    count(*) FILTER (delay < 0) AS ahead_count,
    count(*) FILTER (delay > 86400) AS late_count,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(delay) AS max_seconds
FROM delays
GROUP BY 1
"""
