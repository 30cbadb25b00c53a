"""Shared helpers for the `*_duckdb` modules, the DuckDB reference implementations of the queries.

The queries run against a snapshot's tables, registered as views with the same names. They favor
clarity over scalability and share no logic with the Spark code; the tests compare the two.
Timestamps are returned as timezone-naive UTC.
"""

from hydrolake.schema import EVENT_COLUMNS, READING_COLUMNS, STRING_FIELDS

IS_ALERT = "status_sistema <> 'NORMAL'"
ALERT_COUNT = f"count(*) FILTER ({IS_ALERT})"
EVENT_DATE = "timestamp_evento::DATE"
EVENT_MONTH = "date_trunc('month', timestamp_evento)::DATE"


def expand_template(
    template: str, names: tuple[str, ...] = READING_COLUMNS, separator: str = ", "
) -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def seconds_diff(start: str, end: str) -> str:
    """Build SQL for `end` minus `start` in seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def finite_or_null(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def to_decimal(value: str) -> str:
    """Build SQL that casts a value to decimal, or null if it is not finite."""
    return f"{finite_or_null(value)}::DECIMAL(24, 6)"


def round_quotient(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers, rounding half away from zero to two decimal places."""
    hundredths = (
        f"(200 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)"
    )
    return f"((sign({numerator}) * ({hundredths}))::DOUBLE / 100)"


def rounded_mean(reading: str) -> str:
    """Build SQL for the exact mean of a reading, rounded to two decimal places."""
    scaled_sum = f"sum(({to_decimal(reading)} * 1000000)::HUGEINT)"
    return round_quotient(scaled_sum, f"(count({finite_or_null(reading)}) * 1000000)")


def is_event(text: str) -> str:
    """Build a predicate that checks whether a string is a single valid JSON object."""
    return f"(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' ELSE false END)"


def is_blank(text: str) -> str:
    """Build a predicate that checks whether a string is empty or only whitespace."""
    return rf"regexp_full_match({text}, '[\s\v]*')"


def as_reading(text: str) -> str:
    """Build SQL that parses a string as a finite double, or null if invalid."""
    is_number = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return finite_or_null(
        f"(CASE WHEN {is_number} THEN TRY_CAST({text} AS DOUBLE) END)"
    )


def as_timestamp(text: str) -> str:
    """Build SQL that parses an ISO-8601 string as a UTC timestamp, or null if invalid."""
    patterns = (
        r"(\d{4})-(\d\d)-(\d\d)T([01]\d|2[0-3]):(\d\d)(?::(\d\d)(?:[.,](\d+))?)?",
        r"(\d{4})(\d\d)(\d\d)T([01]\d|2[0-3])(\d\d)(?:(\d\d)(?:[.,](\d+))?)?",
    )
    normalized = """
        p.y || '-' || p.m || '-' || p.d || 'T' || p.h || ':' || p.n || ':' || lpad(p.s, 2, '0')
        || '.' || p.f || '0' || if(p.z = '', 'Z', p.z)"""
    matches = ", ".join(
        rf"regexp_extract({text}, '^{pattern}(Z|[+-]\d\d(?::?\d\d)?)?$', {list('ymdhnsfz')})"
        for pattern in patterns
    )
    return to_utc(
        f"TRY_CAST([{normalized} FOR p IN [{matches}] IF p.y <> ''][1] AS TIMESTAMPTZ)"
    )


def parse_json_objects(source: str, json_col: str) -> str:
    """Build a subquery that keeps rows with a valid JSON object and parses it into `doc`."""
    return f"""(
        SELECT *
        FROM (SELECT *, CASE WHEN {is_event(json_col)} THEN {json_col}::JSON END AS doc FROM {source})
        WHERE doc IS NOT NULL
    )"""


def events(source: str, json_col: str) -> str:
    """Build a subquery that keeps rows with a valid JSON object and adds typed event columns."""
    return f"""(
        SELECT * EXCLUDE (doc),
            {expand_template("(doc ->> '@') AS @", STRING_FIELDS)},
            {as_timestamp("(doc ->> 'timestamp')")} AS timestamp_evento,
            {expand_template(as_reading("(doc ->> '$.leitura.@')") + " AS @")}
        FROM {parse_json_objects(source, json_col)}
    )"""


def nullify_empty_state(source: str) -> str:
    """Build a subquery that replaces empty `estado` values with null."""
    return f"(SELECT * REPLACE (nullif(estado, '') AS estado) FROM {source})"


def deduplicate_events(source: str, then_by: str = "event_id") -> str:
    """Build a subquery that deduplicates by `event_id`, keeping the latest record."""
    order_by = expand_template(
        "@ DESC NULLS LAST", ("timestamp_evento", *EVENT_COLUMNS)
    )
    return f"""(
        SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {order_by}, {then_by}) = 1
    )"""


def unpivot_readings(source: str) -> str:
    """Build a subquery that unpivots readings to `reading_name` and a finite `reading_value`."""
    template = f"SELECT *, '@' AS reading_name, {finite_or_null('@')} AS reading_value FROM {source}"
    return f"({expand_template(template, separator=' UNION ALL ')})"


SILVER = f"(SELECT * REPLACE ({to_utc('timestamp_evento')} AS timestamp_evento) FROM silver_readings)"
TIMESTAMPED_SILVER = f"(SELECT * FROM {SILVER} WHERE timestamp_evento IS NOT NULL)"
LINES = f"(SELECT * REPLACE ({to_utc('landed_at')} AS landed_at) FROM bronze_lines)"
MESSAGES = f"""(
    SELECT DISTINCT message_id, {to_utc("publish_time")} AS publish_time, payload FROM topic_messages
)"""
BRONZE_EVENTS = events(LINES, "raw_line")
TOPIC_EVENTS = events(MESSAGES, "payload")
