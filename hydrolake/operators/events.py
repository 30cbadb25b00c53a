"""Parse JSON events into flat, typed, deduplicated Silver rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake.functions.clock import utc_date
from hydrolake.functions.decoding import (
    extract_single_object,
    parse_json_envelope,
    parse_iso_timestamp,
    parse_reading,
)
from hydrolake.operators.ranking import top_n_per_group
from hydrolake.schema import (
    EVENT_COLUMNS,
    EVENT_TIME_COL,
    JSON_FIELDS,
    JSON_READINGS,
    JSON_TIME,
    READING_COLUMNS,
    STRING,
    build_schema,
)

# Deduplication keeps the version that sorts first by these columns, descending with nulls last.
VERSION_ORDER = (
    EVENT_TIME_COL,
    *(name for name in EVENT_COLUMNS[1:] if name != EVENT_TIME_COL),
)


def with_raw_fields(
    df: DataFrame, column: str, fields: Sequence[str] = JSON_FIELDS
) -> DataFrame:
    """Add `is_event` and the requested fields as string columns under their JSON names.

    A payload is an event if it is exactly one well-formed JSON object. Values are read as strings
    so that a malformed value does not invalidate the event. Requesting fewer fields speeds up
    parsing. Supports streaming DataFrames.
    """
    top_level = build_schema(
        **{name: STRING for name in fields if name not in READING_COLUMNS}
    )
    readings = build_schema(
        **{name: STRING for name in fields if name in READING_COLUMNS}
    )
    payload = F.col(column)
    full = F.col("_full")
    partial = F.col("_partial")
    # Parsing also fails if the readings are not an object. To distinguish that from malformed
    # JSON, reparse only the few failed payloads without the readings.
    full_schema = StructType([*top_level, *build_schema(**{JSON_READINGS: readings})])
    parsed = (
        df.withColumn(
            "_full",
            parse_json_envelope(payload, full_schema if readings else top_level),
        )
        .withColumn("_full", extract_single_object(full, payload))
        .withColumn(
            "_partial", F.when(full.isNull(), parse_json_envelope(payload, top_level))
        )
        .withColumn("_partial", extract_single_object(partial, payload))
    )
    values = F.struct(
        (full.isNotNull() | partial.isNotNull()).alias("is_event"),
        *(
            F.coalesce(full[name], partial[name]).alias(name)
            for name in top_level.names
        ),
        *(full[JSON_READINGS][name].alias(name) for name in readings.names),
    )
    # A generator blocks predicate pushdown. Each filter pushed below a projection would reparse.
    return parsed.select(*df.columns, F.inline(F.array(values)))


def with_event_columns(
    df: DataFrame, column: str, event_columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Add `is_event` and the typed `event_columns`. Missing or unparseable values become null."""
    fields = [JSON_TIME if name == EVENT_TIME_COL else name for name in event_columns]
    typed_columns = (
        typed_field(field).alias(name) for field, name in zip(fields, event_columns)
    )
    return with_raw_fields(df, column, fields).select(
        *df.columns, "is_event", *typed_columns
    )


def decode_events(
    df: DataFrame, column: str, event_columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Add the typed `event_columns` and drop rows whose payload is not an event."""
    return (
        with_event_columns(df, column, event_columns)
        .filter("is_event")
        .drop("is_event")
    )


def typed_field(name: str) -> Column:
    """Convert a field from `with_raw_fields` to its event column type, or null if unparseable."""
    if name == JSON_TIME:
        return parse_iso_timestamp(F.col(name))
    return parse_reading(F.col(name)) if name in READING_COLUMNS else F.col(name)


def nullify_empty_state(events: DataFrame) -> DataFrame:
    """Convert an empty `estado` to null, as writing it as a partition column would."""
    return events.withColumn("estado", F.nullif("estado", F.lit("")))


def deduplicate_events(events: DataFrame, then_by: Sequence[Column] = ()) -> DataFrame:
    """Keep the latest row per `event_id` by `VERSION_ORDER`, breaking ties with `then_by`.

    Null ids form one group. The ordering covers all event columns, so the result does not depend
    on partitioning.
    """
    return _latest_per_key(events, ["event_id"], then_by)


def deduplicate_and_join_stored(
    events: DataFrame, stored: DataFrame, **aggregates: Column
) -> DataFrame:
    """Deduplicate events and left join per-id aggregates of `stored` (null if there is no match).

    Each side is reduced to one row per id and joined within a single shuffle. The id is encoded
    as two non-null join keys, because a null-safe join would shuffle both sides again.
    """
    join_keys = {
        "_id": F.ifnull("event_id", F.lit("")),
        "_lacks_id": F.isnull("event_id"),
    }
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    stored_aggregates = (
        stored.withColumns(join_keys).groupBy(*join_keys).agg(*agg_exprs)
    )
    latest = _latest_per_key(events.withColumns(join_keys), list(join_keys))
    return latest.join(stored_aggregates, list(join_keys), "left").drop(*join_keys)


def select_storable_events(decoded: DataFrame) -> DataFrame:
    """Filter on `is_event` and select the event columns, normalized as they are in Silver."""
    return nullify_empty_state(decoded.filter("is_event").select(*EVENT_COLUMNS))


def with_date_parts(events: DataFrame) -> DataFrame:
    """Set `ano`, `mes` and `dia` to the event's UTC year, two-digit month and two-digit day."""
    event_date = utc_date(EVENT_TIME_COL)
    return events.withColumns(
        {
            "ano": F.year(event_date),
            "mes": F.lpad(F.month(event_date).cast("string"), 2, "0"),
            "dia": F.lpad(F.day(event_date).cast("string"), 2, "0"),
        }
    )


def with_load_columns(events: DataFrame, run_date: date) -> DataFrame:
    """Add the processing date and event date parts required by the Silver schema."""
    return with_date_parts(events.withColumn("data_processamento", F.lit(run_date)))


def _latest_per_key(
    events: DataFrame, keys: Sequence[str], then_by: Sequence[Column] = ()
) -> DataFrame:
    order_by = [*(F.desc_nulls_last(name) for name in VERSION_ORDER), *then_by]
    return top_n_per_group(events, keys, order_by, limit=1, rank="_version").drop(
        "_version"
    )
