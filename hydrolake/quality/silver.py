"""Data quality checks on Silver: column profiling, duplicate events and unmatched units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.clock import utc_date
from hydrolake.functions.numbers import finite, finite_sql
from hydrolake.functions.readings import is_alert
from hydrolake.operators.events import deduplicate_events
from hydrolake.operators.joins import salted_join
from hydrolake.schema import (
    DATE,
    DOUBLE,
    EVENT_COLUMNS,
    EVENT_TIME_COL,
    FLOW_COL,
    TIMESTAMP,
    INT,
    METER_COL,
    SILVER_SCHEMA,
    STRING,
    UNIT_COL,
)

# To profile all columns in one pass, each value is unpivoted into the struct field for its type.
_NULL_VALUE_FIELDS = {
    "text": "string(NULL)",
    "number": "double(NULL)",
    "ordinal": "bigint(NULL)",
}
_VALUE_FIELD_BY_TYPE = {
    STRING: ("text", "{}"),
    DOUBLE: ("number", "{}"),
    INT: ("ordinal", "bigint({})"),
    DATE: ("ordinal", "bigint(unix_date({}))"),
    TIMESTAMP: ("ordinal", "unix_micros({})"),
}


def column_profile(silver: DataFrame) -> DataFrame:
    """Profile each column: null and exact distinct counts, string lengths and reading statistics."""
    column_structs = []
    for position, field in enumerate(SILVER_SCHEMA):
        value_field, template = _VALUE_FIELD_BY_TYPE[field.dataType]
        field_exprs = _NULL_VALUE_FIELDS | {value_field: template.format(field.name)}
        fields_sql = ", ".join(
            f"{expr} AS {name}" for name, expr in field_exprs.items()
        )
        column_structs.append(f"struct({position} AS position, {fields_sql})")
    has_value = "(text IS NOT NULL OR number IS NOT NULL OR ordinal IS NOT NULL)"
    number_sql = finite_sql("number")
    stats = (
        silver.selectExpr(f"inline(array({', '.join(column_structs)}))")
        .groupBy("position", *_NULL_VALUE_FIELDS)
        .agg(F.count("*").alias("n"))
        .groupBy("position")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr(f"sum(n) FILTER (WHERE NOT {has_value}) AS null_count"),
            F.expr(f"count_if({has_value}) AS distinct_count"),
            F.expr("sum(n) FILTER (WHERE text = '') AS empty_count"),
            F.expr("max(length(text)) AS max_length"),
            F.expr(f"min({number_sql}) AS min_value"),
            F.expr(f"max({number_sql}) AS max_value"),
            F.expr(
                f"sum(n * {number_sql}) / sum(n) FILTER (WHERE {number_sql} IS NOT NULL) AS mean_value"
            ),
        )
    )
    columns = silver.sparkSession.range(1).select(
        F.posexplode(F.lit(SILVER_SCHEMA.names)).alias("position", "column_name")
    )
    is_string = F.col("column_name").isin(
        [field.name for field in SILVER_SCHEMA if field.dataType == STRING]
    )
    return (
        columns.join(stats, "position", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumn("empty_count", F.when(is_string, F.zeroifnull("empty_count")))
        .drop("position")
    )


def repeated_events(silver: DataFrame) -> DataFrame:
    """Summarize duplicate event IDs: row count, distinct versions, differing columns and loads."""
    # Find the duplicate IDs first using only event_id, so later steps process just those few rows.
    events_with_id = silver.filter(F.isnotnull("event_id")).select(
        *EVENT_COLUMNS, "data_processamento"
    )
    duplicate_ids = (
        events_with_id.groupBy("event_id")
        .count()
        .filter("count > 1")
        .select("event_id")
    )
    payload_columns = EVENT_COLUMNS[1:]
    # Stack each row into a version row and a load row, so a single groupBy deduplicates both.
    stack_sql = f"stack(2, struct({', '.join(payload_columns)}), NULL, NULL, data_processamento)"
    versions_and_loads = (
        salted_join(events_with_id, duplicate_ids, ["event_id"], "semi")
        .selectExpr("event_id", f"{stack_sql} AS (version, load)")
        .groupBy("event_id", "version", "load")
        .agg(F.count("load").alias("copies"))
    )

    def get_name_if_differing(name: str) -> Column:
        value = F.col("version")[name]
        is_partially_null = (F.count(value) > 0) & (F.count(value) < F.count("version"))
        return F.when((F.min(value) < F.max(value)) | is_partially_null, name)

    return versions_and_loads.groupBy("event_id").agg(
        F.sum("copies").alias("copy_count"),
        F.count("version").alias("version_count"),
        F.concat_ws(",", *map(get_name_if_differing, payload_columns)).alias(
            "differing_columns"
        ),
        F.count("load").alias("load_count"),
        F.min("load").alias("first_load"),
        F.max("load").alias("last_load"),
    )


def duplicate_inflation(silver: DataFrame) -> DataFrame:
    """Compare metrics before and after deduplication for each unit-day that would lose rows."""
    stored = silver.select(*EVENT_COLUMNS)
    combined = stored.withColumn("side", F.lit("stored")).unionByName(
        deduplicate_events(stored).withColumn("side", F.lit("clean"))
    )
    metrics = {
        "rows": lambda condition: F.count_if(condition),
        "leituras": lambda condition: F.count_if(condition & F.isnotnull("event_id")),
        "alertas": lambda condition: F.count_if(condition & is_alert()),
        "avg_vazao_lps": lambda condition: F.avg(F.when(condition, finite(FLOW_COL))),
    }
    return (
        combined.groupBy(
            "estado", "cidade", UNIT_COL, utc_date(EVENT_TIME_COL).alias("data_leitura")
        )
        .agg(
            *(
                agg_fn(F.col("side") == side).alias(f"{side}_{name}")
                for name, agg_fn in metrics.items()
                for side in ("stored", "clean")
            )
        )
        .filter("stored_rows > clean_rows")
        .drop("stored_rows", "clean_rows")
    )


def unlisted_places(silver: DataFrame, operating_units: DataFrame) -> DataFrame:
    """Find unit, city and state combinations missing from `operating_units` and suggest a match."""
    location_key = [UNIT_COL, "cidade", "estado"]
    normalized_name = F.lower(F.trim(UNIT_COL))
    exact_lookup = operating_units.select(
        UNIT_COL, F.col(UNIT_COL).alias("listed_unit")
    )
    normalized_lookup = operating_units.groupBy(
        normalized_name.alias("loose_name")
    ).agg(F.min(UNIT_COL).alias("similar_unit"))
    mismatch_reason = (
        F.when(
            F.isnull(UNIT_COL) | F.isnull("cidade") | F.isnull("estado"),
            "missing_value",
        )
        .when(F.isnull("listed_unit"), "unknown_unit")
        .otherwise("wrong_place")
    )
    location_counts = silver.groupBy(*location_key).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(METER_COL).alias("meter_count"),
    )
    return (
        location_counts.join(operating_units, location_key, "anti")
        .join(exact_lookup, UNIT_COL, "left")
        .withColumn("loose_name", normalized_name)
        .join(normalized_lookup, "loose_name", "left")
        .select(
            *location_key,
            mismatch_reason.alias("problem"),
            F.coalesce("listed_unit", "similar_unit").alias("suggested_unit"),
            "row_count",
            "meter_count",
        )
    )
