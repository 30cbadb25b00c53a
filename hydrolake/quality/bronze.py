"""Audits of raw Bronze lines: record counts, unparseable values and arrival delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    to_micros,
    micros_between,
    utc_date,
)
from hydrolake.functions.decoding import is_blank
from hydrolake.operators.events import decode_events, typed_field, with_raw_fields
from hydrolake.operators.running import exact_percentile, with_cumulative_counts
from hydrolake.schema import EVENT_TIME_COL, JSON_FIELDS, UNIT_COL


def file_counts(lines: DataFrame) -> DataFrame:
    """Count lines, blanks, events, rejects and distinct event ids per file and in total (null path).

    Null event ids count as one distinct id, so the total matches what an initial Silver load writes.
    """
    flagged_df = with_raw_fields(lines, "raw_line", ["event_id"]).select(
        "file_path",
        "event_id",
        "is_event",
        is_blank(F.col("raw_line")).alias("is_blank"),
    )
    count_exprs = {
        "line_count": F.count("is_event"),
        "blank_count": F.count_if("is_blank"),
        "event_count": F.count_if("is_event"),
        "reject_count": F.count_if(F.expr("NOT is_event AND NOT is_blank")),
        "unique_events": F.count_distinct("event_id")
        + F.least(F.count_if(F.expr("is_event AND event_id IS NULL")), F.lit(1)),
    }
    # A rollup of empty input has no total row. An all-null row ensures one without changing counts.
    null_row_df = lines.sparkSession.sql("SELECT string(NULL) AS file_path")
    return (
        flagged_df.withColumn("file_path", F.explode(F.array("file_path", F.lit(None))))
        .unionByName(null_row_df, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )


def field_validation(lines: DataFrame) -> DataFrame:
    """Count missing, unparseable and valid values per landing date and event field."""
    field_stats = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.count(name).alias("present"),
            F.count(typed_field(name)).alias("valid_count"),
        )
        for name in JSON_FIELDS
    )
    return (
        with_raw_fields(lines, "raw_line")
        .filter("is_event")
        .groupBy(utc_date("landed_at").alias("landed_date"))
        .agg(F.count("*").alias("events"), F.array(*field_stats).alias("fields"))
        .select("landed_date", "events", F.inline("fields"))
        .selectExpr(
            "landed_date",
            "field_name",
            "events - present AS missing_count",
            "present - valid_count AS unreadable_count",
            "valid_count",
        )
    )


def arrival_delays(lines: DataFrame) -> DataFrame:
    """Summarize the delay from event time to landing time per unit, with exact percentiles.

    An event counts as ahead if its delay is negative, and as late if its delay exceeds one day.
    """
    delay_counts_df = (
        decode_events(lines, "raw_line", [UNIT_COL, EVENT_TIME_COL])
        .groupBy(UNIT_COL, micros_between(EVENT_TIME_COL, "landed_at").alias("delay"))
        .agg(F.count("*").alias("events"))
        .filter(F.isnotnull("delay"))
    )
    delay = F.col("delay")

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("events")).otherwise(0))

    return (
        with_cumulative_counts(delay_counts_df, [UNIT_COL], "delay", ["events"])
        .groupBy(UNIT_COL)
        .agg(
            F.sum("events").alias("event_count"),
            count_events_if(delay < 0).alias("ahead_count"),
            count_events_if(delay > to_micros(DAY)).alias("late_count"),
            (exact_percentile("delay", "events", 50) / MICROS_PER_SECOND).alias(
                "p50_seconds"
            ),
            (exact_percentile("delay", "events", 95) / MICROS_PER_SECOND).alias(
                "p95_seconds"
            ),
            (F.max(delay) / MICROS_PER_SECOND).alias("max_seconds"),
        )
    )
