"""Finalized daily metrics: each day is appended once, when no more events are expected for it.

Live metrics keep every day open and may change at any time. This job serves consumers that need
immutable results. Every event message is accounted for in one of three tables: closed days,
running aggregates for open days, or excluded events with their exclusion reason.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake.functions.clock import DAY, to_micros, micros_between
from hydrolake.functions.figures import Figure
from hydrolake.operators.events import decode_events
from hydrolake.plans.gold import KPI_FIGURES, KPI_INPUTS, with_reading_date
from hydrolake.schema import (
    DAILY_KPIS_SCHEMA,
    EVENT_TIME_COL,
    STRING,
    UNIT_DAY_KEY,
    build_schema,
)
from hydrolake.sources.storage import join_path
from hydrolake.sources.tables import ParquetTable
from hydrolake.streaming.deliveries import (
    MESSAGE_KEY,
    batch_table,
    for_each_first_delivery,
)
from hydrolake.streaming.live_tables import LiveFigures
from hydrolake.streaming.runner import RunningJob, StreamSettings
from hydrolake.streaming.topic import ALLOWED_LATENESS, is_on_time

# An event time further ahead of the publish time than this indicates a faulty clock.
MAX_CLOCK_SKEW = 2 * DAY

# Table subdirectories of the job's folder. The running aggregates cover both open and closed days.
CLOSED_DAYS = "closed_days"
RUNNING_FIGURES = "running_figures"
LEFT_OUT = "left_out"

_CLOSED_DAYS_SCHEMA = StructType([*DAILY_KPIS_SCHEMA, *build_schema(batch=STRING)])


def close_days(
    topic: DataFrame, folder: str, settings: StreamSettings, disorder: timedelta = DAY
) -> RunningJob:
    """Append Gold's daily metrics as each day closes, using events with plausible timestamps.

    `disorder` is the expected out-of-order delay: how far a first delivery may lag behind messages
    published after it. A day closes once the watermark passes its end. The watermark trails the
    latest accepted event by `disorder` plus the maximum clock skew and allowed lateness, so a fast
    clock cannot close a day early. Excluded events are written to `LEFT_OUT` with the reason
    `no_time`, `late`, `ahead` or `day_closed`.
    """
    events_df = with_reading_date(
        decode_events(topic, "payload", KPI_INPUTS).drop("payload")
    )
    metrics = KPI_FIGURES | {"newest_event": Figure.of("max", EVENT_TIME_COL)}
    running_metrics = LiveFigures.over(
        events_df,
        UNIT_DAY_KEY,
        metrics,
        join_path(folder, RUNNING_FIGURES),
        partition="data_leitura",
    )
    closed_table = ParquetTable(
        topic.sparkSession,
        join_path(folder, CLOSED_DAYS),
        _CLOSED_DAYS_SCHEMA,
        ["data_leitura", "batch"],
    )
    excluded_template_df = events_df.select(
        *MESSAGE_KEY, *KPI_INPUTS, F.lit("").alias("reason")
    )
    excluded_table = batch_table(excluded_template_df, join_path(folder, LEFT_OUT))
    epoch_day = F.unix_date("data_leitura")
    watermark_delay = MAX_CLOCK_SKEW + ALLOWED_LATENESS + disorder

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        closed_days_df = (
            closed_table.read()
            .filter(F.col("batch") != batch)
            .select(epoch_day)
            .distinct()
        )
        is_closed = epoch_day.isin([day for (day,) in closed_days_df.collect()])
        classified_df = batch_df.withColumn("reason", _exclusion_reason(is_closed))
        excluded_table.overwrite_partitions(classified_df.filter(F.isnotnull("reason")))
        running_metrics.add(classified_df.filter(F.isnull("reason")), batch)

        running_df = running_metrics.table.read()
        (max_event_micros,) = running_df.agg(
            F.max(F.unix_micros("newest_event"))
        ).first()
        if max_event_micros is not None:
            finalized_df = running_df.filter(
                ~is_closed
                & (
                    epoch_day
                    < (max_event_micros - to_micros(watermark_delay)) // to_micros(DAY)
                )
            )
            closed_table.overwrite_partitions(
                finalized_df.withColumn("batch", F.lit(batch))
            )

    query = for_each_first_delivery(events_df, process_batch, settings)
    return RunningJob(query, closed_table, lambda df: df.drop("batch"))


def _exclusion_reason(is_closed: Column) -> Column:
    return (
        F.when(F.isnull(EVENT_TIME_COL), "no_time")
        .when(~is_on_time(), "late")
        .when(
            micros_between("publish_time", EVENT_TIME_COL) > to_micros(MAX_CLOCK_SKEW),
            "ahead",
        )
        .when(is_closed, "day_closed")
    )
