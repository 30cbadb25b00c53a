"""Sessionize each unit's alerts into bursts, so a crew gets one incident instead of many alerts.

Spark's session windows require a watermark, which would drop late alerts, and process all of a
unit's alerts in one task. This job instead logs partial aggregates per meter and time slot, where a
slot is as long as the session gap. Bursts are more than one gap apart, so each slot belongs to one
burst. Bursts are detected from one row per unit and slot, then joined to the partial aggregates on
slot to compute their counts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.clock import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    utc_date,
)
from hydrolake.functions.readings import is_alert
from hydrolake.schema import (
    DATE,
    EVENT_TIME_COL,
    TIMESTAMP,
    LONG,
    METER_COL,
    STRING,
    UNIT_COL,
    build_schema,
)
from hydrolake.sources.storage import materialized
from hydrolake.sources.tables import ParquetTable
from hydrolake.streaming.deliveries import MESSAGE_KEY, for_each_first_delivery
from hydrolake.streaming.live_tables import append_to_log
from hydrolake.streaming.runner import RunningJob, StreamSettings, for_each_batch

BURST_GAP = 30 * MINUTE

_PARTIAL_AGGREGATES_SCHEMA = build_schema(
    unidade_operacional=STRING,
    slot=LONG,
    hidrometro_id=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    alerts=LONG,
    batch=STRING,
)
_BURSTS_SCHEMA = build_schema(
    unidade_operacional=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    alert_count=LONG,
    meter_count=LONG,
    start_date=DATE,
)


def maintain_alert_bursts(
    readings_df: DataFrame,
    path: str,
    partials_path: str,
    settings: StreamSettings,
    gap: timedelta = BURST_GAP,
) -> RunningJob:
    """Maintain one row per burst: a unit's consecutive alerts that are at most `gap` apart.

    Arbitrarily late alerts can extend or merge bursts, replacing the superseded rows.
    `partials_path` holds the job's internal state; `gap` must not change for that state's lifetime.
    Readings from a topic that include the `MESSAGE_KEY` columns are deduplicated by message.
    """
    spark = readings_df.sparkSession
    partials_table = ParquetTable(
        spark, partials_path, _PARTIAL_AGGREGATES_SCHEMA, ("batch",), sort_by=["slot"]
    )
    bursts_table = ParquetTable(spark, path, _BURSTS_SCHEMA, ("start_date",))

    def compact_partials(old_partials_df: DataFrame) -> DataFrame:
        """Merge each meter's partials into the burst's first slot; safe as bursts never split."""
        joined_df = old_partials_df.join(
            _explode_time_slots(bursts_table.read(), gap), [UNIT_COL, "slot"]
        )
        return _merge_partial_aggregates(
            joined_df.withColumn("slot", period_index("started_at", gap))
        )

    def process_batch(alerts_df: DataFrame, batch: str) -> None:
        append_to_log(
            partials_table,
            _merge_partial_aggregates(_to_partial_aggregates(alerts_df, gap)),
            batch,
            compact_partials,
        )
        partials_df = partials_table.read()
        new_partials_df = partials_df.filter(F.col("batch") == batch)
        intervals_df = _find_changed_intervals(
            _find_candidate_bursts(bursts_table.read(), new_partials_df, gap),
            new_partials_df,
            gap,
        )
        with materialized(intervals_df) as intervals_df:
            superseded_keys_df = intervals_df.select(
                UNIT_COL, F.col("first_at").alias("started_at")
            )
            updated_bursts_df = _aggregate_burst_counts(
                intervals_df.drop("first_at").distinct(), partials_df, gap
            )
            bursts_table.replace_keys(
                _with_start_date(superseded_keys_df),
                _with_start_date(updated_bursts_df),
            )

    alerts_df = readings_df.filter(
        is_alert() & F.isnotnull(UNIT_COL) & F.isnotnull(EVENT_TIME_COL)
    )
    message_key = [name for name in MESSAGE_KEY if name in readings_df.columns]
    start_query = for_each_first_delivery if message_key else for_each_batch
    query = start_query(
        alerts_df.select(*message_key, UNIT_COL, METER_COL, EVENT_TIME_COL),
        process_batch,
        settings,
    )
    return RunningJob(query, bursts_table)


def _to_partial_aggregates(alerts_df: DataFrame, gap: timedelta) -> DataFrame:
    time_bounds = dict.fromkeys(["first_at", "last_at"], F.col(EVENT_TIME_COL))
    return alerts_df.withColumns(
        {"slot": period_index(EVENT_TIME_COL, gap), "alerts": F.lit(1), **time_bounds}
    )


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(UNIT_COL, "slot", METER_COL).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("alerts").alias("alerts"),
    )


def _find_candidate_bursts(
    bursts_df: DataFrame, new_partials_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return existing bursts that their unit's new alerts may affect, at day granularity."""

    def epoch_day(timestamp_col: str, offset: timedelta) -> Column:
        return F.floor(
            (F.unix_micros(timestamp_col) + to_micros(offset)) / to_micros(DAY)
        )

    affected_days = F.sequence(epoch_day("first_at", -gap), epoch_day("last_at", gap))
    unit_days_df = (
        new_partials_df.select(UNIT_COL, F.explode(affected_days).alias("day"))
        .distinct()
        .toDF("unit", "day")
    )
    first_day = period_index("started_at", DAY)
    last_day = period_index("ended_at", DAY)
    overlaps = F.col("day").between(first_day, last_day)
    return bursts_df.join(
        unit_days_df, (F.col(UNIT_COL) == F.col("unit")) & overlaps, "semi"
    )


def _find_changed_intervals(
    bursts_df: DataFrame, new_partials_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Sessionize existing bursts and new slots, returning the intervals in sessions with new data.

    Each interval has its own start, `first_at`, and its session's `started_at` and `ended_at`.
    There are at most two rows per unit and slot, regardless of alert volume.
    """
    existing_df = bursts_df.selectExpr(
        UNIT_COL, "started_at AS first_at", "ended_at AS last_at"
    )
    new_df = new_partials_df.groupBy(UNIT_COL, "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    unit_window = Window.partitionBy(UNIT_COL).orderBy("first_at", "is_new")
    session_window = Window.partitionBy(UNIT_COL, "chain")
    previous_max_end = F.max("last_at").over(
        unit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_session = micros_between("reached", "first_at") > to_micros(gap)
    return (
        existing_df.withColumn("is_new", F.lit(False))
        .unionByName(new_df.drop("slot").withColumn("is_new", F.lit(True)))
        .withColumn("reached", previous_max_end)
        .withColumn("chain", F.count_if(starts_new_session).over(unit_window))
        .select(
            UNIT_COL,
            "first_at",
            F.min("first_at").over(session_window).alias("started_at"),
            F.max("last_at").over(session_window).alias("ended_at"),
            F.bool_or("is_new").over(session_window).alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )


def _aggregate_burst_counts(
    bursts_df: DataFrame, partials_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Count alerts and distinct meters per burst from all partial aggregates in its slots."""
    first_slot = period_index("started_at", gap)
    last_slot = period_index("ended_at", gap)
    # Literal bounds can be pushed down to Parquet to skip log files outside the time range.
    min_slot, max_slot = bursts_df.agg(F.min(first_slot), F.max(last_slot)).first()
    return (
        partials_df.filter(F.col("slot").between(min_slot, max_slot))
        .join(_explode_time_slots(bursts_df, gap), [UNIT_COL, "slot"])
        .groupBy(UNIT_COL, "started_at", "ended_at")
        .agg(
            F.sum("alerts").alias("alert_count"),
            F.count_distinct(METER_COL).alias("meter_count"),
        )
    )


def _explode_time_slots(bursts_df: DataFrame, gap: timedelta) -> DataFrame:
    slots = F.sequence(period_index("started_at", gap), period_index("ended_at", gap))
    return bursts_df.withColumn("slot", F.explode(slots))


def _with_start_date(bursts_df: DataFrame) -> DataFrame:
    return bursts_df.withColumn("start_date", utc_date("started_at"))
