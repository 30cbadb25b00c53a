"""Meter alert reports: rankings, episodes, status transitions and last normal readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.clock import seconds_between
from hydrolake.functions.numbers import finite
from hydrolake.functions.readings import is_alert, status_count
from hydrolake.operators.joins import salted_join
from hydrolake.operators.ranking import top_n_per_group
from hydrolake.reports.meters import build_meter_timeline
from hydrolake.schema import (
    EVENT_TIME_COL,
    FLOW_COL,
    METER_COL,
    PRESSURE_COL,
    STATUS_COL,
    STATUS_FLOW_ALERT,
    STATUS_MAINTENANCE,
    STATUS_PRESSURE_ALERT,
    UNIT_COL,
)

_NORMAL_ROW, _ALERT_ROW = 0b01, 0b10


def worklist(silver: DataFrame, per_unit: int = 5) -> DataFrame:
    """Return each unit's top meters by distinct alert count, breaking ties by most recent alert."""
    per_meter = (
        silver.filter(is_alert() & F.isnotnull(UNIT_COL) & F.isnotnull(METER_COL))
        .select(UNIT_COL, METER_COL, "event_id", EVENT_TIME_COL, STATUS_COL)
        .distinct()
        .groupBy(UNIT_COL, METER_COL)
        .agg(
            F.count("*").alias("alert_count"),
            status_count(STATUS_PRESSURE_ALERT).alias("pressure_alerts"),
            status_count(STATUS_FLOW_ALERT).alias("flow_alerts"),
            status_count(STATUS_MAINTENANCE).alias("maintenance_alerts"),
            F.max(EVENT_TIME_COL).alias("last_alert_at"),
        )
    )
    order_by = [
        F.desc("alert_count"),
        F.desc_nulls_last("last_alert_at"),
        F.asc(METER_COL),
    ]
    ranked = top_n_per_group(per_meter, [UNIT_COL], order_by, per_unit, "meter_rank")
    return ranked.select(UNIT_COL, "meter_rank", *per_meter.columns[1:])


def episodes(silver: DataFrame) -> DataFrame:
    """Group each meter's consecutive alerts into episodes and compute the time to recovery.

    Rows that share a meter and timestamp count as one alert if any of them is an alert.
    """
    return (
        build_meter_timeline(
            silver.filter(F.isnotnull(STATUS_COL)), alerting=F.bool_or(is_alert())
        )
        .runs(["alerting"])
        .filter("value")
        .select(
            METER_COL,
            "started_at",
            F.col("ended_at").alias("last_alert_at"),
            "point_count",
            F.col("followed_at").alias("recovered_at"),
            seconds_between("started_at", "followed_at").alias("recovery_seconds"),
        )
    )


def transitions(silver: DataFrame) -> DataFrame:
    """Count transitions between consecutive meter statuses, including self-transitions.

    Rows that share a meter and timestamp are collapsed to their minimum status.
    """
    counts = (
        build_meter_timeline(
            silver.filter(F.isnotnull(STATUS_COL)), status=F.min(STATUS_COL)
        )
        .with_neighbours(where=F.isnotnull("previous"))
        .groupBy(
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(F.count("*").alias("transition_count"))
    )
    from_status_total = F.sum("transition_count").over(
        Window.partitionBy("from_status")
    )
    return counts.withColumn(
        "from_share", F.col("transition_count") / from_status_total
    )


def with_last_normal_reading(silver: DataFrame) -> DataFrame:
    """Enrich each alert with the time, flow and pressure of its meter's previous normal reading.

    The as-of lookup runs over distinct timestamps and is then joined to the alerts, so duplicate
    alerts never enter the window sort.
    """
    is_normal = ~is_alert()
    normal_reading = F.struct(
        F.col(EVENT_TIME_COL).alias("normal_at"),
        F.max(F.when(is_normal, finite(FLOW_COL))).alias("normal_vazao_lps"),
        F.max(F.when(is_normal, finite(PRESSURE_COL))).alias("normal_pressao_psi"),
    )
    # One bitmask aggregate flags both normal and alert rows, so both lookup steps share a shuffle.
    status_mask = F.bit_or(F.when(is_normal, _NORMAL_ROW).otherwise(_ALERT_ROW))
    timeline = build_meter_timeline(
        silver.filter(F.isnotnull(STATUS_COL)),
        alerting=status_mask != _NORMAL_ROW,
        normal=F.when(status_mask != _ALERT_ROW, normal_reading),
    )
    # The timestamp is the struct's first field, so the running max is the latest normal reading.
    last_normal_lookup = timeline.with_running(normal=F.max).filter("alerting")
    output_columns = [
        "event_id",
        METER_COL,
        EVENT_TIME_COL,
        STATUS_COL,
        FLOW_COL,
        PRESSURE_COL,
    ]
    alerts = silver.filter(is_alert()).select(*output_columns)
    return salted_join(
        alerts, last_normal_lookup, [METER_COL, EVENT_TIME_COL], "left"
    ).select(*output_columns, "normal_before.*")
