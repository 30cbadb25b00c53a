"""Measure whether the risk class of a reading with a normal device status predicts an alert."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.clock import DAY, MICROS_PER_SECOND, to_micros, micros_between
from hydrolake.functions.readings import is_alert
from hydrolake.operators.timeline import Timeline
from hydrolake.risk.model import RiskModel
from hydrolake.risk.scoring import (
    CRITICAL,
    MODERATE,
    NORMAL,
    RISK_CLASS_SQL,
    with_nearest_centroid,
)
from hydrolake.schema import EVENT_TIME_COL, METER_COL, STATUS_COL

_RISK_CLASSES = (CRITICAL, MODERATE, NORMAL)


def early_warning(
    silver: DataFrame, model: RiskModel, horizon: timedelta = DAY
) -> DataFrame:
    """Compute the alert hit rate and average lead time of normal readings per risk class.

    A case is a normal reading after which its meter reports again within `horizon`, and a hit is a
    case with an alert in that time. `lift` is a class's hit rate divided by the overall hit rate.
    """
    # Negate the timestamps so that a running max over preceding rows finds a meter's next report.
    reversed_df = with_nearest_centroid(
        silver.filter(F.isnotnull(STATUS_COL)), model
    ).select(
        METER_COL,
        F.timestamp_micros(-F.unix_micros(EVENT_TIME_COL)).alias("mirrored"),
        F.when(~is_alert(), F.expr(RISK_CLASS_SQL)).alias("class_if_normal"),
    )
    timeline_df = Timeline.of(
        reversed_df,
        METER_COL,
        "mirrored",
        report=F.max("mirrored"),
        alert=F.max(F.when(F.isnull("class_if_normal"), F.col("mirrored"))),
        cases=F.array(
            *(F.count_if(F.col("class_if_normal") == name) for name in _RISK_CLASSES)
        ),
    ).with_running(report=F.max, alert=F.max)

    def seconds_until(event_type: str) -> Column:
        lead_micros = micros_between(f"{event_type}_before", "mirrored")
        return F.when(
            lead_micros <= to_micros(horizon), lead_micros / MICROS_PER_SECOND
        )

    class_counts = F.explode(F.map_from_arrays(F.lit(list(_RISK_CLASSES)), "cases"))
    hit_count = F.sum(F.when(F.isnotnull("lead"), F.col("n")).otherwise(0))
    metrics_df = (
        timeline_df.filter(seconds_until("report").isNotNull())
        .select(
            class_counts.alias("classificacao_risco", "n"),
            seconds_until("alert").alias("lead"),
        )
        .filter("n > 0")
        .groupBy("classificacao_risco")
        .agg(
            F.sum("n").alias("case_count"),
            hit_count.alias("hit_count"),
            F.try_divide(F.sum(F.col("n") * F.col("lead")), hit_count).alias(
                "avg_lead_seconds"
            ),
        )
    )
    global_window = Window.partitionBy()
    hit_rate = F.col("hit_count") / F.col("case_count")
    base_rate = F.sum("hit_count").over(global_window) / F.sum("case_count").over(
        global_window
    )
    return metrics_df.select(
        *("classificacao_risco", "case_count", "hit_count"),
        hit_rate.alias("hit_rate"),
        F.try_divide(hit_rate, base_rate).alias("lift"),
        "avg_lead_seconds",
    )
