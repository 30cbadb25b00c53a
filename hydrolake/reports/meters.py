"""Leak and fault indicators derived from each meter's time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    to_micros,
    micros_between,
    seconds_between,
    utc_date,
    utc_hour,
    utc_week,
)
from hydrolake.functions.numbers import (
    exact_difference,
    finite,
    from_parts,
    millionths_part,
    whole_part,
)
from hydrolake.operators.timeline import Timeline
from hydrolake.schema import (
    EVENT_TIME_COL,
    FLOW_COL,
    METER_COL,
    PRESSURE_COL,
    READING_COLUMNS,
)

# UTC hours of minimum demand (02:00 to 05:00 at UTC-3), when flow is largely leakage.
NIGHT_HOURS = (5, 6, 7)

LITRES_PER_CUBIC_METRE = 1000

_PREVIOUS_TIME = f"previous.{EVENT_TIME_COL}"


def build_meter_timeline(rows: DataFrame, **aggregates: Column) -> Timeline:
    """Build a timeline with one point per meter and timestamp, using the given aggregates."""
    return Timeline.of(rows, METER_COL, EVENT_TIME_COL, **aggregates)


def night_flow(silver: DataFrame) -> DataFrame:
    """Compute mean night flow, mean day flow and their ratio for each meter-week that has both."""
    is_night = utc_hour(EVENT_TIME_COL).isin(*NIGHT_HOURS)
    night_lps = F.when(is_night, F.col(FLOW_COL))
    day_lps = F.when(~is_night, F.col(FLOW_COL))
    return (
        _filter_finite_readings(silver, FLOW_COL)
        .filter(F.isnotnull(METER_COL) & F.isnotnull(EVENT_TIME_COL))
        .groupBy(METER_COL, utc_week(EVENT_TIME_COL).alias("week_start"))
        .agg(
            F.count(night_lps).alias("night_count"),
            F.count(day_lps).alias("day_count"),
            F.avg(night_lps).alias("night_avg_lps"),
            F.avg(day_lps).alias("day_avg_lps"),
        )
        .filter("night_count > 0 AND day_count > 0")
        .withColumn(
            "night_ratio",
            F.expr("if(day_avg_lps > 0, night_avg_lps / day_avg_lps, NULL)"),
        )
    )


def reporting_gaps(silver: DataFrame, longer_than: timedelta = HOUR) -> DataFrame:
    """Find gaps between a meter's consecutive events that exceed `longer_than`."""
    is_gap_end = micros_between(_PREVIOUS_TIME, EVENT_TIME_COL) > to_micros(longer_than)
    return (
        build_meter_timeline(silver)
        .with_neighbours(where=is_gap_end)
        .selectExpr(
            METER_COL, f"{_PREVIOUS_TIME} AS gap_start", f"{EVENT_TIME_COL} AS gap_end"
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def stuck_runs(silver: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of identical consecutive sensor values. Missing values do not break a run."""
    timeline = build_meter_timeline(
        silver, **{name: F.max(finite(name)) for name in READING_COLUMNS}
    )
    return timeline.runs(READING_COLUMNS, min_points).selectExpr(
        METER_COL,
        "series AS reading_name",
        "started_at",
        "ended_at",
        "point_count",
        "value AS stuck_value",
    )


def pressure_drops(
    silver: DataFrame, min_drop_psi: float = 15, within: timedelta = 30 * MINUTE
) -> DataFrame:
    """Detect sudden pressure drops between readings. If flow also rose, a pipe may have burst."""
    timeline = build_meter_timeline(
        _filter_finite_readings(silver, PRESSURE_COL),
        pressao_psi=F.max(PRESSURE_COL),
        flow=F.max(finite(FLOW_COL)),
    )
    drop_psi = exact_difference(f"previous.{PRESSURE_COL}", PRESSURE_COL)
    is_sudden = micros_between(_PREVIOUS_TIME, EVENT_TIME_COL) <= to_micros(within)
    return timeline.with_neighbours(
        where=is_sudden & (drop_psi >= min_drop_psi)
    ).select(
        METER_COL,
        EVENT_TIME_COL,
        F.col(_PREVIOUS_TIME).alias("previous_at"),
        PRESSURE_COL,
        drop_psi.alias("drop_psi"),
        F.expr("flow > previous.flow").alias("flow_rose"),
    )


def pressure_baseline(silver: DataFrame, days: int = 1) -> DataFrame:
    """Compare each pressure point with its meter's exact rolling mean over the preceding `days`."""
    sum_inputs = {
        "baseline_count": F.lit(1),
        "whole": whole_part(PRESSURE_COL),
        "millionths": millionths_part(PRESSURE_COL),
    }
    rolling_mean = F.try_divide(
        from_parts(F.col("whole"), F.col("millionths")), "baseline_count"
    )
    return (
        build_meter_timeline(
            _filter_finite_readings(silver, PRESSURE_COL),
            pressao_psi=F.max(PRESSURE_COL),
        )
        .with_trailing_sums(sum_inputs, days)
        .withColumn("baseline_psi", rolling_mean)
        .withColumn("pressure_ratio", F.try_divide(PRESSURE_COL, "baseline_psi"))
        .drop("whole", "millionths")
    )


def daily_volume(silver: DataFrame, max_hold: timedelta = 30 * MINUTE) -> DataFrame:
    """Compute volume in cubic metres and seconds of flow coverage per meter and UTC day.

    Each flow value is forward-filled until the meter's next flow reading, for at most `max_hold`.
    """
    if max_hold > DAY:
        raise ValueError("a flow can be held for a day at most")
    hold_micros = F.least(
        micros_between(EVENT_TIME_COL, f"next.{EVENT_TIME_COL}"),
        F.lit(to_micros(max_hold)),
    )
    micros_to_midnight = to_micros(DAY) - F.pmod(
        F.unix_micros(EVENT_TIME_COL), F.lit(to_micros(DAY))
    )
    split_at_midnight_sql = """inline(array(
        struct(day AS data_leitura, same_day AS duration),
        struct(date_add(day, 1) AS data_leitura, held - same_day AS duration)))"""
    litres = F.sum(F.col("flow") * (F.col("duration") / MICROS_PER_SECOND))
    return (
        build_meter_timeline(
            _filter_finite_readings(silver, FLOW_COL), flow=F.max(FLOW_COL)
        )
        .with_neighbours()
        .withColumns(
            {
                "day": utc_date(EVENT_TIME_COL),
                "held": hold_micros,
                "same_day": F.least(hold_micros, micros_to_midnight),
            }
        )
        .selectExpr(METER_COL, "flow", split_at_midnight_sql)
        .filter("duration > 0")
        .groupBy(METER_COL, "data_leitura")
        .agg(
            (F.sum("duration") / MICROS_PER_SECOND).alias("covered_seconds"),
            (litres / LITRES_PER_CUBIC_METRE).alias("volume_m3"),
        )
    )


def _filter_finite_readings(silver: DataFrame, reading: str) -> DataFrame:
    return silver.filter(finite(reading).isNotNull())
