"""Resampling of irregular readings to a fixed interval, so that meters can be compared."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.clock import HOUR, MINUTE, to_micros, period_index
from hydrolake.functions.numbers import finite
from hydrolake.schema import EVENT_TIME_COL, METER_COL, READING_COLUMNS


def regular_series(
    silver: DataFrame, step: timedelta = 15 * MINUTE, max_gap: timedelta = HOUR
) -> DataFrame:
    """Resample each meter's readings at multiples of `step`, dropping slots where all are null.

    Each reading column is resampled independently, using the maximum finite value per timestamp.
    Values are linearly interpolated between points at most `max_gap` apart, never extrapolated.

    Only the first and last point of each time bucket are needed, and they are aggregated before
    the shuffle. The rows a task sorts per meter are thus bounded by time range, not event volume.
    """
    event_micros = F.unix_micros(EVENT_TIME_COL)

    def get_boundary_point(reading: str, sort_key: Column) -> Column:
        point = F.struct(sort_key.alias("order"), F.col(reading).alias("value"))
        return F.max(F.when(finite(reading).isNotNull(), point))

    buckets = (
        silver.filter(F.isnotnull(METER_COL) & F.isnotnull(EVENT_TIME_COL))
        .groupBy(METER_COL, period_index(EVENT_TIME_COL, step).alias("step"))
        .agg(
            *(
                get_boundary_point(name, -event_micros).alias(f"first_{name}")
                for name in READING_COLUMNS
            ),
            *(
                get_boundary_point(name, event_micros).alias(f"last_{name}")
                for name in READING_COLUMNS
            ),
        )
    )

    # Each non-empty bucket generates its own slot and those of the empty buckets just before it.
    meter_window = Window.partitionBy(METER_COL).orderBy("step")
    first_slot = F.greatest(
        F.lag("step").over(meter_window) + 1, F.col("step") - max_gap // step
    )
    window_columns = {"first_slot": first_slot}
    for name in READING_COLUMNS:
        next_point = F.expr(f"lead(first_{name}) IGNORE NULLS").over(meter_window)
        window_columns[f"before_{name}"] = F.last(
            f"last_{name}", ignorenulls=True
        ).over(meter_window.rowsBetween(Window.unboundedPreceding, -1))
        window_columns[f"after_{name}"] = F.coalesce(f"first_{name}", next_point)
    slot_index = F.explode(F.sequence("first_slot", "step"))
    slots = buckets.withColumns(window_columns).withColumn("slot", slot_index)

    slot_micros = F.col("slot") * to_micros(step)
    values = (
        _interpolate_reading(slot_micros, name, max_gap).alias(name)
        for name in READING_COLUMNS
    )
    resampled = slots.select(
        METER_COL, F.timestamp_micros(slot_micros).alias("slot_at"), *values
    )
    return resampled.filter(F.coalesce(*READING_COLUMNS).isNotNull())


def _interpolate_reading(
    slot_micros: Column, reading: str, max_gap: timedelta
) -> Column:
    before = F.col(f"before_{reading}")
    after = F.col(f"after_{reading}")
    start, end = before["order"], -after["order"]
    fraction = (slot_micros - start) / (end - start)
    interpolated = before["value"] + (after["value"] - before["value"]) * fraction
    return F.when(end == slot_micros, after["value"]).when(
        end - start <= to_micros(max_gap), interpolated
    )
