"""Reports that validate readings against their normal ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.clock import utc_month
from hydrolake.functions.numbers import finite_sql, percent
from hydrolake.functions.readings import explode_readings
from hydrolake.schema import (
    EVENT_TIME_COL,
    METER_COL,
    NORMAL_RANGES,
    READING_COLUMNS,
    STATUS_COL,
    STATUS_NORMAL,
    UNIT_COL,
)

_RANGE_CONDITIONS_SQL = {
    "missing": "{value} IS NULL",
    "below": "{value} < {low}D",
    "within": "{value} BETWEEN {low}D AND {high}D",
    "above": "{value} > {high}D",
}


def compliance(silver: DataFrame) -> DataFrame:
    """Count values that are missing, below, within or above range per unit, month and reading."""
    counts = (
        silver.filter(F.isnotnull(EVENT_TIME_COL))
        .groupBy(UNIT_COL, utc_month(EVENT_TIME_COL).alias("month_start"))
        .agg(
            *(
                F.count_if(_build_range_condition(category, reading)).alias(
                    f"{category}_{reading}"
                )
                for category in _RANGE_CONDITIONS_SQL
                for reading in READING_COLUMNS
            )
        )
    )
    per_reading = explode_readings(
        missing_count=lambda reading: F.col(f"missing_{reading}"),
        below_count=lambda reading: F.col(f"below_{reading}"),
        within_count=lambda reading: F.col(f"within_{reading}"),
        above_count=lambda reading: F.col(f"above_{reading}"),
    )
    finite_count = F.expr("below_count + within_count + above_count")
    return counts.select(UNIT_COL, "month_start", per_reading).withColumn(
        "pct_within", percent(F.col("within_count"), finite_count)
    )


def unflagged_violations(silver: DataFrame) -> DataFrame:
    """Return one row per out-of-range reading with a normal status, including the violated bound."""
    any_out_of_range = F.lit(False)
    for reading in READING_COLUMNS:
        any_out_of_range |= ~_build_range_condition("within", reading)

    def when_out_of_range(reading: str, if_below: object, if_above: object) -> Column:
        return F.when(_build_range_condition("below", reading), if_below).when(
            _build_range_condition("above", reading), if_above
        )

    per_reading = explode_readings(
        reading_value=F.col,
        side=lambda reading: when_out_of_range(reading, "below", "above"),
        limit_value=lambda reading: when_out_of_range(reading, *NORMAL_RANGES[reading]),
    )
    return (
        silver.filter((F.col(STATUS_COL) == STATUS_NORMAL) & any_out_of_range)
        .select("event_id", METER_COL, UNIT_COL, EVENT_TIME_COL, per_reading)
        .filter(F.isnotnull("side"))
    )


def _build_range_condition(category: str, reading: str) -> Column:
    low, high = NORMAL_RANGES[reading]
    return F.expr(
        _RANGE_CONDITIONS_SQL[category].format(
            value=finite_sql(reading), low=low, high=high
        )
    )
