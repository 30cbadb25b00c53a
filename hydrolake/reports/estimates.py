"""Approximate fleet-wide metrics: distinct counts, percentiles and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.clock import utc_date, utc_month
from hydrolake.functions.numbers import finite
from hydrolake.functions.readings import is_alert, explode_readings
from hydrolake.operators.ranking import top_n_per_group
from hydrolake.schema import EVENT_TIME_COL, METER_COL, READING_COLUMNS, UNIT_COL

# 2^14 registers give a standard error of 0.8% in at most 16 KB, and small sets are counted exactly.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size takes at most 50 KB, keeps an exact count and has a rank error within
# 0.15% at 99% confidence.
_KLL_SIZE = 2000
_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def active_meters(silver: DataFrame) -> DataFrame:
    """Estimate distinct counts of active and alerting meters per state, by day and by month.

    Silver is scanned once to build daily HyperLogLog sketches, which are merged into monthly ones.
    """
    # Hash the ID first because the sketch ignores empty strings.
    meter_hash = F.xxhash64(METER_COL)
    daily_sketches = (
        silver.filter(F.isnotnull(METER_COL) & F.isnotnull(EVENT_TIME_COL))
        .groupBy("estado", utc_date(EVENT_TIME_COL).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(meter_hash, _HLL_LG_CONFIG_K).alias("active"),
            F.hll_sketch_agg(F.when(is_alert(), meter_hash), _HLL_LG_CONFIG_K).alias(
                "alerting"
            ),
        )
    )
    periods_sql = (
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (grain, period_start)"
    )
    return (
        daily_sketches.selectExpr("*", periods_sql)
        .groupBy("grain", "period_start", "estado")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_meters"),
            F.hll_sketch_estimate(F.hll_union_agg("alerting")).alias("alerting_meters"),
        )
    )


def reading_percentiles(silver: DataFrame) -> DataFrame:
    """Estimate percentiles of each reading per unit and month to show the distribution's tails."""
    sketches = (
        silver.filter(F.isnotnull(EVENT_TIME_COL))
        .groupBy(UNIT_COL, utc_month(EVENT_TIME_COL).alias("month_start"))
        .agg(
            *(
                F.kll_sketch_agg_double(finite(name), _KLL_SIZE).alias(name)
                for name in READING_COLUMNS
            )
        )
    )
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(quantile))
        for name, quantile in _PERCENTILES.items()
    }
    return (
        sketches.select(UNIT_COL, "month_start", explode_readings(sketch=F.col))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter("value_count > 0")
        .withColumns(estimates)
        .drop("sketch")
    )


def busiest_meters(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the meters that account for at least `min_share` of their state's rows.

    The counts are exact, since map-side partial aggregation makes them nearly as cheap as a
    sketch. At most 1 / `min_share` meters per state can reach the threshold, so only that many
    top candidates are joined to the state totals.
    """
    per_meter = (
        silver.filter(F.isnotnull("estado") & F.isnotnull(METER_COL))
        .groupBy("estado", METER_COL)
        .agg(F.count("*").alias("estimated_rows"))
    )
    per_state = per_meter.groupBy("estado").agg(
        F.sum("estimated_rows").alias("state_rows")
    )
    max_candidates = math.ceil(1 / min_share)
    return (
        top_n_per_group(
            per_meter, ["estado"], [F.desc("estimated_rows")], max_candidates, "place"
        )
        .join(per_state, "estado")
        .filter(F.col("estimated_rows") / F.col("state_rows") >= min_share)
        .select("estado", METER_COL, "state_rows", "estimated_rows")
    )
