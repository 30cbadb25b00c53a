"""Z-scores, correlations and drift for the model's five features."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.clock import utc_month
from hydrolake.functions.numbers import finite
from hydrolake.functions.readings import explode_readings
from hydrolake.operators.running import with_cumulative_counts
from hydrolake.risk.scaling import Scaling
from hydrolake.schema import EVENT_TIME_COL, METER_COL, READING_COLUMNS, UNIT_COL


def standardized(silver: DataFrame) -> DataFrame:
    """Convert readings to the model's z-score features, fitting the scaling on the whole table."""
    return silver.select(
        "event_id", METER_COL, EVENT_TIME_COL, *Scaling.fit(silver).z_scores()
    )


def correlations(silver: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of readings per unit, over rows that have both.

    The result is null if either reading is constant in those rows. The built-in `corr` would fail
    or return floating-point noise in that case, so it is computed explicitly where both vary.
    """
    pairs = list(combinations(READING_COLUMNS, 2))
    # One row per pair keeps the aggregation narrow enough for whole-stage code generation.
    stack_args = ", ".join(
        f"{index}, if({col_b} IS NULL, NULL, {col_a}), if({col_a} IS NULL, NULL, {col_b})"
        for index, (col_a, col_b) in enumerate(pairs)
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    names_a, names_b = (F.lit(list(names)) for names in zip(*pairs))
    return (
        silver.select(UNIT_COL, *(finite(name).alias(name) for name in READING_COLUMNS))
        .selectExpr(UNIT_COL, f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .groupBy(UNIT_COL, "pair")
        .agg(
            F.get(names_a, "pair").alias("reading_a"),
            F.get(names_b, "pair").alias("reading_b"),
            F.count("a").alias("pair_count"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .drop("pair")
    )


def monthly_drift(silver: DataFrame) -> DataFrame:
    """Compute count, mean and month-over-month drift per state, reading and month.

    `ks_distance` is the exact Kolmogorov-Smirnov statistic, the maximum difference between the two
    months' empirical CDFs. It is computed from counts per distinct value, not from raw rows.
    """
    group_cols = ["estado", "reading_name", "month_start"]
    value_counts_df = (
        silver.filter(F.isnotnull("estado") & F.isnotnull(EVENT_TIME_COL))
        .select(
            "estado",
            utc_month(EVENT_TIME_COL).alias("month"),
            explode_readings(value=finite),
        )
        .filter(F.isnotnull("value"))
        .groupBy("estado", "reading_name", "month", "value")
        .agg(F.count("*").alias("n"))
    )
    # Emit each count twice: for its own month, and as the baseline for the following month.
    explode_months_sql = """inline(array(
        struct(month AS month_start, n AS own, 0L AS prior),
        struct(add_months(month, 1) AS month_start, 0L AS own, n AS prior)))"""
    paired_counts_df = (
        value_counts_df.selectExpr(
            "estado", "reading_name", "value", explode_months_sql
        )
        .groupBy(*group_cols, "value")
        .agg(F.sum("own").alias("own"), F.sum("prior").alias("prior"))
    )
    cdf_diff = F.try_divide("own_upto", "own_total") - F.try_divide(
        "prior_upto", "prior_total"
    )
    return (
        with_cumulative_counts(paired_counts_df, group_cols, "value", ["own", "prior"])
        .groupBy(*group_cols)
        .agg(
            F.sum("own").alias("value_count"),
            F.expr("try_divide(sum(value * own), sum(own))").alias("avg_value"),
            F.sum("prior").alias("prior_count"),
            F.expr("try_divide(sum(value * prior), sum(prior))").alias("prior_avg"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
        .filter("value_count > 0 AND prior_count > 0")
    )
