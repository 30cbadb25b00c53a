"""Reports per operating unit, operator and period.

Each report starts with a map-side partial aggregation, so a high-volume unit costs no more to
shuffle than a low-volume one. Windows and joins only run on the aggregated rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.clock import utc_date, utc_hour, utc_month
from hydrolake.functions.numbers import finite, percent
from hydrolake.functions.readings import alert_count, status_count
from hydrolake.operators.ranking import top_n_per_group
from hydrolake.schema import (
    EVENT_TIME_COL,
    FLOW_COL,
    METER_COL,
    PRESSURE_COL,
    READING_COLUMNS,
    STATUS_MAINTENANCE,
    UNIT_COL,
)


def daily_coverage(silver: DataFrame, operating_units: DataFrame) -> DataFrame:
    """Return row count, meter count and last reported date per listed unit and day.

    Covers every date with any reading. Unlike in Gold, a unit's missing days have counts of 0.
    """
    dated_df = silver.filter(F.isnotnull(EVENT_TIME_COL)).withColumn(
        "data_leitura", utc_date(EVENT_TIME_COL)
    )
    daily_counts_df = dated_df.groupBy(UNIT_COL, "data_leitura").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(METER_COL).alias("meter_count"),
    )
    calendar = (
        dated_df.select("data_leitura")
        .distinct()
        .agg(F.collect_list("data_leitura"))
        .scalar()
    )
    running_window = Window.partitionBy(UNIT_COL).orderBy("data_leitura")
    last_reported = F.max(F.when(F.isnotnull("row_count"), F.col("data_leitura"))).over(
        running_window
    )
    return (
        operating_units.select(UNIT_COL, calendar.alias("calendar"))
        .select(UNIT_COL, F.explode("calendar").alias("data_leitura"))
        .join(daily_counts_df, [UNIT_COL, "data_leitura"], "left")
        .withColumn("last_reported", last_reported)
        .fillna(0, ["row_count", "meter_count"])
    )


def monthly_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate monthly metrics by unit, city, state and network, labelled by `rollup_level`.

    Sums and counts are rolled up from the unit level to avoid averaging averages.
    """
    location_cols = ["estado", "cidade", UNIT_COL]
    unit_totals_df = (
        silver.filter(F.isnotnull(EVENT_TIME_COL))
        .groupBy(utc_month(EVENT_TIME_COL).alias("month_start"), *location_cols)
        .agg(
            F.count("event_id").alias("ids"),
            alert_count().alias("alerts"),
            *_build_sum_count_aggregates(*READING_COLUMNS),
        )
    )
    levels = {
        "unit": location_cols,
        "city": location_cols[:2],
        "state": location_cols[:1],
        "network": [],
    }
    # Each level omits one more column, which sets one more bit of the grouping id.
    rollup_level = F.get(F.lit(list(levels)), F.bit_count(F.grouping_id()))
    rollup_df = unit_totals_df.groupingSets(
        [["month_start", *columns] for columns in levels.values()],
        "month_start",
        *location_cols,
    ).agg(
        F.sum("ids").alias("total_leituras"),
        F.sum("alerts").alias("total_alertas_anomalia"),
        percent(F.sum("alerts"), F.sum("ids")).alias("pct_anomalias"),
        *(
            F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
                f"avg_{name}"
            )
            for name in READING_COLUMNS
        ),
        rollup_level.alias("rollup_level"),
    )
    return rollup_df.select("rollup_level", *rollup_df.columns[:-1])


def rolling_week(silver: DataFrame) -> DataFrame:
    """Compute each unit's rolling 7-day flow, pressure and alert rate, plus the prior week's rate."""
    daily_totals_df = (
        silver.filter(F.isnotnull(UNIT_COL) & F.isnotnull(EVENT_TIME_COL))
        .groupBy(UNIT_COL, utc_date(EVENT_TIME_COL).alias("data_leitura"))
        .agg(
            F.count("*").alias("rows"),
            alert_count().alias("alerts"),
            *_build_sum_count_aggregates(FLOW_COL, PRESSURE_COL),
        )
    )
    unit_window = Window.partitionBy(UNIT_COL).orderBy("day_number")

    def sum_current_week(column: str) -> Column:
        return F.sum(column).over(unit_window.rangeBetween(-6, 0))

    def sum_prior_week(column: str) -> Column:
        return F.sum(column).over(unit_window.rangeBetween(-13, -7))

    def avg_current_week(reading: str) -> Column:
        return F.try_divide(
            sum_current_week(f"sum_{reading}"), sum_current_week(f"count_{reading}")
        )

    return daily_totals_df.withColumn("day_number", F.unix_date("data_leitura")).select(
        UNIT_COL,
        "data_leitura",
        sum_current_week("rows").alias("rows_7d"),
        avg_current_week(FLOW_COL).alias("avg_vazao_7d"),
        avg_current_week(PRESSURE_COL).alias("avg_pressao_7d"),
        percent(sum_current_week("alerts"), sum_current_week("rows")).alias(
            "alert_pct_7d"
        ),
        percent(sum_prior_week("alerts"), sum_prior_week("rows")).alias(
            "prior_alert_pct_7d"
        ),
    )


def anomaly_ranking(
    silver: DataFrame, operating_units: DataFrame, per_state: int = 3
) -> DataFrame:
    """Return the listed units with the highest anomaly percentage in each state and month."""
    metric_cols = ["total_leituras", "total_alertas_anomalia", "pct_anomalias"]
    unit_metrics_df = (
        silver.filter(F.isnotnull(EVENT_TIME_COL))
        .groupBy(UNIT_COL, utc_month(EVENT_TIME_COL).alias("month_start"))
        .agg(
            F.count("event_id").alias("total_leituras"),
            alert_count().alias("total_alertas_anomalia"),
            percent(alert_count(), F.count("event_id")).alias("pct_anomalias"),
        )
        .filter("total_leituras > 0")
        .join(operating_units.select(UNIT_COL, "estado"), UNIT_COL)
    )
    # Use 24 decimal places: with counts in the billions, distinct ratios can be equal as doubles.
    anomaly_ratio = F.expr(
        "CAST(total_alertas_anomalia AS DECIMAL(23, 9)) / CAST(total_leituras AS DECIMAL(14, 0))"
    )
    order_by = [anomaly_ratio.desc(), F.desc("total_leituras"), F.asc(UNIT_COL)]
    ranked_df = top_n_per_group(
        unit_metrics_df, ["estado", "month_start"], order_by, per_state, "unit_rank"
    )
    return ranked_df.select(
        "estado", "month_start", "unit_rank", UNIT_COL, *metric_cols
    )


def hourly_profile(silver: DataFrame) -> DataFrame:
    """Aggregate flow, pressure and alerts by unit and UTC hour of day, across all dates."""
    return (
        silver.filter(F.isnotnull(EVENT_TIME_COL))
        .groupBy(UNIT_COL, utc_hour(EVENT_TIME_COL).alias("hour_utc"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(utc_date(EVENT_TIME_COL)).alias("day_count"),
            alert_count().alias("alert_count"),
            F.avg(finite(FLOW_COL)).alias("avg_vazao_lps"),
            F.max(finite(FLOW_COL)).alias("max_vazao_lps"),
            F.avg(finite(PRESSURE_COL)).alias("avg_pressao_psi"),
            F.min(finite(PRESSURE_COL)).alias("min_pressao_psi"),
        )
    )


def operator_load(silver: DataFrame) -> DataFrame:
    """Count readings, alerts and maintenance calls per operator, ignoring case and extra spaces."""
    # Pre-aggregate to normalise each name once per unit and day instead of once per row, and
    # to keep the two distinct counts from expanding the raw rows.
    daily_counts_df = silver.groupBy(
        "operador_responsavel", UNIT_COL, utc_date(EVENT_TIME_COL).alias("day")
    ).agg(
        F.count("*").alias("rows"),
        alert_count().alias("alerts"),
        status_count(STATUS_MAINTENANCE).alias("calls"),
    )
    normalized_name = F.lower(
        F.trim(F.regexp_replace("operador_responsavel", " +", " "))
    )
    return daily_counts_df.groupBy(
        F.nullif(normalized_name, F.lit("")).alias("operator_name")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("alerts").alias("alert_count"),
        F.sum("calls").alias("maintenance_count"),
        F.count_distinct(UNIT_COL).alias("unit_count"),
        F.count_distinct("day").alias("day_count"),
    )


def _build_sum_count_aggregates(*reading_cols: str) -> list[Column]:
    """Build `sum_` and `count_` aggregates of finite values, to derive means at a coarser grain."""
    sums = [F.sum(finite(name)).alias(f"sum_{name}") for name in reading_cols]
    return sums + [
        F.count(finite(name)).alias(f"count_{name}") for name in reading_cols
    ]
