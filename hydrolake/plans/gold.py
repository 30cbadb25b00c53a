"""Silver to Gold: daily operational and water-quality KPIs per operating unit."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions.clock import (
    timestamp_literal,
    in_epoch_day_range,
    on_utc_date,
    utc_date,
)
from hydrolake.functions.figures import Figure
from hydrolake.functions.numbers import rounded_max, rounded_mean
from hydrolake.functions.readings import IS_ALERT_SQL
from hydrolake.operators.events import nullify_empty_state
from hydrolake.operators.joins import Lookup, null_safe_join
from hydrolake.schema import (
    EVENT_TIME_COL,
    FLOW_COL,
    PRESSURE_COL,
    READING_COLUMNS,
    STATUS_COL,
    UNIT_COL,
    UNIT_DAY_KEY,
)
from hydrolake.sources.frames import RowCounter
from hydrolake.sources.storage import cached
from hydrolake.sources.tables import ParquetTable, gold_table, read_silver

log = logging.getLogger(__name__)

# The event columns needed to compute the daily KPIs.
KPI_INPUTS = (
    "event_id",
    "estado",
    "cidade",
    UNIT_COL,
    EVENT_TIME_COL,
    *READING_COLUMNS,
    STATUS_COL,
)

# KPIs per unit-day. The reading count excludes null event ids; the alert count includes them.
KPI_FIGURES = {
    "total_leituras": Figure.of("count", "event_id"),
    "avg_vazao_lps": rounded_mean(FLOW_COL),
    "max_vazao_lps": rounded_max(FLOW_COL),
    "avg_pressao_psi": rounded_mean(PRESSURE_COL),
    "max_pressao_psi": rounded_max(PRESSURE_COL),
    "avg_ph_agua": rounded_mean("ph_agua"),
    "avg_turbidez_unt": rounded_mean("turbidez_unt"),
    "avg_cloro_residual": rounded_mean("cloro_residual_mg_l"),
    "total_alertas_anomalia": Figure.of("count", f"if({IS_ALERT_SQL}, 1, NULL)"),
}

# Each contiguous range of affected days gets a filter. Above this limit, the closest are merged.
_MAX_TIME_FILTERS = 32


@dataclass(frozen=True)
class GoldReport:
    """Row counts of one Gold rebuild."""

    rows_read: int
    rows_written: int


def with_reading_date(events: DataFrame) -> DataFrame:
    """Add `data_leitura`, the UTC event date used in the unit-day key."""
    return events.withColumn("data_leitura", utc_date(EVENT_TIME_COL))


def unit_day_keys(events: DataFrame) -> DataFrame:
    """Return the distinct keys of the Gold rows that these events contribute to."""
    return (
        with_reading_date(nullify_empty_state(events)).select(*UNIT_DAY_KEY).distinct()
    )


def daily_kpis(events: DataFrame) -> DataFrame:
    """Compute counts, means and maxima per state, city, unit and UTC day."""
    agg_exprs = (F.expr(metric.sql).alias(name) for name, metric in KPI_FIGURES.items())
    return with_reading_date(events).groupBy(*UNIT_DAY_KEY).agg(*agg_exprs)


def build_gold_rows(silver: DataFrame, run_time: datetime) -> DataFrame:
    """Build the daily KPI rows for Gold, with `run_time` as the processing timestamp."""
    kpis_df = daily_kpis(nullify_empty_state(silver))
    return kpis_df.withColumn("data_processamento_gold", timestamp_literal(run_time))


def rebuild_gold(
    spark: SparkSession, silver: str, gold: str, run_time: datetime
) -> GoldReport:
    """Overwrite the whole Gold table from a single scan of Silver.

    Raises `MissingInputError` before modifying Gold if the Silver directory does not exist.
    """
    read_counter = RowCounter()
    write_counter = RowCounter()
    silver_df = read_counter.watch(read_silver(spark, silver))
    gold_table(spark, gold).overwrite(
        write_counter.watch(build_gold_rows(silver_df, run_time))
    )
    report = GoldReport(rows_read=read_counter.rows, rows_written=write_counter.rows)
    log.info("rebuilt %s: %s", gold, report)
    return report


def refresh_gold(
    silver: DataFrame, gold: ParquetTable, loaded_since: date, run_time: datetime
) -> None:
    """Recompute unit-days affected by Silver loads since `loaded_since`, regardless of event date.

    Only appended rows are detected. After a job that deletes rows, backfill or rebuild Gold instead.
    """
    newly_loaded = silver.filter(F.col("data_processamento") >= loaded_since)
    refresh_unit_days(silver, gold, unit_day_keys(newly_loaded), run_time)


def backfill_gold_date(
    spark: SparkSession, silver: str, gold: str, execution_date: str, run_time: datetime
) -> None:
    """Recompute the Gold rows of one UTC event date (`YYYY-MM-DD`), e.g. after a Silver backfill.

    Unit-days on that date with no remaining Silver rows are deleted. Other dates are unchanged.
    """
    day = date.fromisoformat(execution_date)
    silver_df = read_silver(spark, silver).filter(on_utc_date(EVENT_TIME_COL, day))
    table = gold_table(spark, gold).required()
    table.replace_where(
        F.col("data_leitura") == day, build_gold_rows(silver_df, run_time)
    )
    log.info("rebuilt %s in %s", day, gold)


def refresh_unit_days(
    silver: DataFrame, gold: ParquetTable, affected_keys: DataFrame, run_time: datetime
) -> None:
    """Recompute the Gold rows for `affected_keys`, deleting unit-days with no remaining rows."""
    with cached(affected_keys):
        candidates = with_reading_date(
            nullify_empty_state(silver.filter(_affected_days_filter(affected_keys)))
        )
        key_lookup = Lookup.of(affected_keys, *UNIT_DAY_KEY)
        if key_lookup.is_small:
            kpis_df = build_gold_rows(key_lookup.join(candidates, "semi"), run_time)
        else:
            # Aggregate before the shuffle join to avoid shuffling individual events.
            kpis_df = null_safe_join(
                build_gold_rows(candidates, run_time),
                affected_keys,
                UNIT_DAY_KEY,
                "semi",
            )
        gold.replace_keys(affected_keys, kpis_df)


def _affected_days_filter(affected_keys: DataFrame) -> Column:
    """Build an event-time filter that covers the affected days and allows Parquet data skipping."""
    # Use epoch days, because a faulty clock can report a year outside Python's date range.
    distinct_days = (
        affected_keys.select(F.unix_date("data_leitura")).dropna().distinct()
    )
    days = np.sort(distinct_days.toArrow().column(0).to_numpy())
    gaps = np.diff(days)
    gap_indices = np.argsort(-gaps, kind="stable")[: _MAX_TIME_FILTERS - 1]
    predicate = F.isnull(EVENT_TIME_COL)
    for day_range in filter(
        len, np.split(days, np.sort(gap_indices[gaps[gap_indices] > 1]) + 1)
    ):
        predicate |= in_epoch_day_range(
            EVENT_TIME_COL, int(day_range[0]), int(day_range[-1])
        )
    return predicate
