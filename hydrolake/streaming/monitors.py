"""Live monitoring tables: streaming aggregations of the topic, maintained in Parquet.

Each message is counted once and out-of-order messages are never dropped, so the results do not
depend on delivery order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.clock import utc_date
from hydrolake.functions.figures import Figure
from hydrolake.functions.readings import is_alert
from hydrolake.operators.events import decode_events
from hydrolake.plans.gold import KPI_FIGURES, KPI_INPUTS, with_reading_date
from hydrolake.plans.views import ALERT_SUMMARY_METRICS, ALERT_SUMMARY_KEYS
from hydrolake.schema import (
    EVENT_TIME_COL,
    FLOW_COL,
    METER_COL,
    PRESSURE_COL,
    STATUS_COL,
    UNIT_COL,
    UNIT_DAY_KEY,
)
from hydrolake.sources.tables import ParquetTable
from hydrolake.streaming.deliveries import MESSAGE_KEY, for_each_first_delivery
from hydrolake.streaming.live_tables import LiveFigures, append_to_log
from hydrolake.streaming.runner import RunningJob, StreamSettings
from hydrolake.streaming.topic import is_on_time

_ALERT_SUMMARY_BUCKETS = 4
_METER_STATE_COLUMNS = (UNIT_COL, STATUS_COL, FLOW_COL, PRESSURE_COL)
_PRESSURE_METRICS = {
    "reading_count": Figure.of("count", "*"),
    "min_pressao_psi": Figure.of("min", PRESSURE_COL),
    "avg_pressao_psi": Figure(
        [("sum", PRESSURE_COL), ("count", "*")], "{} / {}".format
    ),
    "max_pressao_psi": Figure.of("max", PRESSURE_COL),
}


def keep_daily_kpis(
    topic: DataFrame, path: str, settings: StreamSettings
) -> RunningJob:
    """Maintain the Gold daily KPIs per unit for events published on time."""
    events = _select_events(topic, is_on_time(), KPI_INPUTS)
    return _maintain_metrics(
        events, with_reading_date, UNIT_DAY_KEY, KPI_FIGURES, path, settings
    )


def keep_alert_summary(
    topic: DataFrame, path: str, settings: StreamSettings
) -> RunningJob:
    """Maintain the alert summary per unit, city and status, including late alerts."""

    def with_bucket(alerts: DataFrame) -> DataFrame:
        return alerts.withColumn(
            "bucket", F.pmod(F.hash(UNIT_COL), F.lit(_ALERT_SUMMARY_BUCKETS))
        )

    events = _select_events(
        topic, is_alert(), [*ALERT_SUMMARY_KEYS, EVENT_TIME_COL, FLOW_COL, PRESSURE_COL]
    )
    group_keys = [*ALERT_SUMMARY_KEYS, "bucket"]
    return _maintain_metrics(
        events, with_bucket, group_keys, ALERT_SUMMARY_METRICS, path, settings
    )


def keep_sliding_pressure(
    topic: DataFrame, path: str, settings: StreamSettings
) -> RunningJob:
    """Maintain pressure metrics per unit over one-hour windows that slide every 15 minutes."""

    def with_sliding_windows(readings: DataFrame) -> DataFrame:
        window_start = F.window(EVENT_TIME_COL, "1 hour", "15 minutes")["start"]
        windowed_df = readings.select(
            UNIT_COL, PRESSURE_COL, window_start.alias("window_start")
        )
        return windowed_df.withColumn("window_date", utc_date("window_start"))

    is_valid = is_on_time() & F.isnotnull(UNIT_COL) & F.isnotnull(PRESSURE_COL)
    events = _select_events(topic, is_valid, [UNIT_COL, EVENT_TIME_COL, PRESSURE_COL])
    group_keys = [UNIT_COL, "window_start", "window_date"]
    return _maintain_metrics(
        events, with_sliding_windows, group_keys, _PRESSURE_METRICS, path, settings
    )


def keep_meter_state(
    topic: DataFrame, path: str, settings: StreamSettings
) -> RunningJob:
    """Maintain each meter's latest event (by event time), message count and last alert time.

    There are too many meters to rewrite the whole table on every batch. Instead, each batch appends
    one row per updated meter, and `meter_state` merges the rows on read.
    """
    has_meter_and_time = F.isnotnull(METER_COL) & F.isnotnull(EVENT_TIME_COL)
    updates = _select_events(
        topic, has_meter_and_time, [METER_COL, EVENT_TIME_COL, *_METER_STATE_COLUMNS]
    ).withColumns(
        {
            "last_seen": F.col(EVENT_TIME_COL),
            "message_count": F.lit(1),
            "last_alert_at": F.when(is_alert(), F.col(EVENT_TIME_COL)),
        }
    )
    schema = _aggregate_meter_state(updates).withColumn("batch", F.lit("")).schema
    state_log = ParquetTable(topic.sparkSession, path, schema, ["batch"])

    def upsert(batch_df: DataFrame, batch_key: str) -> None:
        append_to_log(
            state_log,
            _aggregate_meter_state(batch_df),
            batch_key,
            reduce=_aggregate_meter_state,
        )

    return RunningJob(
        for_each_first_delivery(updates, upsert, settings), state_log, meter_state
    )


def meter_state(rows: DataFrame) -> DataFrame:
    """Merge the rows written by `keep_meter_state` into one row per meter."""
    return _aggregate_meter_state(rows).drop("message_id")


def _aggregate_meter_state(updates: DataFrame) -> DataFrame:
    fields = ["last_seen", "message_id", *_METER_STATE_COLUMNS]
    latest = F.max(F.struct(*fields))
    return updates.groupBy(METER_COL).agg(
        *(latest[name].alias(name) for name in fields),
        F.sum("message_count").alias("message_count"),
        F.max("last_alert_at").alias("last_alert_at"),
    )


def _select_events(
    topic: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Decode `columns`, filter on them with `condition` and return them with the message key."""
    return (
        decode_events(topic, "payload", columns)
        .filter(condition)
        .select(*MESSAGE_KEY, *columns)
    )


def _maintain_metrics(
    events: DataFrame,
    with_keys: Callable[[DataFrame], DataFrame],
    group_keys: Sequence[str],
    metrics: Mapping[str, Figure],
    path: str,
    settings: StreamSettings,
) -> RunningJob:
    """Maintain the metrics for each group in a table partitioned by the last grouping key."""
    live_metrics = LiveFigures.over(
        with_keys(events), group_keys, metrics, path, partition=group_keys[-1]
    )

    def update_metrics(batch_df: DataFrame, batch_key: str) -> None:
        live_metrics.add(with_keys(batch_df), batch_key)

    return RunningJob(
        for_each_first_delivery(events, update_metrics, settings),
        live_metrics.table,
        live_metrics.present,
    )
