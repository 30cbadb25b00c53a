"""CLI commands for streaming jobs. Each stops once caught up unless a trigger interval is set."""

from pyspark.sql import DataFrame, SparkSession

from hydrolake.operators.events import decode_events
from hydrolake.risk.model import RiskModel
from hydrolake.schema import TOPIC_MESSAGES_SCHEMA
from hydrolake.sources.bronze import get_quarantine_path, stream_lines
from hydrolake.sources.storage import join_path
from hydrolake.sources.streams import stream_parquet
from hydrolake.streaming import bursts, closing, layers, monitors, risk
from hydrolake.streaming.runner import StreamSettings
from hydrolake.streaming.topic import decode_topic, divert_late_events, land_in_bronze

MONITORS = {
    "daily-kpis": monitors.keep_daily_kpis,
    "closed-days": closing.close_days,
    "alert-summary": monitors.keep_alert_summary,
    "meter-state": monitors.keep_meter_state,
    "sliding-pressure": monitors.keep_sliding_pressure,
    "late-events": divert_late_events,
}


def stream_bronze(
    spark: SparkSession, topic: str, bronze: str, settings: StreamSettings
) -> None:
    """Ingest the topic into Bronze as JSON Lines files."""
    land_in_bronze(
        _read_topic_stream(spark, topic), bronze, settings
    ).awaitTermination()


def stream_silver(
    spark: SparkSession, bronze: str, silver: str, settings: StreamSettings
) -> None:
    """Load Bronze files into Silver as they land."""
    lines = stream_lines(spark, bronze)
    layers.load_silver_continuously(
        lines, silver, get_quarantine_path(bronze), settings
    ).wait()


def stream_gold(
    spark: SparkSession,
    topic: str,
    silver: str,
    gold: str,
    quarantine: str,
    settings: StreamSettings,
) -> None:
    """Incrementally update Silver and Gold from the topic, including corrections."""
    layers.maintain_gold(
        _read_topic_stream(spark, topic), silver, gold, quarantine, settings
    ).wait()


def stream_events(
    spark: SparkSession,
    topic: str,
    output: str,
    quarantine: str,
    settings: StreamSettings,
) -> None:
    """Decode the topic into a flat, typed table."""
    decode_topic(_read_topic_stream(spark, topic), output, quarantine, settings).wait()


def stream_monitor(
    spark: SparkSession, monitor: str, topic: str, output: str, settings: StreamSettings
) -> None:
    """Incrementally update the selected monitoring table from the topic."""
    MONITORS[monitor](_read_topic_stream(spark, topic), output, settings).wait()


def stream_bursts(
    spark: SparkSession, topic: str, output: str, settings: StreamSettings
) -> None:
    """Group the topic's alerts into bursts per unit."""
    events = decode_events(_read_topic_stream(spark, topic), "payload")
    cell_log_path = join_path(settings.checkpoint, "cells")
    bursts.maintain_alert_bursts(events, output, cell_log_path, settings).wait()


def stream_risk(
    spark: SparkSession,
    topic: str,
    model: str,
    output: str,
    settings: StreamSettings,
    model_history: str | None = None,
) -> None:
    """Score the topic's events for leak risk."""
    messages = _read_topic_stream(spark, topic)
    deployed_model = RiskModel.load(spark, model)
    if model_history:
        risk.score_and_adapt(
            messages, deployed_model, output, model_history, settings
        ).wait()
    else:
        risk.score_topic(messages, deployed_model, output, settings).wait()


def _read_topic_stream(spark: SparkSession, topic: str) -> DataFrame:
    return stream_parquet(spark, topic, TOPIC_MESSAGES_SCHEMA)
