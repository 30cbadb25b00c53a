"""Streaming jobs run on a replayed snapshot. Each returns its table after consuming all input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.operators.events import deduplicate_events, nullify_empty_state
from hydrolake.plans.dashboards import snapshot_totals, unit_totals
from hydrolake.plans.gold import rebuild_gold
from hydrolake.plans.silver_repair import merge_corrections
from hydrolake.plans.views import publish_views
from hydrolake.risk.model import RiskModel
from hydrolake.schema import DATE, STRING, build_schema
from hydrolake.session import resolve_task_count
from hydrolake.sources.bronze import get_events_path, get_quarantine_path, stream_lines
from hydrolake.sources.frames import create_empty_df
from hydrolake.sources.snapshot import DEFAULT_RUN_DATE, DEFAULT_RUN_TIME, Snapshot
from hydrolake.sources.tables import gold_table, silver_table
from hydrolake.streaming import bursts, closing, layers, monitors, risk, topic
from hydrolake.streaming.deliveries import BATCH_PARTITION_COLUMNS
from hydrolake.streaming.runner import StreamSettings


class Replay(Snapshot):
    """A snapshot with the scratch paths needed to run one streaming job."""

    @property
    def output(self) -> str:
        return self.scratch.child("output")

    @property
    def quarantine(self) -> str:
        return get_quarantine_path(self.lakehouse.bronze)

    @property
    def settings(self) -> StreamSettings:
        """Stream settings with shuffle partitions sized to the core count and data volume."""
        num_partitions = resolve_task_count(self._spark, self.splits("topic_messages"))
        return StreamSettings(
            self.scratch.child("checkpoint"), shuffle_partitions=num_partitions
        )


def topic_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic into Bronze and return the raw lines with their publish date."""
    replay = Replay(spark, folder)
    messages = replay.stream("topic_messages")
    bronze_path = replay.lakehouse.bronze
    topic.land_in_bronze(messages, bronze_path, replay.settings).awaitTermination()
    output_schema = build_schema(publish_date=DATE, raw_line=STRING)
    lines = spark.read.text(get_events_path(bronze_path)).withColumnRenamed(
        "value", "raw_line"
    )
    if "publish_date" not in lines.columns:
        return create_empty_df(spark, output_schema)
    return lines.select(F.col("publish_date").cast("date"), "raw_line")


def stream_topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the topic's event messages into a flat, typed table."""
    replay = Replay(spark, folder)
    messages = replay.stream("topic_messages")
    job = topic.decode_topic(
        messages, replay.output, replay.quarantine, replay.settings
    )
    return job.result().drop(*BATCH_PARTITION_COLUMNS)


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that are too late for the live metrics or have no valid event time."""
    replay = Replay(spark, folder)
    job = topic.divert_late_events(replay.live_topic(), replay.output, replay.settings)
    return job.result().drop(*BATCH_PARTITION_COLUMNS)


def stream_bronze_to_silver(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Stream the Bronze files into Silver and return the resulting table."""
    replay = Replay(spark, folder)
    with replay.restored_bronze() as bronze_path:
        lines = stream_lines(spark, bronze_path)
        job = layers.load_silver_continuously(
            lines, replay.lakehouse.silver, replay.quarantine, replay.settings, run_date
        )
        return job.result()


def stream_topic_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold from the latest version of each event on the topic."""
    replay = Replay(spark, folder)
    lakehouse = replay.lakehouse
    job = layers.maintain_gold(
        replay.live_topic(),
        lakehouse.silver,
        lakehouse.gold,
        replay.quarantine,
        replay.settings,
    )
    return job.result().drop("data_processamento_gold")


def dashboards_stay_current(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the views once and return their totals after each load.

    The loads are the initial Silver data (1), the Bronze corrections (2) and the topic (3).
    """
    replay = Replay(spark, folder)
    silver = silver_table(spark, replay.lakehouse.silver)
    gold = gold_table(spark, replay.lakehouse.gold)
    silver.append(deduplicate_events(nullify_empty_state(replay.silver())))
    rebuild_gold(spark, silver.path, gold.path, DEFAULT_RUN_TIME)
    silver.register()
    gold.register()
    publish_views(spark)
    initial_totals = snapshot_totals(1, unit_totals(spark))

    with replay.restored_bronze() as bronze_path:
        merge_corrections(
            spark,
            bronze_path,
            silver.path,
            DEFAULT_RUN_DATE,
            gold=gold.path,
            break_ties=True,
        )
    corrected_totals = snapshot_totals(2, unit_totals(spark))

    quarantine_path = replay.scratch.child("rejected_messages")
    layers.maintain_gold(
        replay.live_topic(), silver.path, gold.path, quarantine_path, replay.settings
    ).wait()
    return initial_totals.union(corrected_totals).union(
        snapshot_totals(3, unit_totals(spark))
    )


def stream_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live daily KPIs per unit."""
    replay = Replay(spark, folder)
    return monitors.keep_daily_kpis(
        replay.live_topic(), replay.output, replay.settings
    ).result()


def stream_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the finalized daily KPIs per unit for closed days."""
    replay = Replay(spark, folder)
    return closing.close_days(
        replay.live_topic(), replay.output, replay.settings
    ).result()


def stream_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live alert summary per unit, city and status."""
    replay = Replay(spark, folder)
    job = monitors.keep_alert_summary(
        replay.live_topic(), replay.output, replay.settings
    )
    return job.result().drop("bucket")


def stream_meter_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status, flow and pressure for each meter."""
    replay = Replay(spark, folder)
    job = monitors.keep_meter_state(replay.live_topic(), replay.output, replay.settings)
    return job.result().drop("bucket")


def stream_sliding_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Return pressure metrics per unit over sliding one-hour windows."""
    replay = Replay(spark, folder)
    job = monitors.keep_sliding_pressure(
        replay.live_topic(), replay.output, replay.settings
    )
    return job.result().drop("window_date")


def stream_alert_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert bursts per unit in the stream of Silver readings."""
    replay = Replay(spark, folder)
    readings = replay.stream("silver_readings")
    cell_log_path = replay.scratch.child("cells")
    job = bursts.maintain_alert_bursts(
        readings, replay.output, cell_log_path, replay.settings
    )
    return job.result().drop("start_date")


def stream_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each event message with the deployed model."""
    replay = Replay(spark, folder)
    deployed_model = RiskModel.load(spark, replay.path("risk_model"))
    job = risk.score_topic(
        replay.live_topic(), deployed_model, replay.output, replay.settings
    )
    return job.result().drop("publish_time", *BATCH_PARTITION_COLUMNS)


def stream_model_update(spark: SparkSession, folder: str) -> DataFrame:
    """Score each event message with the adaptive model version in effect at that point."""
    replay = Replay(spark, folder)
    deployed_model = RiskModel.load(spark, replay.path("risk_model"))
    history_path = replay.scratch.child("models")
    job = risk.score_and_adapt(
        replay.live_topic(),
        deployed_model,
        replay.output,
        history_path,
        replay.settings,
    )
    return job.result().drop(*BATCH_PARTITION_COLUMNS)
