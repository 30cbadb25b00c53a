"""Streaming jobs that incrementally update Silver and Gold.

Both jobs apply the batch logic to every micro-batch. They deduplicate against the IDs already in
Silver, so they hold no streaming state and can take over a table populated by batch loads.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.operators.events import (
    VERSION_ORDER,
    select_storable_events,
    with_event_columns,
)
from hydrolake.plans.silver_load import Intake, load_lines
from hydrolake.plans.silver_repair import planned_merge
from hydrolake.sources.storage import cached
from hydrolake.sources.tables import gold_table, quarantine_table, silver_table
from hydrolake.streaming.runner import RunningJob, StreamSettings, for_each_batch
from hydrolake.streaming.topic import quarantine_messages


def load_silver_continuously(
    lines_df: DataFrame,
    silver_path: str,
    quarantine_path: str,
    settings: StreamSettings,
    run_date: date | None = None,
) -> RunningJob:
    """Stream Bronze lines into Silver, appending each event once however late duplicates arrive.

    Rows are stamped with `run_date`, which defaults to the UTC date at load time.
    """
    silver = silver_table(lines_df.sparkSession, silver_path)
    quarantine = quarantine_table(lines_df.sparkSession, quarantine_path)

    def load_batch(batch_df: DataFrame, _: str) -> None:
        load_lines(batch_df, silver, quarantine, run_date or datetime.now(UTC).date())

    return RunningJob(for_each_batch(lines_df, load_batch, settings), silver)


def maintain_gold(
    topic: DataFrame,
    silver_path: str,
    gold_path: str,
    quarantine_path: str,
    settings: StreamSettings,
) -> RunningJob:
    """Upsert the topic's events into Silver and recompute Gold rows for their old and new keys."""
    spark = topic.sparkSession
    silver = silver_table(spark, silver_path)
    gold = gold_table(spark, gold_path)

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        now = datetime.now(UTC)
        decoded_df = with_event_columns(batch_df, "payload")
        # Only rejected messages still need their payload; clear the rest to keep the cache small.
        with cached(
            decoded_df.withColumn("payload", F.expr("if(is_event, '', payload)"))
        ) as decoded_df:
            quarantine_messages(decoded_df, quarantine_path)
            incoming_df = select_storable_events(decoded_df)
            intake = Intake(incoming_df, raw_events=incoming_df.count())
            with planned_merge(silver, intake, now.date(), VERSION_ORDER) as merge:
                merge.update_gold(gold, now)
                merge.apply()

    return RunningJob(for_each_batch(topic, upsert_batch, settings), gold)
