"""Telemetry topic jobs: Bronze ingestion, decoding and late-event routing.

A topic is any streaming DataFrame with `message_id`, `publish_time` and `payload` columns in which
redeliveries of a message are identical. The jobs are independent of the broker connector.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hydrolake.functions.clock import DAY, to_micros, micros_between, seconds_between
from hydrolake.functions.decoding import reject_reason
from hydrolake.operators.events import decode_events, with_event_columns
from hydrolake.schema import (
    DATE,
    EVENT_TIME_COL,
    STRING,
    TOPIC_MESSAGES_SCHEMA,
    build_schema,
)
from hydrolake.sources.bronze import get_events_path
from hydrolake.sources.storage import cached
from hydrolake.sources.tables import (
    ParquetTable,
    create_partitioned_writer,
    rebalance_partitions,
)
from hydrolake.streaming.deliveries import (
    BATCH_PARTITION_COLUMNS,
    MESSAGE_KEY,
    append_deduplicated_messages,
    batch_table,
    for_each_first_delivery,
    with_publish_date,
)
from hydrolake.streaming.runner import RunningJob, StreamSettings

# Events published more than this long after their event time are excluded from the live metrics.
ALLOWED_LATENESS = DAY

_REJECTED_MESSAGES_SCHEMA = StructType(
    [*TOPIC_MESSAGES_SCHEMA, *build_schema(reason=STRING, publish_date=DATE)]
)


def is_on_time(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether an event was published within the allowed lateness (null if no event time).

    This compares two timestamps on the same message, so unlike a watermark it does not depend on
    delivery order, and a meter whose clock runs ahead cannot make other events late.
    """
    return micros_between(EVENT_TIME_COL, "publish_time") <= to_micros(allowed_lateness)


def quarantine_messages(decoded_df: DataFrame, path: str) -> None:
    """Quarantine messages whose `is_event` flag is false, deduplicated by message id."""
    rejected_df = (
        decoded_df.filter("NOT is_event")
        .select(*TOPIC_MESSAGES_SCHEMA.names)
        .distinct()
    )
    table = ParquetTable(
        decoded_df.sparkSession, path, _REJECTED_MESSAGES_SCHEMA, ("publish_date",)
    )
    quarantine_df = with_publish_date(rejected_df).withColumn(
        "reason", reject_reason(F.col("payload"))
    )
    table.append_missing(quarantine_df, ["message_id"])


def land_in_bronze(
    topic: DataFrame, bronze_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Write every message, valid or not, to Bronze as one line, partitioned by publish date."""

    def write_batch(batch_df: DataFrame, _: str) -> None:
        raw_line = F.regexp_replace("payload", "[\r\n]", " ").alias("raw_line")
        lines = batch_df.select(*BATCH_PARTITION_COLUMNS, raw_line)
        (
            create_partitioned_writer(
                rebalance_partitions(lines, BATCH_PARTITION_COLUMNS),
                BATCH_PARTITION_COLUMNS,
            )
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .text(get_events_path(bronze_path))
        )

    return for_each_first_delivery(topic, write_batch, settings)


def decode_topic(
    topic: DataFrame, path: str, quarantine_path: str, settings: StreamSettings
) -> RunningJob:
    """Append event messages to a flat, typed table and quarantine all other messages."""
    table = batch_table(decode_events(topic, "payload").drop("payload"), path)

    def write_batch(batch_df: DataFrame, _: str) -> None:
        with cached(with_event_columns(batch_df, "payload")) as decoded_df:
            table.overwrite_partitions(decoded_df.filter("is_event"))
            quarantine_messages(decoded_df, quarantine_path)

    return RunningJob(for_each_first_delivery(topic, write_batch, settings), table)


def divert_late_events(
    topic: DataFrame, path: str, settings: StreamSettings
) -> RunningJob:
    """Append events that are late or have no event time to a side table for batch repair."""
    excluded_events = (
        decode_events(topic, "payload", ["event_id", EVENT_TIME_COL])
        .filter(~is_on_time().eqNullSafe(True))
        .select(
            *MESSAGE_KEY,
            "event_id",
            EVENT_TIME_COL,
            F.when(F.isnull(EVENT_TIME_COL), "no_time")
            .otherwise("late")
            .alias("reason"),
            seconds_between(EVENT_TIME_COL, "publish_time").alias("delay_seconds"),
            "payload",
        )
    )
    return append_deduplicated_messages(excluded_events, path, settings)
