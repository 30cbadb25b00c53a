"""Deduplicate a topic's messages, no matter how late a first delivery or redelivery arrives.

All deliveries of a message are identical, so they share a publish date. Processed IDs are stored in
a ledger partitioned by that date, and each micro-batch is checked only against its own dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hydrolake.functions.clock import utc_date
from hydrolake.operators.joins import prefilter_by_keys
from hydrolake.schema import DATE, STRING, build_schema
from hydrolake.sources import storage
from hydrolake.sources.tables import ParquetTable
from hydrolake.streaming.runner import (
    BatchHandler,
    RunningJob,
    StreamSettings,
    for_each_batch,
)

MESSAGE_KEY = ("message_id", "publish_time")

# Partition by micro-batch so that a replayed batch overwrites its own output.
BATCH_PARTITION_COLUMNS = ("publish_date", "batch")


def with_publish_date(messages: DataFrame) -> DataFrame:
    """Add `publish_date`, the UTC date on which the broker accepted the message."""
    return messages.withColumn("publish_date", utc_date("publish_time"))


def batch_table(df: DataFrame, path: str) -> ParquetTable:
    """Return a table for rows with the schema of `df`, partitioned by `BATCH_PARTITION_COLUMNS`."""
    schema = StructType([*df.schema, *build_schema(publish_date=DATE, batch=STRING)])
    return ParquetTable(df.sparkSession, path, schema, BATCH_PARTITION_COLUMNS)


def for_each_first_delivery(
    messages: DataFrame, handle: BatchHandler, settings: StreamSettings
) -> StreamingQuery:
    """Call `handle` with each micro-batch's new messages, with `BATCH_PARTITION_COLUMNS` added.

    The stream must include the `MESSAGE_KEY` columns. Apply filters and projections first to
    reduce the size of both the shuffle and the ledger.
    """
    ledger_path = storage.join_path(settings.checkpoint, "message_ledger")
    ledger = batch_table(messages.select("message_id"), ledger_path)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        deduplicated_df = with_publish_date(batch_df.dropDuplicates(["message_id"]))
        with storage.cached(
            deduplicated_df.withColumn("batch", F.lit(batch))
        ) as cached_df:
            new_df = (
                _filter_new_messages(cached_df, ledger, batch)
                if ledger.exists()
                else cached_df
            )
            handle(new_df, batch)
            ledger.overwrite_partitions(new_df.select(*ledger.schema.names))

    return for_each_batch(messages, process_batch, settings)


def append_deduplicated_messages(
    messages: DataFrame, path: str, settings: StreamSettings
) -> RunningJob:
    """Append each message in the stream to a table exactly once."""
    table = batch_table(messages, path)

    def write_batch(batch_df: DataFrame, _: str) -> None:
        table.overwrite_partitions(batch_df)

    return RunningJob(for_each_first_delivery(messages, write_batch, settings), table)


def _filter_new_messages(
    messages: DataFrame, ledger: ParquetTable, batch: str
) -> DataFrame:
    spark = messages.sparkSession
    daily_counts = dict(
        messages.groupBy(F.col("publish_date").cast("string")).count().collect()
    )
    partition_paths = (
        storage.join_path(ledger.path, f"publish_date={day}") for day in daily_counts
    )
    existing_paths = [path for path in partition_paths if storage.exists(spark, path)]
    if not existing_paths:
        return messages
    # IDs written by an interrupted attempt of this batch must not count as processed.
    processed_ids_df = (
        ledger.read_files(existing_paths)
        .filter(F.col("batch") != batch)
        .select("message_id")
    )
    candidate_ids_df = prefilter_by_keys(
        processed_ids_df, messages, "message_id", sum(daily_counts.values())
    )
    return messages.join(candidate_ids_df, "message_id", "anti")
