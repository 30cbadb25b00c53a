"""Helpers for starting streaming queries.

Spark replays the last micro-batch after an interruption. Every job is idempotent: it produces the
same tables whether a batch is applied once, twice or retried after a partial write, which gives
exactly-once semantics. State is stored in Parquet tables that each batch reads only in part, so
it does not accumulate on the executors and late data never has to be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hydrolake.session import temporary_settings
from hydrolake.sources.tables import ParquetTable

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Takes a micro-batch and a unique batch key that stays the same when the batch is replayed.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    checkpoint: the job's dedicated checkpoint directory on shared storage; restarts resume from it.
    interval: the trigger interval, such as "1 minute". If unset, the job processes all available
        data and stops.
    shuffle_partitions: the shuffle partition count per micro-batch; defaults to the session's.
    """

    checkpoint: str
    interval: str | None = None
    shuffle_partitions: int | None = None


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query, its output table and an optional transform applied on read."""

    query: StreamingQuery
    table: ParquetTable
    present: Callable[[DataFrame], DataFrame] | None = None

    def wait(self) -> None:
        """Wait for the job to terminate, raising its exception if it failed."""
        self.query.awaitTermination()

    def read(self) -> DataFrame:
        """Return the job's output so far."""
        df = self.table.read()
        return self.present(df) if self.present else df

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its output."""
        self.wait()
        return self.read()


def for_each_batch(
    rows: DataFrame, handle: BatchHandler, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that calls `handle` with every micro-batch."""
    # Streaming disables AQE. The handler runs ordinary batch queries, so restore the session's setting.
    batch_conf = {_AQE_ENABLED_KEY: rows.sparkSession.conf.get(_AQE_ENABLED_KEY)}
    if settings.shuffle_partitions:
        batch_conf["spark.sql.shuffle.partitions"] = str(settings.shuffle_partitions)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint, so include the query id to keep the key unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_settings(batch_df.sparkSession, batch_conf):
            handle(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = rows.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    return writer.option("checkpointLocation", settings.checkpoint).start()
