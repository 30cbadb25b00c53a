"""Test harness that feeds a streaming job one input batch at a time."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hydrolake.schema import TOPIC_MESSAGES_SCHEMA
from hydrolake.sources.streams import stream_parquet
from hydrolake.streaming.runner import StreamSettings
from tests.builders import write_parquet


@dataclass
class StreamHarness:
    """A file-based streaming source for tests, plus the paths used by the job that reads it."""

    spark: SparkSession
    root: Path
    schema: StructType = TOPIC_MESSAGES_SCHEMA
    deliveries: int = 0

    def path(self, name: str) -> str:
        return str(self.root / name)

    @property
    def rows(self) -> DataFrame:
        return stream_parquet(self.spark, self.path("feed"), self.schema)

    @property
    def settings(self) -> StreamSettings:
        return StreamSettings(self.path("checkpoint"), shuffle_partitions=2)

    def deliver(self, *rows: dict) -> None:
        self.deliveries += 1
        staging_path = self.root / "feed" / ".unfinished"
        write_parquet(staging_path, list(rows), self.schema)
        staging_path.rename(staging_path.with_name(f"{self.deliveries}.parquet"))

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
        commits_dir = self.root / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()

    def run_in_parts(
        self, rows: list[dict], run_job: Callable[[], DataFrame]
    ) -> DataFrame:
        """Split the rows into three batches and run the job on each, replaying the second."""
        for batch_index in range(3):
            self.deliver(*rows[batch_index::3])
            result = run_job()
            if batch_index == 1:
                self.forget_last_commit()
        return result
