"""Snapshots: the layers of a lakehouse exported as five plain Parquet tables in one folder.

Reports read a snapshot directly. Jobs that write data are run as dry runs: their input layers are
restored unchanged into a scratch lakehouse, so the snapshot itself stays read-only.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake import schema
from hydrolake.functions.clock import utc_month
from hydrolake.sources.bronze import EVENTS_FOLDER, get_events_path
from hydrolake.sources.storage import ScratchFolder, join_path
from hydrolake.sources.streams import stream_parquet
from hydrolake.sources.tables import ParquetTable, silver_table
from hydrolake.sources.zones import BRONZE_ZONE, Lakehouse

TABLE_SCHEMAS = {
    "topic_messages": schema.TOPIC_MESSAGES_SCHEMA,
    "bronze_lines": schema.BRONZE_LINES_SCHEMA,
    "silver_readings": schema.SILVER_SCHEMA,
    "operating_units": schema.OPERATING_UNITS_SCHEMA,
    "risk_model": schema.RISK_MODEL_SCHEMA,
}

# Default run time for dry runs, fixed so that results are reproducible.
DEFAULT_RUN_TIME = datetime(2026, 2, 19, 3, tzinfo=UTC)
DEFAULT_RUN_DATE = DEFAULT_RUN_TIME.date()


class Snapshot:
    """Reads a snapshot's tables and restores them into a scratch lakehouse."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet file or directory."""
        return join_path(self._folder, f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""
        return self._spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def silver(self) -> DataFrame:
        """Read the Silver table."""
        return self.read("silver_readings")

    def bronze_lines(self) -> DataFrame:
        """Read the Bronze lines, repartitioned for parsing if needed."""
        return self._on_all_cores(self.read("bronze_lines"), "bronze_lines")

    def topic(self) -> DataFrame:
        """Read the topic messages, repartitioned for parsing if needed."""
        return self._on_all_cores(self.read("topic_messages"), "topic_messages")

    def live_topic(self) -> DataFrame:
        """Replay the topic messages as a stream, repartitioned for parsing if needed."""
        return self._on_all_cores(self.stream("topic_messages"), "topic_messages")

    def stream(self, table: str) -> DataFrame:
        """Replay a table as a stream."""
        # The file source requires a directory or glob, but a table may be a single file.
        pattern = join_path(self._folder, f"{{{table}.parquet}}")
        return stream_parquet(self._spark, pattern, TABLE_SCHEMAS[table])

    def splits(self, table: str) -> int:
        """Return the number of input partitions in a scan of the table."""
        return self.read(table).rdd.getNumPartitions()

    @cached_property
    def scratch(self) -> ScratchFolder:
        """The dry-run output directory. It is retained because results are read from it later."""
        return ScratchFolder(self._spark, "rehearsal")

    @cached_property
    def lakehouse(self) -> Lakehouse:
        """The scratch lakehouse, empty until layers are restored."""
        return Lakehouse.under(self.scratch.path)

    def restore_silver(self) -> ParquetTable:
        """Write the Silver rows to a partitioned table in the scratch lakehouse."""
        table = silver_table(self._spark, self.lakehouse.silver)
        table.append(self.silver())
        return table

    @contextmanager
    def restored_bronze(self) -> Iterator[str]:
        """Restore Bronze as JSON Lines files partitioned by month and yield the zone path.

        The text files are deleted on exit because they dominate a dry run's disk usage.
        """
        lines = self.read("bronze_lines").select(
            utc_month("landed_at").alias("month"), "raw_line"
        )
        try:
            lines.write.partitionBy("month").text(
                self.scratch.child(BRONZE_ZONE, EVENTS_FOLDER)
            )
            yield self.lakehouse.bronze
        finally:
            self.scratch.discard(BRONZE_ZONE, EVENTS_FOLDER)

    def restore_top_level_files(self) -> str:
        """Restore the top-level files of the events folder and return the zone path.

        A large file may be written as several part files. Each is named with an index followed by
        the URL-encoded original name, including its extension; `original_file_name` reverses this.
        """
        file_name = F.regexp_extract("file_path", rf"\A{EVENTS_FOLDER}/([^/]+)\z", 1)
        lines = self.read("bronze_lines").select(
            F.url_encode(file_name).alias("name"), "raw_line"
        )
        lines.filter("name != ''").write.partitionBy("name").text(
            get_events_path(self.scratch.path)
        )
        for index, part_file in enumerate(
            self.scratch.files(f"{EVENTS_FOLDER}/name=*/part-*")
        ):
            encoded_name = unquote(part_file.split("/")[1].removeprefix("name="))
            self.scratch.rename(part_file, f"{EVENTS_FOLDER}/{index}-{encoded_name}")
        return self.scratch.path

    def _on_all_cores(self, df: DataFrame, table: str) -> DataFrame:
        """Repartition if cores outnumber splits, as JSON parsing costs far more than a shuffle."""
        cores = self._spark.sparkContext.defaultParallelism
        return df.repartition(cores) if self.splits(table) < cores else df


def original_file_name(part_name_col: str) -> Column:
    """Recover the original file name from a part file written by `restore_top_level_files`."""
    return F.url_decode(F.regexp_replace(part_name_col, r"\A\d+-", ""))
