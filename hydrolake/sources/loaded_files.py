"""Ledger of the Bronze files already ingested into a Silver table.

Files are keyed by path and modification time, so late-arriving files with old timestamps are still
picked up, and modified files are reloaded.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.operators.joins import Lookup
from hydrolake.schema import DATE, TIMESTAMP, STRING, build_schema
from hydrolake.sources.bronze import FILE_KEY, list_files, read_files, read_lines
from hydrolake.sources.storage import join_path
from hydrolake.sources.tables import ParquetTable

_LOADED_FILES_SCHEMA = build_schema(
    file_path=STRING, landed_at=TIMESTAMP, run_date=DATE
)
# Maximum number of new files to read by path. Above this, use a full scan with an anti join.
MAX_NAMED_FILES = 200_000


@dataclass(frozen=True)
class LoadedFiles:
    """Ingestion ledger in a hidden Silver subdirectory, so a new table starts with an empty one."""

    table: ParquetTable

    @classmethod
    def of(cls, silver: ParquetTable) -> "LoadedFiles":
        """Return the ledger for a Silver table."""
        path = join_path(silver.path, "_ledgers", "loaded_files")
        return cls(
            ParquetTable(silver.spark, path, _LOADED_FILES_SCHEMA, ("run_date",))
        )

    def new_lines(self, bronze: str) -> DataFrame:
        """Read lines from event files that are not yet in the ledger."""
        spark = self.table.spark
        if not self.table.exists():
            return read_lines(spark, bronze)
        loaded_files = self.table.read().select(*FILE_KEY)
        new_files = list_files(spark, bronze).join(loaded_files, FILE_KEY, "anti")
        paths = [row.file_path for row in new_files.take(MAX_NAMED_FILES + 1)]
        if len(paths) <= MAX_NAMED_FILES:
            return read_files(spark, paths)
        return Lookup.of(loaded_files, *FILE_KEY).join(
            read_lines(spark, bronze), "anti"
        )

    def record(self, files: DataFrame, run_date: date) -> None:
        """Mark files as loaded. Call only after all their events have been written."""
        self.table.append(files.withColumn("run_date", F.lit(run_date)))
