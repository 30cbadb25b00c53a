"""Compaction of the small files that daily loads and micro-batches write to Silver.

Every append adds a file to each partition it writes to, and late events land in old partitions, so
without this job the time to list and open files would grow with the age of the table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.sources.tables import ParquetTable, silver_table

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 8 * 2**20


def file_layout(table: ParquetTable) -> DataFrame:
    """Return the row count, file count and total file size of each partition.

    Reads only the Parquet footers, not the column data.
    """
    return (
        table.scan_files("file_name", "file_size")
        .groupBy(*table.partition_by, "file_name", "file_size")
        .count()
        .groupBy(*table.partition_by)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("stored_bytes"),
        )
    )


def compact_silver(spark: SparkSession, silver: str, min_files: int = 2) -> int:
    """Compact Silver partitions with a small average file size and return the number rewritten.

    The data is unchanged. Partitions with fewer than `min_files` files are skipped.
    """
    table = silver_table(spark, silver).required()
    table.finish_rewrite()
    num_files = F.col("file_count")
    num_bytes = F.col("stored_bytes")
    fragmented = file_layout(table).filter(
        (num_files >= min_files) & (num_bytes < num_files * SMALL_FILE_BYTES)
    )
    if partitions := table.partitions_of(fragmented):
        table.rewrite(partitions, table.read().filter(table.in_partitions(partitions)))
    log.info("compacted %d partitions of %s", len(partitions), silver)
    return len(partitions)
