"""Partition-level reads and statistics for the Silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.schema import EVENT_TIME_COL, SILVER_PARTITION_COLUMNS
from hydrolake.sources.tables import read_silver


def extract_state_month(
    spark: SparkSession, silver: str, state: str, year: int, month: int
) -> DataFrame:
    """Return the rows for one state and month. Partition pruning skips all other files."""
    df = read_silver(spark, silver)
    return df.filter(
        (df.estado == state) & (df.ano == year) & (df.mes == f"{month:02d}")
    )


def partition_inventory(silver: DataFrame) -> DataFrame:
    """Return the row count, event time range and latest load date of each partition."""
    return silver.groupBy(*SILVER_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.min(EVENT_TIME_COL).alias("first_event"),
        F.max(EVENT_TIME_COL).alias("last_event"),
        F.max("data_processamento").alias("last_load"),
    )
