"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_BATCH_BYTES_PER_CORE = 512 * 2**20


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes a backlog in micro-batches sized to the cluster."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read incoming Parquet files, such as subscription deliveries, as a stream."""
    return create_stream_reader(spark).schema(schema).parquet(path)
