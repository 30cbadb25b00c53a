"""Spark session setup. Jobs produce the same results in an externally created session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution (AQE) sizes output files and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scheduled jobs don't need the Spark UI; the event log has the same information.
    "spark.ui.enabled": "false",
    # Each job runs in its own application, so isolation is unnecessary. Per-session class loaders
    # slow down compilation of generated classes and force recompilation for each stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # Micro-batches rerun the same queries, which can exceed the default of 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings; `spark-submit` sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def resolve_task_count(spark: SparkSession, requested_tasks: int) -> int:
    """Return the requested task count, raised to at least min(cores, shuffle partitions)."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        requested_tasks, min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings that can only be set on the session, and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
