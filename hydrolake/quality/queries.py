"""Data quality audits run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from hydrolake.quality import bronze, layers, schema_drift, silver
from hydrolake.sources.snapshot import Snapshot


def bronze_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw, rejected and unique records per Bronze file and in total."""
    return bronze.file_counts(Snapshot(spark, folder).bronze_lines())


def bronze_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields and JSON types found in Bronze and when each was first and last seen."""
    return schema_drift.discover_fields(Snapshot(spark, folder).bronze_lines())


def bronze_field_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, unparseable and valid values per landing date and field."""
    return bronze.field_validation(Snapshot(spark, folder).bronze_lines())


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize Bronze arrival delays per unit."""
    return bronze.arrival_delays(Snapshot(spark, folder).bronze_lines())


def silver_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, distinct values and range of every Silver column."""
    return silver.column_profile(Snapshot(spark, folder).silver())


def duplicate_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate event ids in Silver and how their rows differ."""
    return silver.repeated_events(Snapshot(spark, folder).silver())


def gold_duplicate_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate events distort the Gold metrics of each unit-day."""
    return silver.duplicate_inflation(Snapshot(spark, folder).silver())


def unit_registry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver locations that do not match the operating unit registry."""
    snapshot = Snapshot(spark, folder)
    return silver.unlisted_places(snapshot.silver(), snapshot.read("operating_units"))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count event ids per date, grouped by the layers that contain them."""
    snapshot = Snapshot(spark, folder)
    return layers.reconcile(
        snapshot.topic(), snapshot.bronze_lines(), snapshot.silver()
    )
