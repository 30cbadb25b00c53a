"""External tables and persistent views in the session's current database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hydrolake.sources import storage
from hydrolake.sources.frames import string_literal_sql

SILVER_TABLE = "telemetry_silver"
GOLD_TABLE = "telemetry_gold_summary"
MODEL_TABLE = "telemetry_risk_models"

_FOLDER_PROPERTY = "hydrolake.folder"


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create or replace an external Parquet table without copying or deleting data files."""
    _drop_table_or_view(spark, name)
    location = string_literal_sql(storage.qualify_path(spark, path))
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {location} TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {location})"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def is_registered(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether `name` is registered as an external table at `path`."""
    if not spark.catalog.tableExists(name):
        return False
    properties = spark.sql(
        f"SHOW TBLPROPERTIES {name} ('{_FOLDER_PROPERTY}')"
    ).collect()
    return [row.value for row in properties] == [storage.qualify_path(spark, path)]


def replace_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a persistent view that dashboards can query after the job ends."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def _drop_table_or_view(spark: SparkSession, name: str) -> None:
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table; replacing it would delete its files"
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
