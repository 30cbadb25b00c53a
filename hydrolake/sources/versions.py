"""Versioned storage for small tables, such as models, with one appended file per version.

Each file is committed atomically, so a failed save leaves the previous version in use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake.schema import LONG, build_schema
from hydrolake.sources import storage
from hydrolake.sources.tables import create_partitioned_writer

# Null in externally written files, which are treated as the oldest version.
VERSION_COL = "saved_version"


def build_versioned_schema(schema: StructType) -> StructType:
    """Return the schema with the version column appended."""
    return StructType([*schema, *build_schema(**{VERSION_COL: LONG})])


def read_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all versions of the table, raising if the path does not exist."""
    return spark.read.schema(build_versioned_schema(schema)).parquet(
        storage.required(spark, path)
    )


def read_latest_version(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the latest version as of the time of the call."""
    versions_df = read_versions(spark, path, schema)
    return versions_df.filter(
        F.col(VERSION_COL).eqNullSafe(_get_max_version(versions_df))
    ).drop(VERSION_COL)


def save_version(df: DataFrame, path: str) -> None:
    """Append the DataFrame as the latest version."""
    spark, version = df.sparkSession, 1
    if storage.exists(spark, path):
        version += _get_max_version(read_versions(spark, path, StructType())) or 0
    versioned_df = df.withColumn(VERSION_COL, F.lit(version).cast(LONG)).coalesce(1)
    create_partitioned_writer(versioned_df, []).mode("append").parquet(path)


def _get_max_version(versions_df: DataFrame) -> int | None:
    return versions_df.agg(F.max(VERSION_COL)).first()[0]
