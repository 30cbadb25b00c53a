"""Build small DataFrames and SQL literals, and count rows without an extra Spark job."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. model centers) via Arrow, avoiding a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


def string_literal_sql(text: str | None) -> str:
    """Return an escaped SQL string literal, for clauses that don't support parameter markers."""
    if text is None:
        return "NULL"
    escaped = (f"\\u{ord(char):04x}" if char in "\\'${}" else char for char in text)
    return f"'{''.join(escaped)}'"


class RowCounter:
    """Counts rows at one point in a query plan during a write, using an `Observation`."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return `df` with a row count metric that is collected by its first action."""
        return df.observe(self._observation, F.count("*").alias("rows"))

    @property
    def rows(self) -> int:
        """The row count, available once the action finishes. May be 0 if nothing was written."""
        try:
            return self._observation.get.get("rows", 0)
        except Py4JJavaError as error:
            # AQE prunes empty plans along with their observed metrics. The resulting empty
            # metrics row only fails when it is converted to a Python row.
            if "toPyRow" not in error.errmsg:
                raise
            return 0
