"""Detect schema drift by profiling the fields and JSON types in device payloads."""

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.schema import (
    JSON_READINGS,
    JSON_TIME,
    LONG,
    READING_COLUMNS,
    STRING,
    STRING_FIELDS,
    build_schema,
)

DECLARED_PATHS = (
    *STRING_FIELDS,
    JSON_TIME,
    JSON_READINGS,
    *(f"{JSON_READINGS}.{name}" for name in READING_COLUMNS),
)

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
    RecursionError: "too_deep",
}
_FIELD_STATS_SCHEMA = build_schema(
    field_path=STRING, json_type=STRING, lines=LONG, first=LONG, last=LONG
)


def discover_fields(lines: DataFrame) -> DataFrame:
    """Return the line count and the first and last landing time of each field path and JSON type.

    Nested objects are traversed to any depth; arrays are not. Spark has no built-in function for
    this traversal, and its variant type is several times slower than Python here. Each task
    therefore pre-aggregates its Arrow batches, and Spark merges the results by path and type.

    Lines nested beyond Python's recursion limit are counted under an empty path as `too_deep`.
    """
    return (
        lines.select("raw_line", F.unix_micros("landed_at").alias("landed"))
        .mapInPandas(_make_field_counter(), _FIELD_STATS_SCHEMA)
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            F.timestamp_micros(F.min("first")).alias("first_landed"),
            F.timestamp_micros(F.max("last")).alias("last_landed"),
        )
        .withColumn("declared", F.col("field_path").isin(*DECLARED_PATHS))
    )


def _make_field_counter() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the `mapInPandas` function as a closure so executors do not need this package."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def infer_schema(
        line: str, decoder: json.JSONDecoder
    ) -> frozenset[tuple[str, type]]:
        try:
            queue = [("", decoder.decode(line))]
        except ValueError:
            return frozenset()
        except RecursionError:
            return frozenset(
                [("", RecursionError)] if line.lstrip().startswith("{") else []
            )
        fields = []
        for prefix, node in queue:
            for name, value in node.items() if type(node) is dict else ():
                fields.append((prefix + name, type(value)))
                if type(value) is dict:
                    queue.append((f"{prefix}{name}.", value))
        return frozenset(fields)

    def count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
        for batch in batches:
            schema_to_id = {}
            line_schemas = (infer_schema(line, decoder) for line in batch.raw_line)
            schema_ids = [
                schema_to_id.setdefault(schema, len(schema_to_id))
                for schema in line_schemas
            ]
            schema_stats = batch.landed.groupby(pd.Index(schema_ids)).agg(
                ["size", "min", "max"]
            )
            rows = (
                (
                    path.encode(errors="replace").decode(),
                    _JSON_TYPES[value_type],
                    *stats,
                )
                for schema, stats in zip(
                    schema_to_id, schema_stats.itertuples(index=False)
                )
                for path, value_type in schema
            )
            yield pd.DataFrame(rows, columns=_FIELD_STATS_SCHEMA.names)

    return count_fields
