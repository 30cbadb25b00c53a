"""Partitioned Parquet tables that support appends and rewrites without risking data loss."""

import hashlib
import json
import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake import schema
from hydrolake.operators.joins import null_safe_join, salted_join
from hydrolake.session import temporary_settings
from hydrolake.sources import catalog, storage
from hydrolake.sources.frames import create_empty_df, string_literal_sql

# Marker file in the table directory that points to the staged data while a rewrite is committing.
_PENDING_REWRITE = "_pending_rewrite"

# A partition value too long for a directory name is replaced by this prefix plus its hash. The
# original value is stored in an extra column in the data files.
_HASH_SEPARATOR = "~"
_MAX_PARTITION_VALUE_BYTES = 64
_FULL_PARTITION_VALUE_COL = "full_partition_value"

# Spark includes the same UUID in the name of every file produced by a write.
_WRITE_ID_PATTERN = r"^part-\d+-(\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}).*"

PARQUET_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # IDs and timestamps are high-cardinality, so each file would build a dictionary and discard it.
    "parquet.enable.dictionary#event_id": "false",
    f"parquet.enable.dictionary#{schema.EVENT_TIME_COL}": "false",
}
# Each task writes to only a few partitions, so keeping one file open per partition avoids a sort.
_WRITE_SETTINGS = PARQUET_SETTINGS | {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with a fixed schema, partitioned by at least one column.

    Concurrent writers are not supported. Partitions are identified by their JSON-encoded values,
    as returned by `partitions_of`.

    name: catalog table name. Once the table is registered, every write updates the catalog.
    sort_by: columns to sort by within each file, enabling row group skipping.
    free_text: the first partition column, if it holds strings of unbounded length.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    name: str | None = None
    sort_by: Sequence[str] = ()
    free_text: str | None = None

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def required(self) -> "ParquetTable":
        """Return this table, raising if it is missing so a wrong path is not read as empty."""
        storage.required(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet.

        The explicit schema prevents partition type inference, so month `01` does not become 1.
        Partitions of an interrupted rewrite are read from staging to avoid partial results.
        """
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        df = self.scan_files()
        if pending := self._pending_rewrite():
            unaffected_df = df.filter(~self.in_partitions(pending["partitions"]))
            return unaffected_df.unionByName(self._staged(pending["staged"]))
        return df

    def files(self) -> set[str]:
        """Return the data file paths. For large tables, `writes` returns a smaller set."""
        return {unquote(uri) for uri in self.read().inputFiles()}

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read a subset of the table's files."""
        return (
            self.scan_files(files=files)
            if files
            else create_empty_df(self.spark, self.schema)
        )

    def writes(self) -> set[str]:
        """Return the distinct write IDs of the table's files without opening them."""
        if not self.exists():
            return set()
        files = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        write_ids_df = files.select(_extract_write_id("_metadata.file_name")).distinct()
        return {write_id for (write_id,) in write_ids_df.collect()}

    def read_added(self, previous_write_ids: Collection[str]) -> DataFrame:
        """Read rows appended since `previous_write_ids`, without opening those writes' files."""
        is_previous_write = _extract_write_id("file_name").isin(
            sorted(previous_write_ids)
        )
        return self.scan_files("file_name").filter(~is_previous_write).drop("file_name")

    def scan_files(
        self, *metadata_fields: str, files: Collection[str] = ()
    ) -> DataFrame:
        """Scan the table's current files, or only `files`, adding the given `_metadata` fields."""
        storage_schema = StructType(
            [
                *self.schema,
                *schema.build_schema(**{_FULL_PARTITION_VALUE_COL: schema.STRING}),
            ]
        )
        reader = self.spark.read.schema(storage_schema).option("basePath", self.path)
        df = reader.parquet(*sorted(files or [self.path]))
        columns = [
            *self.schema.names,
            *(f"_metadata.{field}" for field in metadata_fields),
        ]
        column = self.free_text
        if not (
            column
            and storage.has_child_with_prefix(
                self.spark, self.path, f"{column}={_HASH_SEPARATOR}"
            )
        ):
            return df.selectExpr(*columns)
        # Read unhashed partitions in a separate union branch to preserve partition pruning.
        is_hashed = F.col(column).startswith(_HASH_SEPARATOR)
        restored_columns = [
            f"{_FULL_PARTITION_VALUE_COL} AS {name}" if name == column else name
            for name in columns
        ]
        unhashed_df = df.filter(~is_hashed.eqNullSafe(True)).selectExpr(*columns)
        return unhashed_df.union(df.filter(is_hashed).selectExpr(*restored_columns))

    def register(self) -> None:
        """Register the directory in the catalog as an external table, without copying files."""
        self.finish_rewrite()
        catalog.register_external_table(
            self.spark, self.name, self.path, self.schema, self.partition_by
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partitions in `df`, collecting only one short name per partition."""
        partition_values_df = df.select(*self.partition_by).distinct()
        return {
            name
            for (name,) in partition_values_df.select(self._partition_name()).collect()
        }

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Build a predicate that selects these partitions and lets Spark prune the rest."""
        return self._partition_name().isin(sorted(partitions))

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self.finish_rewrite()
        self._write(self._arranged(df), "append")
        self._update_catalog()

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append the rows whose `keys` do not already exist in their partition."""
        if self.exists():
            existing_df = self.read().filter(self.in_partitions(self.partitions_of(df)))
            df = salted_join(df, existing_df.select(*keys).distinct(), keys, "anti")
        self.append(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Old rows remain readable until all new rows are written."""
        if self.exists():
            self.rewrite(self.partitions_of(self.read()), df)
        else:
            self.append(df)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must not be derived from this table."""
        self.finish_rewrite()
        self._write(self._arranged(df), "overwrite", partitionOverwriteMode="dynamic")
        self._update_catalog()

    def rewrite(
        self,
        partitions: Collection[str],
        df: DataFrame,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Replace `partitions`, plus any present in `df`, with rows derived from this table.

        `retained_df` holds additional rows taken directly from a filtered scan of those partitions.
        They are still grouped by source file, so they are copied without a shuffle.

        Spark replaces partitions one at a time, so an interruption could lose data. The rows are
        therefore staged in the checkpoint directory first and a marker file is written. From then
        on, `read` returns the new data and the next writer completes any interrupted commit.
        """
        self.finish_rewrite()
        df = self._arranged(df.select(*self.schema.names))
        staging_dir = storage.ScratchFolder(self.spark, "rewrite")
        with temporary_settings(df.sparkSession, PARQUET_SETTINGS):
            staged_df = staging_dir.store(
                df if retained_df is None else df.unionByName(retained_df)
            )
        staged_partitions = self.partitions_of(staged_df)
        pending = {
            "staged": staging_dir.path,
            "partitions": sorted({*partitions, *staged_partitions}),
            "emptied": sorted({*partitions} - staged_partitions),
        }
        storage.write_text(self.spark, self._marker, json.dumps(pending))
        self.finish_rewrite()
        staging_dir.discard()

    def finish_rewrite(self) -> None:
        """Commit the staged data of a pending rewrite, if there is one."""
        if pending := self._pending_rewrite():
            staged_df = self._staged(pending["staged"])
            self._write(staged_df, "overwrite", partitionOverwriteMode="dynamic")
            for partition in pending["emptied"]:
                self._overwrite_with_nothing(json.loads(partition))
            self._update_catalog()
            storage.write_text(self.spark, self._marker, "")

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete existing rows that match `keys_df` on all of its columns and insert `df`.

        `keys_df` must include the partition columns and the key of every new row. Only the
        partitions it references are read and rewritten.
        """
        if not self.exists():
            self.append(df)
        elif partitions := self.partitions_of(keys_df):
            existing_df = self.read().filter(self.in_partitions(partitions))
            retained_df = null_safe_join(existing_df, keys_df, keys_df.columns, "anti")
            self.rewrite(partitions, retained_df.unionByName(df))

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace existing rows matching `condition` with `df`.

        Only partitions with deleted or inserted rows are rewritten.
        """
        with storage.materialized(df.select(*self.schema.names)) as df:
            existing_df = self.read()
            partitions = self.partitions_of(
                existing_df.filter(condition).unionByName(df)
            )
            retained_df = existing_df.filter(
                self.in_partitions(partitions) & ~condition.eqNullSafe(True)
            )
            self.rewrite(partitions, df, retained_df)

    @property
    def _marker(self) -> str:
        return storage.join_path(self.path, _PENDING_REWRITE)

    def _pending_rewrite(self) -> dict | None:
        try:
            return json.loads(storage.read_text(self.spark, self._marker))
        except json.JSONDecodeError:
            # The marker is empty, or its write was interrupted before any partition was modified.
            return None

    def _update_catalog(self) -> None:
        if self.name and catalog.is_registered(self.spark, self.name, self.path):
            self.spark.catalog.recoverPartitions(self.name)

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = rebalance_partitions(df, self.partition_by)
        if self.sort_by:
            # The writer already splits rows by partition. Most rows in a task share a partition,
            # so sorting by partition columns first would force full-row comparisons.
            df = df.sortWithinPartitions(*self.sort_by)
        return df

    def _staged(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(path)
            .selectExpr(*self.schema.names)
        )

    def _partition_name(self) -> Column:
        values_sql = ", ".join(
            f"nullif(string({name}), '')" for name in self.partition_by
        )
        return F.expr(f"to_json(array({values_sql}))")

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df = df.selectExpr(*self.schema.names)
        if column := self.free_text:
            is_too_long = F.octet_length(column) > _MAX_PARTITION_VALUE_BYTES
            full_value = F.when(
                is_too_long | F.col(column).startswith(_HASH_SEPARATOR), F.col(column)
            )
            partition_value = F.coalesce(
                F.concat(F.lit(_HASH_SEPARATOR), F.sha2(full_value, 256)), column
            )
            df = df.withColumns(
                {column: partition_value, _FULL_PARTITION_VALUE_COL: full_value}
            )
        writer = create_partitioned_writer(df, self.partition_by)
        with temporary_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.mode(mode).options(**options).parquet(self.path)

    def _overwrite_with_nothing(self, values: Sequence[str | None]) -> None:
        """Truncate one partition, since dynamic overwrite skips partitions with no new rows."""
        if self.free_text and values[0]:
            values = [_encode_partition_value(values[0]), *values[1:]]
        partition_spec = ", ".join(
            f"{name} = {string_literal_sql(value)}"
            for name, value in zip(self.partition_by, values)
        )
        # A PARTITION clause allows nulls only for string columns. Directory names are strings anyway.
        string_schema = schema.build_schema(
            **dict.fromkeys(["nothing", *self.partition_by], schema.STRING)
        )
        view_name = f"emptied_{secrets.token_hex(8)}"
        self.spark.read.schema(string_schema).parquet(self.path).createTempView(
            view_name
        )
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view_name} PARTITION ({partition_spec}) SELECT '' LIMIT 0"
            )
        finally:
            self.spark.catalog.dropTempView(view_name)


def _extract_write_id(file_name_col: str) -> Column:
    """Extract the write UUID, falling back to the full name for files not named by Spark."""
    return F.regexp_replace(file_name_col, _WRITE_ID_PATTERN, "$1")


def _encode_partition_value(value: str) -> str:
    if len(value.encode()) > _MAX_PARTITION_VALUE_BYTES or value.startswith(
        _HASH_SEPARATOR
    ):
        return _HASH_SEPARATOR + hashlib.sha256(value.encode()).hexdigest()
    return value


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Even out file sizes by sending each small partition to one task and splitting large ones."""
    return df.hint("rebalance", *partition_by)


def create_partitioned_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Create a partitioned writer that ignores uncommitted output from killed jobs."""
    # Jobs share `_temporary/0` by default, so the next commit would also publish the completed
    # tasks of a killed job. A random attempt ID gives this write its own working directory.
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    writer = df.write.partitionBy(*partition_by)
    return writer.option("mapreduce.job.application.attempt.id", attempt_id)


def silver_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return Silver: one row per event, partitioned by state, year and month, sorted by time."""
    return ParquetTable(
        spark,
        path,
        schema.SILVER_SCHEMA,
        schema.SILVER_PARTITION_COLUMNS,
        catalog.SILVER_TABLE,
        sort_by=[schema.EVENT_TIME_COL],
        free_text="estado",
    )


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the Silver table, raising if it does not exist."""
    return silver_table(spark, path).required().read()


def gold_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return Gold: one row per unit and day, partitioned by state."""
    return ParquetTable(
        spark,
        path,
        schema.GOLD_SCHEMA,
        schema.GOLD_PARTITION_COLUMNS,
        catalog.GOLD_TABLE,
        free_text="estado",
    )


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of Bronze lines that are not valid events, partitioned by landing date."""
    return ParquetTable(spark, path, schema.REJECTED_LINES_SCHEMA, ("landed_date",))
