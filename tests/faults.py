"""Fault injection helpers that simulate process crashes and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from hydrolake.sources.tables import ParquetTable


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stopping_at(method: str, path: str, *, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before or after `method` runs on the table at `path`."""
    original_method = getattr(ParquetTable, method)

    def inject_failure(table: ParquetTable, *args: object, **kwargs: object) -> object:
        if table.path != path:
            return original_method(table, *args, **kwargs)
        if after:
            original_method(table, *args, **kwargs)
        raise InjectedFailure("stopped on purpose")

    # Match on the message because a streaming query wraps the error in its own exception type.
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(ParquetTable, method, inject_failure)
        yield


@contextmanager
def losing_cached_blocks(spark: SparkSession) -> Iterator[None]:
    """Evict all cached RDDs before each Parquet write, and assert that at least one was evicted."""
    original_write = DataFrameWriter.parquet
    evicted_rdds = []

    def evict_and_write(writer: DataFrameWriter, path: str) -> None:
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted_rdds.append(rdd.unpersist(True))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", evict_and_write)
        yield
    assert evicted_rdds
