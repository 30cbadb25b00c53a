"""Helpers for joining documents to classifier training labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.batches import to_utf8


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per non-null `doc_id`. Drop other values; resolve conflicts to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join documents to `binary_labels` output. Return `doc_id`, UTF-8 `text` and `label`."""
    return documents.select("doc_id", to_utf8("text")).join(labels, "doc_id")
