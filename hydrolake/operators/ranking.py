"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the column `rank`.

    Spark applies the limit in every input task before the shuffle (`WindowGroupLimit`), so even
    a very large group shuffles at most `limit` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= limit)


def prefilter_top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Discard rows that cannot be among the first `limit` distinct rows of their group.

    Use this before `distinct`, which would otherwise shuffle everything. Rows are ranked per input
    partition, so duplicates of a top-ranked row are not all sent to one task.
    """
    # The hash identifies the input partition. Sorting by it first also avoids string comparisons.
    local_window = Window.partitionBy("_local", *keys).orderBy(*order_by)
    return (
        df.withColumn("_local", F.xxhash64(F.spark_partition_id(), *keys))
        .withColumn("_place", F.dense_rank().over(local_window))
        .filter(F.col("_place") <= limit)
        .drop("_local", "_place")
    )
