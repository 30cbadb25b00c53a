"""Running aggregates over groups that are too large to sort in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICES_PER_DOUBLING = 256


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_expr: Column,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Add `<name>_before` and `<name>_total` for each aggregated column.

    `_before` aggregates the group's preceding rows by `order_col` (null if there are none), and
    `_total` aggregates the whole group. `order_col` must be non-null and unique within a group,
    and `slice_expr` must be non-decreasing in it. Each aggregate must be able to merge its own
    partial results, like sum or max.

    Each slice is sorted independently. The aggregate of the preceding slices is prepended as one
    prefix row, so only one row per slice passes through a window over the whole group.
    """
    sliced_df = df.withColumn("_slice", slice_expr)
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        .select(
            *keys,
            "_slice",
            *(
                agg_fn(name).over(preceding_slices).alias(name)
                for name, agg_fn in aggregates.items()
            ),
            *(
                agg_fn(name).over(all_slices).alias(f"{name}_total")
                for name, agg_fn in aggregates.items()
            ),
        )
    )

    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = {}
    for name, agg_fn in aggregates.items():
        running_cols[f"{name}_before"] = agg_fn(name).over(preceding_rows)
        running_cols[f"{name}_total"] = F.first(f"{name}_total").over(preceding_rows)
    return (
        sliced_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumns(running_cols)
        .filter(F.col(order_col).isNotNull())
        .drop("_slice")
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Compute exact cumulative distributions from one row of counts per group and finite value.

    Adds `<count>_upto`, the count of this and all smaller values, and `<count>_total`. Slices are
    logarithmic and 0.3% wide, so they suit any scale without an extra pass to find the range.
    """
    value = F.col(value_col)
    magnitude = F.floor(F.log2(1 + F.abs(value)) * _SLICES_PER_DOUBLING)
    value_slice = F.when(value < 0, -magnitude).otherwise(magnitude)
    running = with_running(
        counts, keys, value_col, value_slice, dict.fromkeys(count_cols, F.sum)
    )
    return running.withColumns(
        {
            f"{name}_upto": F.zeroifnull(f"{name}_before") + F.col(name)
            for name in count_cols
        }
    )


def exact_percentile(value_col: str, count_col: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over the output of `with_cumulative_counts`."""
    reaches_rank = (
        F.col(f"{count_col}_upto") * 100 >= F.col(f"{count_col}_total") * percent
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))
