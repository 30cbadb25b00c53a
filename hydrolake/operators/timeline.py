"""Skew-aware time series operators, applied per key.

A regular key is shuffled once and sorted by a plain window. The same window would send the whole
history of a hot key to one task, so hot keys are split into time slices and processed in two
stages. The first sorts each slice independently. The second merges results across slices and needs
at most two rows per slice, so its size is bounded by the time range rather than the event rate.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hydrolake.functions.clock import DAY, MINUTE, to_micros
from hydrolake.operators.running import with_running
from hydrolake.operators.skew import KeySpread
from hydrolake.session import resolve_task_count

# This length splits two months of a hot key into about 9,000 slices.
HOT_KEY_SLICE = 10 * MINUTE
# Points are small but expensive to sort, so sizing tasks by bytes would give each too many rows.
_ROWS_PER_TASK = 500_000

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Timeline:
    """A time series per key, with at most one row (point) for each key and timestamp.

    Regular keys are held in `ordinary` and hot keys, if any, in `busy`. Both have a `_slice`
    column. For a regular key it is a hash of the key, which sorts faster than the string.
    """

    key: str
    time: str
    values: tuple[str, ...]
    ordinary: DataFrame
    busy: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, time: str, **aggregates: Column
    ) -> "Timeline":
        """Build a timeline by aggregating rows into one point per key and timestamp.

        Rows with a null key or timestamp are dropped. One quick pass over the key column detects
        hot keys. Their rows are pre-aggregated before any shuffle, so duplicates do not cause skew.
        """

        def aggregate_points(df: DataFrame) -> DataFrame:
            agg_exprs = [
                aggregate.alias(name) for name, aggregate in aggregates.items()
            ]
            return (
                df.groupBy(key, time).agg(*agg_exprs)
                if agg_exprs
                else df[key, time].distinct()
            )

        key_stats = KeySpread.of(rows.filter(F.isnotnull(key)), [key])
        regular_df = rows.filter(F.isnotnull(key) & F.isnotnull(time))
        hot_df = None
        if key_stats.is_busy is not None:
            hot_df = _with_time_slice(
                aggregate_points(regular_df.filter(key_stats.is_busy)),
                time,
                HOT_KEY_SLICE,
            )
            regular_df = regular_df.filter(~key_stats.is_busy)
        num_tasks = resolve_task_count(
            rows.sparkSession, key_stats.row_count // _ROWS_PER_TASK
        )
        regular_df = aggregate_points(
            regular_df.repartition(num_tasks, key)
        ).withColumn("_slice", F.xxhash64(key))
        return cls(key, time, tuple(aggregates), regular_df, hot_df)

    def with_neighbours(self, where: Column | None = None) -> DataFrame:
        """Add `previous` and `next`, the adjacent points of the same key (null if there is none).

        Passing a filter as `where`, rather than applying it afterwards, drops most hot-key points
        before the second stage.
        """
        predicate = F.lit(True) if where is None else where
        point = F.struct(self.time, *self.values)
        adjacent = {"previous": F.lag(point), "next": F.lead(point)}
        slice_window = self._window("_slice", self.time)
        merge_window = self._window("_lane", self.time)

        def link_within_slices(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {name: col.over(slice_window) for name, col in adjacent.items()}
            )

        def link_across_slices(df: DataFrame) -> DataFrame:
            # The first and last points of all slices share the null `_lane` partition.
            # Interior points already have both neighbours.
            merge_key = F.expr("if(previous IS NULL OR next IS NULL, NULL, _slice)")
            filled = {
                name: F.coalesce(name, col.over(merge_window))
                for name, col in adjacent.items()
            }
            keyed_df = link_within_slices(df).withColumn("_lane", merge_key)
            return keyed_df.filter(F.isnull("_lane") | predicate).withColumns(filled)

        columns = [*self._point_columns, *adjacent]
        return self._combine(link_within_slices, link_across_slices, columns).filter(
            predicate
        )

    def with_running(self, **aggregates: Callable[[str], Column]) -> DataFrame:
        """Add `<name>_before`, each column's sum, min or max over the key's preceding points."""
        window = self._window("_slice", self.time).rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_cols = {
            f"{name}_before": agg_fn(name).over(window)
            for name, agg_fn in aggregates.items()
        }
        return self._combine(
            lambda df: df.withColumns(running_cols),
            lambda df: with_running(
                df, [self.key], self.time, F.col("_slice"), aggregates
            ),
            [*self._point_columns, *running_cols],
        )

    def runs(self, columns: Sequence[str], min_points: int = 1) -> DataFrame:
        """Find maximal runs of consecutive equal values (gaps and islands) in each column.

        The columns must have the same type. Nulls neither extend nor break a run. Returns the key,
        `series` (the column's name), `value`, `started_at`, `ended_at`, `point_count` and
        `followed_at`, the timestamp of the first value after the run, if there is one.
        """
        has_min_points = F.col("point_count") >= min_points

        def find_slice_runs(df: DataFrame) -> DataFrame:
            return self._runs_within_slices(
                df, columns, keep_single_points=min_points <= 1
            )

        return self._combine(
            find_slice_runs,
            lambda df: self._runs_across_slices(find_slice_runs(df), has_min_points),
            [
                self.key,
                "series",
                "value",
                "started_at",
                "ended_at",
                "point_count",
                "followed_at",
            ],
        ).filter(has_min_points)

    def with_trailing_sums(self, amounts: Mapping[str, Column], days: int) -> DataFrame:
        """Add a rolling sum of each amount over the interval [t - `days`, t) for each point at t.

        A sliding window frame would sum the whole interval again for every point. Here it is split
        into a prefix of the point's own slice, some full slices, and a suffix of the slice in which
        it begins. Nothing is subtracted, so an extreme amount leaves no rounding error once it is
        outside the interval. Regular keys use interval-length slices, so they need no full slices.
        """
        lookback = days * DAY

        def sum_regular_keys(df: DataFrame) -> DataFrame:
            df = _with_time_slice(df, self.time, lookback).withColumns(dict(amounts))
            return self._sum_heads_and_tails(self._with_echoes(df, lookback), amounts)

        def sum_hot_keys(df: DataFrame) -> DataFrame:
            df = df.withColumns(dict(amounts))
            key_window = Window.partitionBy(self.key).orderBy("_slice")
            lookback_window = key_window.rangeBetween(1 - to_micros(lookback), -1)
            # Prepend one extra row to each slice, holding the sums of the full slices in range.
            full_slice_sums = (
                df.groupBy(self.key, "_slice")
                .agg(
                    *(
                        F.sum(F.sum(name)).over(lookback_window).alias(name)
                        for name in amounts
                    )
                )
                .withColumns({"_offset": F.lit(-1), "_is_echo": F.lit(False)})
            )
            expanded_df = self._with_echoes(df, lookback)
            expanded_df = expanded_df.unionByName(
                full_slice_sums, allowMissingColumns=True
            )
            return self._sum_heads_and_tails(expanded_df, amounts).filter(
                F.isnotnull(self.time)
            )

        return self._combine(
            sum_regular_keys, sum_hot_keys, [*self._point_columns, *amounts]
        )

    def _runs_within_slices(
        self, df: DataFrame, columns: Sequence[str], keep_single_points: bool
    ) -> DataFrame:
        """Find each slice's run segments for all columns in one pass, keeping only endpoints."""
        slice_window = self._window("_slice", self.time)

        def build_series_struct(name: str) -> Column:
            next_at_sql = f"lead(if({name} IS NULL, NULL, {self.time})) IGNORE NULLS"
            return F.struct(
                F.lit(name).alias("series"),
                F.col(name).alias("value"),
                F.expr(f"lag({name}) IGNORE NULLS").over(slice_window).alias("earlier"),
                F.expr(f"lead({name}) IGNORE NULLS").over(slice_window).alias("later"),
                F.expr(next_at_sql).over(slice_window).alias("next_at"),
                F.count(name).over(slice_window).alias("position"),
            )

        is_start = F.expr("NOT value <=> earlier")
        is_end = F.expr("NOT value <=> later")
        at_slice_edge = F.isnull("earlier") | F.isnull("later")
        is_boundary = (
            (is_start | is_end)
            if keep_single_points
            else (is_start != is_end) | at_slice_edge
        )
        series_window = Window.partitionBy("_slice", self.key, "series").orderBy(
            self.time
        )
        return (
            df.withColumn("_series", F.array(*map(build_series_struct, columns)))
            .select(self.key, "_slice", self.time, F.inline_outer("_series"))
            .filter(F.isnotnull("value") & is_boundary)
            .withColumn("_piece", F.count_if(is_start).over(series_window))
            .groupBy(self.key, "_slice", "series", "_piece")
            .agg(
                F.max("value").alias("value"),
                F.min(self.time).alias("started_at"),
                F.max(self.time).alias("ended_at"),
                F.expr("max(position) - min(position) + 1").alias("point_count"),
                F.expr("min(position) = 1").alias("opens_slice"),
                F.max_by("next_at", self.time).alias("followed_at"),
            )
        )

    def _runs_across_slices(
        self, segments: DataFrame, has_min_points: Column
    ) -> DataFrame:
        """Merge each slice's first segment with the preceding segment if their values are equal."""
        # The first and last segments of all slices share the null `_lane` partition.
        # Interior segments are already complete runs.
        merge_key = F.expr("if(opens_slice OR followed_at IS NULL, NULL, _slice)")
        window = Window.partitionBy(self.key, "series", "_lane").orderBy("started_at")
        extends_run = F.col("opens_slice") & F.lag("value").over(window).eqNullSafe(
            F.col("value")
        )
        followed_at = F.coalesce("followed_at", F.lead("started_at").over(window))
        return (
            segments.withColumn("_lane", merge_key)
            .filter(F.isnull("_lane") | has_min_points)
            .withColumns({"starts": ~extends_run, "followed_at": followed_at})
            .withColumn("_run", F.count_if("starts").over(window))
            .groupBy(self.key, "series", "_lane", "_run")
            .agg(
                F.max("value").alias("value"),
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("point_count").alias("point_count"),
                F.max_by("followed_at", "ended_at").alias("followed_at"),
            )
        )

    def _with_echoes(self, df: DataFrame, lookback: timedelta) -> DataFrame:
        """Add a copy of every point, flagged `_is_echo`, to the slice one `lookback` later.

        That is the slice whose lookback intervals begin in the point's original slice.
        """
        offset = F.unix_micros(self.time) - F.col("_slice")
        return (
            df.withColumn("_offset", offset)
            .withColumn("_is_echo", F.explode(F.lit([False, True])))
            .withColumn(
                "_slice",
                F.expr(f"if(_is_echo, _slice + {to_micros(lookback)}, _slice)"),
            )
        )

    def _sum_heads_and_tails(
        self, df: DataFrame, amounts: Mapping[str, Column]
    ) -> DataFrame:
        """For each point, sum its slice's preceding rows and the shifted copies at or after it."""
        prefix_window = self._window("_slice", "_offset").rangeBetween(
            Window.unboundedPreceding, -1
        )
        suffix_window = self._window("_slice", F.desc("_offset"))
        is_shifted = F.col("_is_echo")
        sums = {
            name: F.zeroifnull(
                F.sum(F.when(~is_shifted, F.col(name))).over(prefix_window)
            )
            + F.zeroifnull(F.sum(F.when(is_shifted, F.col(name))).over(suffix_window))
            for name in amounts
        }
        return df.withColumns(sums).filter(~is_shifted)

    def _combine(
        self, regular_step: Step, hot_step: Step, columns: Sequence[str]
    ) -> DataFrame:
        result = regular_step(self.ordinary).select(*columns)
        return (
            result
            if self.busy is None
            else result.union(hot_step(self.busy).select(*columns))
        )

    @property
    def _point_columns(self) -> list[str]:
        return [self.key, self.time, *self.values]

    def _window(self, partition_col: str, order_by: str | Column) -> WindowSpec:
        return Window.partitionBy(partition_col, self.key).orderBy(order_by)


def _with_time_slice(df: DataFrame, time: str, duration: timedelta) -> DataFrame:
    """Set `_slice` to the start of the point's time slice, in epoch microseconds."""
    epoch_micros = F.unix_micros(time)
    return df.withColumn(
        "_slice", epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )
