"""Tables updated incrementally by each micro-batch, without rewriting their full history."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.figures import Figure
from hydrolake.operators.joins import null_safe_join
from hydrolake.sources.storage import cached
from hydrolake.sources.tables import ParquetTable

# Minimum number of similarly sized batches that triggers log compaction.
MERGED_AT_ONCE = 8


@dataclass(frozen=True)
class LiveFigures:
    """Running metrics per key, with their partial aggregates (`parts`) and last applied `batch`.

    Each batch is reduced to partial aggregates, which are merged into the affected partitions.
    """

    table: ParquetTable
    keys: Sequence[str]
    figures: Mapping[str, Figure]

    @classmethod
    def over(
        cls,
        events_df: DataFrame,
        keys: Sequence[str],
        metrics: Mapping[str, Figure],
        path: str,
        partition: str,
    ) -> "LiveFigures":
        """Define the metrics table for the schema of `events_df`, partitioned by one of `keys`."""
        schema = _finalize_aggregates(
            _compute_partial_aggregates(events_df, keys, metrics, batch=""),
            keys,
            metrics,
        ).schema
        return cls(
            ParquetTable(events_df.sparkSession, path, schema, [partition]),
            keys,
            metrics,
        )

    def add(self, events_df: DataFrame, batch: str) -> None:
        """Merge events into the running metrics, skipping keys already updated by this batch."""
        table, keys = self.table, self.keys
        partials_df = _compute_partial_aggregates(events_df, keys, self.figures, batch)
        if not table.exists():
            table.append(_finalize_aggregates(partials_df, keys, self.figures))
            return
        with cached(partials_df):
            if not (partitions := table.partitions_of(partials_df)):
                return
            existing_df = (
                table.read()
                .filter(table.in_partitions(partitions))
                .select(*partials_df.columns)
            )
            is_current_batch = F.col("batch") == batch
            pending_df = null_safe_join(
                partials_df,
                existing_df.filter(is_current_batch).select(*keys),
                keys,
                "anti",
            )
            merge_exprs = (
                f"{merge_func}(parts.{name}) AS {name}"
                for name, _, merge_func in _iter_partial_aggregates(self.figures)
            )
            merged_df = (
                pending_df.unionByName(existing_df)
                .groupBy(*keys)
                .agg(
                    F.struct(*map(F.expr, merge_exprs)).alias("parts"),
                    F.max_by("batch", is_current_batch).alias("batch"),
                )
            )
            table.rewrite(
                partitions, _finalize_aggregates(merged_df, keys, self.figures)
            )

    def present(self, rows: DataFrame) -> DataFrame:
        """Select only the key and metric columns."""
        return rows.select(*self.keys, *self.figures)


def append_to_log(
    log_table: ParquetTable,
    rows: DataFrame,
    batch: str,
    reduce: Callable[[DataFrame], DataFrame],
) -> None:
    """Write rows to a table partitioned by `batch`, compacting it to limit the partition count.

    Compaction is size-tiered: `reduce` merges only earlier batches of similar size, so each row is
    rewritten O(log n) times. The current batch stays in its own partition so it can be replayed.
    """
    if log_table.exists():
        log_table.finish_rewrite()
        existing_df = log_table.read()
        batch_sizes = (
            existing_df.filter(F.col("batch") != batch)
            .groupBy("batch")
            .count()
            .collect()
        )
        if batches_to_compact := _select_batches_to_compact(dict(batch_sizes)):
            compaction_df = existing_df.filter(F.col("batch").isin(batches_to_compact))
            log_table.rewrite(
                log_table.partitions_of(compaction_df),
                reduce(compaction_df).withColumn(
                    "batch", F.lit(batches_to_compact[-1])
                ),
            )
    log_table.overwrite_partitions(rows.withColumn("batch", F.lit(batch)))


def _select_batches_to_compact(batch_sizes: Mapping[str, int]) -> list[str]:
    """Select the smallest batches, up to the last one no larger than all preceding ones combined."""
    batches = sorted(batch_sizes, key=batch_sizes.get)
    cumulative_sizes = accumulate(batch_sizes[batch] for batch in batches)
    prefix_lengths = [
        n
        for n, total in enumerate(cumulative_sizes, 1)
        if 2 * batch_sizes[batches[n - 1]] <= total
    ]
    return (
        batches[: prefix_lengths[-1]]
        if prefix_lengths and prefix_lengths[-1] >= MERGED_AT_ONCE
        else []
    )


def _iter_partial_aggregates(
    metrics: Mapping[str, Figure],
) -> Iterator[tuple[str, str, str]]:
    """Yield the name, SQL expression and merge function of each partial aggregate."""
    for name, metric in metrics.items():
        for index, (aggregate_sql, merge_func) in enumerate(
            zip(metric.parts_sql, metric.mergers)
        ):
            yield f"{name}_{index}", aggregate_sql, merge_func


def _compute_partial_aggregates(
    events_df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Figure], batch: str
) -> DataFrame:
    partial_exprs = (
        F.expr(aggregate_sql).alias(name)
        for name, aggregate_sql, _ in _iter_partial_aggregates(metrics)
    )
    return events_df.groupBy(*keys).agg(
        F.struct(*partial_exprs).alias("parts"), F.lit(batch).alias("batch")
    )


def _finalize_aggregates(
    rows: DataFrame, keys: Sequence[str], metrics: Mapping[str, Figure]
) -> DataFrame:
    def build_final_expr(name: str, metric: Figure) -> str:
        partial_columns = (
            f"parts.{partial_name}"
            for partial_name, _, _ in _iter_partial_aggregates({name: metric})
        )
        return f"{metric.finish(*partial_columns)} AS {name}"

    return rows.selectExpr(
        *keys, *map(build_final_expr, metrics, metrics.values()), "parts", "batch"
    )
