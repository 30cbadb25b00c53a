"""Reconciliation of event ids across the topic, Bronze and Silver."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.clock import utc_date
from hydrolake.operators.events import decode_events
from hydrolake.schema import EVENT_TIME_COL


def reconcile(
    topic: DataFrame, bronze_lines: DataFrame, silver: DataFrame
) -> DataFrame:
    """Count event ids per event date and combination of layers to detect lost or pending events.

    Each id is counted once, under its latest event date in any layer. Unioning the layers requires
    one shuffle of ids, whereas joining them would require three.
    """
    required_columns = ["event_id", EVENT_TIME_COL]
    layers = {
        "in_topic": decode_events(topic, "payload", required_columns),
        "in_bronze": decode_events(bronze_lines, "raw_line", required_columns),
        "in_silver": silver,
    }
    flagged_dfs = (
        events_df.filter(F.isnotnull("event_id")).select(
            "event_id",
            utc_date(EVENT_TIME_COL).alias("event_date"),
            *(F.lit(flag == layer).alias(flag) for flag in layers),
        )
        for layer, events_df in layers.items()
    )
    return (
        reduce(DataFrame.unionByName, flagged_dfs)
        .groupBy("event_id")
        .agg(*(F.max(name).alias(name) for name in ("event_date", *layers)))
        .groupBy("event_date", *layers)
        .agg(F.count("*").alias("id_count"))
    )
