"""Repair inconsistent unit names and wrong or missing locations, which would split Gold groups."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.operators.events import nullify_empty_state
from hydrolake.operators.joins import Lookup
from hydrolake.plans.gold import refresh_unit_days, unit_day_keys
from hydrolake.schema import OPERATING_UNITS_SCHEMA, SILVER_SCHEMA, UNIT_COL
from hydrolake.sources.storage import materialized
from hydrolake.sources.tables import ParquetTable

log = logging.getLogger(__name__)

UNLISTED = "unlisted"
REPAIRED = "repaired"
UNCHANGED = "unchanged"

_LOCATION_COLUMNS = OPERATING_UNITS_SCHEMA.names


def with_registry_locations(silver_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Set each row's unit, city and state from the registry, adding `outcome` and `former_place`.

    An exact match on the unit name takes priority. Otherwise, the first unit that matches when
    ignoring case and surrounding spaces is used.
    """
    location = F.struct(*_LOCATION_COLUMNS)
    grouped_units = nullify_empty_state(units_df).groupBy(
        _normalize_unit_name().alias("loose_name")
    )
    candidates_df = grouped_units.agg(
        F.sort_array(F.collect_list(location)).alias("spellings")
    )
    keyed_df = silver_df.withColumn("loose_name", _normalize_unit_name())
    exact_position = F.array_position(
        F.col("spellings")[UNIT_COL], F.col(UNIT_COL)
    ).cast("int")
    match = F.get("spellings", F.greatest(exact_position, F.lit(1)) - 1)
    outcome = (
        F.when(match.isNull(), UNLISTED)
        .when(match == location, UNCHANGED)
        .otherwise(REPAIRED)
    )
    repaired_columns = {
        name: F.coalesce(match, location)[name] for name in _LOCATION_COLUMNS
    }
    return (
        Lookup.of(candidates_df, "loose_name")
        .join(keyed_df, "left")
        .withColumns(repaired_columns | {"outcome": outcome, "former_place": location})
        .select(*SILVER_SCHEMA.names, "outcome", "former_place")
    )


def repair_units(
    silver: ParquetTable, gold: ParquetTable, units_df: DataFrame, run_time: datetime
) -> int:
    """Apply `with_registry_locations` to Silver, refresh Gold and return the repaired row count.

    Only the old and new partitions and unit-days of repaired rows are rewritten. Gold is updated
    first, so a rerun can complete a run that was interrupted at any point.
    """
    silver.finish_rewrite()
    existing_df = silver.read()
    resolved_df = with_registry_locations(existing_df, units_df)
    with materialized(resolved_df.filter(F.col("outcome") == REPAIRED)) as repaired_df:
        original_df = repaired_df.withColumns(
            {name: F.col("former_place")[name] for name in _LOCATION_COLUMNS}
        )
        changed_df = repaired_df.union(original_df)
        repaired_count = repaired_df.count()
        if repaired_count:
            refresh_unit_days(resolved_df, gold, unit_day_keys(changed_df), run_time)
            partitions = silver.partitions_of(changed_df)
            affected_df = existing_df.filter(silver.in_partitions(partitions))
            silver.rewrite(partitions, with_registry_locations(affected_df, units_df))
    log.info("repaired %d rows of %s", repaired_count, silver.path)
    return repaired_count


def _normalize_unit_name() -> Column:
    return F.lower(F.trim(UNIT_COL))
