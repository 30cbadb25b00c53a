"""Batch jobs run against a snapshot. Each returns the contents of its target after the job runs.

Spark resolves a table's partitions by table name at query time, and the next run reuses the same
names. Results read through a partitioned table are therefore materialized before they are returned.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.functions.clock import DAY, timestamp_literal
from hydrolake.operators.events import with_raw_fields
from hydrolake.plans import (
    compaction,
    daily,
    dashboards,
    gold,
    silver_access,
    silver_repair,
    unit_repair,
    views,
)
from hydrolake.risk.model import RiskModel
from hydrolake.risk.training import retrain_model
from hydrolake.schema import SILVER_SCHEMA
from hydrolake.sources.bronze import get_quarantine_path
from hydrolake.sources.catalog import SILVER_TABLE, register_external_table
from hydrolake.sources.snapshot import (
    DEFAULT_RUN_DATE,
    DEFAULT_RUN_TIME,
    Snapshot,
    original_file_name,
)
from hydrolake.sources.storage import stored
from hydrolake.sources.tables import (
    ParquetTable,
    gold_table,
    quarantine_table,
    silver_table,
)


def silver_upsert_corrections(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert new and corrected Bronze events into Silver and return Silver."""
    snapshot = Snapshot(spark, folder)
    silver = snapshot.restore_silver()
    with snapshot.restored_bronze() as bronze_path:
        silver_repair.merge_corrections(spark, bronze_path, silver.path, run_date)
    return silver.read()


def silver_date_backfill(
    spark: SparkSession,
    folder: str,
    execution_date: str = "2026-01-30",
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Backfill one event date from Bronze and return Silver."""
    snapshot = Snapshot(spark, folder)
    silver = snapshot.restore_silver()
    with snapshot.restored_bronze() as bronze_path:
        silver_repair.backfill_date(
            spark, bronze_path, silver.path, execution_date, run_date
        )
    return silver.read()


def silver_dedup_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate Silver by event id and return the rewritten table."""
    silver = Snapshot(spark, folder).restore_silver()
    silver_repair.deduplicate_silver(spark, silver.path)
    return silver.read()


def silver_unit_repair(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Repair Silver locations from the unit registry and return each row with its outcome."""
    snapshot = Snapshot(spark, folder)
    silver = snapshot.restore_silver()
    units_df = snapshot.read("operating_units")
    # Silver has no outcome column, so materialize the outcomes before running the repair.
    resolved_df = unit_repair.with_registry_locations(silver.read(), units_df)
    outcomes_df = stored(resolved_df.drop("former_place"), "answer")
    unit_repair.repair_units(
        silver, _build_previous_gold(spark, snapshot, run_time), units_df, run_time
    )
    return outcomes_df


def silver_table_register(spark: SparkSession, folder: str) -> DataFrame:
    """Register Silver as an external table and return its per-partition statistics."""
    Snapshot(spark, folder).restore_silver().register()
    return stored(
        silver_access.partition_inventory(spark.table(SILVER_TABLE)), "answer"
    )


def silver_state_month_extract(
    spark: SparkSession,
    folder: str,
    state: str = "VA",
    year: int = 2026,
    month: int = 1,
) -> DataFrame:
    """Return the readings for one state and month from the partitioned Silver table."""
    silver = Snapshot(spark, folder).restore_silver()
    return silver_access.extract_state_month(spark, silver.path, state, year, month)


def silver_to_gold(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rebuild Gold from the partitioned Silver table and return Gold."""
    snapshot = Snapshot(spark, folder)
    gold.rebuild_gold(
        spark, snapshot.restore_silver().path, snapshot.lakehouse.gold, run_time
    )
    return gold_table(spark, snapshot.lakehouse.gold).read()


def gold_incremental_refresh(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Refresh the previous day's Gold with the latest Silver load and flag the refreshed rows."""
    snapshot = Snapshot(spark, folder)
    silver_df = snapshot.silver()
    target_table = gold_table(spark, snapshot.lakehouse.gold)
    last_load_date = (
        silver_df.agg(F.max("data_processamento")).first()[0] or run_time.date()
    )
    earlier_loads_df = silver_df.filter(F.col("data_processamento") < last_load_date)
    target_table.overwrite(gold.build_gold_rows(earlier_loads_df, run_time - DAY))
    gold.refresh_gold(silver_df, target_table, last_load_date, run_time)
    return _with_refreshed_flag(target_table.read(), run_time)


def gold_date_backfill(
    spark: SparkSession,
    folder: str,
    execution_date: str = "2026-01-30",
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill one event date in Silver and Gold, and return Gold with refreshed rows flagged."""
    snapshot = Snapshot(spark, folder)
    silver_path = snapshot.restore_silver().path
    target_table = _build_previous_gold(spark, snapshot, run_time)
    with snapshot.restored_bronze() as bronze_path:
        silver_repair.backfill_date(
            spark, bronze_path, silver_path, execution_date, run_time.date()
        )
    gold.backfill_gold_date(
        spark, silver_path, target_table.path, execution_date, run_time
    )
    return _with_refreshed_flag(target_table.read(), run_time)


def gold_after_corrections(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Merge Bronze into Silver and return Gold with the affected unit-days recomputed."""
    snapshot = Snapshot(spark, folder)
    silver_path = snapshot.restore_silver().path
    target_table = _build_previous_gold(spark, snapshot, run_time)
    with snapshot.restored_bronze() as bronze_path:
        silver_repair.merge_corrections(
            spark, bronze_path, silver_path, run_time.date(), gold=target_table.path
        )
    return target_table.read().drop("data_processamento_gold")


def telemetry_detail_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the reading-level dashboard view."""
    _register_snapshot_silver(spark, Snapshot(spark, folder))
    return views.publish_detail_view(spark)


def maintenance_alert_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the view of alerts per unit, city and status."""
    _register_snapshot_silver(spark, Snapshot(spark, folder))
    return views.publish_alert_view(spark)


def quality_kpi_view(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild Gold and return the view of daily KPIs and anomaly percentages."""
    snapshot = Snapshot(spark, folder)
    target_table = gold_table(spark, snapshot.lakehouse.gold)
    target_table.overwrite(gold.build_gold_rows(snapshot.silver(), DEFAULT_RUN_TIME))
    target_table.register()
    return stored(views.publish_kpi_view(spark), "answer")


def leak_risk_view(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, then return the leak-risk view over Silver."""
    snapshot = Snapshot(spark, folder)
    _register_snapshot_silver(spark, snapshot)
    retrain_model(spark.table(SILVER_TABLE), snapshot.lakehouse.model)
    return views.publish_risk_view(spark, snapshot.lakehouse.model)


def risk_view_follows_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the risk view once and return profile totals before (1) and after (2) retraining."""
    snapshot = Snapshot(spark, folder)
    model_path = snapshot.lakehouse.model
    _register_snapshot_silver(spark, snapshot)
    RiskModel.load(spark, snapshot.path("risk_model")).save(spark, model_path)
    views.publish_risk_view(spark, model_path)
    baseline_df = dashboards.snapshot_totals(
        1, dashboards.profile_totals(spark, model_path)
    )
    retrain_model(spark.table(SILVER_TABLE), model_path)
    return baseline_df.union(
        dashboards.snapshot_totals(2, dashboards.profile_totals(spark, model_path))
    )


def daily_run(
    spark: SparkSession, folder: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily pipeline from Bronze files into empty targets and return the post-run check."""
    snapshot = Snapshot(spark, folder)
    with snapshot.restored_bronze():
        daily.run_daily(spark, snapshot.lakehouse, run_date)
    return stored(daily.post_run_check(spark), "answer")


def _build_previous_gold(
    spark: SparkSession, snapshot: Snapshot, run_time: datetime
) -> ParquetTable:
    """Build Gold from the restored Silver table, simulating the previous day's run."""
    gold.rebuild_gold(
        spark, snapshot.lakehouse.silver, snapshot.lakehouse.gold, run_time - DAY
    )
    return gold_table(spark, snapshot.lakehouse.gold)


def _with_refreshed_flag(gold_rows: DataFrame, run_time: datetime) -> DataFrame:
    is_refreshed = F.col("data_processamento_gold") == timestamp_literal(run_time)
    return gold_rows.withColumn("refreshed", is_refreshed).drop(
        "data_processamento_gold"
    )


def _register_snapshot_silver(spark: SparkSession, snapshot: Snapshot) -> None:
    register_external_table(
        spark, SILVER_TABLE, snapshot.path("silver_readings"), SILVER_SCHEMA
    )
