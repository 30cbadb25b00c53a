"""CLI wrappers for batch jobs whose library functions take tables rather than paths."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from hydrolake.plans import daily, unit_repair, views
from hydrolake.plans import gold as gold_jobs
from hydrolake.risk import training
from hydrolake.risk.model import RiskModel
from hydrolake.risk.unit_models import retrain_unit_models
from hydrolake.schema import OPERATING_UNITS_SCHEMA
from hydrolake.sources.tables import gold_table, read_silver, silver_table
from hydrolake.sources.zones import Lakehouse


def daily_run(
    spark: SparkSession,
    bronze: str,
    silver_zone: str,
    gold_zone: str,
    run_date: date,
    landed_after: datetime | None = None,
    retries: int = 1,
    retry_seconds: float = 300,
) -> None:
    """Load Silver, rebuild Gold, retrain the model, publish the views and show post-run metrics."""
    lakehouse = Lakehouse(bronze, silver_zone, gold_zone)
    daily.run_daily(spark, lakehouse, run_date, landed_after, retries, retry_seconds)
    daily.post_run_check(spark).show(truncate=False)


def refresh_gold(
    spark: SparkSession, silver: str, gold: str, loaded_since: date, run_time: datetime
) -> None:
    """Incrementally refresh the Gold rows affected by recent Silver loads."""
    table = gold_table(spark, gold).required()
    gold_jobs.refresh_gold(read_silver(spark, silver), table, loaded_since, run_time)


def repair_units(
    spark: SparkSession,
    silver: str,
    gold: str,
    operating_units: str,
    run_time: datetime,
) -> None:
    """Correct Silver unit names and locations from the reference table, and keep Gold in sync."""
    tables = silver_table(spark, silver).required(), gold_table(spark, gold).required()
    units_df = spark.read.schema(OPERATING_UNITS_SCHEMA).parquet(operating_units)
    unit_repair.repair_units(*tables, units_df, run_time)


def train_model(
    spark: SparkSession, silver: str, model: str, start_from: str | None = None
) -> None:
    """Train the anomaly model on Silver and overwrite the saved model."""
    silver_df = read_silver(spark, silver)
    if start_from:
        training.retrain_with_warm_start(
            silver_df, RiskModel.load(spark, start_from), model
        )
    else:
        training.retrain_model(silver_df, model)


def train_unit_models(spark: SparkSession, silver: str, unit_models: str) -> None:
    """Train one anomaly model per operating unit and overwrite the saved models."""
    retrain_unit_models(read_silver(spark, silver), unit_models)


def publish(spark: SparkSession, silver: str, gold: str, model: str) -> None:
    """Register the tables and the four views, which reflect all later loads and retraining."""
    silver_table(spark, silver).required().register()
    gold_table(spark, gold).required().register()
    views.publish_views(spark, model)
