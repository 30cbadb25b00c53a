"""CLI commands that produce a result table: lakehouse reports and snapshot queries."""

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from hydrolake.plans import queries as job_queries
from hydrolake.plans import silver_access
from hydrolake.quality import bronze as bronze_audits
from hydrolake.quality import layers, schema_drift
from hydrolake.quality import queries as audit_queries
from hydrolake.quality import silver as silver_audits
from hydrolake.reports import alerts, estimates, meters, ranges, series, units
from hydrolake.reports import queries as report_queries
from hydrolake.risk import features, monitoring, scoring
from hydrolake.risk import queries as risk_queries
from hydrolake.risk.early_warning import early_warning
from hydrolake.risk.model import RiskModel
from hydrolake.risk.unit_models import load_unit_models, score_by_unit
from hydrolake.schema import OPERATING_UNITS_SCHEMA, TOPIC_MESSAGES_SCHEMA
from hydrolake.sources.bronze import read_lines
from hydrolake.sources.tables import read_silver
from hydrolake.streaming import queries as streaming_queries

_READERS = {
    "bronze": read_lines,
    "silver": read_silver,
    "model": RiskModel.load,
    "candidate_model": RiskModel.load,
    "unit_models": load_unit_models,
    "topic": lambda spark, path: spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(path),
    "operating_units": lambda spark, path: spark.read.schema(
        OPERATING_UNITS_SCHEMA
    ).parquet(path),
}

# Maps each report name to its function and input options, in parameter order.
REPORTS = {
    "file-counts": (bronze_audits.file_counts, "bronze"),
    "field-validation": (bronze_audits.field_validation, "bronze"),
    "arrival-delays": (bronze_audits.arrival_delays, "bronze"),
    "schema-drift": (schema_drift.discover_fields, "bronze"),
    "reconciliation": (layers.reconcile, "topic", "bronze", "silver"),
    "partitions": (silver_access.partition_inventory, "silver"),
    "column-profile": (silver_audits.column_profile, "silver"),
    "repeated-events": (silver_audits.repeated_events, "silver"),
    "duplicate-inflation": (silver_audits.duplicate_inflation, "silver"),
    "unlisted-places": (silver_audits.unlisted_places, "silver", "operating_units"),
    "daily-coverage": (units.daily_coverage, "silver", "operating_units"),
    "anomaly-ranking": (units.anomaly_ranking, "silver", "operating_units"),
    "monthly-rollup": (units.monthly_rollup, "silver"),
    "rolling-week": (units.rolling_week, "silver"),
    "hourly-profile": (units.hourly_profile, "silver"),
    "operator-load": (units.operator_load, "silver"),
    "range-compliance": (ranges.compliance, "silver"),
    "unflagged-violations": (ranges.unflagged_violations, "silver"),
    "worklist": (alerts.worklist, "silver"),
    "alert-episodes": (alerts.episodes, "silver"),
    "status-transitions": (alerts.transitions, "silver"),
    "last-normal-readings": (alerts.with_last_normal_reading, "silver"),
    "night-flow": (meters.night_flow, "silver"),
    "reporting-gaps": (meters.reporting_gaps, "silver"),
    "stuck-sensors": (meters.stuck_runs, "silver"),
    "pressure-drops": (meters.pressure_drops, "silver"),
    "pressure-baseline": (meters.pressure_baseline, "silver"),
    "daily-volume": (meters.daily_volume, "silver"),
    "regular-series": (series.regular_series, "silver"),
    "active-meters": (estimates.active_meters, "silver"),
    "busiest-meters": (estimates.busiest_meters, "silver"),
    "reading-percentiles": (estimates.reading_percentiles, "silver"),
    "z-scores": (features.standardized, "silver"),
    "correlations": (features.correlations, "silver"),
    "feature-drift": (features.monthly_drift, "silver"),
    "risk-scores": (scoring.score_risk, "silver", "model"),
    "unit-risk-scores": (score_by_unit, "silver", "unit_models", "model"),
    "model-change": (monitoring.class_changes, "silver", "model", "candidate_model"),
    "centroid-distances": (monitoring.centroid_distances, "silver", "model"),
    "daily-risk": (monitoring.daily_summary, "silver", "model"),
    "status-agreement": (monitoring.status_agreement, "silver", "model"),
    "early-warning": (early_warning, "silver", "model"),
    "top-risks": (monitoring.top_readings, "silver", "model"),
    "cluster-evaluation": (monitoring.cluster_evaluation, "silver", "model"),
    "risk-thresholds": (monitoring.distance_percentiles, "silver", "model"),
}

SNAPSHOT_QUERIES = {
    name: function
    for module in (
        job_queries,
        audit_queries,
        report_queries,
        risk_queries,
        streaming_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def report(
    spark: SparkSession,
    name: str,
    bronze: str | None = None,
    silver: str | None = None,
    model: str | None = None,
    candidate_model: str | None = None,
    unit_models: str | None = None,
    topic: str | None = None,
    operating_units: str | None = None,
    output: str | None = None,
) -> None:
    """Run a lakehouse report or audit; write it to a new directory or show its first rows."""
    path_args = (
        bronze,
        silver,
        model,
        candidate_model,
        unit_models,
        topic,
        operating_units,
    )
    paths = dict(zip(_READERS, path_args, strict=True))
    build, *inputs = REPORTS[name]
    if missing := [
        f"--{option.replace('_', '-')}" for option in inputs if not paths[option]
    ]:
        raise argparse.ArgumentError(
            None, f"the report {name} needs {' and '.join(missing)}"
        )
    _write_or_show(
        build(*(_READERS[option](spark, paths[option]) for option in inputs)), output
    )


def rehearse(
    spark: SparkSession, query: str, snapshot: str, output: str | None = None
) -> None:
    """Run any job or report on a snapshot; write the result to a new directory or show it."""
    _write_or_show(SNAPSHOT_QUERIES[query](spark, snapshot), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)
