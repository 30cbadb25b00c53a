"""Entry points that run the operational reports against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from hydrolake.reports import alerts, estimates, meters, ranges, series, units
from hydrolake.sources.snapshot import Snapshot


def unit_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily reporting coverage for each unit in `operating_units`."""
    snapshot = Snapshot(spark, folder)
    return units.daily_coverage(snapshot.silver(), snapshot.read("operating_units"))


def unit_anomaly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most anomalous units per state and month."""
    snapshot = Snapshot(spark, folder)
    return units.anomaly_ranking(snapshot.silver(), snapshot.read("operating_units"))


def kpi_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly KPIs from individual units to the whole network."""
    return units.monthly_rollup(Snapshot(spark, folder).silver())


def kpi_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each unit's rolling seven-day KPIs with the previous seven days."""
    return units.rolling_week(Snapshot(spark, folder).silver())


def unit_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each unit's flow, pressure and alerts by hour of day."""
    return units.hourly_profile(Snapshot(spark, folder).silver())


def operator_alert_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings, alerts and maintenance calls per operator."""
    return units.operator_load(Snapshot(spark, folder).silver())


def reading_range_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each reading is within its normal range, per unit and month."""
    return ranges.compliance(Snapshot(spark, folder).silver())


def unflagged_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-range readings that raised no alert."""
    return ranges.unflagged_violations(Snapshot(spark, folder).silver())


def maintenance_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unit's top five meters by alert count."""
    return alerts.worklist(Snapshot(spark, folder).silver())


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return episodes of consecutive alerts per meter, with their time to recovery."""
    return alerts.episodes(Snapshot(spark, folder).silver())


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between consecutive meter statuses."""
    return alerts.transitions(Snapshot(spark, folder).silver())


def alert_last_normal_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each alert with its meter's previous normal reading."""
    return alerts.with_last_normal_reading(Snapshot(spark, folder).silver())


def night_flow_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the night-to-day flow ratio per meter and week."""
    return meters.night_flow(Snapshot(spark, folder).silver())


def meter_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than an hour between a meter's consecutive events."""
    return meters.reporting_gaps(Snapshot(spark, folder).silver())


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of six or more identical consecutive sensor values."""
    return meters.stuck_runs(Snapshot(spark, folder).silver())


def pressure_drop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect pressure drops of 15 psi or more within 30 minutes."""
    return meters.pressure_drops(Snapshot(spark, folder).silver())


def meter_pressure_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pressure reading with its meter's mean over the previous 24 hours."""
    return meters.pressure_baseline(Snapshot(spark, folder).silver())


def meter_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume in cubic metres per meter and day."""
    return meters.daily_volume(Snapshot(spark, folder).silver())


def meter_regular_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each meter's readings to 15-minute intervals, interpolating gaps of up to an hour."""
    return series.regular_series(Snapshot(spark, folder).silver())


def approx_active_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of active and alerting meters per state, by day and by month."""
    return estimates.active_meters(Snapshot(spark, folder).silver())


def approx_reading_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of each reading per unit and month."""
    return estimates.reading_percentiles(Snapshot(spark, folder).silver())


def approx_busiest_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the meters that account for at least 1% of their state's readings."""
    return estimates.busiest_meters(Snapshot(spark, folder).silver())
