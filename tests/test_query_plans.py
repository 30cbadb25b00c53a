"""Tests for physical plan properties that matter at scale but cannot be verified from results."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from hydrolake.functions.clock import on_utc_date
from hydrolake.operators import joins, skew
from hydrolake.operators.events import decode_events, deduplicate_and_join_stored
from hydrolake.operators.joins import Lookup, null_safe_join, prefilter_by_keys
from hydrolake.plans.gold import daily_kpis
from hydrolake.quality import queries as audits
from hydrolake.reports import queries as reports
from hydrolake.risk import queries as risk
from hydrolake.session import temporary_settings
from hydrolake.sources.snapshot import Snapshot
from tests.builders import RUN_DATE

REPORTS = [
    function
    for module in (reports, audits)
    for _, function in inspect.getmembers(module, inspect.isfunction)
] + [risk.risk_daily_summary, risk.top_risk_readings, risk.feature_drift_monthly]

TIMELINE_REPORTS = [
    reports.alert_episodes,
    reports.meter_reporting_gaps,
    reports.stuck_sensor_runs,
    reports.pressure_drop_events,
    reports.meter_pressure_baseline,
    reports.meter_daily_volume,
]


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with temporary_settings(spark, spark_conf):
        yield explain


@pytest.fixture
def tables(spark, odd_snapshot):
    return Snapshot(spark, odd_snapshot)


def get_shuffle_keys(plan):
    """Return the partitioning column names for each hash-partitioned shuffle in the plan."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_cross_joins_and_single_partition_bottlenecks(
    spark, odd_snapshot, plan_of, report
):
    plan = plan_of(report(spark, odd_snapshot))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|BroadcastExchange", plan
    )
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "Aggregate" in exchange_child


def test_gold_uses_single_shuffle_with_partial_aggregation_and_column_pruning(
    tables, plan_of
):
    plan = plan_of(daily_kpis(tables.silver()))
    assert len(get_shuffle_keys(plan)) == 1
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_sum", plan)
    assert "operador_responsavel" not in plan and "hidrometro_id" not in plan


def test_date_filter_is_pushed_down_to_parquet(tables, plan_of):
    plan = plan_of(tables.silver().filter(on_utc_date("timestamp_evento", RUN_DATE)))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp_evento", plan)


def test_load_deduplicates_map_side_and_shuffles_each_input_once(tables, plan_of):
    plan = plan_of(
        deduplicate_and_join_stored(
            tables.silver(), tables.silver(), copies=F.count("*")
        )
    )
    assert len(get_shuffle_keys(plan)) == 2
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "ReadSchema: struct<event_id:string>" in plan


def test_filters_on_decoded_events_do_not_reparse_json(tables, plan_of):
    events_df = decode_events(tables.read("bronze_lines"), "raw_line")
    filtered_df = events_df.filter(
        "vazao_lps > 1 AND estado = 'VA' AND timestamp_evento IS NOT NULL"
    )
    assert (
        plan_of(filtered_df).count("from_json")
        == plan_of(events_df).count("from_json")
        == 2
    )


@pytest.mark.parametrize("rows, is_broadcast", [(10**5, True), (10**9, False)])
def test_prefilter_broadcasts_only_small_key_sets(tables, plan_of, rows, is_broadcast):
    stored_df = tables.silver()
    ids_df = tables.silver().select("event_id")
    filtered_df = prefilter_by_keys(stored_df, ids_df, "event_id", rows)
    assert ("BroadcastExchange" in plan_of(filtered_df)) == is_broadcast


@pytest.mark.parametrize(
    "rows, width, is_broadcast",
    [(10, 10, True), (10, 10_000, False), (10_000, 1, False)],
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, plan_of, monkeypatch, rows, width, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 50_000)
    lookup = Lookup.of(spark.range(rows).withColumn("text", F.lit("x" * width)), "id")
    assert (
        "BroadcastExchange" in plan_of(lookup.join(spark.range(5), "left"))
    ) == is_broadcast


def test_scoring_uses_no_shuffle_join_or_python_udf(spark, odd_snapshot, plan_of):
    plan = plan_of(risk.stored_model_risk_scores(spark, odd_snapshot))
    assert not re.search("Exchange|Join|Python", plan)


@pytest.mark.parametrize("report", TIMELINE_REPORTS, ids=lambda report: report.__name__)
def test_only_non_skewed_meters_are_partitioned_by_meter_id_alone(
    spark, odd_snapshot, plan_of, monkeypatch, report
):
    assert get_shuffle_keys(plan_of(report(spark, odd_snapshot))) == [["hidrometro_id"]]

    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 300)
    plan = plan_of(report(spark, odd_snapshot))
    [non_skewed_subplan] = re.findall(r"(?s)REPARTITION_BY_NUM.*?FileScan", plan)
    assert "NOT (pmod(xxhash64(hidrometro_id" in non_skewed_subplan
    assert any("_slice" in keys for keys in get_shuffle_keys(plan))


def test_skew_join_splits_hot_key_when_other_side_is_grouped_by_join_key(
    spark, plan_of
):
    skewed_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "uuid() pad"
    )
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    scaled_down_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        "spark.sql.shuffle.partitions": "40",
    }
    with temporary_settings(spark, scaled_down_conf):
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)
