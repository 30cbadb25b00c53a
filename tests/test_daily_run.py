"""Tests for the daily pipeline, from Bronze files to dashboard views."""

from pathlib import Path

import pytest

from hydrolake.functions.clock import DAY
from hydrolake.plans import queries, views
from hydrolake.plans.daily import post_run_check, run_daily, run_stages
from hydrolake.risk.model import RiskModel
from hydrolake.risk.queries import risk_model_train
from hydrolake.risk.scoring import score_risk
from hydrolake.risk.scoring_duckdb import RISK_SCORES
from tests.builders import RUN_DATE, event_time, make_event_json, write_bronze_file
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    to_sorted_rows,
    run_duckdb,
)
from tests.faults import InjectedFailure, stopping_at


def test_next_daily_run_updates_tables_model_and_views(spark, lakehouse, silver):
    write_bronze_file(
        lakehouse.bronze,
        "1.json",
        make_event_json("e1", vazao_lps=10),
        make_event_json("e2", vazao_lps=20),
    )
    run_daily(spark, lakehouse, RUN_DATE)
    first_model = RiskModel.load(spark, lakehouse.model)
    assert_rows_equal(post_run_check(spark), [("São Brás", "ETA-Norte", 2, 15.0, 0.0)])

    alert = make_event_json("e3", vazao_lps=90, status_sistema="ALERTA_VAZAO")
    write_bronze_file(
        lakehouse.bronze,
        "2.json",
        alert,
        make_event_json("e4", event_time(days=9), cidade="Ermo"),
        "{",
    )
    reports = run_daily(spark, lakehouse, RUN_DATE + DAY)

    assert (
        reports["load_silver"].appended_events,
        reports["rebuild_gold"].rows_read,
    ) == (2, 4)
    assert_rows_equal(
        post_run_check(spark),
        [
            ("São Brás", "ETA-Norte", 3, 40.0, 33.33),
            ("Ermo", "ETA-Norte", 1, 50.0, 0.0),
        ],
    )
    assert spark.table(views.DETAIL_VIEW).count() == 4
    assert_rows_equal(
        spark.table(views.ALERT_VIEW),
        [("ETA-Norte", "São Brás", "ALERTA_VAZAO", 1, 40.0, 90.0, event_time())],
    )
    retrained_model = RiskModel.load(spark, lakehouse.model)
    assert retrained_model != first_model
    assert_tables_equal(
        spark.newSession().table(views.RISK_VIEW),
        score_risk(silver.read(), retrained_model),
    )


def test_failed_load_skips_downstream_stages(spark, lakehouse):
    write_bronze_file(lakehouse.bronze, "1.json", make_event_json())
    with stopping_at("append", lakehouse.silver, after=True):
        run_daily(spark, lakehouse, RUN_DATE, retries=0)
    assert not Path(lakehouse.gold_zone).exists()


def test_retries_only_failed_stage_up_to_retry_limit():
    calls = []

    def make_stage(name, num_failures=0):
        def run():
            calls.append(name)
            if calls.count(name) <= num_failures:
                raise InjectedFailure(name)

        return run

    stages = {
        "a": make_stage("a"),
        "b": make_stage("b", 1),
        "c": make_stage("c", 2),
        "d": make_stage("d"),
    }
    with pytest.raises(InjectedFailure, match="c"):
        run_stages(stages, retries=1)
    assert calls == ["a", "b", "b", "c", "c"]


def test_results_are_unchanged_when_later_queries_reuse_catalog_names(
    spark, odd_snapshot
):
    catalog_queries = [
        queries.daily_run,
        queries.quality_kpi_view,
        queries.silver_table_register,
        queries.leak_risk_view,
        queries.maintenance_alert_view,
        queries.telemetry_detail_view,
        queries.daily_run,
    ]
    results = (query(spark, odd_snapshot) for query in catalog_queries)
    for result_df, initial_rows in [
        (df, to_sorted_rows(df.select("*"))) for df in results
    ]:
        assert_rows_equal(result_df, initial_rows)


def test_risk_view_uses_currently_stored_model(spark, snapshot):
    stages_df = queries.risk_view_follows_model(spark, snapshot)
    deployed_model_sql = f"""
        SELECT cluster_perfil_operacao AS centroid_id, sum(count(*)) OVER ()::BIGINT AS stage_rows,
            count(*) FILTER (classificacao_risco = 'RISCO_CRITICO_ANOMALIA') AS critical_count,
            count(*) FILTER (classificacao_risco = 'RISCO_MODERADO') AS moderate_count
        FROM ({RISK_SCORES}) GROUP BY 1"""
    expected = run_duckdb(deployed_model_sql, snapshot)
    assert_tables_equal(
        stages_df.filter("stage = 1 AND row_count > 0")[expected.column_names], expected
    )
    comparison_columns = ["center_vazao_lps", "center_ph_agua", "row_count"]
    assert_tables_equal(
        stages_df.filter("stage = 2")[comparison_columns],
        risk_model_train(spark, snapshot)[comparison_columns],
    )
    assert stages_df.count() == 6
