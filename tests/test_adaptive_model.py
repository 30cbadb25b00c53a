"""Tests for incremental risk model updates from the streaming topic."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolake.risk.adaptive import AdaptationSettings, AdaptiveModel
from hydrolake.risk.model import RiskModel
from hydrolake.risk.scaling import Scaling
from hydrolake.schema import READING_COLUMNS
from hydrolake.sources.snapshot_duckdb import TOPIC_EVENTS
from hydrolake.streaming.queries import stream_model_update
from hydrolake.streaming.risk import model_history_table, score_and_adapt
from tests import brute_force, odd_data
from tests.builders import (
    event_time,
    make_event_json,
    make_message,
    make_silver_df,
    make_silver_row,
)
from tests.compare import assert_tables_equal, to_sorted_rows, run_duckdb
from tests.feed import StreamHarness

DAY = date(2026, 1, 30)
SCALING = Scaling(means=(50.0, 40.0, 7.0, 1.0, 0.5), stds=(30.0, 10.0, 0.5, 1.0, 0.5))
DEPLOYED_MODEL = RiskModel.from_centers(
    np.array([[20, 40, 7, 1, 0.5], [80, 40, 7, 1, 0.5]]), SCALING
)


def run_adaptive_job(feed, deployed_model=DEPLOYED_MODEL, **overrides):
    output_paths = feed.path("scores"), feed.path("models")
    job = score_and_adapt(
        feed.rows,
        deployed_model,
        *output_paths,
        feed.settings,
        AdaptationSettings(**overrides),
    )
    return job.result()


def read_model_history(feed):
    return model_history_table(feed.spark, feed.path("models")).read()


def update_model(spark, model, flows, day, settings):
    events_df = make_silver_df(
        spark, [make_silver_row(vazao_lps=flow) for flow in flows]
    )
    return model.follow(events_df.withColumn("day", F.lit(day)), "day", settings)[day]


def test_update_combines_new_events_with_prior_statistics(spark):
    settings = AdaptationSettings(prior_events=4)
    initial = AdaptiveModel.starting_from(DEPLOYED_MODEL, settings)
    prior_flows = [20, 20, 80, 80]
    new_flows = [30.0, 40.0]

    updated = update_model(spark, initial, new_flows, DAY, settings)

    assert (updated.version, updated.weights) == (1, (4, 2))
    assert updated.model.centers[:, 0] == pytest.approx([27.5, 80])
    scaling = updated.model.centroids[0].scaling
    assert scaling.means[0] == pytest.approx(np.mean(prior_flows + new_flows))
    assert scaling.stds[0] == pytest.approx(np.std(prior_flows + new_flows))


def test_weights_decay_by_half_after_one_half_life(spark):
    previous = AdaptiveModel(3, DAY, (8, 8), DEPLOYED_MODEL)
    updated = update_model(
        spark, previous, [20.0], date(2026, 2, 1), AdaptationSettings(half_life_days=2)
    )
    assert updated.weights == (5, 4)


def test_update_is_robust_to_outliers_and_missing_readings(spark):
    initial = AdaptiveModel.starting_from(DEPLOYED_MODEL, AdaptationSettings())
    model = update_model(
        spark, initial, [3.4e38, None, np.nan], DAY, AdaptationSettings()
    ).model
    assert model.centers == pytest.approx(DEPLOYED_MODEL.centers, rel=0.05)
    assert model.centroids[0].scaling.stds == pytest.approx(SCALING.stds, rel=0.2)


def test_new_events_score_as_normal_after_sustained_drift(feed):
    rng = Random(2)
    feed.deliver(
        *(
            make_message(
                200 * day + i,
                make_event_json(
                    vazao_lps=rng.choice([20, 80]), pressao_psi=rng.gauss(80, 2)
                ),
                published=event_time(days=day),
            )
            for day in range(5)
            for i in range(200)
        )
    )
    scores = run_adaptive_job(feed, prior_events=100, half_life_days=1)
    risk_classes = to_sorted_rows(
        scores.select("model_version", "classificacao_risco").distinct()
    )
    assert [label for version, label in risk_classes if version == 0] == [
        "RISCO_CRITICO_ANOMALIA"
    ]
    assert [label for version, label in risk_classes if version == 4] == [
        "OPERACAO_NORMAL"
    ]


def test_scores_are_reproducible_from_recorded_model_version(feed, odd_snapshot):
    deployed_model = RiskModel.from_rows(odd_data.RISK_MODEL)
    scores = feed.run_in_parts(
        odd_data.generate_tables()["topic_messages"],
        lambda: run_adaptive_job(feed, deployed_model),
    )
    readings_sql = (
        f"SELECT message_id, {', '.join(READING_COLUMNS)} FROM {TOPIC_EVENTS}"
    )
    events = run_duckdb(readings_sql, odd_snapshot).to_pandas().set_index("message_id")
    scores = scores.toArrow().to_pandas()
    models = read_model_history(feed).toArrow().to_pandas()

    assert sorted(scores.message_id) == sorted(events.index)
    assert sorted(models.model_version) == sorted(
        [*range(scores.model_version.max() + 2)] * 3
    )
    for version, version_scores in scores.groupby("model_version"):
        model = models[models.model_version == version].sort_values("centroid_id")
        distances = brute_force.compute_centroid_distances(
            events.loc[version_scores.message_id], model
        )
        nearest_ids = model.centroid_id.to_numpy()[distances.argmin(axis=1)]
        assert np.array_equal(version_scores.cluster_perfil_operacao, nearest_ids)
        assert np.allclose(
            version_scores.score_anomalia_distancia, distances.min(axis=1), atol=0.005
        )


def test_batch_replay_is_idempotent(feed):
    for i in range(2):
        feed.deliver(make_message(i, make_event_json(vazao_lps=35)))
        scores = to_sorted_rows(run_adaptive_job(feed))
    versions = to_sorted_rows(read_model_history(feed))
    feed.forget_last_commit()
    assert (
        to_sorted_rows(run_adaptive_job(feed)),
        to_sorted_rows(read_model_history(feed)),
    ) == (scores, versions)


@pytest.mark.parametrize("snapshot", ["sample", "empty"], indirect=True)
def test_snapshot_events_are_scored_exactly_once(spark, snapshot):
    scores = stream_model_update(spark, snapshot).dropna(
        subset="score_anomalia_distancia"
    )
    expected = run_duckdb(f"SELECT message_id FROM {TOPIC_EVENTS}", snapshot)
    assert_tables_equal(scores.select("message_id"), expected)


def test_backlog_and_daily_batches_produce_same_model(spark, tmp_path):
    daily_batches = [
        [
            make_message(
                10 * day + i, make_event_json(vazao_lps=flow), event_time(days=day)
            )
            for i in range(10)
        ]
        for day, flow in enumerate([48, 56, 64])
    ]
    backlog_feed = StreamHarness(spark, tmp_path / "at once")
    daily_feed = StreamHarness(spark, tmp_path / "daily")
    backlog_feed.deliver(*(message for batch in daily_batches for message in batch))
    run_adaptive_job(backlog_feed, prior_events=2)
    for batch in daily_batches:
        daily_feed.deliver(*batch)
        run_adaptive_job(daily_feed, prior_events=2)
    assert_tables_equal(
        read_model_history(backlog_feed).drop("batch"),
        read_model_history(daily_feed).drop("batch"),
    )
