"""Test anomaly model training against brute-force fits over all rows."""

import math
from collections import Counter

import numpy as np
import pytest

from hydrolake.plans.queries import leak_risk_view
from hydrolake.risk import queries
from hydrolake.risk.model import RiskModel
from hydrolake.risk.training import fit_models, retrain_with_warm_start, retrain_model
from hydrolake.schema import MEAN_COLUMNS, READING_COLUMNS, STD_COLUMNS, UNIT_COL
from hydrolake.sources.snapshot import Snapshot
from tests import brute_force, odd_data
from tests.brute_force import Scaler, read_silver
from tests.builders import make_silver_df, make_silver_row, write_snapshot
from tests.compare import assert_rows_equal, to_sorted_rows, run_duckdb


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    """Return the directory of each snapshot that contains readings."""
    return request.getfixturevalue(f"{request.param}_snapshot")


def collect_sorted_centroids(centroids_df):
    return centroids_df.toArrow().to_pandas().sort_values("centroid_id")


def read_deployed_model(folder):
    return run_duckdb(
        "SELECT * FROM risk_model ORDER BY centroid_id", folder
    ).to_pandas()


def expected_scores(points, centers):
    labels, distances = brute_force.find_nearest_centroids(points, centers)
    columns = labels + 1, distances.round(2), brute_force.classify_risk(distances)
    return list(zip(*(column.tolist() for column in columns)))


def test_trained_model_is_near_optimal_and_used_by_risk_view(spark, folder):
    readings = read_silver(folder)
    model = collect_sorted_centroids(queries.risk_model_train(spark, folder))
    scaler = Scaler(readings)
    points = scaler(readings)
    centers = scaler(model, "center_")

    assert list(model.centroid_id) == [1, 2, 3]
    assert np.allclose(model[list(MEAN_COLUMNS)], scaler.means)
    assert np.allclose(model[list(STD_COLUMNS)], scaler.stds)
    assert list(model.row_count) == brute_force.sizes(points, centers)
    assert brute_force.cost(points, centers) <= 1.03 * brute_force.compute_best_cost(
        points, 3
    )

    view_df = leak_risk_view(spark, folder)
    assert_rows_equal(
        view_df.select(*view_df.columns[-3:]), expected_scores(points, centers)
    )


def test_cluster_count_sweep_is_near_optimal_for_each_k(spark, folder):
    readings = read_silver(folder)
    models = collect_sorted_centroids(queries.cluster_count_sweep(spark, folder))
    scaler = Scaler(readings)
    points = scaler(readings)
    assert Counter(models.k) == {k: k for k in range(2, 7)}
    for k, model in models.groupby("k"):
        centers = scaler(model, "center_")
        assert list(model.row_count) == brute_force.sizes(points, centers)
        assert np.allclose(model.model_cost, brute_force.cost(points, centers))
        assert model.model_cost.max() <= 1.05 * brute_force.compute_best_cost(points, k)


def test_warm_start_matches_twenty_lloyd_iterations(spark, folder):
    readings = read_silver(folder)
    deployed_model = read_deployed_model(folder)
    scaler = Scaler(readings)
    points = scaler(readings)
    initial_centers = scaler(deployed_model, "center_")
    expected_centers = brute_force.run_lloyd_iterations(points, initial_centers, 20)

    model = collect_sorted_centroids(queries.risk_model_warm_start(spark, folder))
    assert list(model.centroid_id) == list(deployed_model.centroid_id)
    assert np.allclose(scaler(model, "center_"), expected_centers, rtol=0, atol=1e-9)
    assert np.allclose(
        model.moved_distance, np.linalg.norm(expected_centers - initial_centers, axis=1)
    )
    assert list(model.row_count) == brute_force.sizes(points, expected_centers)


def test_model_change_impact_cross_tabulates_risk_classes(spark, folder):
    readings = read_silver(folder)
    deployed_model = read_deployed_model(folder)
    scaler = Scaler(readings)
    retrained_centers = brute_force.run_lloyd_iterations(
        scaler(readings), scaler(deployed_model, "center_"), 20
    )
    readings["before"] = brute_force.classify_risk(
        brute_force.compute_centroid_distances(readings, deployed_model).min(1)
    )
    readings["after"] = brute_force.classify_risk(
        brute_force.find_nearest_centroids(scaler(readings), retrained_centers)[1]
    )
    readings["alert"] = readings.status_sistema.notna() & (
        readings.status_sistema != "NORMAL"
    )
    expected = (
        readings.groupby(["before", "after"]).alert.agg(["size", "sum"]).reset_index()
    )
    assert_rows_equal(
        queries.risk_model_change_impact(spark, folder),
        expected.itertuples(index=False),
    )


def test_backtest_trains_only_on_readings_before_cutoff(spark, folder):
    readings = read_silver(folder)
    result = collect_sorted_centroids(queries.risk_model_backtest(spark, folder))
    event_times = readings.timestamp_evento
    splits = {
        "train": readings[event_times < "2026-01-01"],
        "test": readings[event_times >= "2026-01-01"],
    }
    scaler = Scaler(splits["train"])
    centers = scaler(result[result.split_name == "train"], "center_")
    train_points = scaler(splits["train"])
    assert brute_force.cost(
        train_points, centers
    ) <= 1.03 * brute_force.compute_best_cost(train_points, 3)

    for split_name, split in splits.items():
        split_result = result[result.split_name == split_name]
        labels, distances = brute_force.find_nearest_centroids(scaler(split), centers)
        critical_counts = np.bincount(labels, distances > 2.5, minlength=3)
        moderate_counts = (
            np.bincount(labels, distances > 1.5, minlength=3) - critical_counts
        )
        assert np.array_equal(scaler(split_result, "center_"), centers)
        assert list(split_result.split_rows) == [len(split)] * 3
        assert list(split_result.row_count) == brute_force.sizes(scaler(split), centers)
        assert np.array_equal(
            [split_result.critical_count, split_result.moderate_count],
            [critical_counts, moderate_counts],
        )


def test_large_units_are_scored_with_near_optimal_per_unit_models(spark, folder):
    readings = read_silver(folder)
    models = collect_sorted_centroids(queries.risk_model_per_unit(spark, folder))
    large_units = {
        unit: unit_readings
        for unit, unit_readings in readings.groupby(UNIT_COL)
        if len(unit_readings) >= 30
    }
    assert Counter(models[UNIT_COL]) == dict.fromkeys(large_units, 3)

    total_cost = 0
    best_total_cost = 0
    expected_rows = []
    for unit, model in models.groupby(UNIT_COL):
        scaler = Scaler(large_units[unit])
        points, centers = scaler(large_units[unit]), scaler(model, "center_")
        assert list(model.unit_rows) == [len(points)] * 3
        assert list(model.row_count) == brute_force.sizes(points, centers)
        assert np.allclose(model.model_cost, brute_force.cost(points, centers))
        total_cost += len(points) * brute_force.cost(points, centers)
        best_total_cost += len(points) * brute_force.compute_best_cost(points, 3)
        expected_rows += [
            (unit, "unit", *score) for score in expected_scores(points, centers)
        ]
    assert total_cost <= 1.03 * best_total_cost

    network_scores_df = queries.stored_model_risk_scores(spark, folder)
    for unit, *score in to_sorted_rows(
        network_scores_df.select(UNIT_COL, *network_scores_df.columns[-3:])
    ):
        if unit not in large_units:
            expected_rows.append((unit, "network", *score))
    unit_scores_df = queries.unit_model_risk_scores(spark, folder)
    assert_rows_equal(
        unit_scores_df.select(UNIT_COL, *unit_scores_df.columns[-4:]), expected_rows
    )


def test_training_on_empty_snapshot_returns_empty_clusters(spark, empty_snapshot):
    for query, centroid_count in {
        queries.risk_model_train: 3,
        queries.risk_model_warm_start: 3,
        queries.cluster_count_sweep: 20,
        queries.risk_model_backtest: 0,
        queries.risk_model_per_unit: 0,
    }.items():
        assert_rows_equal(
            query(spark, empty_snapshot).select("row_count"), [(0,)] * centroid_count
        )


def test_fit_is_near_optimal_with_extreme_outliers(spark, tmp_path):
    """Extreme outliers compress the z-scores of all other rows into a narrow range around zero."""
    inliers = (
        np.random.default_rng(4)
        .lognormal(0, 0.7, (2000, len(READING_COLUMNS)))
        .tolist()
    )
    outliers_by_unit = {
        "one": [1e6],
        "three": [1e6, 4e5, 1e5],
        "sentinel": [9999.0] * 20,
        "none": [],
    }
    rows = [
        make_silver_row(
            unidade_operacional=unit, **dict(zip(READING_COLUMNS, readings))
        )
        for unit, outliers in outliers_by_unit.items()
        for readings in inliers + [[value] * len(READING_COLUMNS) for value in outliers]
    ]
    folder = write_snapshot(tmp_path, silver_readings=rows)
    silver_df = Snapshot(spark, folder).silver()
    unit_costs = dict(
        queries.risk_model_per_unit(spark, folder)[UNIT_COL, "model_cost"].collect()
    )

    for unit, unit_readings in read_silver(folder).groupby(UNIT_COL):
        best_cost = brute_force.compute_best_cost(
            Scaler(unit_readings)(unit_readings), 3
        )
        [fit] = fit_models(silver_df.where(silver_df[UNIT_COL] == unit), [3])
        assert max(fit.cost, unit_costs[unit]) <= 1.03 * best_cost


def test_three_distinct_points_form_three_clusters_when_two_are_nearly_equal(spark):
    flows = [0.0] * 50 + [100.0] * 49 + [100.001]
    [fit] = fit_models(
        make_silver_df(spark, [make_silver_row(vazao_lps=flow) for flow in flows]), [3]
    )
    assert sorted(fit.row_counts) == [1, 49, 50]


def test_constant_and_missing_features_do_not_contribute_to_cost(spark):
    rows = [make_silver_row(ph_agua=0.1, pressao_psi=None, vazao_lps=math.nan)] * 7
    [fit] = fit_models(make_silver_df(spark, rows), [3])
    assert (fit.row_counts, fit.cost) == ((7, 0, 0), 0)
    assert fit.model.centroids[0].center == (0, 0, 0.1, 1, 0.5)
    assert fit.model.centroids[0].scaling.stds == (0,) * 5


def test_warm_start_preserves_centroid_of_empty_cluster(spark, tmp_path):
    distant_centroid = odd_data.RISK_MODEL[0] | {"center_vazao_lps": 9000}
    deployed_model = RiskModel.from_rows([odd_data.RISK_MODEL[1], distant_centroid])
    silver_df = make_silver_df(
        spark, [make_silver_row(vazao_lps=flow) for flow in (10.0, 12.0)]
    )
    fit = retrain_with_warm_start(silver_df, deployed_model, str(tmp_path / "model"))
    assert (fit.model.ids, fit.row_counts) == ([2, 7], (2, 0))
    assert fit.model.centers[:, 0] == pytest.approx([11, 9000])


def test_retraining_overwrites_saved_model_and_is_independent_of_partitioning(
    spark, odd_snapshot, tmp_path
):
    silver_df = Snapshot(spark, odd_snapshot).silver()
    model_path = str(tmp_path / "model")
    retrain_model(silver_df, model_path, clusters=5)
    saved_model = retrain_model(silver_df, model_path).model
    assert RiskModel.load(spark, model_path) == saved_model

    [repartitioned_fit] = fit_models(silver_df.repartition(7), [3])
    assert np.allclose(repartitioned_fit.model.centers, saved_model.centers)
