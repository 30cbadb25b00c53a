"""Tests that approximate reports stay within their error bounds relative to exact results."""

import math

import pytest

from hydrolake.reports import queries as reports
from hydrolake.risk.queries import approx_risk_thresholds
from hydrolake.risk.scoring_duckdb import scored_rows_sql
from hydrolake.schema import READING_COLUMNS
from hydrolake.sources.snapshot_duckdb import (
    EVENT_DATE,
    EVENT_MONTH,
    IS_ALERT,
    SILVER,
    TIMESTAMPED_SILVER,
    unpivot_readings,
)
from tests import odd_data
from tests.builders import event_time, make_silver_row, write_snapshot
from tests.compare import to_sorted_rows, run_duckdb


@pytest.fixture(scope="module")
def crowded_snapshot(tmp_path_factory):
    """Write a high-cardinality snapshot whose meters and values per group exceed sketch capacity."""
    rows = [
        make_silver_row(
            time=event_time(days=i % 3),
            hidrometro_id=f"HID-{i % 40_001}",
            status_sistema="NORMAL" if i % 4 else "ALERTA_VAZAO",
            **dict.fromkeys(READING_COLUMNS, 1 / (1.001 - i * 0.618 % 1)),
        )
        for i in range(90_000)
    ]
    snapshot_dir = tmp_path_factory.mktemp("crowded")
    return write_snapshot(
        snapshot_dir, silver_readings=rows, risk_model=odd_data.RISK_MODEL
    )


@pytest.fixture(params=["sample", "odd", "empty", "crowded"])
def snapshot(request):
    return request.getfixturevalue(f"{request.param}_snapshot")


def pair_with_exact_results(approx_df, exact_sql, snapshot, exact_columns):
    """Assert that the first `exact_columns` columns match and return (estimate, exact) pairs."""
    approx_by_key, exact_by_key = (
        {row[:exact_columns]: row[exact_columns:] for row in to_sorted_rows(result)}
        for result in (approx_df, run_duckdb(exact_sql, snapshot))
    )
    assert approx_by_key.keys() == exact_by_key.keys()
    return [(approx_by_key[key], exact_by_key[key]) for key in exact_by_key]


def assert_quantiles(estimates, values, probabilities, rank_error):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(math.floor((probability - rank_error) * len(values)), 1)
        max_rank = min(math.ceil((probability + rank_error) * len(values)), len(values))
        assert values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9


def test_active_meter_counts_are_within_5_percent(spark, snapshot):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {period}, estado, count(*), count(DISTINCT hidrometro_id),
                count(DISTINCT hidrometro_id) FILTER ({IS_ALERT})
            FROM {TIMESTAMPED_SILVER} WHERE hidrometro_id IS NOT NULL GROUP BY 2, 3"""
        for grain, period in {"day": EVENT_DATE, "month": EVENT_MONTH}.items()
    )
    approx_df = reports.approx_active_meters(spark, snapshot)
    for estimates, exact in pair_with_exact_results(
        approx_df, exact_sql, snapshot, exact_columns=4
    ):
        assert estimates == pytest.approx(exact, rel=0.05)


def test_reading_percentiles_are_within_rank_error_bound(spark, snapshot):
    exact_sql = f"""
        SELECT unidade_operacional, {EVENT_MONTH}, reading_name, count(*),
            list(reading_value ORDER BY reading_value)
        FROM {unpivot_readings(TIMESTAMPED_SILVER)} WHERE reading_value IS NOT NULL GROUP BY 1, 2, 3"""
    approx_df = reports.approx_reading_percentiles(spark, snapshot)
    for estimates, [values] in pair_with_exact_results(
        approx_df, exact_sql, snapshot, exact_columns=4
    ):
        assert_quantiles(estimates, values, [0.05, 0.5, 0.95, 0.99], rank_error=0.01)


def test_distance_percentiles_are_within_rank_error_bound(spark, snapshot):
    exact_sql = f"""
        SELECT centroid_id, count(*), count(*) FILTER (distance > 1.5),
            count(*) FILTER (distance > 2.5), list(distance ORDER BY distance)
        FROM {scored_rows_sql(SILVER)} GROUP BY 1"""
    approx_df = approx_risk_thresholds(spark, snapshot)
    for estimates, [values] in pair_with_exact_results(
        approx_df, exact_sql, snapshot, exact_columns=4
    ):
        assert_quantiles(estimates, values, [0.75, 0.95, 0.99], rank_error=0.002)
