"""Tests comparing timeline operators to a pure Python reference for regular, hot and mixed keys."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from hydrolake.operators import skew
from hydrolake.operators.timeline import Timeline
from hydrolake.schema import DOUBLE, TIMESTAMP, STRING, build_schema
from hydrolake.sources.frames import create_small_df
from tests.builders import event_time
from tests.compare import assert_rows_equal

TIMELINE_SCHEMA = build_schema(meter=STRING, time=TIMESTAMP, a=DOUBLE, b=DOUBLE)


def _generate_rows() -> list[tuple]:
    """Generate rows with dense periods and long gaps, many exactly on a time bucket or window boundary."""
    rng = Random(3)
    return [
        (
            rng.choice(["big"] * 12 + ["small", "small", "", None]),
            (
                event_time(
                    days=rng.choice([0, 0, 1, 1, 2, 9, -21_000]),
                    minutes=rng.choice([2, 5, 240]) * rng.randrange(12),
                    microseconds=rng.choice([0, 0, 0, 1, -1]),
                )
                if rng.random() < 0.97
                else None
            ),
            rng.choice([1.0] * 8 + [2.0, None]),
            rng.choice([None, None, 5.0, 6.0]),
        )
        for _ in range(700)
    ] + [("single", event_time(), 1.0, None)]


def _expected_points_by_meter() -> dict[str, list[tuple]]:
    """Return each meter's `(time, a, b)` points in time order, using the maximum values per timestamp."""
    values_by_meter_time = {}
    for meter, time, *values in _generate_rows():
        if meter is not None and time is not None:
            values_by_meter_time.setdefault((meter, time), []).append(values)
    points_by_meter = {}
    for (meter, time), values in sorted(values_by_meter_time.items()):
        max_values = (
            max(filter(None, column), default=None) for column in zip(*values)
        )
        points_by_meter.setdefault(meter, []).append((time, *max_values))
    return points_by_meter


@pytest.fixture(params=[10_000, 300, 0], ids=["none busy", "one busy", "all busy"])
def points(spark, request, monkeypatch):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", request.param)
    df = create_small_df(spark, _generate_rows(), TIMELINE_SCHEMA)
    return Timeline.of(df, "meter", "time", a=F.max("a"), b=F.max("b"))


def test_with_neighbours_adds_previous_and_next_points(points):
    expected = []
    for meter, meter_points in _expected_points_by_meter().items():
        padded_times = [None, *(time for time, _, _ in meter_points), None]
        expected += [
            (meter, *padded_times[index : index + 3])
            for index in range(len(meter_points))
        ]
    result_df = points.with_neighbours().selectExpr(
        "meter", "previous.time AS earlier", "time", "next.time AS later"
    )
    assert_rows_equal(result_df, expected)


def test_filter_is_applied_after_neighbours_are_computed(points):
    expected = [
        (meter, previous_point[0], point[0])
        for meter, meter_points in _expected_points_by_meter().items()
        for previous_point, point in zip(meter_points, meter_points[1:])
        if previous_point[1] == 2
    ]
    result_df = points.with_neighbours(where=F.col("previous.a") == 2)
    assert_rows_equal(
        result_df.selectExpr("meter", "previous.time AS earlier", "time"), expected
    )


def test_running_aggregates_include_all_preceding_points(points):
    expected = [
        (
            meter,
            time,
            sum(filter(None, (b for _, _, b in meter_points[:index]))) or None,
        )
        for meter, meter_points in _expected_points_by_meter().items()
        for index, (time, _, _) in enumerate(meter_points)
    ]
    assert_rows_equal(
        points.with_running(b=F.sum).select("meter", "time", "b_before"), expected
    )


@pytest.mark.parametrize("min_points", [1, 4])
def test_runs_skip_missing_values(points, min_points):
    expected = []
    for meter, meter_points in _expected_points_by_meter().items():
        for col_index, col_name in enumerate("ab", start=1):
            non_null_points = [
                point for point in meter_points if point[col_index] is not None
            ]
            runs = [
                list(run)
                for _, run in groupby(
                    non_null_points, key=lambda point: point[col_index]
                )
            ]
            next_run_starts = [*(run[0][0] for run in runs[1:]), None]
            expected += [
                (
                    meter,
                    col_name,
                    run[0][col_index],
                    run[0][0],
                    run[-1][0],
                    len(run),
                    next_run_start,
                )
                for run, next_run_start in zip(runs, next_run_starts)
                if len(run) >= min_points
            ]
    assert_rows_equal(points.runs(["a", "b"], min_points), expected)


@pytest.mark.parametrize("days", [1, 7])
def test_trailing_sums_include_window_start_and_exclude_current_point(points, days):
    window_duration = timedelta(days=days)
    expected = [
        (
            meter,
            time,
            sum(
                (
                    a or 0
                    for other_time, a, _ in meter_points
                    if time - window_duration <= other_time < time
                ),
                0.0,
            ),
        )
        for meter, meter_points in _expected_points_by_meter().items()
        for time, _, _ in meter_points
    ]
    result_df = points.with_trailing_sums({"total": F.col("a")}, days)
    assert_rows_equal(result_df.select("meter", "time", "total"), expected)


def test_trailing_sums_keep_precision_after_extreme_value_leaves_window(spark):
    values_by_hour = {0: 3.4e38, 25: 0.25, 26: 0.5, 27: 0.0}
    df = create_small_df(
        spark,
        [("m", event_time(hours=h), a, None) for h, a in values_by_hour.items()],
        TIMELINE_SCHEMA,
    )
    sums_df = Timeline.of(df, "meter", "time", a=F.max("a")).with_trailing_sums(
        {"s": F.col("a")}, 1
    )
    assert_rows_equal(sums_df.select("s"), [(0.0,), (0.0,), (0.25,), (0.75,)])
