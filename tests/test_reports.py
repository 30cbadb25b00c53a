"""Example-based tests for the boundary conditions of the reports and audits."""

import math
from datetime import date

import pytest

from hydrolake.functions.clock import DAY, MINUTE
from hydrolake.quality import silver as audits
from hydrolake.reports import alerts, meters, ranges, units
from hydrolake.risk import features
from hydrolake.schema import OPERATING_UNITS_SCHEMA
from hydrolake.sources.frames import create_small_df
from tests.builders import (
    PREVIOUS_LOAD_DATE,
    RUN_DATE,
    event_time,
    make_silver_df,
    make_silver_row,
)
from tests.compare import assert_rows_equal

ALERT = "ALERTA_VAZAO"
METER = "HID-1"


@pytest.fixture
def series(spark):
    """Return a factory that builds one meter's rows from (minutes after noon, column value) pairs."""

    def build_series(column, *points):
        rows = [
            make_silver_row(time=event_time(minutes=minute), **{column: value})
            for minute, value in points
        ]
        return make_silver_df(spark, rows)

    return build_series


@pytest.fixture
def listed_units(spark):
    unit_rows = [("ETA-Norte", "São Brás", "VA"), ("ETA-Muda", "Ermo", "OB")]
    return create_small_df(spark, unit_rows, OPERATING_UNITS_SCHEMA)


def test_reporting_gaps_must_exceed_one_hour_by_default(series):
    df = series("vazao_lps", (0, 1.0), (60, None), (120.5, 1.0))
    assert_rows_equal(
        meters.reporting_gaps(df),
        [(METER, event_time(hours=1), event_time(minutes=120.5), 3630.0)],
    )
    assert meters.reporting_gaps(df, longer_than=59 * MINUTE).count() == 2


def test_pressure_drop_thresholds_are_inclusive(series):
    df = series("pressao_psi", (0, 40.3), (30, 25.3), (30, 1.0), (61, 0.0))
    expected = [(METER, event_time(minutes=30), event_time(), 25.3, 15.0, False)]
    assert_rows_equal(meters.pressure_drops(df), expected, tolerance=0)


def test_daily_volume_caps_forward_fill_at_30_minutes_and_splits_at_midnight(series):
    df = series("vazao_lps", (0, 10.0), (700, 20.0), (710, -1.0))
    assert_rows_equal(
        meters.daily_volume(df),
        [
            (METER, date(2026, 1, 30), 3000.0, 18 + 12 - 0.6),
            (METER, date(2026, 1, 31), 1200.0, -1.2),
        ],
    )
    with pytest.raises(ValueError, match="a day at most"):
        meters.daily_volume(df, max_hold=2 * DAY)


def test_stuck_runs_ignore_missing_values(series):
    df = series("ph_agua", *enumerate([7.0, 7.1, 7.1, None, math.nan, 7.1, 7.0]))
    runs_df = meters.stuck_runs(df, min_points=3).filter("reading_name = 'ph_agua'")
    assert_rows_equal(
        runs_df,
        [(METER, "ph_agua", event_time(minutes=1), event_time(minutes=5), 3, 7.1)],
    )


def test_alert_episode_ends_at_first_timestamp_without_alerts(series):
    statuses = (0, ALERT), (1, None), (2, "NORMAL"), (2, ""), (5, "NORMAL"), (9, ALERT)
    assert_rows_equal(
        alerts.episodes(series("status_sistema", *statuses)),
        [
            (
                METER,
                event_time(),
                event_time(minutes=2),
                2,
                event_time(minutes=5),
                300.0,
            ),
            (METER, event_time(minutes=9), event_time(minutes=9), 1, None, None),
        ],
    )


def test_last_normal_reading_strictly_precedes_alert(series):
    df = series(
        "status_sistema", (0, ALERT), (0, "NORMAL"), (9000, "NORMAL"), (9000, ALERT)
    )
    result_df = alerts.with_last_normal_reading(df).select(
        "timestamp_evento", "normal_at"
    )
    assert_rows_equal(
        result_df, [(event_time(), None), (event_time(minutes=9000), event_time())]
    )


def test_normal_range_bounds_are_inclusive(series):
    df = series("ph_agua", *enumerate([6.49, 6.5, 8.5, 8.51, math.inf]))
    assert_rows_equal(
        ranges.compliance(df).filter("reading_name = 'ph_agua'"),
        [("ETA-Norte", date(2026, 1, 1), "ph_agua", 1, 1, 2, 1, 50.0)],
    )
    violations_df = ranges.unflagged_violations(df).select(
        "reading_value", "side", "limit_value"
    )
    assert_rows_equal(violations_df, [(6.49, "below", 6.5), (8.51, "above", 8.5)])


def test_rolling_week_spans_seven_calendar_days_including_empty_days(series):
    statuses = [
        (day * 1440, status)
        for day, status in [(0, ALERT), (6, "NORMAL"), (7, "NORMAL")]
    ]
    rolling_df = units.rolling_week(series("status_sistema", *statuses))
    assert_rows_equal(
        rolling_df.select("rows_7d", "alert_pct_7d", "prior_alert_pct_7d"),
        [(1, 100.0, None), (2, 50.0, None), (2, 0.0, 100.0)],
    )


def test_daily_coverage_includes_days_when_only_other_units_reported(
    series, listed_units
):
    first_date = date(2026, 1, 30)
    second_date = date(2026, 2, 1)
    df = series(
        "unidade_operacional", (0, "ETA-Norte"), (1, "ETA-Norte"), (2880, "BANCADA")
    )
    assert_rows_equal(
        units.daily_coverage(df, listed_units),
        [
            ("ETA-Norte", first_date, 2, 1, first_date),
            ("ETA-Norte", second_date, 0, 0, first_date),
            ("ETA-Muda", first_date, 0, 0, None),
            ("ETA-Muda", second_date, 0, 0, None),
        ],
    )


def test_unlisted_places_suggests_likely_unit(series, listed_units):
    df = series(
        "unidade_operacional", *enumerate(["ETA-Norte", " eta-NORTE", "ETA-Muda", None])
    )
    assert_rows_equal(
        audits.unlisted_places(df, listed_units).select("problem", "suggested_unit"),
        [
            ("unknown_unit", "ETA-Norte"),
            ("wrong_place", "ETA-Muda"),
            ("missing_value", None),
        ],
    )


def test_repeated_events_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [
        make_silver_row("single"),
        *[make_silver_row("repeat", ph_agua=math.nan)] * 2,
        *[make_silver_row("conflict")] * 2,
        make_silver_row(
            "conflict", cidade=None, ph_agua=8.0, data_processamento=RUN_DATE
        ),
    ]
    assert_rows_equal(
        audits.repeated_events(make_silver_df(spark, rows)),
        [
            ("repeat", 2, 1, "", 1, PREVIOUS_LOAD_DATE, PREVIOUS_LOAD_DATE),
            ("conflict", 3, 2, "cidade,ph_agua", 2, PREVIOUS_LOAD_DATE, RUN_DATE),
        ],
    )


def test_monthly_drift_compares_only_consecutive_months(series):
    flows_by_day = {0: [-1.0, 1.0, 2.0, 2.0], 10: [2.0, 900.0], 70: [5.0]}
    points = [
        (day * 1440, flow) for day, values in flows_by_day.items() for flow in values
    ]
    drift_df = features.monthly_drift(series("vazao_lps", *points)).filter(
        "reading_name = 'vazao_lps'"
    )
    assert_rows_equal(
        drift_df, [("VA", "vazao_lps", date(2026, 2, 1), 2, 451.0, 4, 1.0, 0.5)]
    )
