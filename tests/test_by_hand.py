"""Edge-case tests for reports, using small inputs and hand-calculated expected results.

All events and malformed lines are synthetic.
"""

import math
from datetime import date

import pytest

from hydrolake.quality import queries as audits
from hydrolake.reports import queries as reports
from hydrolake.risk import queries as risk
from hydrolake.schema import (
    FLOW_COL,
    METER_COL,
    OPERATING_UNITS_SCHEMA,
    PRESSURE_COL,
    RISK_MODEL_SCHEMA,
    STATUS_COL,
    UNIT_COL,
)
from tests.builders import (
    BASE_TIME,
    event_time,
    make_event_json,
    make_message,
    make_silver_row,
    write_snapshot,
)
from tests.compare import assert_rows_equal

DAY, MONTH = date(2026, 1, 30), date(2026, 1, 1)
LOCATION = ("VA", "São Brás", "ETA-Norte")
ALERT = {STATUS_COL: "ALERTA_VAZAO"}
CRITICAL = "RISCO_CRITICO_ANOMALIA"
MODERATE = "RISCO_MODERADO"
NORMAL = "OPERACAO_NORMAL"

# Two centroids that differ only in flow (50 and 150 L/s), with a standard deviation of 10 L/s.
MODEL = [
    dict(
        zip(
            RISK_MODEL_SCHEMA.names,
            (centroid_id, flow, 40, 7, 1, 0.5, 60, 40, 7, 1, 0.5, 10, 1, 1, 1, 0),
        )
    )
    for centroid_id, flow in [(1, 50), (2, 150)]
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a snapshot of the given Silver rows and other tables."""

    def run_query(query, *silver_rows, **tables):
        snapshot_dir = write_snapshot(
            tmp_path, silver_readings=list(silver_rows), risk_model=MODEL, **tables
        )
        return query(spark, snapshot_dir)

    return run_query


def flowing(flow, time=BASE_TIME, event_id="e1", **changes):
    return make_silver_row(event_id, time, vazao_lps=flow, **changes)


def make_bronze_rows(*lines, file_path="a", landed_at=BASE_TIME):
    return [
        {"file_path": file_path, "landed_at": landed_at, "raw_line": line}
        for line in lines
    ]


def test_file_counts(run):
    file_a_rows = make_bronze_rows(
        '{"event_id": 12345678.5}', '{"event_id": "12345678.5"}', "{}", " ", "[]"
    )
    file_b_rows = make_bronze_rows(
        '{"event_id": null}', make_event_json("e2"), file_path="b"
    )
    expected = [("a", 5, 1, 3, 1, 2), ("b", 2, 0, 2, 0, 2), (None, 7, 1, 5, 1, 3)]
    assert_rows_equal(
        run(audits.bronze_file_counts, bronze_lines=file_a_rows + file_b_rows), expected
    )


def test_schema_discovery(run):
    first_day_rows = make_bronze_rows(
        '{"leitura": {"ph_agua": "7", "x": [{"y": 1}]}, "cidade": 1, "cidade": null}'
    )
    next_day_rows = make_bronze_rows(
        '{"leitura": {}}', '{"cut": ', landed_at=event_time(days=1)
    )
    assert_rows_equal(
        run(
            audits.bronze_schema_discovery, bronze_lines=first_day_rows + next_day_rows
        ),
        [
            ("leitura", "object", 2, BASE_TIME, event_time(days=1), True),
            ("leitura.ph_agua", "string", 1, BASE_TIME, BASE_TIME, True),
            ("leitura.x", "array", 1, BASE_TIME, BASE_TIME, False),
            ("cidade", "null", 1, BASE_TIME, BASE_TIME, True),
        ],
    )


def test_field_validation(run):
    lines = [
        make_event_json(ph_agua=value) for value in (7, "7.5", "7,5", "", False, None)
    ]
    lines += [
        make_event_json(leitura="off", timestamp="2026-02-30T00:00:00Z", estado=""),
        "{}",
        "{",
    ]
    result_df = run(
        audits.bronze_field_validation, bronze_lines=make_bronze_rows(*lines)
    )
    assert_rows_equal(
        result_df.filter("field_name IN ('ph_agua', 'timestamp', 'estado')"),
        [
            (DAY, "ph_agua", 3, 3, 2),
            (DAY, "timestamp", 1, 1, 6),
            (DAY, "estado", 1, 0, 7),
        ],
    )


def test_arrival_delays(run):
    lines = [
        make_event_json(time=event_time(seconds=-delay))
        for delay in (-0.5, 0, 86_400, 86_400.25)
    ]
    result_df = run(
        audits.arrival_delay_profile,
        bronze_lines=make_bronze_rows(*lines, make_event_json(time=None)),
    )
    assert_rows_equal(result_df, [("ETA-Norte", 4, 1, 1, 0.0, 86_400.25, 86_400.25)])


def test_duplicate_inflation(run):
    rows = [flowing(10, **ALERT), flowing(20), flowing(60, event_id="e2")]
    other_day_rows = [
        flowing(5, event_time(days=-1), "e2"),
        flowing(1, event_time(days=1), "e3"),
    ]
    assert_rows_equal(
        run(audits.gold_duplicate_inflation, *rows, *other_day_rows),
        [
            (*LOCATION, DAY, 3, 2, 1, 0, 30.0, 40.0),
            (*LOCATION, date(2026, 1, 29), 1, 0, 0, 0, 5.0, None),
        ],
    )


def test_layer_reconciliation(run):
    result_df = run(
        audits.layer_reconciliation,
        *(
            make_silver_row("7"),
            make_silver_row("7"),
            make_silver_row(None),
            make_silver_row("stored", None),
        ),
        bronze_lines=make_bronze_rows(
            make_event_json(7, event_time(hours=12)), make_event_json("waiting")
        ),
        topic_messages=[
            make_message(1, make_event_json("waiting", None)),
            make_message(2, "{"),
        ],
    )
    expected = [
        (date(2026, 1, 31), False, True, True, 1),
        (DAY, True, True, False, 1),
        (None, False, False, True, 1),
    ]
    assert_rows_equal(result_df, expected)


def test_monthly_rollup(run):
    rows = [
        flowing(10),
        flowing(20),
        flowing(60, event_time(days=-1)),
        flowing(math.nan, None),
    ]
    result_df = run(
        reports.kpi_monthly_rollup,
        *rows,
        flowing(2, event_id=None, cidade=None, **ALERT),
    )
    assert_rows_equal(
        result_df.select(*result_df.columns[:9]),
        [
            ("unit", MONTH, *LOCATION, 3, 0, 0.0, 30.0),
            ("unit", MONTH, "VA", None, "ETA-Norte", 0, 1, None, 2.0),
            ("city", MONTH, "VA", "São Brás", None, 3, 0, 0.0, 30.0),
            ("city", MONTH, "VA", None, None, 0, 1, None, 2.0),
            ("state", MONTH, "VA", None, None, 3, 1, 100 / 3, 23.0),
            ("network", MONTH, None, None, None, 3, 1, 100 / 3, 23.0),
        ],
    )


def test_anomaly_ranking(run):
    counts_by_unit = {
        "a": (1, 1),
        "B": (1, 1),
        "c": (2, 2),
        "d": (0, 5),
        "unlisted": (9, 0),
    }
    rows = [
        make_silver_row(**{UNIT_COL: unit}, **status)
        for unit, (alert_count, normal_count) in counts_by_unit.items()
        for status in [ALERT] * alert_count + [{}] * normal_count
    ]
    unit_rows = [
        dict(zip(OPERATING_UNITS_SCHEMA.names, (unit, "Ermo", "OB")))
        for unit in "aBcde"
    ]
    null_id_row = make_silver_row(None, **{UNIT_COL: "e"}, **ALERT)
    result_df = run(
        reports.unit_anomaly_ranking, *rows, null_id_row, operating_units=unit_rows
    )
    expected_ranking = [(1, "c", 4, 2), (2, "B", 2, 1), (3, "a", 2, 1)]
    assert_rows_equal(
        result_df, [("OB", MONTH, *row, 50.0) for row in expected_ranking]
    )


def test_hourly_profile(run):
    noon_rows = [
        flowing(10, pressao_psi=30),
        flowing(30, event_time(days=1, hours=1, microseconds=-1), **ALERT),
    ]
    other_rows = [flowing(math.inf, event_time(hours=1)), flowing(9, None)]
    result_df = run(reports.unit_hourly_profile, *noon_rows, *other_rows)
    assert_rows_equal(
        result_df.drop(UNIT_COL),
        [(12, 2, 2, 1, 20.0, 30.0, 35.0, 30.0), (13, 1, 1, 0, None, None, 40.0, 40.0)],
    )


def test_operator_load(run):
    rows = [
        make_silver_row(
            operador_responsavel="  ILDA   Neves ",
            **{STATUS_COL: "MANUTENCAO_REQUERIDA"},
        ),
        make_silver_row(
            time=event_time(hours=12), **{UNIT_COL: "eta-norte", STATUS_COL: "normal"}
        ),
        make_silver_row(
            time=None, operador_responsavel="  ", **{UNIT_COL: None, STATUS_COL: None}
        ),
        make_silver_row(operador_responsavel=None),
    ]
    expected = [("ilda neves", 2, 2, 1, 2, 2), (None, 2, 0, 0, 1, 1)]
    assert_rows_equal(run(reports.operator_alert_load, *rows), expected)


def test_maintenance_worklist(run):
    alert_times = {
        "two": [BASE_TIME, None],
        "copies": [BASE_TIME] * 9,
        "recent": [event_time(hours=1)],
        "no time": [None],
    }
    alert_times |= {"Z": [BASE_TIME], "old": [event_time(days=-1)]}
    rows = [
        make_silver_row(None, ts, **{METER_COL: meter_id}, **ALERT)
        for meter_id in alert_times
        for ts in alert_times[meter_id]
    ]
    result_df = run(reports.maintenance_worklist, *rows).select(
        "meter_rank", METER_COL, "flow_alerts"
    )
    expected = [
        (1, "two", 2),
        (2, "recent", 1),
        (3, "Z", 1),
        (4, "copies", 1),
        (5, "old", 1),
    ]
    assert_rows_equal(result_df, expected)


def test_status_transitions(run):
    statuses = [
        (0, "N"),
        (1, "N"),
        (1, "A"),
        (2, None),
        (3, "N"),
        (400, "N"),
        (401, "N"),
    ]
    rows = [
        make_silver_row(time=event_time(days=day), **{STATUS_COL: status})
        for day, status in statuses
    ]
    expected = [("N", "A", 1, 1 / 3), ("N", "N", 2, 2 / 3), ("A", "N", 1, 1.0)]
    assert_rows_equal(
        run(reports.status_transitions, *rows, make_silver_row(**{METER_COL: "other"})),
        expected,
    )


def test_night_flow(run):
    night_rows = [
        flowing(4, event_time(hours=-7)),
        flowing(-2, event_time(hours=-4, microseconds=-1)),
    ]
    day_rows = [
        flowing(6, event_time(hours=-4)),
        flowing(2, event_time(days=2)),
        flowing(None),
        flowing(9, event_time(days=3)),
    ]
    expected = [("HID-1", date(2026, 1, 26), 2, 2, 1.0, 4.0, 0.25)]
    assert_rows_equal(run(reports.night_flow_ratio, *night_rows, *day_rows), expected)


def test_busiest_meters(run):
    meter_ids = ["above"] * 11 + ["below"] * 7 + [*map(str, range(982))] + [None] * 50
    result_df = run(
        reports.approx_busiest_meters,
        *(make_silver_row(**{METER_COL: meter_id}) for meter_id in meter_ids),
    )
    assert_rows_equal(result_df, [("VA", "above", 1000, 11)])


def test_regular_series(run):
    rows_within_max_gap = [
        flowing(flow, event_time(minutes=minute))
        for flow, minute in [(0, 5), (-9, 5), (60, 65)]
    ]
    row_beyond_max_gap = flowing(5, event_time(minutes=125, microseconds=1))
    rows = [
        *rows_within_max_gap,
        flowing(None, event_time(minutes=30), pressao_psi=65),
        row_beyond_max_gap,
    ]
    result_df = run(
        reports.meter_regular_series, *rows, flowing(7, event_time(hours=9))
    )
    expected_slots = [
        (15, 10.0, 50.0),
        (30, 25.0, 65.0),
        (45, 40.0, 380 / 7),
        (60, 55.0, 305 / 7),
    ]
    assert_rows_equal(
        result_df.select("slot_at", FLOW_COL, PRESSURE_COL),
        [
            (event_time(minutes=minute), *values)
            for minute, *values in [*expected_slots, (540, 7.0, 40.0)]
        ],
    )


def test_correlations(run):
    pairs = [(1, 1), (2, 3), (3, 2), (9, math.nan)]
    result_df = run(
        risk.feature_correlations,
        *(flowing(flow, pressao_psi=pressure) for flow, pressure in pairs),
    )
    flow_correlations_df = result_df.filter(
        f"reading_a = '{FLOW_COL}' AND reading_b IN ('{PRESSURE_COL}', 'ph_agua')"
    )
    assert_rows_equal(
        flow_correlations_df.drop(UNIT_COL, "reading_a"),
        [(PRESSURE_COL, 3, 0.5), ("ph_agua", 4, None)],
    )
    assert result_df.count() == 10


def test_standardization(run):
    result_df = run(
        risk.feature_standardization, *map(flowing, [10, 20, 30, None, math.inf])
    )
    expected = [(z, 0.0) for z in (-1.0, 0.0, 1.0, 0.0, 0.0)]
    assert_rows_equal(result_df.select(f"z_{FLOW_COL}", "z_ph_agua"), expected)


def test_centroid_distances(run):
    result_df = run(
        risk.nearest_centroid_distances, flowing(100), flowing(None, event_id="e2")
    )
    expected = [
        ("e1", 1, 1, 5.0),
        ("e1", 2, 2, 5.0),
        ("e2", 1, 1, 1.0),
        ("e2", 2, 2, 9.0),
    ]
    assert_rows_equal(result_df.drop(METER_COL, "timestamp_evento"), expected)


def test_top_risks(run):
    high_risk_rows = [flowing(80, event_id=None, pressao_psi=44)] * 3 + [
        flowing(10, pressao_psi=37)
    ]
    low_risk_rows = [
        flowing(60, event_id=event_id, pressao_psi=41) for event_id in "jihgfedcba"
    ]
    result_df = run(risk.top_risk_readings, *high_risk_rows, *low_risk_rows)
    expected_ties = [
        (rank, event_id, math.sqrt(2), FLOW_COL)
        for rank, event_id in enumerate("abcdefgh", 3)
    ]
    assert_rows_equal(
        result_df.select("risk_rank", "event_id", "distance", "main_reading"),
        [(1, "e1", 5.0, FLOW_COL), (2, None, 5.0, PRESSURE_COL), *expected_ties],
    )


def test_daily_risk_summary(run):
    result_df = run(
        risk.risk_daily_summary, *map(flowing, [65, 66, 75]), flowing(124, **ALERT)
    )
    assert_rows_equal(result_df, [(*LOCATION, DAY, 1, 2, 1, 1, 2.05, 2.6)])


def test_status_agreement(run):
    rows = [flowing(50), flowing(65), flowing(90), flowing(90, **{STATUS_COL: None})]
    expected = [
        ("NORMAL", NORMAL, 2, 2 / 3, 1.0),
        ("NORMAL", CRITICAL, 1, 1 / 3, 0.5),
        (None, CRITICAL, 1, 1.0, 0.5),
    ]
    assert_rows_equal(run(risk.risk_status_agreement, *rows), expected)


def test_cluster_evaluation(run):
    result_df = run(risk.risk_model_evaluation, flowing(70), flowing(100, **ALERT))
    assert_rows_equal(
        result_df.select(*result_df.columns[:6]),
        [(1, 2, 1, 14.5, 0.375, 85.0), (2, 0, 0, None, None, None)],
    )


def test_early_warning(run):
    outside_window_row = flowing(50, event_time(microseconds=-1))
    boundary_row = flowing(50)
    warning_rows = [flowing(90, event_time(hours=23))] * 2
    rows_at_alert_time = [
        flowing(50, event_time(days=1), **ALERT),
        flowing(70, event_time(days=1)),
    ]
    result_df = run(
        risk.risk_early_warning,
        outside_window_row,
        boundary_row,
        *warning_rows,
        *rows_at_alert_time,
    )
    expected = [
        (NORMAL, 2, 1, 0.5, 2 / 3, 86_400.0),
        (CRITICAL, 2, 2, 1.0, 4 / 3, 3600.0),
    ]
    assert_rows_equal(result_df, expected)
