"""Tests for parsing JSON into typed columns. All payloads, including malformed ones, are synthetic."""

import json
from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from hydrolake.functions.decoding import MAX_DEPTH, reject_reason
from hydrolake.operators.events import with_event_columns
from hydrolake.schema import EVENT_COLUMNS, INT, STRING, build_schema
from hydrolake.sources.frames import create_small_df
from hydrolake.sources.snapshot_duckdb import as_timestamp
from tests.builders import BASE_TIME, make_event_json
from tests.compare import to_sorted_rows


def decode_payloads(spark, payloads, *columns):
    """Decode the payloads and return the selected columns for each, in input order."""
    input_df = create_small_df(
        spark, enumerate(payloads), build_schema(position=INT, text=STRING)
    )
    decoded_rows = to_sorted_rows(
        with_event_columns(input_df, "text").select("position", *columns)
    )
    ordered_rows = sorted(decoded_rows, key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in ordered_rows]


def test_valid_event_is_flattened_and_typed(spark):
    assert decode_payloads(spark, [make_event_json()], *EVENT_COLUMNS) == [
        ("e1", "HID-1", "ETA-Norte", "São Brás", "VA", BASE_TIME)
        + (50.0, 40.0, 7.0, 1.0, 0.5, "NORMAL", "Ilda Neves")
    ]


def test_any_single_json_object_is_accepted_as_event(spark):
    payloads = [
        "{}",
        f" \t{make_event_json()} ",
        json.dumps(json.loads(make_event_json()), indent=2),
        make_event_json(leitura=None),
        make_event_json(leitura="off"),
        make_event_json(leitura=[1, 2]),
        make_event_json(extra={"deep": [{"note": "x" * 100_000}]}),
        make_event_json(
            values=[], error="a member that shares its name with the envelope"
        ),
    ]
    assert (
        decode_payloads(spark, payloads, "is_event", "event_id")
        == [(True, None)] + [(True, "e1")] * 7
    )


def test_invalid_payloads_are_rejected_with_reason(spark):
    valid_json = make_event_json()
    expected_reasons = {
        valid_json[:-1]: "broken_object",
        valid_json + valid_json: "broken_object",
        f"{valid_json},{valid_json}": "broken_object",
        f"{valid_json} trailing": "broken_object",
        f"{valid_json}]}}": "broken_object",
        valid_json + ',{"end_of_text":""}]}': "broken_object",
        '{"event_id": 01.5}': "broken_object",
        '{"event_id": 1.5.5}': "broken_object",
        '{"a":' * (MAX_DEPTH + 1) + "1" + "}" * (MAX_DEPTH + 1): "too_deep",
        "  {'event_id': 'e1'}": "broken_object",
        '{"leitura": {"ph_agua": NaN}}': "broken_object",
        f"[{valid_json}]": "not_an_object",
        valid_json[1:]: "not_an_object",
        "null": "not_an_object",
        "42": "not_an_object",
        '""': "not_an_object",
        "ERRO 503": "not_an_object",
        "": "blank",
        " \t": "blank",
    }
    actual = decode_payloads(
        spark, expected_reasons, "is_event", reject_reason(F.col("text"))
    )
    assert actual == [(False, reason) for reason in expected_reasons.values()]


def test_readings_accept_only_finite_numbers_or_numeric_strings(spark):
    valid_values = {85.5: 85.5, "85.5": 85.5, -3: -3.0, "1e2": 100.0, ".5": 0.5}
    invalid_values = [
        "7,25",
        "n/d",
        "NaN",
        "Infinity",
        "1e999",
        "",
        "7d",
        "0x1p3",
        False,
        None,
        [7],
    ]
    payloads = [
        make_event_json(ph_agua=value) for value in [*valid_values, *invalid_values]
    ]
    expected = [*valid_values.values(), *[None] * len(invalid_values)]
    assert decode_payloads(spark, payloads, "ph_agua", "vazao_lps") == [
        (value, 50.0) for value in expected
    ]


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    cases = {
        "2026-01-30T12:00:00": BASE_TIME,
        "2026-01-30T12:00:00Z": BASE_TIME,
        "2026-01-30T12:00:00.000001+00:00": BASE_TIME.replace(microsecond=1),
        "2026-01-30T23:30:00-03:00": datetime(2026, 1, 31, 2, 30),
        "2026-01-30T12:00Z": BASE_TIME,
        "2026-01-30T12:00": BASE_TIME,
        "2026-01-30T09:00-03:00": BASE_TIME,
        "2026-01-30T12:00:00,25": BASE_TIME.replace(microsecond=250_000),
        "20260130T120007Z": BASE_TIME.replace(second=7),
        "20260130T0900-0300": BASE_TIME,
        "2026-01-30T1200": None,
        "2026-01-30T12:00,5": None,
        "2026-02-30T00:00:00Z": None,
        "30/01/2026 12:00": None,
        "2026-01-30": None,
        "12:00:00": None,
        "now": None,
        1769774400: None,
    }
    payloads = [make_event_json(timestamp=raw_timestamp) for raw_timestamp in cases]
    assert decode_payloads(spark, payloads, "timestamp_evento") == list(cases.values())
    reference_sql = f"SELECT {as_timestamp('text')} FROM (SELECT unnest(?) AS text)"
    assert duckdb.sql(reference_sql, params=[[*map(str, cases)]]).fetchall() == [
        *zip(cases.values())
    ]


def test_string_fields_preserve_text_and_cast_numbers_to_strings(spark):
    nfd_city = "São Brás"
    payloads = [
        make_event_json(10**25, cidade=nfd_city, estado=""),
        make_event_json(" e1 ", cidade=None),
    ]
    assert decode_payloads(spark, payloads, "event_id", "cidade", "estado") == [
        (str(10**25), nfd_city, ""),
        (" e1 ", None, "VA"),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    payload = '{"cidade": "a", "leitura": {"ph_agua": 1, "ph_agua": 2}, "cidade": "b"}'
    assert decode_payloads(spark, [payload], "cidade", "ph_agua") == [("b", 2.0)]


def test_string_fields_preserve_float_literals(spark):
    literals = [
        "12345678.5",
        "20260130120000.123456",
        "20260130120000.123457",
        "1.50",
        "-2E+3",
    ]
    payloads = [
        f'{{"event_id" : {literal}, "cid\\u0061de":{literal}}}' for literal in literals
    ]
    assert decode_payloads(spark, payloads, "event_id", "cidade") == [
        (literal, literal) for literal in literals
    ]


def test_string_field_preserves_float_literal_alongside_numeric_readings(spark):
    payload = '{"leitura": {"ph_agua": 7.50}, "ph_agua": 1, "event_id": 1.50, "cidade": "ph_agua"}'
    assert decode_payloads(spark, [payload], "ph_agua", "event_id", "cidade") == [
        (7.5, "1.50", "ph_agua")
    ]


def test_json_embedded_in_string_field_is_unchanged(spark):
    embedded_json = 'sent {"event_id": 1.50, "x": 1}'
    assert decode_payloads(
        spark, [make_event_json(cidade=embedded_json)], "cidade"
    ) == [embedded_json]


def test_nesting_at_max_depth_is_accepted(spark):
    assert decode_payloads(
        spark, ['{"a":' * MAX_DEPTH + "1" + "}" * MAX_DEPTH], "is_event"
    ) == [True]
