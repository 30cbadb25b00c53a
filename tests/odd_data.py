"""Generate test tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted text. Values are sampled from short
lists so that ties, duplicates and exact boundary values occur frequently.
"""

import json
import math
from datetime import date, datetime, timedelta, timezone
from random import Random

from hydrolake import schema
from tests.builders import make_message, make_silver_row

OPERATING_UNITS = [
    dict(zip(schema.OPERATING_UNITS_SCHEMA.names, unit))
    for unit in [
        ("ETA-Norte", "São Brás", "VA"),
        ("ETA-NORTE", "São Brás", "VA"),
        ("ETE-Sul", "Olho d'Água", "VA"),
        ("ETE-Leste", "Olho d'Água", "VA"),
        ("ETA-Oeste", "São Brás", "01"),
        ("ETA-Muda", "Ermo", "OB"),
    ]
]

# Covers unsorted IDs, duplicate centroids, inconsistent scaling and a zero-variance feature.
RISK_MODEL = [
    dict(zip(schema.RISK_MODEL_SCHEMA.names, centroid))
    for centroid in [
        (7, 80, 50, 7.0, 1, 1.0, 60, 50, 7.4, 1.6, 1.1, 40, 14, 0.5, 1.25, 0),
        (2, 20, 30, 7.5, 3, 0.5, 55, 45, 7.0, 1.0, 1.0, 35, 10, 1.0, 2.00, 0.5),
        (4, 80, 50, 7.0, 1, 1.0, 60, 50, 7.4, 1.6, 1.1, 40, 14, 0.5, 1.25, 0),
    ]
]

_LOCATIONS = [tuple(unit.values()) for unit in OPERATING_UNITS[:5]] * 3 + [
    (" eta-norte ", "São Brás", "va"),
    ("ETE-Sul", "Ermo", ""),
    ("ETE-Sul", "Ermo", None),
    ("BANCADA", None, "a/b=c %'{x}"),
    (None, "", "VA"),
]
_METERS = ["HID-1"] * 6 + ["HID-2", "HID-2", "hid-2", "7", "", None]
_STATUSES = ["NORMAL"] * 8 + ["ALERTA_PRESSAO", "ALERTA_VAZAO", "MANUTENCAO_REQUERIDA"]
_INVALID_STATUSES = ["normal", "NORMAL ", "", None]
_OPERATORS = [
    "Ilda Neves",
    "  ILDA   neves ",
    "Ílda\tNeves",
    "\U0001f4a7",
    "～",
    " ",
    "",
    None,
]
_EDGE_CASE_NUMBERS = [
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -2.675,
    1.005,
    0.125,
]
_READINGS_AS_TEXT = ["85.5", "-1e1", "7,25", "n/d", "NaN", "", "7d", "1e999"]
_EDGE_CASE_READINGS = [*_READINGS_AS_TEXT, False, None, [1], {"v": 1}]
_INVALID_TIMESTAMPS = [
    "30/01/2026 12:00",
    "2026-02-30T00:00:00Z",
    "2026",
    "12:00:00",
    "",
    1769774400,
    None,
]
_INVALID_PAYLOADS = [
    "",
    "  ",
    "\t",
    "null",
    "42",
    '"text"',
    "[{}]",
    "{} {}",
    "{}x",
    " {",
    "ERRO 503",
]
_START_TIMES = [
    datetime(2025, 11, 30, 22),
    datetime(2025, 12, 24, 4),
    datetime(2025, 12, 31, 22),
    datetime(2026, 1, 29, 22),
    datetime(2026, 1, 30, 22),
    datetime(2026, 1, 31, 4),
    datetime(1969, 12, 31, 22),
]


def generate_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate rows for all five snapshot tables, keyed by table name."""
    rng = Random(seed)
    return {
        "silver_readings": _generate_silver_rows(rng),
        "bronze_lines": _generate_bronze_rows(rng),
        "topic_messages": _generate_topic_rows(rng),
        "operating_units": OPERATING_UNITS,
        "risk_model": RISK_MODEL,
    }


def _random_timestamp(rng: Random) -> datetime:
    """Return a 15-minute boundary near midnight, with up to one microsecond of jitter."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, -1, 1]))
    return rng.choice(_START_TIMES) + timedelta(minutes=15 * rng.randrange(20)) + jitter


def _random_text_fields(rng: Random) -> dict:
    return dict(zip(schema.OPERATING_UNITS_SCHEMA.names, rng.choice(_LOCATIONS))) | {
        "event_id": rng.choice([None, "", "default", *[str(rng.randrange(500))] * 20]),
        "hidrometro_id": rng.choice(_METERS),
        "status_sistema": rng.choice(_STATUSES + _INVALID_STATUSES),
        "operador_responsavel": rng.choice(_OPERATORS),
    }


def _random_readings(rng: Random, edge_case_values: list) -> dict:
    readings = {}
    for name, (low, high) in schema.NORMAL_RANGES.items():
        typical_values = [low, high, 25.3, 40.3, round(rng.uniform(0, 1.2 * high), 3)]
        if name == "ph_agua":
            typical_values += [7.0] * 20
        readings[name] = rng.choice(
            edge_case_values if rng.random() < 0.2 else typical_values
        )
    return readings


def _generate_silver_rows(rng: Random) -> list[dict]:
    rows = []
    for _ in range(700):
        event_time = _random_timestamp(rng) if rng.random() < 0.95 else None
        row = make_silver_row(
            time=event_time,
            **_random_text_fields(rng),
            **_random_readings(rng, _EDGE_CASE_NUMBERS),
        )
        if rng.random() < 0.02:
            row |= rng.choice([{"ano": None}, {"mes": ""}, {"ano": 2026, "mes": "01"}])
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            edge_case_reading = {"ph_agua": rng.choice(_EDGE_CASE_NUMBERS)}
            overrides = rng.choice([{}, {}, {"estado": ""}, edge_case_reading])
            processing_date = date(2026, 2, rng.choice([1, 1, 1, 1, 2, 2, 2, 3]))
            rows.append(row | overrides | {"data_processamento": processing_date})
    rng.shuffle(rows)
    return rows


def _random_event_json(
    rng: Random, event_time: datetime, indent: int | None = None
) -> str:
    local_time = event_time.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=-3))
    )
    iso_timestamps = [
        event_time.isoformat(),
        f"{event_time.isoformat()}Z",
        local_time.isoformat(),
    ]
    fields = _random_text_fields(rng) | {
        "timestamp": rng.choice(
            iso_timestamps if rng.random() < 0.9 else _INVALID_TIMESTAMPS
        ),
        "leitura": _random_readings(rng, _EDGE_CASE_READINGS),
    }
    edge_case_fields = [
        {"event_id": rng.randrange(500), "hidrometro_id": 7},
        {
            "leitura": rng.choice(
                [None, 3, "off", [{"vazao_lps": 1}], '{"vazao_lps": 1}']
            )
        },
        {"Extra": {"a": {"b": {"c": [{"d": 1}]}}, "a.b": {}}, "nota": "x" * 5000},
    ]
    if rng.random() < 0.2:
        fields |= rng.choice(edge_case_fields)
    items = [item for item in fields.items() if rng.random() < 0.97]
    rng.shuffle(items)
    text = json.dumps(dict(items), ensure_ascii=rng.random() < 0.5, indent=indent)
    split_index = rng.randrange(1, len(text))
    corrupted_payloads = [
        text[:split_index],
        text[split_index:],
        text + text,
        f" {text} ",
        "{}",
        rng.choice(_INVALID_PAYLOADS),
    ]
    return rng.choice(corrupted_payloads) if rng.random() < 0.25 else text


def _generate_bronze_rows(rng: Random) -> list[dict]:
    file_paths = [
        "a.json",
        "b c+%é.json",
        "_d.json",
        "e.jsonl",
        "F.JSON",
        "x/a.json",
        "x.json/y/z.json",
    ]
    rows = []
    for line_id in range(600):
        event_time = _random_timestamp(rng)
        is_duplicate = rows and rng.random() < 0.1
        rows.append(
            {
                "line_id": line_id,
                "file_path": f"telemetry/{rng.choice(file_paths)}",
                "landed_at": event_time + _random_delay(rng),
                "raw_line": (
                    rows[-1]["raw_line"]
                    if is_duplicate
                    else _random_event_json(rng, event_time)
                ),
            }
        )
    return rows


def _generate_topic_rows(rng: Random) -> list[dict]:
    rows = []
    for message_id in range(500):
        event_time = _random_timestamp(rng)
        payload = _random_event_json(
            rng, event_time, rng.choice([None, None, 1])
        ).replace("\n", "\r\n")
        if rows and rng.random() < 0.1:
            payload = rows[-1]["payload"]
        rows += [
            make_message(message_id, payload, event_time + _random_delay(rng))
        ] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _random_delay(rng: Random) -> timedelta:
    return timedelta(
        seconds=rng.choice([0, 0.25, 30, -7200, 86_400, 86_400.000001, 200_000])
    )
