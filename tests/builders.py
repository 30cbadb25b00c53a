"""Test data builders. All meters, places and people are fictional."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hydrolake.schema import READING_COLUMNS, SILVER_SCHEMA
from hydrolake.sources.snapshot import TABLE_SCHEMAS

BASE_TIME = datetime(2026, 1, 30, 12)
PREVIOUS_LOAD_DATE = date(2026, 1, 31)
RUN_DATE = date(2026, 2, 19)
RUN_TIME = datetime(2026, 2, 19, 3, tzinfo=UTC)

_DEFAULTS = {
    "hidrometro_id": "HID-1",
    "unidade_operacional": "ETA-Norte",
    "cidade": "São Brás",
    "estado": "VA",
    "status_sistema": "NORMAL",
    "operador_responsavel": "Ilda Neves",
}
_DEFAULT_READINGS = dict(zip(READING_COLUMNS, (50.0, 40.0, 7.0, 1.0, 0.5)))


def event_time(**offset: float) -> datetime:
    """Return a UTC timestamp offset from `BASE_TIME`."""
    return BASE_TIME + timedelta(**offset)


def make_event_json(
    event_id: object = "e1", time: datetime | None = BASE_TIME, **overrides: object
) -> str:
    """Build a default event as a JSON string, with optional field or reading overrides."""
    readings = {
        name: overrides.pop(name, value) for name, value in _DEFAULT_READINGS.items()
    }
    fields = {
        "event_id": event_id,
        "timestamp": time and time.isoformat(),
        "leitura": readings,
    }
    return json.dumps(_DEFAULTS | fields | overrides)


def make_silver_row(
    event_id: str | None = "e1", time: datetime | None = BASE_TIME, **overrides: object
) -> dict:
    """Build a default Silver row, with optional column overrides."""
    partition_values = (
        {"ano": time.year, "mes": f"{time:%m}", "dia": f"{time:%d}"} if time else {}
    )
    fields = {
        "event_id": event_id,
        "timestamp_evento": time,
        "data_processamento": PREVIOUS_LOAD_DATE,
    }
    return _DEFAULTS | _DEFAULT_READINGS | fields | partition_values | overrides


def make_silver_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from Silver rows."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(SILVER_SCHEMA)), SILVER_SCHEMA
    )


def make_message(
    message_id: int, payload: str, published: datetime = BASE_TIME
) -> dict:
    """Build a topic message."""
    return {"message_id": message_id, "publish_time": published, "payload": payload}


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write rows to a single Parquet file, treating naive timestamps as UTC."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_snapshot(snapshot_dir: Path, **tables: list[dict]) -> str:
    """Write a snapshot; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(snapshot_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(snapshot_dir)


def write_bronze_file(bronze_path: str, file_name: str, *lines: str) -> Path:
    """Write a JSON Lines file to a Bronze zone."""
    path = Path(bronze_path, "telemetry", file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path
