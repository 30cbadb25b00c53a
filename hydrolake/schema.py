"""Column names, table schemas and reference values for the lakehouse.

Names are Portuguese because devices and dashboards already use them.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


METER_COL = "hidrometro_id"
UNIT_COL = "unidade_operacional"
EVENT_TIME_COL = "timestamp_evento"
STATUS_COL = "status_sistema"
FLOW_COL = "vazao_lps"
PRESSURE_COL = "pressao_psi"

# An event's five readings, in column order, with their normal ranges (inclusive).
NORMAL_RANGES = {
    "vazao_lps": (10.0, 150.0),
    "pressao_psi": (25.0, 75.0),
    "ph_agua": (6.5, 8.5),
    "turbidez_unt": (0.1, 5.0),
    "cloro_residual_mg_l": (0.2, 2.0),
}
READING_COLUMNS = tuple(NORMAL_RANGES)

# Known device statuses. Any unknown value is also treated as an alert.
STATUS_NORMAL = "NORMAL"
STATUS_PRESSURE_ALERT = "ALERTA_PRESSAO"
STATUS_FLOW_ALERT = "ALERTA_VAZAO"
STATUS_MAINTENANCE = "MANUTENCAO_REQUERIDA"

# JSON event fields whose names do not match a column name.
JSON_TIME = "timestamp"
JSON_READINGS = "leitura"

EVENT_SCHEMA = build_schema(
    event_id=STRING,
    hidrometro_id=STRING,
    unidade_operacional=STRING,
    cidade=STRING,
    estado=STRING,
    timestamp_evento=TIMESTAMP,
    **dict.fromkeys(READING_COLUMNS, DOUBLE),
    status_sistema=STRING,
    operador_responsavel=STRING,
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
STRING_FIELDS = tuple(field.name for field in EVENT_SCHEMA if field.dataType == STRING)
JSON_FIELDS = (*STRING_FIELDS, JSON_TIME, *READING_COLUMNS)

SILVER_SCHEMA = StructType(
    [
        *EVENT_SCHEMA,
        *build_schema(data_processamento=DATE, ano=INT, mes=STRING, dia=STRING),
    ]
)
SILVER_PARTITION_COLUMNS = ("estado", "ano", "mes")

DAILY_KPIS_SCHEMA = build_schema(
    estado=STRING,
    cidade=STRING,
    unidade_operacional=STRING,
    data_leitura=DATE,
    total_leituras=LONG,
    avg_vazao_lps=DOUBLE,
    max_vazao_lps=DOUBLE,
    avg_pressao_psi=DOUBLE,
    max_pressao_psi=DOUBLE,
    avg_ph_agua=DOUBLE,
    avg_turbidez_unt=DOUBLE,
    avg_cloro_residual=DOUBLE,
    total_alertas_anomalia=LONG,
)
UNIT_DAY_KEY = ("estado", "cidade", "unidade_operacional", "data_leitura")

GOLD_SCHEMA = StructType(
    [*DAILY_KPIS_SCHEMA, *build_schema(data_processamento_gold=TIMESTAMP)]
)
GOLD_PARTITION_COLUMNS = ("estado",)

BRONZE_LINES_SCHEMA = build_schema(
    line_id=LONG, file_path=STRING, landed_at=TIMESTAMP, raw_line=STRING
)
REJECTED_LINES_SCHEMA = StructType(
    [*BRONZE_LINES_SCHEMA, *build_schema(reason=STRING, landed_date=DATE)]
)

TOPIC_MESSAGES_SCHEMA = build_schema(
    message_id=LONG, publish_time=TIMESTAMP, payload=STRING
)

OPERATING_UNITS_SCHEMA = build_schema(
    unidade_operacional=STRING, cidade=STRING, estado=STRING
)

CENTER_COLUMNS = tuple(f"center_{name}" for name in READING_COLUMNS)
MEAN_COLUMNS = tuple(f"mean_{name}" for name in READING_COLUMNS)
STD_COLUMNS = tuple(f"std_{name}" for name in READING_COLUMNS)
RISK_MODEL_SCHEMA = build_schema(
    centroid_id=LONG,
    **dict.fromkeys(CENTER_COLUMNS + MEAN_COLUMNS + STD_COLUMNS, DOUBLE),
)
