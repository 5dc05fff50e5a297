"""Schemas and keys of the tables the library reads and writes.

Timestamps are timezone-naive and in local time, except ``landed_at``, which is UTC.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def empty_table(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in table_schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


GAUGES_SCHEMA = schema(
    codestacao=STRING,
    nome=STRING,
    cidade=STRING,
    uf=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    polled=BOOLEAN,
    scored=BOOLEAN,
)

READING_KEY = ["codestacao", "datahora"]

# Timestamp-first key for shuffles. Gauge codes share a prefix, so timestamps sort much faster.
READING_KEY_BY_TIME = READING_KEY[::-1]

READING_DETAILS_SCHEMA = schema(
    cidade=STRING,
    id_sensor=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    nome=STRING,
    sensor_offset=DOUBLE,
    qualificacao=INT,
    uf=STRING,
    valor=DOUBLE,
)
READING_SCHEMA = schema(
    schema(codestacao=STRING, datahora=TIMESTAMP_NTZ), READING_DETAILS_SCHEMA
)

# One row per delivery of a reading; ``seq`` is the arrival order.
DELIVERIES_SCHEMA = schema(READING_SCHEMA, seq=LONG, stored_at=TIMESTAMP_NTZ)

# Raw gauge service responses, and a single JSON object within a response body. Numeric fields that
# determine a reading's validity are read as strings so that quoted numbers are not lost.
RESPONSES_SCHEMA = schema(
    seq=LONG, landed_at=TIMESTAMP_NTZ, codestacao=STRING, http_status=INT, body=STRING
)
RESPONSE_ITEM_SCHEMA = schema(
    cidade=STRING,
    codestacao=STRING,
    datahora=STRING,
    id_sensor=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    nome=STRING,
    offset=DOUBLE,
    qualificacao=STRING,
    uf=STRING,
    valor=STRING,
    Info=STRING,
)

TEXT_FILES_SCHEMA = schema(file_name=STRING, content=STRING)

# Tide heights in metres. For duplicate hours, the higher ``tide_order`` is the later source line.
TIDE_SCHEMA = schema(tide_order=LONG, datahora=TIMESTAMP_NTZ, am=DOUBLE)

HISTORY_KEY = ["data", "hora_ref", "nomeestacao"]
HISTORY_SCHEMA = schema(
    data=STRING,
    hora_ref=STRING,
    nomeestacao=STRING,
    vp=DOUBLE,
    am=DOUBLE,
    nivel_risco_valor=DOUBLE,
    classificacao_risco=STRING,
)

FLOOD_REPORTS_SCHEMA = schema(
    report_id=LONG, reported_at=TIMESTAMP_NTZ, nomeestacao=STRING, depth_cm=INT
)

# Header-to-column mappings for the two CSV exchange formats, in file order.
DAILY_FILE_HEADER = {
    "cidade": "cidade",
    "codestacao": "codestacao",
    "datahora": "datahora",
    "id_sensor": "id_sensor",
    "latitude": "latitude",
    "longitude": "longitude",
    "nome": "nome",
    "offset": "sensor_offset",
    "qualificacao": "qualificacao",
    "uf": "uf",
    "valor": "valor",
}
HISTORY_FILE_HEADER = {
    "data": "data",
    "hora_ref": "hora_ref",
    "nomeEstacao": "nomeestacao",
    "VP": "vp",
    "AM": "am",
    "Nivel_Risco_Valor": "nivel_risco_valor",
    "Classificacao_Risco": "classificacao_risco",
}
