"""Helpers for building small synthetic test tables concisely."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raintide import schemas


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2030-01-01 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2030-01-01 {text}")


def build_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def snapshot_files(directory: Path) -> dict[str, bytes]:
    """Return the contents of every file under a directory, for detecting rewrites."""
    return {
        str(path): path.read_bytes() for path in directory.rglob("*") if path.is_file()
    }


class DataFrameBuilder:
    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def records(self, rows: Iterable[Mapping], schema: StructType) -> DataFrame:
        return self.spark.createDataFrame(build_arrow_table(rows, schema), schema)

    def table(self, ddl: str, rows: Iterable[tuple]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        return self.records((dict(zip(schema.names, row)) for row in rows), schema)

    def gauges(self, *names: str) -> DataFrame:
        """Build polled and scored gauges, using each name as the station code."""
        rows = (
            {"codestacao": n, "nome": n, "polled": True, "scored": True} for n in names
        )
        return self.records(rows, schemas.GAUGES_SCHEMA)

    def deliveries(self, *rows: tuple, first_seq: int = 1) -> DataFrame:
        """Build deliveries from ``(gauge, time, valor[, overrides])`` tuples in arrival order."""
        records = [
            {
                "seq": seq,
                "codestacao": gauge,
                "nome": gauge,
                "datahora": parse_timestamp(time),
                "stored_at": parse_timestamp(time),
                "valor": valor,
                **dict(*overrides),
            }
            for seq, (gauge, time, valor, *overrides) in enumerate(rows, first_seq)
        ]
        return self.records(records, schemas.DELIVERIES_SCHEMA)

    def tide(self, *rows: tuple[str, float | None]) -> DataFrame:
        records = [
            {"tide_order": order, "datahora": parse_timestamp(time), "am": am}
            for order, (time, am) in enumerate(rows)
        ]
        return self.records(records, schemas.TIDE_SCHEMA)

    def history(self, *rows: tuple) -> DataFrame:
        records = (dict(zip(schemas.HISTORY_SCHEMA.names, row)) for row in rows)
        return self.records(records, schemas.HISTORY_SCHEMA)

    def files(self, contents: Mapping[str, str]) -> DataFrame:
        return self.table("file_name string, content string", contents.items())

    def responses(
        self,
        *bodies: str | None,
        landed: str = "15:00",
        status: int | None = 200,
        first_seq=1,
    ) -> DataFrame:
        envelope = {
            "landed_at": parse_timestamp(landed),
            "codestacao": "A",
            "http_status": status,
        }
        records = [
            {"seq": n, "body": body, **envelope}
            for n, body in enumerate(bodies, first_seq)
        ]
        return self.records(records, schemas.RESPONSES_SCHEMA)
