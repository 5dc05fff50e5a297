"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
WORDS = [
    a + b + c
    for a in SYLLABLES
    for b in ["", *SYLLABLES]
    for c in ["", "n", "s", "ria"]
]
ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    words = random.Random(seed).choices(WORDS, ZIPF_WEIGHTS, k=num_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


# Null, empty, blank, short, non-ASCII and very long texts; null and duplicate IDs; a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "Word"),
    (9005, "ÉΣ İ\x00 日本語 🙂 é"),
    (9006, generate_text(9006, 250_000)),
    (None, generate_text(9007)),
    (9008, generate_text(9008)),
    (9008, generate_text(9008)),
    (9008, generate_text(9009)),
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame. Each extra column holds its own name as a literal."""
    df = table(spark, rows, "doc_id long, text string")
    return df.withColumns({name: F.lit(name) for name in extra_columns})


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*(columns or ["*"])).collect()]


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings", "labels"):
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    return connection
