"""Readers for the CSV exports written by ``sinks.exports`` and for stored history tables."""

from collections.abc import Mapping

import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raintide import schemas, storage
from raintide.sources.tables import read_table

# An unquoted empty field is read as null regardless of ``nullValue``. Setting that option to a
# character that never occurs in the data keeps quoted empty strings from becoming null too.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": chr(0xFFFF),
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def _build_csv_reader(
    spark: SparkSession, header_mapping: Mapping[str, str], table_schema: StructType
) -> DataFrameReader:
    file_schema = schemas.schema(
        **{
            header_name: table_schema[name].dataType
            for header_name, name in header_mapping.items()
        }
    )
    return spark.read.schema(file_schema).options(**_CSV_OPTIONS)


def read_daily_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily CSV export, including its ``local_date`` partition column."""
    if not any(
        name.startswith("local_date=") for name in storage.list_names(spark, path)
    ):
        return schemas.empty_table(
            spark, schemas.schema(schemas.READING_SCHEMA, local_date=schemas.DATE)
        )
    df = _build_csv_reader(
        spark, schemas.DAILY_FILE_HEADER, schemas.READING_SCHEMA
    ).csv(path)
    dated_df = df.withColumn("local_date", F.to_date("local_date"))
    return dated_df.withColumnsRenamed(schemas.DAILY_FILE_HEADER)


def read_history(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a history as Parquet if the path ends in ``.parquet``, else as a CSV file or export.

    Only a missing history is treated as empty. An unreadable one raises, because overwriting it
    would lose the days whose source readings are no longer available.

    An export's part files are small, so each is read whole. A single file can be any size and is
    split across tasks, unless ``multi_line`` is set because station names contain line breaks.
    """
    if not storage.exists(spark, path):
        return schemas.empty_table(spark, schemas.HISTORY_SCHEMA)
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, schemas.HISTORY_SCHEMA).select(
            *schemas.HISTORY_SCHEMA.names
        )
    reader = _build_csv_reader(
        spark, schemas.HISTORY_FILE_HEADER, schemas.HISTORY_SCHEMA
    )
    df = reader.csv(path, multiLine=multi_line or not storage.is_file(spark, path))
    return df.withColumnsRenamed(schemas.HISTORY_FILE_HEADER)


def read_numbered_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history export and add ``row_no``, the row number across files in name order.

    Rows are numbered in scan order and offset by the row counts of the preceding files, which
    avoids a global sort. Only those counts, one per file split, are collected to the driver.
    """
    position_cols = {
        "part": F.col("_metadata.file_name"),
        "start": F.col("_metadata.file_block_start"),
        "scan_order": F.monotonically_increasing_id(),
    }
    split_key = ["part", "start"]
    df = storage.materialize(read_history(spark, path).withColumns(position_cols))
    counts = df.groupBy(*split_key).agg(
        F.count("*").alias("size"), F.max("scan_order").alias("last")
    )
    counts = counts.toArrow().sort_by([(name, "ascending") for name in split_key])
    end_offsets = spark.createDataFrame(
        counts.append_column("through", pc.cumulative_sum(counts["size"]))
    )
    row_no = (F.col("through") - F.col("last") + F.col("scan_order")).alias("row_no")
    return df.join(F.broadcast(end_offsets), split_key).select(
        row_no, *schemas.HISTORY_SCHEMA.names
    )
