"""Batch and streaming readers for the Parquet input tables, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from raintide import schemas, storage

BATCH_BYTES_PER_CORE = 128 * 2**20

SCHEMAS = {
    "gauges": schemas.GAUGES_SCHEMA,
    "rain_readings": schemas.DELIVERIES_SCHEMA,
    "feed_payloads": schemas.RESPONSES_SCHEMA,
    "rain_files": schemas.TEXT_FILES_SCHEMA,
    "tide_files": schemas.TEXT_FILES_SCHEMA,
    "tide_hours": schemas.TIDE_SCHEMA,
    "risk_history": schemas.HISTORY_SCHEMA,
    "flood_reports": schemas.FLOOD_REPORTS_SCHEMA,
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with the given schema."""
    return spark.read.schema(schema).parquet(path)


def read_optional_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet file or directory, returning an empty DataFrame if it does not exist."""
    if not storage.exists(spark, path):
        return schemas.empty_table(spark, schema)
    return read_table(spark, path, schema)


def read_gauges(spark: SparkSession, path: str) -> DataFrame:
    """Read the gauge registry from Parquet, or from a ``.csv`` with the same columns and order."""
    if path.endswith(".csv"):
        reader = spark.read.schema(schemas.GAUGES_SCHEMA).options(
            escape='"', mode="FAILFAST"
        )
        return reader.csv(path, header=True, enforceSchema=False)
    return read_table(spark, path, schemas.GAUGES_SCHEMA)


def build_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that processes a backlog in micro-batches sized to the cluster."""
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def read_table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a single Parquet file, or the files arriving in a directory, oldest first."""
    if storage.is_file(spark, path):
        # The file source rejects a plain file path, but accepts a glob matching only that file.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return build_stream_reader(spark).schema(schema).parquet(path)


@dataclass(frozen=True)
class TableCatalog:
    """A directory of input tables stored as ``<name>.parquet``; ``tables[name]`` reads one."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read the named table as a stream."""
        return read_table_stream(self.spark, self.path(name), SCHEMAS[name])
