"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from raintide.operators.workload import ensure_min_partitions


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load document ids and texts, with enough partitions to keep every core busy."""
    return ensure_min_partitions(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
