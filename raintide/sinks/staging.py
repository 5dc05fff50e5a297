"""Crash-safe overwrite of a table that is both the source and the target of a write."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from raintide import storage

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingArea:
    """Stages merged rows under ``folder`` before ``publish`` overwrites the source table.

    An overwrite deletes the old files before the new ones are committed, so a crash in between
    would lose data permanently. The staged copy lets the next run complete the write. It is then
    marked as recovered and left for an operator to delete. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    publish: Callable[[DataFrame], None]

    def write(self, df: DataFrame) -> None:
        """Stage ``df``, publish it and delete the staged copy."""
        with storage.temporary_folder(
            self.spark, self.folder, keep_on_error=True
        ) as attempt_dir:
            staged_df = storage.materialize(df, f"{attempt_dir}/rows")
            with storage.temporary_folder(
                self.spark, f"{attempt_dir}/publishing", keep_on_error=True
            ):
                self.publish(staged_df)

    def recover(self) -> None:
        """Complete any interrupted publish. Call this before reading the table for a merge."""
        for name in storage.list_names(self.spark, self.folder):
            attempt_dir = f"{self.folder}/{name}"
            publish_markers = storage.list_names(
                self.spark, f"{attempt_dir}/publishing"
            )
            if publish_markers and not storage.exists(
                self.spark, f"{attempt_dir}/recovered"
            ):
                logger.warning(
                    "finishing the interrupted write staged in %s", attempt_dir
                )
                self.publish(
                    self.spark.read.schema(self.schema).parquet(f"{attempt_dir}/rows")
                )
                storage.touch(self.spark, f"{attempt_dir}/recovered")
