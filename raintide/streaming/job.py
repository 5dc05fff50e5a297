"""Base class for streaming jobs: output directory, checkpointing and query execution."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from raintide import storage
from raintide.sinks.day_table import DayTable

REFRESH_INTERVAL = timedelta(minutes=5)


class StreamJob(ABC):
    """Incrementally update tables under ``path`` from a stream, resuming from the checkpoint there.

    Corrections to readings can arrive arbitrarily late, so no watermark could safely evict their
    state. Jobs that need past readings therefore keep them in day-partitioned tables rather than in
    the state store, and load only the partitions that a batch affects.

    Spark replays the last micro-batch on restart, so ``update`` must be idempotent, including when
    it is retried after a partial failure.
    """

    output_mode = "append"

    # Jobs that read each batch only once can skip caching it, which is expensive for raw text.
    reads_batch_once = False

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._tables: list[DayTable] = []

    def table(
        self,
        name: str,
        schema: StructType,
        day_col: str,
        key_cols: Sequence[str],
        by_batch: bool = False,
        hourly_by: str | None = None,
    ) -> DayTable:
        """Register and return a table for this job. ``by_batch`` also partitions it by ``batch_id``."""
        subpartition_cols = ["batch_id"] if by_batch else []
        table = DayTable(
            self.spark,
            f"{self.path}/{name}",
            schema,
            day_col,
            key_cols,
            subpartition_cols,
            hourly_by,
        )
        self._tables.append(table)
        return table

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, every: timedelta = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start the query in the background with a processing-time trigger interval of ``every``."""
        interval = f"{every // timedelta(milliseconds=1)} milliseconds"
        return self._writer(stream_df).trigger(processingTime=interval).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        for table in self._tables:
            table.recover()
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._run_batch)
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # ``update`` may read its batch several times. The output of a stateful aggregation is
        # written to a scratch table instead of cached, so its state store is updated exactly once.
        if self.reads_batch_once:
            self.update(batch_df, batch_id)
        elif self.output_mode == "append":
            with storage.cached(batch_df):
                self.update(batch_df, batch_id)
        else:
            with storage.scratch_tables(self.spark) as materialize:
                self.update(materialize(batch_df), batch_id)
