"""Persistent state for streaming jobs that recompute results when readings are corrected."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintide import schemas
from raintide.analytics.readings import (
    get_latest_readings_by_day,
    get_latest_values,
    with_local_date,
)
from raintide.operators.days import distinct_days
from raintide.operators.joins import prefilter
from raintide.streaming.job import StreamJob

DELIVERY_LOG_SCHEMA = schemas.schema(
    codestacao=schemas.STRING,
    datahora=schemas.TIMESTAMP_NTZ,
    seq=schemas.LONG,
    nome=schemas.STRING,
    valor=schemas.DOUBLE,
    local_date=schemas.DATE,
)
GAUGE_DAY_KEY = ["codestacao", "local_date"]
BATCHES_PER_COMPACTION = 24


def select_log_columns(deliveries: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the delivery log columns and any ``extra_cols`` from ``deliveries``."""
    return with_local_date(deliveries).select(*DELIVERY_LOG_SCHEMA.names, *extra_cols)


class DeliveryLog:
    """An append log of a job's deliveries, partitioned by day and compacted periodically.

    Replaying a micro-batch appends duplicates. They are harmless, since only the row with the
    highest ``seq`` is used for each reading.
    """

    def __init__(self, job: StreamJob) -> None:
        self.table = job.table(
            "deliveries", DELIVERY_LOG_SCHEMA, "local_date", schemas.READING_KEY
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Append a micro-batch and return the days it has readings for."""
        days = distinct_days(batch_df, "local_date")
        if days:
            self.table.append(batch_df)
        if days and (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            # Keep one delivery per station name so ``touched_stations`` can find previous names.
            self.table.compact(days, [*schemas.READING_KEY_BY_TIME, "nome"], ["seq"])
        return days

    def readings(self, days: Iterable[date]) -> DataFrame:
        """Return the latest version of each reading for the given days."""
        return get_latest_readings_by_day(self.table.read(days))

    def touched_values(self, batch_df: DataFrame, days: Iterable[date]) -> DataFrame:
        """Return the latest values for whole gauge-days, covering at least those in ``batch_df``."""
        deliveries = prefilter(
            self.table.read(days), batch_df.select(*GAUGE_DAY_KEY).distinct()
        )
        return with_local_date(get_latest_values(deliveries))

    def touched_stations(self, batch_df: DataFrame, days: Iterable[date]) -> DataFrame:
        """Return the ``(nomeestacao, local_date)`` pairs whose rainfall ``batch_df`` may affect.

        A correction can change a reading's station name, so every name that the batch's gauges
        have used on that day is included.
        """
        station_names = self.table.read(days).select(*GAUGE_DAY_KEY, "nome").distinct()
        return (
            station_names.join(
                batch_df.select(*GAUGE_DAY_KEY).distinct(), GAUGE_DAY_KEY
            )
            .select(F.col("nome").alias("nomeestacao"), "local_date")
            .distinct()
        )
