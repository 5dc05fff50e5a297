"""Streaming jobs that incrementally update rainfall metrics from deliveries."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raintide import schemas, storage
from raintide.analytics import events, floods
from raintide.analytics.quality import OUTAGE_THRESHOLD
from raintide.analytics.readings import classify_timeliness, with_local_date
from raintide.config import DEFAULT_SCOPE, FeedScope
from raintide.functions import clock
from raintide.functions.nulls import all_not_null
from raintide.functions.rain import DEPTH_TYPE, to_exact_depth, total_mm
from raintide.operators.days import around, distinct_days
from raintide.operators.joins import lookup_join
from raintide.sources.tables import read_optional_table
from raintide.streaming.delivery_log import DeliveryLog, select_log_columns
from raintide.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class OnTimeDeliveriesStream(StreamJob):
    """Write each delivery exactly once, dropping those that are too old or future-dated."""

    def __init__(
        self, spark: SparkSession, path: str, scope: FeedScope = DEFAULT_SCOPE
    ) -> None:
        super().__init__(spark, path)
        self.scope = scope
        table_schema = schemas.schema(
            schemas.DELIVERIES_SCHEMA, local_date=schemas.DATE, batch_id=schemas.LONG
        )
        self.timely = self.table(
            "timely", table_schema, "local_date", ["seq"], by_batch=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            classify_timeliness(F.col("stored_at"), self.scope) == "accepted"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.timely.overwrite(
            with_local_date(batch_df).withColumn("batch_id", F.lit(batch_id))
        )

    def result(self) -> DataFrame:
        return self.timely.read().select(*schemas.DELIVERIES_SCHEMA.names)


class HourlyRain(StreamJob):
    """Aggregate rainfall per gauge and clock hour from on-time deliveries."""

    HOUR = schemas.schema(
        codestacao=schemas.STRING,
        hour_start=schemas.TIMESTAMP_NTZ,
        n_readings=schemas.LONG,
        total_mm=schemas.DOUBLE,
        max_mm=schemas.DOUBLE,
    )
    REFUSED = schemas.schema(
        fate=schemas.STRING, count=schemas.LONG, batch_id=schemas.LONG
    )

    def __init__(
        self, spark: SparkSession, path: str, scope: FeedScope = DEFAULT_SCOPE
    ) -> None:
        super().__init__(spark, path)
        self.scope = scope
        self.log = DeliveryLog(self)
        table_schema = schemas.schema(self.HOUR, local_date=schemas.DATE)
        key_cols = ["codestacao", "hour_start"]
        self.hours = self.table(
            "hours", table_schema, "local_date", key_cols, hourly_by="hour_start"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        classified_df = stream_df.withColumn(
            "fate", classify_timeliness(F.col("stored_at"), self.scope)
        )
        return select_log_columns(classified_df, "fate")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("fate") == "accepted"
        rejected_counts_df = batch_df.filter(~is_accepted).groupBy("fate").count()
        if counts := dict(rejected_counts_df.collect()):
            logger.warning("batch %d: deliveries refused: %s", batch_id, counts)
            rejected_counts_df.write.mode("overwrite").parquet(
                f"{self.path}/refused/batch_id={batch_id}"
            )

        accepted_df = batch_df.filter(is_accepted)
        days = self.log.add(accepted_df, batch_id)
        hour_start = clock.hour_start(F.col("hour_no"))
        totals_df = (
            self.log.touched_values(accepted_df, days)
            .groupBy(
                "codestacao", clock.hour_number(F.col("datahora")).alias("hour_no")
            )
            .agg(
                F.count("*").alias("n_readings"),
                total_mm(to_exact_depth(F.col("valor"))).alias("total_mm"),
                F.max("valor").alias("max_mm"),
            )
            .withColumns(
                {"hour_start": hour_start, "local_date": F.to_date(hour_start)}
            )
        )
        self.hours.upsert(totals_df, days=days)

    def result(self) -> DataFrame:
        return self.hours.read().select(*self.HOUR.names)

    def refused(self) -> DataFrame:
        """Return the per-batch counts of deliveries rejected as ``too_old`` or ``future``."""
        return read_optional_table(self.spark, f"{self.path}/refused", self.REFUSED)


class RainEventsStream(StreamJob):
    """Sessionize each gauge's readings into rain events, merging or splitting on late data and corrections.

    Readings are pre-aggregated into time slots as long as the gap between events. Each batch
    recomputes its own slots, then its gauges' events from the earliest one it can affect. Events
    are partitioned by end date, with ``date.max`` as the sentinel for open ones, so the affected
    events can be found by partition pruning.
    """

    SLOT = schemas.schema(
        codestacao=schemas.STRING,
        slot_no=schemas.LONG,
        first_wet=schemas.TIMESTAMP_NTZ,
        last_wet=schemas.TIMESTAMP_NTZ,
        n_readings=schemas.LONG,
        mm=DEPTH_TYPE,
        last_heard=schemas.TIMESTAMP_NTZ,
        local_date=schemas.DATE,
    )
    EVENT = schemas.schema(
        codestacao=schemas.STRING,
        start_at=schemas.TIMESTAMP_NTZ,
        end_at=schemas.TIMESTAMP_NTZ,
        n_readings=schemas.LONG,
        total_mm=schemas.DOUBLE,
        is_open=schemas.BOOLEAN,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.log = DeliveryLog(self)
        self.slots = self.table(
            "slots", self.SLOT, "local_date", ["codestacao", "slot_no"]
        )
        table_schema = schemas.schema(self.EVENT, closed_on=schemas.DATE)
        self.events = self.table("events", table_schema, "closed_on", events.EVENT_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_log_columns(stream_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self.log.add(batch_df, batch_id)
        if not days:
            return
        slot_no = clock.slot_number(F.col("datahora"), events.EVENT_GAP).alias(
            "slot_no"
        )
        slots_df = (
            self.log.touched_values(batch_df, days)
            .groupBy("codestacao", "local_date", slot_no)
            .agg(*events.slot_aggregates(), F.max("datahora").alias("last_heard"))
        )
        self.slots.upsert(slots_df, days=days)

        with storage.scratch_tables(self.spark) as materialize:
            changed_gauges_df = batch_df.groupBy("codestacao").agg(
                F.min("datahora").alias("since")
            )
            stale_df = materialize(self._events_in_reach(changed_gauges_df, min(days)))
            recomputed_df = materialize(
                self._events_since(changed_gauges_df, stale_df, min(days))
            )
            partition_dates_df = stale_df.select("closed_on").union(
                recomputed_df.select("closed_on")
            )
            stale_keys_df = stale_df.select(*events.EVENT_KEY)
            self.events.replace(
                stale_keys_df,
                recomputed_df,
                distinct_days(partition_dates_df, "closed_on"),
            )

    def _events_in_reach(
        self, changed_gauges_df: DataFrame, first_day: date
    ) -> DataFrame:
        """Return the stored events that a change at or after ``since`` may extend, split or close."""
        earliest_day = around([first_day], before=1)[0]
        recent_df = self.events.read(
            day for day in self.events.days() if day >= earliest_day
        )
        is_affected = F.col("is_open") | (
            F.col("end_at") >= F.col("since") - events.EVENT_GAP
        )
        return (
            recent_df.join(changed_gauges_df, "codestacao")
            .filter(is_affected)
            .drop("since")
        )

    def _events_since(
        self, changed_gauges_df: DataFrame, stale_df: DataFrame, first_day: date
    ) -> DataFrame:
        """Recompute each changed gauge's events, starting from its earliest stale event.

        Partitions before the batch's first day are read only if a stale event spans them, so a gauge
        that resumes reporting after years does not trigger a scan of the whole gap.
        """
        start_times_df = changed_gauges_df.union(stale_df.select(*events.EVENT_KEY))
        lower_bounds_df = start_times_df.groupBy("codestacao").agg(
            F.min("since").alias("since")
        )
        event_day = F.explode(F.sequence(F.to_date("start_at"), F.to_date("end_at")))
        stale_days = set(distinct_days(stale_df, event_day))
        slots_df = (
            self.slots.read(
                day
                for day in self.slots.days()
                if day >= first_day or day in stale_days
            )
            .join(lower_bounds_df, "codestacao")
            .filter(F.col("last_heard") >= F.col("since"))
            .withColumn(
                "last_heard", F.max("last_heard").over(Window.partitionBy("codestacao"))
            )
        )
        is_open = F.max("last_heard") - F.max("last_wet") <= events.EVENT_GAP
        closed_on = F.when(F.col("is_open"), F.lit(date.max)).otherwise(
            F.to_date("end_at")
        )
        return (
            events.with_event_start(slots_df.filter(all_not_null("first_wet")))
            .groupBy(*events.EVENT_KEY)
            .agg(*events.event_aggregates(), is_open.alias("is_open"))
            .withColumn("closed_on", closed_on)
        )

    def result(self) -> DataFrame:
        return self.events.read().select(*self.EVENT.names)


class GaugeStatusStream(StreamJob):
    """Maintain a status table with each gauge's latest reading and whether it is still reporting.

    Spark's state store holds one row per gauge. The current time is the latest arrival time in the
    stream. Whenever it advances, any gauge may become ``silent``, so each batch rewrites the whole table.
    """

    output_mode = "complete"

    HEARD = schemas.schema(
        codestacao=schemas.STRING,
        last_at=schemas.TIMESTAMP_NTZ,
        last_valor=schemas.DOUBLE,
        n_deliveries=schemas.LONG,
    )
    BOARD = schemas.schema(HEARD, status=schemas.STRING)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gauges: DataFrame,
        outage_threshold: timedelta = OUTAGE_THRESHOLD,
    ) -> None:
        super().__init__(spark, path)
        self.registered = gauges.select("codestacao")
        self.longest_silence = outage_threshold
        self.board_path = f"{path}/board"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("codestacao").agg(
            F.max("datahora").alias("last_at"),
            F.max_by("valor", F.struct("datahora", "seq")).alias("last_valor"),
            F.count("*").alias("n_deliveries"),
            F.max("stored_at").alias("last_stored"),
        )

    def _board(self, latest_df: DataFrame) -> DataFrame:
        now = latest_df.agg(F.max("last_stored")).first()[0] or datetime.min
        reading_age = clock.timestamp_ntz_literal(now) - F.col("last_at")
        status = F.when(~all_not_null("last_at"), "never").when(
            reading_age > self.longest_silence, "silent"
        )
        return (
            latest_df.join(self.registered, "codestacao", "full")
            .fillna({"n_deliveries": 0})
            .select(*self.HEARD.names, status.otherwise("reporting").alias("status"))
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._board(batch_df).write.mode("overwrite").parquet(self.board_path)

    def result(self) -> DataFrame:
        if storage.exists(self.spark, self.board_path):
            return read_optional_table(self.spark, self.board_path, self.BOARD)
        return self._board(
            self.prepare(schemas.empty_table(self.spark, schemas.DELIVERIES_SCHEMA))
        )


class ReportRain(StreamJob):
    """Enrich flood reports with the preceding rainfall, regardless of which arrives first.

    A stream-stream join could not retract a corrected reading. Instead, ``both`` unions the streams
    into a single query, and a report is recomputed whenever its station's rainfall changes.
    """

    MATCH = schemas.schema(
        report_id=schemas.LONG,
        nomeestacao=schemas.STRING,
        reported_at=schemas.TIMESTAMP_NTZ,
        n_readings=schemas.LONG,
        rain_mm=schemas.DOUBLE,
        last_reading_at=schemas.TIMESTAMP_NTZ,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.log = DeliveryLog(self)
        table_schema = schemas.schema(self.MATCH, report_date=schemas.DATE)
        self.matches = self.table("matches", table_schema, "report_date", ["report_id"])

    @staticmethod
    def both(reports_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
        """Union the two streams into the job's input, filling missing columns with nulls."""
        valid_reports_df = reports_df.filter(
            all_not_null(*floods.REPORT_COLUMNS)
        ).select(*floods.REPORT_COLUMNS)
        return valid_reports_df.unionByName(
            select_log_columns(deliveries_df), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = batch_df.filter(~all_not_null("report_id"))
        rain_days = self.log.add(deliveries_df, batch_id)
        stations_df = (
            self.log.touched_stations(deliveries_df, rain_days)
            .select("nomeestacao")
            .distinct()
        )
        candidates_df = self.matches.read(around(rain_days, after=1))
        stale_df = lookup_join(candidates_df, stations_df, "nomeestacao", "left_semi")

        with storage.scratch_tables(self.spark) as materialize:
            pending_df = materialize(
                floods.clean_flood_reports(
                    stale_df.unionByName(batch_df, allowMissingColumns=True)
                )
            )
            report_date = F.to_date("reported_at")
            days = distinct_days(pending_df, report_date)
            matched_df = floods.compute_rain_before_reports(
                pending_df, self.log.readings(around(days, before=1))
            )
            self.matches.upsert(
                matched_df.withColumn("report_date", report_date), days=days
            )

    def result(self) -> DataFrame:
        return self.matches.read().select(*self.MATCH.names)
