"""Streaming jobs that score risk as readings or daily files arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintide import schemas, storage
from raintide.analytics import risk_reports, scoring
from raintide.config import DEFAULT_RULE, ScoringRule
from raintide.functions.nulls import is_distinct_from, all_not_null
from raintide.jobs.history import report_rejected_files, score_files
from raintide.operators.days import around
from raintide.operators.joins import prefilter
from raintide.operators.keyed import keep_last_per_key
from raintide.sources import archive
from raintide.sources.tide import load_validated_tide
from raintide.streaming.delivery_log import DeliveryLog, select_log_columns
from raintide.streaming.job import StreamJob


class LiveRisk(StreamJob):
    """Maintain live risk scores for the current day, defined as the latest arrival date so far.

    The first batch of a run or a day scores the whole day. Later batches rescore only the stations
    they have readings for, and rewrite only the hours that change. Readings for past days are
    dropped; future-dated readings are retained until their date becomes the current day.
    """

    BOARD = schemas.schema(
        data=schemas.STRING,
        hora_ref=schemas.STRING,
        nomeestacao=schemas.STRING,
        tide_no=schemas.INT,
        vp=schemas.DOUBLE,
        am=schemas.DOUBLE,
        nivel_risco_valor=schemas.DOUBLE,
        classificacao_risco=schemas.STRING,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gauges: DataFrame,
        tide: DataFrame,
        rule: ScoringRule = DEFAULT_RULE,
    ) -> None:
        super().__init__(spark, path)
        self.gauges = gauges
        self.tide = tide
        self.rule = rule
        self.log = DeliveryLog(self)
        key_cols = [*schemas.HISTORY_KEY, "tide_no"]
        self.board = self.table(
            "board", self.BOARD, "data", key_cols, hourly_by="hora_ref"
        )
        self._scored_day: date | None = None

    def today(self) -> date | None:
        """Return the latest arrival date so far, or ``None`` before the first delivery."""
        date_markers = storage.list_names(self.spark, f"{self.path}/days_reached")
        return max(map(date.fromisoformat, date_markers), default=None)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_log_columns(stream_df, "stored_at")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        max_arrival_date = batch_df.agg(F.max("stored_at").cast("date")).first()[0]
        if max_arrival_date is None:
            return
        storage.touch(self.spark, f"{self.path}/days_reached/{max_arrival_date}")
        today = self.today()
        days = self.log.add(batch_df.filter(F.col("local_date") >= today), batch_id)
        if today != self._scored_day:
            day_scope_df = self.spark.range(1).select(
                F.lit(today.isoformat()).alias("data")
            )
            self._rescore(today, day_scope_df)
            self._scored_day = today
        elif today in days:
            with storage.cached(
                self.log.touched_stations(batch_df, [today])
            ) as station_days_df:
                self._rescore(
                    today, station_days_df.select("nomeestacao"), station_days_df
                )

    def _rescore(
        self, today: date, scope_df: DataFrame, station_days_df: DataFrame | None = None
    ) -> None:
        readings_df = self.log.readings([today])
        index_df = scoring.compute_station_index(
            readings_df, self.gauges, self.rule, station_days=station_days_df
        )
        self.board.replace(
            scope_df, scoring.live_risk(index_df, self.tide, self.rule), [today]
        )

    def result(self) -> DataFrame:
        today = self.today()
        return self.board.read([today] if today else [])


class RiskAlerts(StreamJob):
    """Raise an alert when a station escalates to a high risk class, and retract it if invalidated.

    Whenever a batch changes an alert, an entry with the action ``raised``, ``revised`` or
    ``withdrawn`` is appended to ``journal``. An alert is active unless its latest entry withdraws it.
    """

    DETAILS = schemas.schema(
        nivel_risco_valor=schemas.DOUBLE,
        classificacao_risco=schemas.STRING,
        previous_class=schemas.STRING,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gauges: DataFrame,
        tide: DataFrame,
        rule: ScoringRule = DEFAULT_RULE,
    ) -> None:
        super().__init__(spark, path)
        self.gauges = gauges
        self.tide = tide
        self.rule = rule
        self.log = DeliveryLog(self)
        self.scores = self.table(
            "scores",
            schemas.HISTORY_SCHEMA,
            "data",
            schemas.HISTORY_KEY,
            hourly_by="hora_ref",
        )
        key_schema = schemas.schema(
            **dict.fromkeys(schemas.HISTORY_KEY, schemas.STRING)
        )
        entry_schema = schemas.schema(
            key_schema, self.DETAILS, action=schemas.STRING, batch_id=schemas.LONG
        )
        self.journal = self.table(
            "journal", entry_schema, "data", key_schema.names, by_batch=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_log_columns(stream_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self.log.add(batch_df, batch_id)
        if days:
            self._rescore(batch_df, days)
            # Include the next day: whether its first hour is an escalation depends on the previous hour.
            self._record_changes(around(days, after=1), batch_id)

    def _rescore(self, batch_df: DataFrame, days: list[date]) -> None:
        with storage.scratch_tables(self.spark) as materialize:
            station_days_df = materialize(self.log.touched_stations(batch_df, days))
            readings_df = prefilter(
                self.log.readings(days), station_days_df.toDF("nome", "local_date")
            )
            readings_df = materialize(readings_df.select("nome", "datahora", "valor"))
            index_df = scoring.compute_index_from_store(
                readings_df, self.gauges, self.rule
            ).join(
                station_days_df.toDF("nomeestacao", "day").hint("shuffle_hash"),
                ["day", "nomeestacao"],
            )
            scope_df = station_days_df.select(
                "nomeestacao", F.col("local_date").cast("string").alias("data")
            )
            self.scores.replace(
                scope_df, scoring.history_risk(index_df, self.tide, self.rule), days
            )

    def _record_changes(self, days: list[date], batch_id: int) -> None:
        def nest_details(alerts_df: DataFrame, struct_name: str) -> DataFrame:
            return alerts_df.select(
                *schemas.HISTORY_KEY, F.struct(*self.DETAILS.names).alias(struct_name)
            )

        scores_df = self.scores.read(around(days, before=1))
        target_df = risk_reports.detect_alerts(
            risk_reports.prefilter_alert_hours(scores_df)
        )
        active_df = self._standing(
            self.journal.read(days).filter(F.col("batch_id") < batch_id)
        )
        action = F.when(~all_not_null("due"), "withdrawn").when(
            all_not_null("standing"), "revised"
        )
        entries_df = (
            nest_details(
                target_df.filter(F.col("data").isin(list(map(str, days)))), "due"
            )
            .join(nest_details(active_df, "standing"), schemas.HISTORY_KEY, "full")
            .filter(is_distinct_from("due", "standing"))
            .withColumn("details", F.coalesce("due", "standing"))
            .select(
                *schemas.HISTORY_KEY,
                "details.*",
                action.otherwise("raised").alias("action"),
            )
        )
        self.journal.overwrite(entries_df.withColumn("batch_id", F.lit(batch_id)))

    def _standing(self, entries_df: DataFrame) -> DataFrame:
        latest_df = keep_last_per_key(entries_df, schemas.HISTORY_KEY, ["batch_id"])
        return latest_df.filter(F.col("action") != "withdrawn").drop(
            "action", "batch_id"
        )

    def result(self) -> DataFrame:
        return self._standing(self.journal.read())


class ArchiveToHistoryStream(StreamJob):
    """Score each closed daily file as it arrives and upsert the results into the history table.

    Invalid tide data raises an error at construction. Each row stores its source file name, and key
    conflicts resolve to the name that sorts last, regardless of arrival order. Files that cannot be
    scored are listed in ``batches/<batch_id>/rejected_files``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gauges: DataFrame,
        tide_files: DataFrame,
        today: date,
        rule: ScoringRule = DEFAULT_RULE,
    ) -> None:
        super().__init__(spark, path)
        self.gauges = gauges
        self.today = today
        self.rule = rule
        self.tide = load_validated_tide(tide_files)
        table_schema = schemas.schema(schemas.HISTORY_SCHEMA, file_name=schemas.STRING)
        self.history = self.table("history", table_schema, "data", schemas.HISTORY_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return archive.filter_closed_files(stream_df, self.today)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.scratch_tables(self.spark) as materialize:
            lines_df = materialize(
                archive.parse_lines_for_scoring(batch_df, materialize)
            )
            audit_df = materialize(archive.audit_files(lines_df, self.gauges))
            report_rejected_files(audit_df, f"{self.path}/batches/{batch_id}")
            scored_df = score_files(
                lines_df, audit_df, self.gauges, self.tide, self.rule
            )
            self.history.upsert(scored_df, order=["file_name"])

    def result(self) -> DataFrame:
        return self.history.read()
