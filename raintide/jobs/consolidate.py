"""Jobs that keep the date-partitioned history table in sync with the readings and tide data."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintide import schemas, storage
from raintide.analytics import rescoring, scoring
from raintide.analytics.readings import get_latest_readings
from raintide.config import (
    DEFAULT_RULE,
    DEFAULT_SCOPE,
    FeedScope,
    ScoringRule,
    local_today,
)
from raintide.functions import clock
from raintide.jobs.ingest import IngestReport, load_responses
from raintide.operators.days import distinct_days, on_days
from raintide.sinks.day_table import DayTable
from raintide.sources.tables import read_table
from raintide.sources.tide import require_non_empty_tide

logger = logging.getLogger(__name__)

_CHECKPOINT_SCHEMA = schemas.schema(
    stored_from=schemas.TIMESTAMP_NTZ, open_day=schemas.DATE
)


@dataclass(frozen=True)
class RefreshCheckpoint:
    """The point from which an incremental refresh resumes.

    The next run processes deliveries stored at or after the ``stored_from`` watermark, plus all of
    ``open_day``, which the previous run skipped because that day was still in progress.
    """

    stored_from: datetime = datetime.min
    open_day: date | None = None


@dataclass(frozen=True)
class CycleReport:
    """Summary of a scheduled cycle: the ingest report, the open day and the history row count."""

    ingest: IngestReport
    today: date
    history_rows: int


def get_history_table(spark: SparkSession, path: str) -> DayTable:
    """Return the date-partitioned Parquet history table at ``path``."""
    return DayTable(spark, path, schemas.HISTORY_SCHEMA, "data", schemas.HISTORY_KEY)


def consolidate_history(
    store: DayTable,
    gauges: DataFrame,
    tide: DataFrame,
    history: DayTable,
    today: date,
    rule: ScoringRule = DEFAULT_RULE,
) -> None:
    """Upsert scores for every stored day except ``today``. Raises if ``tide`` is empty."""
    require_non_empty_tide(tide)
    closed_days = [day for day in store.days() if day != today]
    rain_index = scoring.compute_index_from_store(store.read(closed_days), gauges, rule)
    history.upsert(scoring.history_risk(rain_index, tide, rule), days=closed_days)


def run_cycle(
    responses: DataFrame,
    gauges: DataFrame,
    tide: DataFrame,
    store: DayTable,
    history: DayTable,
    scope: FeedScope = DEFAULT_SCOPE,
    rule: ScoringRule = DEFAULT_RULE,
) -> CycleReport:
    """Ingest the responses, then consolidate every closed day.

    Today is the local date of the latest ``landed_at``, which makes the cycle idempotent: a rerun
    produces the same store and history, regardless of when it runs or where the last run stopped.
    """
    ingest_report = load_responses(responses, gauges, store, scope)
    latest_landed_date = clock.local_date(F.max("landed_at"), scope.zone)
    today = responses.agg(latest_landed_date).first()[0] or local_today(scope.zone)
    consolidate_history(store, gauges, tide, history, today, rule)
    report = CycleReport(ingest_report, today, history.read().count())
    logger.info("%s holds %d rows", history.path, report.history_rows)
    return report


def _checkpoint_path(history: DayTable) -> str:
    return f"{history.path}/_reports/progress"


def read_checkpoint(history: DayTable) -> RefreshCheckpoint:
    """Return the latest refresh checkpoint, or the initial checkpoint if no refresh has run."""
    path = _checkpoint_path(history)
    if not storage.exists(history.spark, path):
        return RefreshCheckpoint()
    checkpoints = read_table(history.spark, path, _CHECKPOINT_SCHEMA)
    return RefreshCheckpoint(
        *(checkpoints.agg(F.max(F.struct(*_CHECKPOINT_SCHEMA.names))).first()[0] or ())
    )


def refresh_incrementally(
    deliveries: DataFrame,
    gauges: DataFrame,
    tide: DataFrame,
    history: DayTable,
    today: date,
    since: RefreshCheckpoint | None = None,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Rescore the closed station-days whose readings changed, and return the upserted rows.

    ``since`` defaults to the saved checkpoint, which only advances after the history is written.
    """
    require_non_empty_tide(tide)
    since = since or read_checkpoint(history)
    local_date = F.to_date("datahora").alias("local_date")
    is_pending = (
        F.col("stored_at") >= clock.timestamp_ntz_literal(since.stored_from)
    ) | on_days(F.col("datahora"), [since.open_day] if since.open_day else [])
    watermarks_by_day = dict(
        deliveries.filter(is_pending)
        .groupBy(local_date)
        .agg(F.max("stored_at"))
        .collect()
    )

    closed_days = [day for day in watermarks_by_day if day != today]
    readings = get_latest_readings(
        deliveries.filter(on_days(F.col("datahora"), closed_days))
    )
    changed_keys = (
        readings.filter(is_pending)
        .select(F.col("nome").alias("nomeestacao"), local_date)
        .distinct()
    )
    rain_index = scoring.compute_station_index(
        readings, gauges, rule, station_days=changed_keys
    )
    rescored = storage.materialize(scoring.history_risk(rain_index, tide, rule))
    days = distinct_days(rescored, "data")
    history.upsert(rescored, days=days)

    watermark = max([since.stored_from, *watermarks_by_day.values()])
    checkpoint = history.spark.range(1, numPartitions=1).select(
        clock.timestamp_ntz_literal(watermark), F.lit(today)
    )
    checkpoint.toDF(*_CHECKPOINT_SCHEMA.names).write.mode("append").parquet(
        _checkpoint_path(history)
    )
    logger.info(
        "rescored %d days of %s, up to deliveries of %s",
        len(days),
        history.path,
        watermark,
    )
    return rescored


def apply_new_tide(
    history: DataFrame,
    tide: DataFrame,
    output_path: str,
    rule: ScoringRule = DEFAULT_RULE,
) -> DayTable:
    """Rescore the full history against ``tide`` and write it as a date-partitioned table."""
    rescored = rescoring.rescore_with_tide(history, require_non_empty_tide(tide), rule)
    table = DayTable(
        history.sparkSession, output_path, rescored.schema, "data", schemas.HISTORY_KEY
    )
    table.upsert(rescored)
    return table
