"""Queries that run a streaming job over all available input and return its result.

Pass a previous run's working directory as ``home`` to resume from its checkpoint and process only
new data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from raintide.plans import defaults
from raintide.sources.tables import TableCatalog
from raintide.sources.text_files import read_text_files, read_text_files_stream
from raintide.storage import make_temp_path
from raintide.streaming.feed import FeedHealthStream, IngestStream, ReadingChangesStream
from raintide.streaming.rain import (
    GaugeStatusStream,
    HourlyRain,
    RainEventsStream,
    ReportRain,
    OnTimeDeliveriesStream,
)
from raintide.streaming.risk import ArchiveToHistoryStream, LiveRisk, RiskAlerts

OptionalWorkDir = str | None


def stream_ingest_upsert(
    spark: SparkSession, data_dir: str, home: OptionalWorkDir = None
) -> DataFrame:
    """Upsert the stream of overlapping feed responses into a readings store."""
    tables = TableCatalog(spark, data_dir)
    home = home or make_temp_path(spark, "ingest")
    job = IngestStream(spark, home, tables["gauges"])
    return job.catch_up(tables.stream("feed_payloads"))


def stream_reading_changes(
    spark: SparkSession, data_dir: str, home: OptionalWorkDir = None
) -> DataFrame:
    """Build a change feed of only the new and corrected readings in the responses."""
    home = home or make_temp_path(spark, "reading-changes")
    job = ReadingChangesStream(spark, home)
    return job.catch_up(TableCatalog(spark, data_dir).stream("feed_payloads"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, home: OptionalWorkDir = None
) -> DataFrame:
    """Compute the gauge service's failure rate per state over sliding 3-hour windows."""
    tables = TableCatalog(spark, data_dir)
    home = home or make_temp_path(spark, "feed-health")
    job = FeedHealthStream(spark, home, tables["gauges"])
    return job.catch_up(tables.stream("feed_payloads"))


def stream_late_horizon(
    spark: SparkSession, data_dir: str, home: OptionalWorkDir = None
) -> DataFrame:
    """Return the on-time deliveries: those dated on their arrival day or the day before."""
    home = home or make_temp_path(spark, "timely")
    job = OnTimeDeliveriesStream(spark, home)
    return job.catch_up(TableCatalog(spark, data_dir).stream("rain_readings"))


def stream_hourly_rain(
    spark: SparkSession, data_dir: str, home: OptionalWorkDir = None
) -> DataFrame:
    """Aggregate hourly rain per gauge from deliveries dated today or yesterday on arrival."""
    home = home or make_temp_path(spark, "hourly-rain")
    job = HourlyRain(spark, home)
    return job.catch_up(TableCatalog(spark, data_dir).stream("rain_readings"))


def stream_rain_events(
    spark: SparkSession, data_dir: str, home: OptionalWorkDir = None
) -> DataFrame:
    """Detect rain events per gauge and flag those that may still be ongoing."""
    home = home or make_temp_path(spark, "rain-events")
    job = RainEventsStream(spark, home)
    return job.catch_up(TableCatalog(spark, data_dir).stream("rain_readings"))


def stream_gauge_status(
    spark: SparkSession, data_dir: str, home: OptionalWorkDir = None
) -> DataFrame:
    """Return each gauge's latest reading and status: reporting, silent or never reported."""
    tables = TableCatalog(spark, data_dir)
    home = home or make_temp_path(spark, "gauge-status")
    job = GaugeStatusStream(spark, home, tables["gauges"])
    return job.catch_up(tables.stream("rain_readings"))


def stream_report_rain_match(
    spark: SparkSession, data_dir: str, home: OptionalWorkDir = None
) -> DataFrame:
    """Match each flood report with the rainfall in the preceding two hours."""
    tables = TableCatalog(spark, data_dir)
    home = home or make_temp_path(spark, "report-rain")
    job = ReportRain(spark, home)
    return job.catch_up(
        job.both(tables.stream("flood_reports"), tables.stream("rain_readings"))
    )


def stream_live_risk(
    spark: SparkSession, data_dir: str, home: OptionalWorkDir = None
) -> DataFrame:
    """Compute the live risk for the latest day in the delivery stream."""
    tables = TableCatalog(spark, data_dir)
    home = home or make_temp_path(spark, "live-risk")
    job = LiveRisk(spark, home, tables["gauges"], tables["tide_hours"])
    return job.catch_up(tables.stream("rain_readings"))


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, home: OptionalWorkDir = None
) -> DataFrame:
    """Return the alerts for escalations to a high risk class that remain valid after corrections."""
    tables = TableCatalog(spark, data_dir)
    home = home or make_temp_path(spark, "alerts")
    job = RiskAlerts(spark, home, tables["gauges"], tables["tide_hours"])
    return job.catch_up(tables.stream("rain_readings"))


def stream_archive_to_history(
    spark: SparkSession,
    data_dir: str,
    home: OptionalWorkDir = None,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Build the risk history incrementally from the archive files of closed days."""
    tables = TableCatalog(spark, data_dir)
    tide_files = read_text_files(
        spark, tables.path("tide_files"), defaults.PUBLISHED_TIDE_FILE
    )
    home = home or make_temp_path(spark, "history")
    job = ArchiveToHistoryStream(spark, home, tables["gauges"], tide_files, today)
    return job.catch_up(read_text_files_stream(spark, tables.path("rain_files")))
