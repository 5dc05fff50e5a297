"""Queries that score flood risk from readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from raintide.analytics import diagram, rescoring, scoring
from raintide.analytics.readings import (
    get_latest_readings_by_day,
    get_latest_readings,
    get_latest_values,
)
from raintide.jobs.live import live_board, live_surface
from raintide.plans import defaults
from raintide.sources.tables import TableCatalog


def flood_risk_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rain index, tide height, risk score and class per scored station and hour."""
    tables = TableCatalog(spark, data_dir)
    readings = get_latest_readings(tables["rain_readings"])
    return scoring.compute_flood_risk(readings, tables["gauges"], tables["tide_hours"])


def live_risk_board(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Compute today's live risk from the in-progress daily files and the draft tide file."""
    tables = TableCatalog(spark, data_dir)
    archive_path = tables.path("rain_files")
    tide_path = tables.path("tide_files")
    return live_board(
        spark,
        archive_path,
        tide_path,
        tables["gauges"],
        today,
        tide_name=defaults.DRAFT_TIDE_FILE,
    )


def live_diagram_points(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the labelled points of today's diagrams for the live dashboard."""
    return diagram.build_diagram_points(live_risk_board(spark, data_dir, today))


def live_diagram_surface(
    spark: SparkSession,
    data_dir: str,
    today: date = defaults.TODAY,
    language: str = "pt",
) -> DataFrame:
    """Return the captioned background grid for today's diagrams, on the same axes as the points."""
    tables = TableCatalog(spark, data_dir)
    archive_path = tables.path("rain_files")
    tide_path = tables.path("tide_files")
    gauges = tables["gauges"]
    return live_surface(
        spark,
        archive_path,
        tide_path,
        gauges,
        today,
        language,
        tide_name=defaults.DRAFT_TIDE_FILE,
    )


def rain_trailing_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its station's trailing 10-minute and 2-hour rain sums."""
    return scoring.compute_sums_at_readings(
        get_latest_readings(TableCatalog(spark, data_dir)["rain_readings"])
    )


def rain_index_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly rain index with no midnight reset, so overnight storms count in full."""
    tables = TableCatalog(spark, data_dir)
    return scoring.compute_continuous_index(
        get_latest_readings(tables["rain_readings"]), tables["gauges"]
    )


def risk_provisional_vs_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare end-of-hour and final risk to find missed or false alerts caused by late data."""
    tables = TableCatalog(spark, data_dir)
    return rescoring.compare_provisional_to_final(
        tables["rain_readings"], tables["gauges"], tables["tide_hours"]
    )


def risk_interpolated_tide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score at every reading to capture peaks between the hourly scores."""
    tables = TableCatalog(spark, data_dir)
    readings = get_latest_values(tables["rain_readings"])
    return rescoring.compute_risk_at_readings(readings, tables["tide_hours"])


def alerts_from_faulty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert hours caused only by spiking or stuck gauges, which scoring does not filter."""
    tables = TableCatalog(spark, data_dir)
    readings = get_latest_readings_by_day(tables["rain_readings"])
    return rescoring.find_spurious_alerts(
        readings, tables["gauges"], tables["tide_hours"]
    )
