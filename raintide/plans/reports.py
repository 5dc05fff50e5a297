"""Reporting and chart queries over the stored risk history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from raintide.analytics import (
    diagram,
    estimates,
    floods,
    planning,
    rescoring,
    risk_reports,
)
from raintide.analytics.readings import get_latest_readings
from raintide.plans import defaults
from raintide.sources.tables import TableCatalog


def diagram_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk diagram points for each station-day, labelled in Portuguese and English."""
    return diagram.build_diagram_points(TableCatalog(spark, data_dir)["risk_history"])


def diagram_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the background grid of each station's risk diagram for the latest day."""
    return diagram.surface(
        diagram.filter_latest_day(TableCatalog(spark, data_dir)["risk_history"])
    )


def diagram_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all hours by rain and tide and compute the exceedance frequency of each bin."""
    return diagram.compute_density(TableCatalog(spark, data_dir)["risk_history"])


def risk_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour count per risk class and the peak-risk hour for each station-day."""
    return risk_reports.build_daily_summary(
        TableCatalog(spark, data_dir)["risk_history"]
    )


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous periods of elevated risk with their duration and peak."""
    return risk_reports.detect_risk_episodes(
        TableCatalog(spark, data_dir)["risk_history"]
    )


def risk_top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's ten worst hours on record."""
    return risk_reports.get_top_risk_hours(
        TableCatalog(spark, data_dir)["risk_history"]
    )


def risk_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hour-to-hour risk class transitions for each station."""
    return risk_reports.count_class_transitions(
        TableCatalog(spark, data_dir)["risk_history"]
    )


def city_risk_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-risk station per city and hour, for use in public warnings."""
    tables = TableCatalog(spark, data_dir)
    return risk_reports.aggregate_city_hours(tables["risk_history"], tables["gauges"])


def sea_level_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours per station that sea level rise would move into a higher risk class."""
    return rescoring.compute_sea_level_sensitivity(
        TableCatalog(spark, data_dir)["risk_history"]
    )


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles to assess how well the fixed class thresholds fit each station."""
    return estimates.compute_score_quantiles(
        TableCatalog(spark, data_dir)["risk_history"]
    )


def alert_threshold_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, misses and false alarms per candidate alert threshold against flood reports."""
    tables = TableCatalog(spark, data_dir)
    return floods.evaluate_thresholds(tables["risk_history"], tables["flood_reports"])


def flood_report_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last risk known before each flood report and the warning lead time."""
    tables = TableCatalog(spark, data_dir)
    return floods.compute_lead_times(tables["flood_reports"], tables["risk_history"])


def rain_index_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alternative rain index windows and weights against reported floods."""
    tables = TableCatalog(spark, data_dir)
    readings = get_latest_readings(tables["rain_readings"])
    return planning.backtest_formulas(
        readings, tables["gauges"], tables["tide_hours"], tables["flood_reports"]
    )


def tide_risk_calendar(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the rain alert threshold and class probabilities per station and upcoming hour."""
    tables = TableCatalog(spark, data_dir)
    return planning.build_tide_calendar(
        tables["risk_history"], tables["gauges"], tables["tide_hours"], today
    )
