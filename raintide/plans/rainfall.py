"""Queries on per-gauge rainfall."""

from pyspark.sql import DataFrame, SparkSession

from raintide.analytics import events, rainfall
from raintide.analytics.readings import get_latest_values
from raintide.sources.tables import TableCatalog


def rain_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall per gauge, with data coverage and the wettest hour."""
    return rainfall.compute_daily_totals(
        get_latest_values(TableCatalog(spark, data_dir)["rain_readings"])
    )


def rain_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly rainfall by city, by state and for the whole network."""
    tables = TableCatalog(spark, data_dir)
    return rainfall.compute_monthly_rollup(
        get_latest_values(tables["rain_readings"]), tables["gauges"]
    )


def rain_accumulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1, 6, 24 and 72-hour rainfall totals on the hour, as used in bulletins."""
    return rainfall.compute_rolling_totals(
        get_latest_values(TableCatalog(spark, data_dir)["rain_readings"])
    )


def rain_peak_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gauge's peak rainfall for the standard durations of intensity curves."""
    return rainfall.compute_peak_intensities(
        get_latest_values(TableCatalog(spark, data_dir)["rain_readings"])
    )


def antecedent_rain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily soil wetness index per gauge, in which earlier rainfall decays over time."""
    return rainfall.compute_antecedent_index(
        get_latest_values(TableCatalog(spark, data_dir)["rain_readings"])
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each gauge's rain events, with their depth, peak and timing."""
    return events.detect_rain_events(
        get_latest_values(TableCatalog(spark, data_dir)["rain_readings"])
    )


def rain_events_at_high_tide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rain events to overlapping high-tide periods, when drains cannot empty."""
    tables = TableCatalog(spark, data_dir)
    readings = get_latest_values(tables["rain_readings"])
    return events.find_events_at_high_tide(readings, tables["tide_hours"])
