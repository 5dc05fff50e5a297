"""Spatial queries on gauges and their neighbours."""

from pyspark.sql import DataFrame, SparkSession

from raintide.analytics import network, storms
from raintide.analytics.readings import get_latest_values
from raintide.sources.tables import TableCatalog


def gauge_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each gauge's five nearest neighbours, as fallbacks for when it stops reporting."""
    return network.find_nearest_gauges(TableCatalog(spark, data_dir)["gauges"])


def gauge_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected coverage areas, to identify isolated gauges and unscored areas."""
    return network.find_coverage_areas(TableCatalog(spark, data_dir)["gauges"])


def neighbour_rain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily rainfall with the neighbours' median, to detect clogged and spiking gauges."""
    tables = TableCatalog(spark, data_dir)
    return network.compare_with_neighbours(
        get_latest_values(tables["rain_readings"]), tables["gauges"]
    )


def gauge_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly rainfall between nearby gauges, to assess redundancy in the network."""
    tables = TableCatalog(spark, data_dir)
    return network.compute_pairwise_correlations(
        get_latest_values(tables["rain_readings"]), tables["gauges"]
    )


def rain_grid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily rainfall onto a regular lat/lon grid."""
    tables = TableCatalog(spark, data_dir)
    return network.interpolate_daily_grid(
        get_latest_values(tables["rain_readings"]), tables["gauges"]
    )


def rain_gap_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rainfall per gauge, imputing missing days by propagating neighbours' values."""
    tables = TableCatalog(spark, data_dir)
    return network.fill_daily_gaps(
        get_latest_values(tables["rain_readings"]), tables["gauges"]
    )


def storm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heavy rain at nearby gauges and adjacent hours into storms, with extent and duration."""
    tables = TableCatalog(spark, data_dir)
    return storms.cluster_storms(
        get_latest_values(tables["rain_readings"]), tables["gauges"]
    )


def storm_motion_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain cells through splits and merges, with speed, heading and gauges in their path."""
    tables = TableCatalog(spark, data_dir)
    return storms.track_storms(
        get_latest_values(tables["rain_readings"]), tables["gauges"]
    )
