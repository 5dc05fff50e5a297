"""Data quality queries on the delivery log and gauge health."""

from pyspark.sql import DataFrame, SparkSession

from raintide.analytics import estimates, quality
from raintide.analytics.readings import get_latest_readings_by_day, get_latest_readings
from raintide.jobs import maintenance
from raintide.sources.tables import TableCatalog
from raintide.storage import make_temp_path


def readings_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the delivery log to the latest reading per gauge and timestamp."""
    deliveries = TableCatalog(spark, data_dir)["rain_readings"]
    compacted = maintenance.compact_deliveries(
        deliveries, make_temp_path(spark, "compacted")
    )
    return compacted.read().drop("local_date")


def reading_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of corrected readings: each value and when it was current."""
    return quality.build_revision_history(
        TableCatalog(spark, data_dir)["rain_readings"]
    )


def reading_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the missing, negative, spiking and stuck readings."""
    readings = get_latest_readings_by_day(
        TableCatalog(spark, data_dir)["rain_readings"]
    ).drop("local_date")
    flagged_df = maintenance.quarantine_flagged_readings(
        readings, make_temp_path(spark, "screened")
    )
    return flagged_df.select("codestacao", "datahora", "valor", "qualificacao", "flag")


def gauge_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each gauge was renamed or moved; a rename silently drops it from scoring."""
    return quality.build_metadata_history(
        get_latest_readings(TableCatalog(spark, data_dir)["rain_readings"])
    )


def unmatched_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered station names that are not registered, with the likeliest match for each."""
    tables = TableCatalog(spark, data_dir)
    return quality.find_unmatched_names(tables["rain_readings"], tables["gauges"])


def gauge_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a gauge has no measurements, which the live view shows as low risk."""
    return quality.detect_outages(TableCatalog(spark, data_dir)["rain_readings"])


def gauge_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly availability for every registered gauge, including those that never report."""
    tables = TableCatalog(spark, data_dir)
    return quality.compute_weekly_availability(
        tables["rain_readings"], tables["gauges"]
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery latency per day, to decide how long a day stays open for late data."""
    return estimates.compute_delivery_delays(
        TableCatalog(spark, data_dir)["rain_readings"]
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active gauges and distinct readings per day, week and month from daily sketches."""
    deliveries = TableCatalog(spark, data_dir)["rain_readings"]
    sketches = maintenance.write_daily_sketches(
        deliveries, make_temp_path(spark, "sketches")
    )
    return estimates.estimate_period_counts(sketches.read())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: gauges with a disproportionate share of the delivery log."""
    return estimates.find_heavy_hitters(TableCatalog(spark, data_dir)["rain_readings"])
