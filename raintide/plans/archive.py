"""Queries on the archive of daily CSV files."""

from pyspark.sql import DataFrame, SparkSession

from raintide.analytics import archive_audit
from raintide.analytics.readings import get_latest_readings_by_day
from raintide.jobs import maintenance
from raintide.sources.archive import archived_readings, audit_files, parse_lines
from raintide.sources.tables import TableCatalog
from raintide.storage import make_temp_path


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive file with the reason, if any, that it is excluded from the history."""
    tables = TableCatalog(spark, data_dir)
    return audit_files(parse_lines(tables["rain_files"]), tables["gauges"])


def archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate every usable line of the archive into one typed table and return it."""
    files = TableCatalog(spark, data_dir)["rain_files"]
    output_dir = make_temp_path(spark, "archive")
    return maintenance.migrate_archive(
        files, f"{output_dir}/readings", f"{output_dir}/refused"
    ).read()


def misfiled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings in the wrong day's file and flag whether the correct file also has them."""
    return archive_audit.find_misfiled_readings(
        archived_readings(TableCatalog(spark, data_dir)["rain_files"])
    )


def archive_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the delivery log, per gauge and day."""
    tables = TableCatalog(spark, data_dir)
    return archive_audit.reconcile_archive(
        archived_readings(tables["rain_files"]), tables["rain_readings"]
    )


def daily_files_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest readings as daily CSV files and return control totals per day."""
    readings = get_latest_readings_by_day(
        TableCatalog(spark, data_dir)["rain_readings"]
    )
    path = make_temp_path(spark, "daily-files")
    return maintenance.publish_daily_files(readings, path, arranged=True)
