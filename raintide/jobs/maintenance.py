"""Maintenance jobs that repair, migrate, compact and validate the stored data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintide import schemas, storage
from raintide.analytics import estimates, quality, tides
from raintide.analytics.readings import get_latest_readings_with_counts
from raintide.functions.nulls import all_not_null
from raintide.functions.rain import to_exact_depth, exact_sum, total_mm
from raintide.sinks import exports
from raintide.sinks.day_table import DayTable
from raintide.sources import archive, tide
from raintide.sources.exports import read_daily_export
from raintide.sources.tables import read_table
from raintide.sources.text_files import list_file_names, read_text_files

logger = logging.getLogger(__name__)


def repair_tide_files(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Copy the tide files to a new location without conflict markers; return the remaining lines.

    A file with no remaining lines is written as an empty file.
    """
    if not storage.exists(spark, source):
        logger.error("there are no tide files at %s; nothing was repaired", source)
        return tides.without_markers(
            schemas.empty_table(spark, schemas.TEXT_FILES_SCHEMA)
        )
    lines = storage.materialize(tides.without_markers(read_text_files(spark, source)))
    exports.write_text_files(lines, list_file_names(spark, source), destination)
    return lines


def load_tide_files(files: DataFrame, rejects_path: str) -> DataFrame:
    """Load tide heights from valid files. List the others at ``rejects_path``, a new path."""
    tide.find_rejected_files(files).write.parquet(rejects_path)
    logger.info("refused tide files are listed in %s", rejects_path)
    return tide.load_strict(files)


def migrate_archive(files: DataFrame, path: str, rejects_path: str) -> DayTable:
    """Load the CSV archive into a typed table partitioned by file date.

    Rejected lines are written to ``rejects_path``, a new path, with file, line number and reason.
    """
    table = DayTable(
        files.sparkSession,
        path,
        archive.ARCHIVED_READING_SCHEMA,
        "file_date",
        ["file_name", "line_no"],
    )
    validated = archive.parse_and_validate_lines(files).select(
        *archive.ARCHIVED_READING_SCHEMA.names,
        "refusal",
        F.when(all_not_null("refusal"), F.col("line_text")).alias("line_text"),
    )
    with storage.cached(validated) as lines:
        table.overwrite(archive.filter_valid_readings(lines))
        rejected = lines.filter(all_not_null("refusal"))
        rejected.select(*table.key, "refusal", "line_text").write.parquet(rejects_path)
    return table


def compact_deliveries(deliveries: DataFrame, path: str) -> DayTable:
    """Write the latest readings with duplicate counts, by local date and in time order per gauge."""
    readings = get_latest_readings_with_counts(deliveries)
    table = DayTable(
        readings.sparkSession, path, readings.schema, "local_date", schemas.READING_KEY
    )
    table.overwrite(readings, arranged=True)
    return table


def quarantine_flagged_readings(readings: DataFrame, path: str) -> DataFrame:
    """Split readings into the tables ``screen=clean`` and ``screen=quarantine`` at a new path.

    Returns the quarantine. One write makes both, so they always belong together.
    """
    flagged = quality.flag_readings(readings).withColumn(
        "screen", F.when(all_not_null("flag"), "quarantine").otherwise("clean")
    )
    flagged.write.partitionBy("screen").parquet(path)
    written = read_table(readings.sparkSession, path, flagged.schema)
    return written.filter(F.col("screen") == "quarantine").drop("screen")


def publish_daily_files(
    readings: DataFrame, path: str, arranged: bool = False
) -> DataFrame:
    """Export readings as daily CSV and return control totals computed from the written files."""
    exports.export_daily_files(readings, path, arranged)
    return (
        read_daily_export(readings.sparkSession, path)
        .groupBy("local_date", "codestacao", F.nullif("nome", F.lit("")).alias("name"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~all_not_null("valor")).alias("missing"),
            exact_sum(to_exact_depth(F.col("valor"))).alias("mm"),
        )
        .groupBy("local_date")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.count_distinct("codestacao").alias("n_gauges"),
            F.count_distinct("name").alias("n_names"),
            F.sum("missing").alias("n_missing"),
            total_mm("mm").alias("total_mm"),
        )
    )


def write_daily_sketches(deliveries: DataFrame, path: str) -> DayTable:
    """Write one sketch per day. ``deliveries`` must contain all rows for each day it covers."""
    table = DayTable(
        deliveries.sparkSession,
        path,
        estimates.DAILY_SKETCH_SCHEMA,
        "local_date",
        ["local_date"],
    )
    table.overwrite(estimates.build_daily_sketches(deliveries))
    return table
