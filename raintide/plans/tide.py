"""Queries on the tide files."""

from pyspark.sql import DataFrame, SparkSession

from raintide.analytics import tides
from raintide.jobs import maintenance
from raintide.models.harmonics import predict_tide
from raintide.sources.tables import TableCatalog
from raintide.sources.tide import load_tolerant, add_hour_keys
from raintide.storage import make_temp_path


def _load_tide_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tolerant(TableCatalog(spark, data_dir)["tide_files"])


def tide_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load heights from the tide files with no malformed lines and report the rejected files."""
    files = TableCatalog(spark, data_dir)["tide_files"]
    return add_hour_keys(
        maintenance.load_tide_files(files, make_temp_path(spark, "refused-tides"))
    )


def tide_tolerant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all parseable tide heights, tolerating merge conflicts and malformed lines."""
    return add_hour_keys(_load_tide_tolerant(spark, data_dir))


def tide_file_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the tide files without conflict markers and return the repaired lines."""
    source_path = TableCatalog(spark, data_dir).path("tide_files")
    return maintenance.repair_tide_files(
        spark, source_path, make_temp_path(spark, "repaired-tides")
    )


def tide_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two sides of each merge conflict by hour, since a repair keeps both."""
    return tides.conflicts(TableCatalog(spark, data_dir)["tide_files"])


def tide_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours with no usable tide height, where risk cannot be scored."""
    return tides.find_coverage_gaps(_load_tide_tolerant(spark, data_dir))


def tide_high_low_waters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high and low tides in each tide file and the tidal range between them."""
    return tides.find_tide_extrema(_load_tide_tolerant(spark, data_dir))


def tide_harmonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a harmonic model to each tide file to fill its gaps and forecast two more days."""
    return predict_tide(_load_tide_tolerant(spark, data_dir))
