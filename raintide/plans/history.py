"""Queries that update, publish and validate the stored history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintide import schemas
from raintide.analytics import rescoring
from raintide.jobs import consolidate
from raintide.jobs.history import refresh_history
from raintide.plans import defaults
from raintide.plans.risk import flood_risk_hourly
from raintide.sinks.exports import export_history
from raintide.sources.exports import read_history, read_numbered_history
from raintide.sources.tables import TableCatalog
from raintide.storage import make_temp_path


def history_refresh(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Rescore the archive's closed days, merge them into the history and return the result."""
    tables = TableCatalog(spark, data_dir)
    report = refresh_history(
        spark,
        archive=tables.path("rain_files"),
        tide=tables.path("tide_files"),
        history=tables.path("risk_history"),
        gauges=tables["gauges"],
        today=today,
        tide_name=defaults.PUBLISHED_TIDE_FILE,
        output=make_temp_path(spark, "history-csv"),
    )
    return read_history(spark, report.location)


def history_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date = defaults.TODAY,
    last_refresh: datetime = defaults.LAST_REFRESH,
) -> DataFrame:
    """Rescore only the changed station-days and return the history with a ``rescored`` flag."""
    tables = TableCatalog(spark, data_dir)
    history = consolidate.get_history_table(spark, make_temp_path(spark, "history"))
    history.upsert(tables["risk_history"])
    rescored_df = consolidate.refresh_incrementally(
        tables["rain_readings"],
        tables["gauges"],
        tables["tide_hours"],
        history,
        today,
        since=consolidate.RefreshCheckpoint(last_refresh),
    )
    rescored_keys = rescored_df.select(
        *schemas.HISTORY_KEY, F.lit(True).alias("rescored")
    )
    return (
        history.read()
        .join(rescored_keys, schemas.HISTORY_KEY, "left")
        .fillna({"rescored": False})
    )


def history_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how a full rescore would change each stored station-day, as a dry run."""
    stored_df = TableCatalog(spark, data_dir)["risk_history"]
    return rescoring.build_change_report(stored_df, flood_risk_hourly(spark, data_dir))


def history_retide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the full history against new tide data, even where the source readings are gone."""
    tables = TableCatalog(spark, data_dir)
    output_path = make_temp_path(spark, "history")
    return consolidate.apply_new_tide(
        tables["risk_history"], tables["tide_hours"], output_path
    ).read()


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as sorted CSV and read it back with each row's position in the export."""
    path = make_temp_path(spark, "history-csv")
    export_history(TableCatalog(spark, data_dir)["risk_history"], path)
    return read_numbered_history(spark, path)


def history_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose score or class violates the scoring rule."""
    return rescoring.find_rule_violations(TableCatalog(spark, data_dir)["risk_history"])


def scoring_mode_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours that the live view and the history classify differently, with the reason."""
    return rescoring.find_history_live_mismatches(
        TableCatalog(spark, data_dir)["risk_history"]
    )
