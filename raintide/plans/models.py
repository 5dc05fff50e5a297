"""Queries that fit a model and return its predictions.

Each classifier is trained on data before its ``cutoff`` and saved to the new directory ``home``,
from which ``models.classifier.load_model`` loads it for later scoring.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintide.analytics.readings import get_latest_readings, get_latest_values
from raintide.models import escalation, examples, extremes, kriging, regimes
from raintide.models.classifier import backtest
from raintide.plans import defaults
from raintide.sources.tables import TableCatalog
from raintide.storage import make_temp_path


def risk_nowcast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.HISTORY_CUTOFF,
    home: str | None = None,
) -> DataFrame:
    """Predict each station's probability of elevated risk in the next hour, on held-out days."""
    examples_df = examples.build_next_hour_risk_examples(
        TableCatalog(spark, data_dir)["risk_history"]
    )
    return backtest(
        examples_df,
        F.to_date("data"),
        cutoff,
        home or make_temp_path(spark, "nowcast-model"),
    )


def flood_report_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.HISTORY_CUTOFF,
    home: str | None = None,
) -> DataFrame:
    """Predict the probability of a flood report from the rain index and tide, on held-out days."""
    tables = TableCatalog(spark, data_dir)
    examples_df = examples.build_flood_report_examples(
        tables["risk_history"], tables["flood_reports"]
    )
    return backtest(
        examples_df,
        F.to_date("data"),
        cutoff,
        home or make_temp_path(spark, "flood-model"),
    )


def suspect_reading_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.READINGS_CUTOFF,
    home: str | None = None,
) -> DataFrame:
    """Predict the probability that the source flags a reading as suspect, on held-out days."""
    examples_df = examples.build_suspect_reading_examples(
        get_latest_readings(TableCatalog(spark, data_dir)["rain_readings"])
    )
    return backtest(
        examples_df,
        F.col("datahora"),
        cutoff,
        home or make_temp_path(spark, "suspect-model"),
    )


def risk_escalation_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's probability of reaching the top risk class within 1 to 24 hours."""
    return escalation.escalation_outlook(TableCatalog(spark, data_dir)["risk_history"])


def gauge_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the gauges into four groups by their time-of-day rainfall profile."""
    return regimes.cluster_regimes(
        get_latest_values(TableCatalog(spark, data_dir)["rain_readings"])
    )


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-year return level of daily rainfall at a gauge, for each city."""
    tables = TableCatalog(spark, data_dir)
    return extremes.return_levels(
        get_latest_values(tables["rain_readings"]), tables["gauges"]
    )


def rain_kriged_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gridded hourly rainfall and its standard error by kriging with a fitted variogram."""
    tables = TableCatalog(spark, data_dir)
    return kriging.build_kriged_map(
        get_latest_values(tables["rain_readings"]), tables["gauges"]
    )
