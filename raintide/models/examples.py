"""Labelled examples for the classifiers. Features are point-in-time correct, with no lookahead."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from raintide import schemas
from raintide.analytics.floods import with_flooded_flag
from raintide.analytics.quality import SPIKE_THRESHOLD_MM, STUCK_THRESHOLD_MM
from raintide.analytics.risk_reports import SCORE, with_adjacent_hours
from raintide.config import DEFAULT_RULE, ScoringRule
from raintide.functions import clock
from raintide.functions.nulls import all_not_null
from raintide.models.classifier import signed_log, assemble_features
from raintide.operators.windows import with_blocked_windows

# The quality code that the source assigns to suspect readings.
SUSPECT_FLAG = 2

# Gauges report every ten minutes in real rain; a wet reading after a longer gap is unusual.
_WET_REPORTING_INTERVAL = timedelta(minutes=15)
_READING_LOOKBACK = timedelta(hours=3)


def build_next_hour_risk_examples(
    history: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Build one example per scored hour, labelled by whether the next hour's risk is elevated.

    Using the next hour's tide as a feature is not leakage, since tides are known in advance.
    """
    vp = F.col("vp")
    next_am = F.coalesce("next_am", "am")
    hourly_df = with_adjacent_hours(
        history, {"next_score": (SCORE, 1), "next_am": ("am", 1), "last_vp": ("vp", -1)}
    )
    features = assemble_features(
        signed_log(F.col(SCORE)),
        signed_log(vp),
        signed_log(vp * next_am),
        signed_log(vp - F.col("last_vp")),
        vp > 0,
        signed_log(next_am),
    )
    return hourly_df.filter(all_not_null(SCORE)).select(
        *schemas.HISTORY_KEY,
        (F.col("next_score") > rule.raised_above).alias("label"),
        features.alias("features"),
        clock.hour_start(F.col("hour_no") + 1).alias("known_at"),
    )


def build_flood_report_examples(history: DataFrame, reports: DataFrame) -> DataFrame:
    """Build one example per hour with a rain index and a tide, labelled by reported flooding."""
    vp, am = F.col("vp"), F.col("am")
    hourly_df = with_adjacent_hours(history, {"last_vp": ("vp", -1)}).filter(
        all_not_null("vp", "am")
    )
    features = assemble_features(
        signed_log(vp),
        signed_log(am),
        signed_log(vp * am),
        signed_log(vp * am) ** 2,
        signed_log(F.col("last_vp")),
    )
    return with_flooded_flag(hourly_df, reports).select(
        *schemas.HISTORY_KEY,
        F.col("flooded").alias("label"),
        features.alias("features"),
        clock.hour_start(F.col("hour_no")).alias("known_at"),
    )


def build_suspect_reading_examples(readings: DataFrame) -> DataFrame:
    """Build one example per non-zero reading, labelled by whether the source flags it suspect."""
    valor, instant = F.col("valor"), F.col("instant")
    lookback_micros = clock.duration_micros(_READING_LOOKBACK)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        def lag_within_lookback(value: Column, offset: int) -> Column:
            is_recent = instant - F.lag(instant, offset).over(window) <= lookback_micros
            return F.when(is_recent, F.lag(value, offset).over(window))

        return {
            "last": lag_within_lookback(valor, 1),
            "second_last": lag_within_lookback(valor, 2),
            "pause": instant - lag_within_lookback(instant, 1),
        }

    timestamped_df = readings.withColumn(
        "instant", clock.epoch_micros(F.col("datahora"))
    )
    lagged_df = with_blocked_windows(
        timestamped_df,
        ["codestacao"],
        "instant",
        build_lag_columns,
        block_size=clock.MICROS_PER_DAY,
        back=lookback_micros,
    )
    is_heavy = valor >= STUCK_THRESHOLD_MM
    is_repeated = is_heavy & (valor == F.col("last"))
    is_after_gap = ~(
        F.col("pause") <= clock.duration_micros(_WET_REPORTING_INTERVAL)
    ).eqNullSafe(True)
    features = assemble_features(
        valor < 0,
        valor > SPIKE_THRESHOLD_MM,
        signed_log(F.abs(valor)),
        signed_log(F.col("last")),
        is_repeated,
        is_repeated & (valor == F.col("second_last")),
        is_heavy & is_after_gap,
    )
    return lagged_df.filter(valor != 0).select(
        "codestacao",
        "datahora",
        (F.col("qualificacao") == SUSPECT_FLAG).alias("label"),
        features.alias("features"),
        F.col("datahora").alias("known_at"),
    )
