"""Compare residents' flood reports with the preceding risk scores and rainfall."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from raintide.config import DEFAULT_RULE, ScoringRule
from raintide.functions import clock
from raintide.functions.nulls import all_not_null
from raintide.functions.rain import as_mm, to_exact_depth, exact_sum
from raintide.operators.joins import prefilter
from raintide.operators.windows import (
    with_blocked_windows,
    rolling_rain_sum,
    rolling_sum,
)

SCORE_THRESHOLDS = tuple(range(10, 151, 10))
WARNING_LOOKBACK_HOURS = 6
RAIN_LOOKBACK = timedelta(hours=2)

REPORT_COLUMNS = ["report_id", "nomeestacao", "reported_at"]
_STATION_HOUR_KEY = ["hour_no", "nomeestacao"]


def clean_flood_reports(reports: DataFrame) -> DataFrame:
    """Drop reports with a null id, station or timestamp, and deduplicate the rest."""
    return (
        reports.filter(all_not_null(*REPORT_COLUMNS)).select(*REPORT_COLUMNS).distinct()
    )


def with_flooded_flag(history: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``flooded``, which is true if a flood was reported at the station during that hour."""
    flooded_hours = (
        reports.filter(all_not_null("nomeestacao", "reported_at"))
        .select(clock.hour_number(F.col("reported_at")).alias("hour_no"), "nomeestacao")
        .distinct()
        .withColumn("flooded", F.lit(True))
    )
    station_hours = history.withColumn("hour_no", clock.hour_number_from_labels())
    return station_hours.join(flooded_hours, _STATION_HOUR_KEY, "left").fillna(
        {"flooded": False}
    )


def evaluate_thresholds(
    history: DataFrame, reports: DataFrame, thresholds: Sequence[int] = SCORE_THRESHOLDS
) -> DataFrame:
    """Compute a confusion matrix and skill scores per alert threshold against reported floods."""
    flooded = F.col("flooded")

    def build_confusion_matrix(threshold: int) -> Column:
        is_alert = F.col("nivel_risco_valor") > threshold
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(flooded & is_alert).alias("hits"),
            F.count_if(flooded & ~is_alert).alias("misses"),
            F.count_if(~flooded & is_alert).alias("false_alarms"),
            F.count_if(~flooded & ~is_alert).alias("correct_quiet"),
        )

    hits = F.col("hits")
    misses = F.col("misses")
    false_alarms = F.col("false_alarms")
    return (
        with_flooded_flag(history.filter(all_not_null("nivel_risco_valor")), reports)
        .agg(F.array(*map(build_confusion_matrix, thresholds)).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumns(
            {
                "detection_rate": F.try_divide(hits, hits + misses),
                "false_alarm_ratio": F.try_divide(false_alarms, hits + false_alarms),
                "threat_score": F.try_divide(hits, hits + misses + false_alarms),
            }
        )
    )


def compute_lead_times(
    reports: DataFrame,
    history: DataFrame,
    lookback_hours: int = WARNING_LOOKBACK_HOURS,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each report's latest prior score and the lead time from the first elevated score.

    Each report is exploded into the few hours that end within its lookback window, which turns
    the range join into an equi-join on station and hour.
    """
    reported_at = F.col("reported_at")
    hour_no = F.col("hour_no")
    score = F.col("score")
    first_hour = clock.ceil_hour_number(reported_at) - (lookback_hours + 1)
    report_hours = clean_flood_reports(reports).withColumn(
        "hour_no", F.explode(F.sequence(first_hour, clock.hour_number(reported_at) - 1))
    )
    scores = history.filter(all_not_null("nivel_risco_valor")).select(
        clock.hour_number_from_labels().alias("hour_no"),
        "nomeestacao",
        F.col("nivel_risco_valor").alias("score"),
    )
    scored_hour_end = F.when(score.isNotNull(), hour_no + 1)
    warning_hour_end = F.when(score > rule.raised_above, hour_no + 1)
    return (
        report_hours.join(scores, _STATION_HOUR_KEY, "left")
        .groupBy(*REPORT_COLUMNS)
        .agg(
            clock.hour_start(F.max(scored_hour_end)).alias("last_hour_end"),
            F.max_by(score, scored_hour_end).alias("last_score"),
            clock.hour_start(F.min(warning_hour_end)).alias("warned_at"),
        )
        .withColumn(
            "lead_seconds", clock.seconds_between(F.col("warned_at"), reported_at)
        )
    )


def _prefilter_readings_near_reports(
    readings: DataFrame, reports: DataFrame, lookback: timedelta
) -> DataFrame:
    """Prune readings from hours outside every report's lookback window (nearly all hours)."""
    reported_at = F.col("reported_at")
    hours = F.explode(
        F.sequence(
            clock.hour_number(reported_at - lookback), clock.hour_number(reported_at)
        )
    )
    lookback_keys = reports.select(
        F.col("nomeestacao").alias("nome"), hours.alias("hour_no")
    ).distinct()
    return prefilter(
        readings.withColumn("hour_no", clock.hour_number(F.col("datahora"))),
        lookback_keys,
    )


def compute_rain_before_reports(
    reports: DataFrame, readings: DataFrame, lookback: timedelta = RAIN_LOOKBACK
) -> DataFrame:
    """Compute the station's reading count and rainfall over the ``lookback`` up to each report.

    Report timestamps are unioned with the readings and evaluated with rolling sums. This avoids
    a many-to-many join of reports and readings when a busy station has many reports.
    """
    lookback_micros = clock.duration_micros(lookback)
    valid_reports = clean_flood_reports(reports)
    timeline_key = ["reported_at", "nomeestacao"]
    rain = _prefilter_readings_near_reports(
        readings.filter(all_not_null("nome", "valor")), valid_reports, lookback
    ).select(
        F.col("datahora").alias("reported_at"),
        F.col("nome").alias("nomeestacao"),
        "valor",
    )
    timeline = (
        rain.unionByName(valid_reports.select(*timeline_key), allowMissingColumns=True)
        .groupBy(*timeline_key)
        .agg(
            exact_sum(to_exact_depth(F.col("valor"))).alias("mm"),
            F.count("valor").alias("n_here"),
            F.bool_or(~all_not_null("valor")).alias("is_reported"),
        )
        .withColumn("instant", clock.epoch_micros(F.col("reported_at")))
    )

    def build_rolling_aggregates(window: WindowSpec) -> dict[str, Column]:
        n_readings = rolling_sum(F.col("n_here"), window, lookback_micros).cast("long")
        last_reading_at = F.max(F.when(F.col("n_here") > 0, F.col("reported_at"))).over(
            window
        )
        return {
            "n_readings": n_readings,
            "rain_mm": as_mm(
                rolling_rain_sum("mm", "instant", window, lookback_micros)
            ),
            "last_reading_at": F.when(n_readings > 0, last_reading_at),
        }

    rolling_totals = with_blocked_windows(
        timeline,
        ["nomeestacao"],
        "instant",
        build_rolling_aggregates,
        block_size=clock.MICROS_PER_DAY,
        back=lookback_micros,
    )
    return valid_reports.join(
        rolling_totals.filter("is_reported"), timeline_key
    ).select(*REPORT_COLUMNS, "n_readings", "rain_mm", "last_reading_at")
