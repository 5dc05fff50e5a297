"""Alert tuning and planning: backtests of rain index formulas and the tide risk calendar."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintide.analytics import scoring
from raintide.config import ALERT_CLASSES, DEFAULT_RULE, RISK_CLASSES, ScoringRule
from raintide.functions import clock, risk
from raintide.functions.nulls import all_not_null
from raintide.functions.rain import as_mm, multiply_add
from raintide.operators.joins import lookup_join
from raintide.operators.windows import rolling_rain_sum
from raintide.operators.workload import num_partitions_for_rows
from raintide.storage import materialize

LONG_WINDOW_HOURS = (1, 2, 3, 6)
SHORT_WINDOW_WEIGHTS = (0, 3, 6, 12)
CALENDAR_DAYS = 30

_FORMULA_KEY = ["long_hours", "short_weight"]

# Scores are bucketed into log-scale bands for ranking, with this many bands per factor of e.
_BANDS_PER_STEP = 16


def backtest_formulas(
    readings: DataFrame,
    gauges: DataFrame,
    tide: DataFrame,
    flood_reports: DataFrame,
    long_hours: Sequence[int] = LONG_WINDOW_HOURS,
    short_weights: Sequence[int] = SHORT_WINDOW_WEIGHTS,
) -> DataFrame:
    """Evaluate how well each rain index window length and weight ranks hours with a reported flood.

    ``auc`` is the fraction of (flooded, unflooded) hour pairs in which the flooded hour scores
    higher, with ties counting half. ``avg_precision`` is the mean, over flooded hours, of the
    precision at that hour's score. Both are computed from counts per score, without building pairs.
    """
    flooded_hours = flood_reports.select(
        "nomeestacao", clock.hour_number(F.col("reported_at")).alias("hour_no")
    ).distinct()
    vp = as_mm(
        multiply_add("short_sum", F.col("short_weight").cast("byte"), "long_sum")
    )
    station_hours = lookup_join(
        _compute_window_sums(readings, gauges, long_hours),
        scoring.get_hourly_tide(tide),
        "hour_no",
    )
    score_counts = materialize(
        station_hours.join(
            flooded_hours.withColumn("flood", F.lit(1)),
            ["hour_no", "nomeestacao"],
            "left",
        )
        .select("*", F.inline("long_sums"))
        .withColumn("short_weight", F.explode(F.lit(list(short_weights))))
        .withColumn("score", risk.history_score(vp, F.col("am")))
        .groupBy(*_FORMULA_KEY, "score")
        .agg(F.count("*").alias("cases"), F.count("flood").alias("floods"))
        .filter(all_not_null("score"))
    )
    positives = F.col("floods")
    negatives = (F.col("cases") - F.col("floods")).cast("double")
    concordant_pairs = F.sum(negatives * (F.col("floods_from") - positives / 2))
    precision_sum = F.sum(positives * (F.col("floods_from") / F.col("cases_from")))
    metric_exprs = {
        "n_cases": F.sum("cases"),
        "n_flooded": F.sum(positives),
        "auc": F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)),
        "avg_precision": F.try_divide(precision_sum, F.sum(positives)),
    }
    metrics = _with_descending_cumulative_counts(score_counts).groupBy(*_FORMULA_KEY)
    metrics = metrics.agg(*(expr.alias(name) for name, expr in metric_exprs.items()))
    param_grid = [
        pa.array(values, pa.int32())
        for values in zip(*product(long_hours, short_weights))
    ]
    formulas = readings.sparkSession.createDataFrame(
        pa.table(param_grid, names=_FORMULA_KEY)
    )
    return formulas.join(metrics, _FORMULA_KEY, "left").fillna(
        0, ["n_cases", "n_flooded"]
    )


def _compute_window_sums(
    readings: DataFrame, gauges: DataFrame, long_hours: Sequence[int]
) -> DataFrame:
    """Compute ``short_sum`` and ``long_sums`` per reported station-hour, using one window spec."""
    spans = {f"sum_{hours}": timedelta(hours=hours) for hours in long_hours}
    spans["short_sum"] = DEFAULT_RULE.short_span
    day_window = Window.partitionBy(*scoring.STATION_DAY_KEY).orderBy("instant")
    sum_exprs = {
        name: rolling_rain_sum("mm", "instant", day_window, clock.duration_micros(span))
        for name, span in spans.items()
    }

    def aggregate_hourly(station_readings: DataFrame) -> DataFrame:
        with_sums = scoring.aggregate_station_readings(station_readings).withColumns(
            sum_exprs
        )
        by_hour = with_sums.groupBy(
            *scoring.STATION_DAY_KEY, scoring.hour_of_instant().alias("hour_no")
        )
        return by_hour.agg(*map(scoring.latest_known, sum_exprs))

    def long_sum_struct(hours: int) -> Column:
        return F.struct(
            F.lit(hours).alias("long_hours"), F.col(f"sum_{hours}").alias("long_sum")
        )

    long_sums = F.array(*map(long_sum_struct, long_hours))
    return scoring.apply_to_scored_stations(readings, gauges, aggregate_hourly).select(
        "nomeestacao", "hour_no", "short_sum", long_sums.alias("long_sums")
    )


def _with_descending_cumulative_counts(score_counts: DataFrame) -> DataFrame:
    """Add ``cases_from`` and ``floods_from``, the cumulative counts at or above each score."""
    count_cols = ("cases", "floods")
    banded = score_counts.withColumn(
        "band", F.floor(F.asinh("score") * _BANDS_PER_STEP)
    )
    band_totals = banded.groupBy(*_FORMULA_KEY, "band").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    formula_window = Window.partitionBy(*_FORMULA_KEY).orderBy(F.desc("band"))
    band_offsets = [
        (F.sum(name).over(formula_window) - F.col(name)).alias(f"{name}_above")
        for name in count_cols
    ]
    band_window = Window.partitionBy(*_FORMULA_KEY, "band").orderBy(F.desc("score"))
    return banded.join(
        band_totals.select(*_FORMULA_KEY, "band", *band_offsets),
        [*_FORMULA_KEY, "band"],
    ).withColumns(
        {
            f"{name}_from": F.col(f"{name}_above") + F.sum(name).over(band_window)
            for name in count_cols
        }
    )


def build_tide_calendar(
    history: DataFrame,
    gauges: DataFrame,
    tide: DataFrame,
    today: date,
    days: int = CALENDAR_DAYS,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Estimate the risk implied by the tide for each scored station and hour of the next ``days``.

    ``alert_vp`` is the rain index above which an alert would be raised. Each class probability is
    that class's frequency when the station's past indices at the same time of day are scored with
    the upcoming tide.
    """
    first_hour = clock.hour_number(
        clock.timestamp_ntz_literal(today + timedelta(days=1))
    )
    hour_offsets = history.sparkSession.range(days * clock.HOURS_PER_DAY)
    upcoming_tide = (
        hour_offsets.select((first_hour + F.col("id")).alias("hour_no"))
        .join(scoring.get_hourly_tide(tide), "hour_no", "left")
        .select(*clock.hour_labels(F.col("hour_no")), "am")
    )
    station_names = scoring.get_scored_station_names(gauges).toDF("nomeestacao")
    # Both aggregations share one shuffle, so size partitions for history and calendar rows together.
    num_partitions = num_partitions_for_rows(
        history, history.count() + station_names.count() * days * clock.HOURS_PER_DAY
    )
    repartitioned = history.filter(all_not_null("vp")).repartition(
        num_partitions, "nomeestacao", "hora_ref"
    )
    vp_counts = repartitioned.groupBy("nomeestacao", "hora_ref", "vp").count()
    am, label = F.col("am"), F.col("label")

    def class_probability(class_name: str) -> Column:
        probability = F.sum(
            (label == class_name).cast("long") * F.col("count")
        ) / F.sum("count")
        return probability.alias("p_" + class_name.lower().replace(" ", "_"))

    alert_threshold = rule.class_limits[-len(ALERT_CLASSES)]
    return (
        vp_counts.join(station_names, "nomeestacao", "left_semi")
        .join(F.broadcast(upcoming_tide), "hora_ref")
        .withColumn("label", risk.risk_class(risk.history_score(F.col("vp"), am), rule))
        .groupBy("data", "hora_ref", "nomeestacao", am)
        .agg(
            F.when(am > 0, alert_threshold / am).alias("alert_vp"),
            F.sum("count").alias("n_precedents"),
            *map(class_probability, RISK_CLASSES),
        )
    )
