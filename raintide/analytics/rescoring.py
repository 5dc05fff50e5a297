"""Recompute risk scores under a different tide, rule, sea level or point in time."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintide import schemas
from raintide.analytics import scoring
from raintide.analytics.quality import flag_readings
from raintide.analytics.readings import with_local_date
from raintide.config import ALERT_CLASSES, DEFAULT_RULE, ScoringRule
from raintide.functions import clock, risk
from raintide.functions.nulls import is_distinct_from, all_not_null
from raintide.functions.rain import to_exact_depth, rain_index
from raintide.operators.joins import prefilter
from raintide.operators.keyed import keep_last_per_key
from raintide.operators.windows import fill_gaps, with_blocked_windows
from raintide.operators.workload import make_key_partitioner
from raintide.storage import materialize

SCORE_TOLERANCE = 0.001
SEA_LEVEL_RISES_CM = (0, 25, 50, 100)
MAX_TIDE_GAP = timedelta(hours=3)

_CHANGE_TYPES = ("added", "kept", "nulled", "reclassed", "rescored", "same")


def _expected_score() -> Column:
    return risk.history_score(F.col("vp"), F.col("am"))


def build_change_report(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Count hours per station-day and change type if ``updates`` were upserted into ``stored``."""

    def select_outcome(history: DataFrame, alias: str) -> DataFrame:
        outcome = F.struct(
            F.col("nivel_risco_valor").alias("score"),
            F.col("classificacao_risco").alias("label"),
        )
        return history.select(*schemas.HISTORY_KEY, outcome.alias(alias))

    change_type = (
        F.when(~all_not_null("old"), "added")
        .when(~all_not_null("new"), "kept")
        .when(all_not_null("old.score") & ~all_not_null("new.score"), "nulled")
        .when(is_distinct_from("old.label", "new.label"), "reclassed")
        .when(is_distinct_from("old.score", "new.score"), "rescored")
        .otherwise("same")
    )
    return (
        select_outcome(stored, "old")
        .join(select_outcome(updates, "new"), schemas.HISTORY_KEY, "full")
        .withColumn("change", change_type)
        .groupBy("data", "nomeestacao")
        .agg(
            *(
                F.count_if(F.col("change") == kind).alias(f"n_{kind}")
                for kind in _CHANGE_TYPES
            )
        )
    )


def rescore_with_tide(
    history: DataFrame, tide: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Rescore the history from its stored rain index and new tide data, keeping the old class."""
    stored_index = history.select(
        "nomeestacao",
        clock.hour_number_from_labels().alias("hour_no"),
        "vp",
        F.col("classificacao_risco").alias("old_class"),
    )
    rescored = scoring.history_risk(stored_index, tide, rule, keep=["old_class"])
    return rescored.withColumn(
        "class_changed", is_distinct_from("classificacao_risco", "old_class")
    )


def find_rule_violations(
    history: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Return stored rows whose score or class is inconsistent with their rain index and tide."""
    stored_score = F.col("nivel_risco_valor")
    expected_score = F.col("expected_score")
    exceeds_tolerance = F.abs(stored_score - expected_score) > SCORE_TOLERANCE
    return (
        history.withColumn("expected_score", _expected_score())
        .withColumn("expected_class", risk.risk_class(expected_score, rule))
        .withColumn(
            "bad_score",
            F.coalesce(
                exceeds_tolerance, is_distinct_from(stored_score, expected_score)
            ),
        )
        .withColumn(
            "bad_class", is_distinct_from("classificacao_risco", "expected_class")
        )
        .filter(F.col("bad_score") | F.col("bad_class"))
        .drop("vp", "am")
    )


def find_history_live_mismatches(
    history: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Return the hours that the history and the live view classify differently, with the cause."""
    cause = (
        F.when(~all_not_null("vp"), "no_rain")
        .when(~all_not_null("am"), "no_tide")
        .otherwise("rounding")
    )
    return (
        history.withColumn("history_score", _expected_score())
        .withColumn("history_class", risk.risk_class(F.col("history_score"), rule))
        .withColumn("live_score", risk.live_score(F.col("vp"), F.col("am")))
        .withColumn("live_class", risk.risk_class(F.col("live_score"), rule))
        .withColumn("cause", cause)
        .filter(is_distinct_from("history_class", "live_class"))
        .drop("vp", "am", "nivel_risco_valor", "classificacao_risco")
    )


def compute_sea_level_sensitivity(
    history: DataFrame,
    rises_cm: Sequence[int] = SEA_LEVEL_RISES_CM,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Count hours in each class, and hours whose class worsens, per station and sea level rise."""
    scenario_score = risk.history_score(
        F.col("vp"), F.col("am") + F.col("rise_cm") / 100
    )
    is_worse = risk.class_rank(F.col("label")) > F.col("rank_now")
    return (
        history.filter(all_not_null("vp", "am"))
        .withColumn(
            "rank_now", risk.class_rank(risk.risk_class(_expected_score(), rule))
        )
        .withColumn("rise_cm", F.explode(F.lit(list(rises_cm))))
        .withColumn("label", risk.risk_class(scenario_score, rule))
        .groupBy("nomeestacao", "rise_cm")
        .agg(
            *risk.class_count_aggregates(F.col("label")),
            F.count_if(is_worse).alias("hours_worse"),
        )
    )


def _get_point_in_time_readings(deliveries: DataFrame, rule: ScoringRule) -> DataFrame:
    """Return each reading as of the end of hour ``seen_in``; a null ``seen_in`` marks the latest version.

    A reading contributes to its own hour and to the following hours within the long window. One
    aggregation finds the version visible in each of those hours, so the log is replayed in a
    single pass.
    """
    hour_offsets = range(math.ceil(rule.long_span / clock.HOUR) + 1)
    reading_hour = clock.hour_number(F.col("datahora"))
    hour_offset = F.col("wait")
    order_exprs = [
        F.when(F.col("hours_late") <= hours, F.col("seq")) for hours in hour_offsets
    ]
    order_exprs.append(F.when(all_not_null("codestacao"), F.struct("seq")))
    versions = [
        F.max_by(F.struct("nome", "valor"), order_expr) for order_expr in order_exprs
    ]
    hours_late = clock.hour_number(F.col("stored_at")) - reading_hour
    delivery_log = deliveries.filter(all_not_null("datahora")).withColumns(
        {"day": F.to_date("datahora"), "hours_late": hours_late}
    )
    partition_by_gauge_day = make_key_partitioner(delivery_log, ["day", "codestacao"])
    row_weight = len(versions) * scoring.ROWS_HELD
    partition_by_station_day = make_key_partitioner(
        delivery_log.filter(all_not_null("nome")), ["day", "nome"], row_weight
    )
    return partition_by_station_day(
        partition_by_gauge_day(delivery_log)
        .groupBy(*schemas.READING_KEY, "day")
        .agg(F.array(*versions).alias("versions"))
        .select("day", "datahora", F.posexplode("versions").alias("wait", "version"))
        .withColumn(
            "seen_in",
            F.when(hour_offset < len(hour_offsets), reading_hour + hour_offset),
        )
        .select("day", "datahora", "version.*", "seen_in")
    )


def compute_provisional_index(
    deliveries: DataFrame, gauges: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each scored hour's ``vp``, plus ``early_vp`` from deliveries stored before it ended."""
    station_day_key = ["day", *scoring.STATION_DAY_KEY]
    hour_no = F.col("hour_no")
    is_latest = ~all_not_null("seen_in")
    day_window = Window.partitionBy(*station_day_key)
    first_hour, last_hour = (
        agg_fn(F.when(F.col("reported"), hour_no)).over(day_window)
        for agg_fn in (F.min, F.max)
    )

    def aggregate_hourly(station_readings: DataFrame) -> DataFrame:
        group_cols = ["day", "seen_in"]
        with_sums = scoring.with_daily_sums(
            scoring.aggregate_station_readings(station_readings, group_cols),
            rule,
            group_cols,
        )
        relevant_sums = with_sums.filter(
            is_latest | (scoring.hour_of_instant() == F.col("seen_in"))
        )
        hourly_index = (
            scoring.aggregate_last_per_hour(
                relevant_sums, ["seen_in", *station_day_key], rule
            )
            .groupBy(*station_day_key, hour_no)
            .agg(
                F.max(F.when(is_latest, F.col("vp"))).alias("vp"),
                F.max(F.when(~is_latest, F.col("vp"))).alias("early_vp"),
                F.bool_or(is_latest).alias("reported"),
            )
        )
        gap_filled = fill_gaps(hourly_index, station_day_key, "hour_no")
        return gap_filled.withColumn(
            "is_scored", hour_no.between(first_hour, last_hour)
        ).filter("is_scored")

    station_index = scoring.apply_to_scored_stations(
        _get_point_in_time_readings(deliveries, rule), gauges, aggregate_hourly
    )
    return station_index.select("nomeestacao", "hour_no", "vp", "early_vp")


def compare_provisional_to_final(
    deliveries: DataFrame,
    gauges: DataFrame,
    tide: DataFrame,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Compare each scored hour's end-of-hour result with its latest one, and label the alert outcome."""
    station_index = compute_provisional_index(deliveries, gauges, rule)
    early_class = risk.risk_class(
        risk.history_score(F.col("early_vp"), F.col("am")), rule
    )
    is_early_alert, is_final_alert = (
        F.col(name).isin(*ALERT_CLASSES) for name in ("early_class", "final_class")
    )
    outcome = (
        F.when(is_early_alert & is_final_alert, "confirmed")
        .when(is_final_alert, "missed")
        .when(is_early_alert, "withdrawn")
    )
    return (
        scoring.history_risk(station_index, tide, rule, keep=["early_vp"])
        .select(
            *schemas.HISTORY_KEY,
            "early_vp",
            early_class.alias("early_class"),
            F.col("vp").alias("final_vp"),
            F.col("classificacao_risco").alias("final_class"),
        )
        .withColumn("outcome", outcome.otherwise("quiet"))
    )


def find_spurious_alerts(
    readings: DataFrame,
    gauges: DataFrame,
    tide: DataFrame,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Find alert hours that would not be in an alert class if spike and stuck values were nulled.

    Only the gauges of stations with an alert are checked, and only days with an alert are rescored.
    """
    readings = materialize(readings.select(*schemas.READING_KEY, "nome", "valor"))
    alerts = materialize(
        scoring.history_risk(
            scoring.compute_index_from_store(readings, gauges, rule), tide, rule
        )
        .filter(F.col("classificacao_risco").isin(*ALERT_CLASSES))
        .withColumns(
            {
                "hour_no": clock.hour_number_from_labels(),
                "local_date": F.to_date("data"),
            }
        )
    )
    gauge_stations = readings.select(
        "codestacao", F.col("nome").alias("nomeestacao")
    ).distinct()
    alert_gauges = gauge_stations.join(alerts, "nomeestacao", "left_semi").select(
        "codestacao"
    )
    is_faulty = F.col("flag").isin("spike", "stuck")
    cleaned_readings = flag_readings(
        prefilter(readings, materialize(alert_gauges))
    ).withColumn("valor", F.when(is_faulty, None).otherwise(F.col("valor")))
    alert_days = alerts.select(*scoring.STATION_DAY_KEY).distinct()
    cleaned_readings = prefilter(
        with_local_date(cleaned_readings), alert_days.toDF("nome", "local_date")
    )
    cleaned_index = scoring.compute_station_index(
        cleaned_readings, gauges, rule, station_days=alert_days
    ).select("hour_no", "nomeestacao", F.col("vp").alias("sound_vp"))
    cleaned_class = risk.risk_class(
        risk.history_score(F.col("sound_vp"), F.col("am")), rule
    )
    return (
        alerts.join(cleaned_index, ["hour_no", "nomeestacao"], "left")
        .select(
            *schemas.HISTORY_SCHEMA.names,
            "sound_vp",
            cleaned_class.alias("sound_class"),
        )
        .filter(
            ~all_not_null("sound_class") | ~F.col("sound_class").isin(*ALERT_CLASSES)
        )
    )


def _build_tide_segments(tide: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build linear tide segments over ``[start, end)``, with one row per hour each segment overlaps.

    A point with no successor within ``max_gap`` covers only its own timestamp.
    """
    max_gap_micros = clock.duration_micros(max_gap)
    start, end = F.col("start"), F.col("end")
    points = keep_last_per_key(
        tide.filter(all_not_null("am")), ["datahora"], ["tide_order"]
    ).select(
        clock.epoch_micros(F.col("datahora")).alias("start"),
        F.col("am").alias("start_am"),
    )
    with_next_point = with_blocked_windows(
        points,
        [],
        "start",
        lambda window: {
            "following": F.lead(F.struct("start", "start_am")).over(window)
        },
        block_size=30 * clock.MICROS_PER_DAY,
        ahead=max_gap_micros,
    )
    is_within_max_gap = F.col("following.start") - start <= max_gap_micros
    covered_hours = F.sequence(
        *(clock.slot_of_instant(bound, clock.HOUR) for bound in (start, end - 1))
    )
    return with_next_point.select(
        "start",
        "start_am",
        F.when(is_within_max_gap, F.col("following.start"))
        .otherwise(start + 1)
        .alias("end"),
        F.coalesce("following.start_am", "start_am").alias("end_am"),
    ).withColumn("hour_no", F.explode(covered_hours))


def compute_risk_at_readings(
    readings: DataFrame,
    tide: DataFrame,
    rule: ScoringRule = DEFAULT_RULE,
    max_gap: timedelta = MAX_TIDE_GAP,
) -> DataFrame:
    """Score each non-null gauge reading, linearly interpolating the tide to its timestamp."""
    reading_time = F.col("datahora")
    instant = F.col("instant")
    rain = readings.filter(all_not_null("valor")).select(
        "codestacao",
        reading_time,
        clock.epoch_micros(reading_time).alias("instant"),
        to_exact_depth(F.col("valor")).alias("mm"),
    )
    in_segment = (
        (scoring.hour_of_instant() == F.col("hour_no"))
        & (instant >= F.col("start"))
        & (instant < F.col("end"))
    )
    segment_fraction = (instant - F.col("start")) / (F.col("end") - F.col("start"))
    return (
        scoring.with_continuous_sums(rain, "codestacao", rule)
        .join(_build_tide_segments(tide, max_gap), in_segment, "left")
        .select(
            "codestacao",
            reading_time,
            rain_index(*map(F.col, scoring.RAIN_SUM_COLUMNS), rule).alias("vp"),
            (
                F.col("start_am")
                + (F.col("end_am") - F.col("start_am")) * segment_fraction
            ).alias("am"),
        )
        .withColumn("score", F.col("vp") * F.col("am") + 0.0)
    )
