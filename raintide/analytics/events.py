"""Sessionize each gauge's wet readings into rain events separated by long dry gaps.

A time slot no longer than ``EVENT_GAP`` cannot span two events. Readings are therefore
pre-aggregated per slot, and only the slots (at most 24 per gauge per day) need to be sorted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from raintide.analytics.scoring import get_hourly_tide
from raintide.functions import clock
from raintide.functions.nulls import all_not_null
from raintide.functions.rain import (
    as_mm,
    multiply_add,
    to_exact_depth,
    exact_sum,
    exact_window_sum,
    total_mm,
)
from raintide.operators.runs import with_streak_numbers
from raintide.storage import materialize

EVENT_GAP = timedelta(hours=6)
HIGH_TIDE_M = 2.0

EVENT_KEY = ["codestacao", "start_at"]


def slot_aggregates() -> list[Column]:
    """Return the per-slot aggregates of wet readings required by ``with_event_start``."""
    is_wet = F.col("valor") > 0
    wet_time = F.when(is_wet, F.col("datahora"))
    return [
        F.min(wet_time).alias("first_wet"),
        F.max(wet_time).alias("last_wet"),
        F.count(wet_time).alias("n_readings"),
        exact_sum(F.when(is_wet, to_exact_depth(F.col("valor")))).alias("mm"),
    ]


def with_event_start(wet_slots: DataFrame) -> DataFrame:
    """Add each slot's event start time (``start_at``) and previous wet time (``wet_before``)."""
    gauge_window = Window.partitionBy("codestacao").orderBy("first_wet")
    continues_event = F.col("first_wet") - F.col("wet_before") <= EVENT_GAP
    new_event_start = F.when(~continues_event.eqNullSafe(True), F.col("first_wet"))
    return wet_slots.withColumn(
        "wet_before", F.lag("last_wet").over(gauge_window)
    ).withColumn("start_at", F.max(new_event_start).over(gauge_window))


def event_aggregates() -> list[Column]:
    """Return the aggregates over an event's slots: end time, reading count and total rainfall."""
    return [
        F.max("last_wet").alias("end_at"),
        F.sum("n_readings").alias("n_readings"),
        total_mm("mm").alias("total_mm"),
    ]


def _filter_wet_readings(readings: DataFrame) -> DataFrame:
    with_hour = readings.withColumn("hour_no", clock.hour_number(F.col("datahora")))
    wet_readings = with_hour.filter((F.col("valor") > 0) & all_not_null("hour_no"))
    return wet_readings.select("codestacao", "datahora", "valor", "hour_no")


def _aggregate_wet_hours(wet_readings: DataFrame) -> DataFrame:
    peak_sort_key = F.struct((-F.col("valor")).alias("rank"), "datahora", "valor")
    wet_hours = wet_readings.groupBy("codestacao", "hour_no").agg(
        *slot_aggregates(), F.min(peak_sort_key).alias("peak")
    )
    return with_event_start(wet_hours)


def _sum_following_rows(mm: Column, window: WindowSpec, order_col: str) -> Column:
    """Sum the rainfall of all rows after the current row in its window partition."""
    following_rows = window.orderBy(F.desc(order_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return exact_window_sum(mm, following_rows)


def _is_past_half(remaining_mm: Column) -> Column:
    return as_mm(multiply_add(remaining_mm, -2, "event_mm")) >= 0


def _aggregate_events_with_halfway_hour(wet_hours: DataFrame) -> DataFrame:
    """Aggregate hourly rows into events.

    ``hour_no`` is the hour in which cumulative rainfall reaches half the event total, and
    ``later_mm`` is the rainfall after that hour.
    """
    event_window = Window.partitionBy(*EVENT_KEY)
    halfway = F.min(
        F.when(_is_past_half(F.col("later_mm")), F.struct("hour_no", "later_mm"))
    )
    dry_seconds = clock.seconds_between(
        F.min_by("wet_before", "hour_no"), F.col("start_at")
    )
    return (
        wet_hours.withColumn(
            "later_mm", _sum_following_rows(F.col("mm"), event_window, "hour_no")
        )
        .withColumn("event_mm", exact_window_sum("mm", event_window))
        .groupBy(*EVENT_KEY, "event_mm")
        .agg(
            *event_aggregates(),
            F.min("peak")["valor"].alias("peak_mm"),
            F.min("peak")["datahora"].alias("peak_at"),
            dry_seconds.alias("dry_seconds_before"),
            halfway.alias("halfway"),
        )
        .select("*", "halfway.*")
    )


def detect_rain_events(readings: DataFrame) -> DataFrame:
    """Return one row per gauge and event, with its total, peak and time of reaching half the total.

    The halfway hour is found from the hourly sums, so only that hour's readings are joined back.
    """
    wet_readings = _filter_wet_readings(readings)
    hour_key = ["codestacao", "hour_no"]
    remaining_in_hour = _sum_following_rows(
        to_exact_depth(F.col("valor")), Window.partitionBy(*hour_key), "datahora"
    )
    event_cols = [*EVENT_KEY, "end_at", "n_readings", "total_mm", "peak_mm", "peak_at"]
    return (
        wet_readings.join(
            _aggregate_events_with_halfway_hour(_aggregate_wet_hours(wet_readings)),
            hour_key,
        )
        .withColumn(
            "past_half", _is_past_half(multiply_add("later_mm", 1, remaining_in_hour))
        )
        .filter("past_half")
        .groupBy(*event_cols, "dry_seconds_before")
        .agg(F.min("datahora").alias("half_at"))
        .select(*event_cols, "half_at", "dry_seconds_before")
    )


def find_high_tide_hours(
    tide: DataFrame, threshold_m: float = HIGH_TIDE_M
) -> DataFrame:
    """Return each hour with a tide of at least ``threshold_m`` and its contiguous interval.

    All gauges share one tide series, so there is no partition key. The single-partition step
    only processes one summary row per week.
    """
    high_tide_hours = get_hourly_tide(tide).filter(F.col("am") >= threshold_m)
    first_hour = F.min("hour_no")
    last_hour = F.max("hour_no")
    return (
        with_streak_numbers(high_tide_hours, [], "hour_no", clock.HOURS_PER_WEEK)
        .groupBy("run_no")
        .agg(
            clock.hour_start(first_hour).alias("spell_start"),
            clock.hour_start(last_hour + 1).alias("spell_end"),
            F.max("am").alias("peak_am"),
            F.sequence(first_hour, last_hour).alias("hours"),
        )
        .select(
            F.explode("hours").alias("hour_no"), "spell_start", "spell_end", "peak_am"
        )
    )


def find_events_at_high_tide(
    readings: DataFrame, tide: DataFrame, threshold_m: float = HIGH_TIDE_M
) -> DataFrame:
    """Return each overlapping rain event and high-tide interval, with the rainfall in the overlap.

    High-tide intervals consist of whole hours, so the interval join is implemented as an
    equi-join on every hour an event spans, including dry hours.
    """
    hour_no = F.col("hour_no")
    event_window = Window.partitionBy(*EVENT_KEY)
    end_hour = F.coalesce(
        F.lead(hour_no).over(event_window.orderBy(hour_no)) - 1, hour_no
    )
    event_hours = (
        _aggregate_wet_hours(_filter_wet_readings(readings))
        .select(
            "codestacao",
            F.col("start_at").alias("event_start"),
            F.max("last_wet").over(event_window).alias("event_end"),
            as_mm(exact_window_sum("mm", event_window)).alias("event_mm"),
            "mm",
            F.sequence(hour_no, end_hour).alias("hours"),
        )
        .select("*", F.posexplode("hours").alias("hours_dry", "hour_no"))
    )
    overlap_mm = F.coalesce(
        total_mm(F.when(F.col("hours_dry") == 0, F.col("mm"))), F.lit(0.0)
    )
    return (
        event_hours.join(
            materialize(find_high_tide_hours(tide, threshold_m)), "hour_no"
        )
        .groupBy(
            "codestacao",
            "event_start",
            "event_end",
            "spell_start",
            "spell_end",
            "peak_am",
        )
        .agg(overlap_mm.alias("overlap_mm"), F.max("event_mm").alias("event_mm"))
    )
