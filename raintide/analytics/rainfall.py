"""Rain totals, accumulations and intensities per gauge. Missing and negative values are excluded."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintide.analytics.readings import (
    aggregate_daily_rain,
    aggregate_hourly_rain,
    get_valid_rain,
)
from raintide.config import ALL_LABEL, UNKNOWN_LABEL
from raintide.functions import clock
from raintide.functions.rain import as_mm, exact_sum, total_mm
from raintide.operators.windows import fill_gaps, with_blocked_windows, rolling_rain_sum

HEAVY_DAY_MM = 50
ACCUMULATION_HOURS = (1, 6, 24, 72)
DURATIONS_MINUTES = (10, 30, 60, 120, 360, 1440)
DAILY_DECAY_FACTOR = 0.9

_HOURS_PER_BLOCK = 10_000


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute each gauge's daily rainfall, coverage and peak hour (the earliest on ties)."""
    hour_no = F.col("hour_no")
    peak_hour_no = F.max_by(hour_no, F.struct(as_mm("mm"), -hour_no))
    return (
        aggregate_hourly_rain(readings)
        .groupBy("codestacao", clock.hour_date(hour_no).alias("local_date"))
        .agg(
            total_mm("mm").alias("total_mm"),
            F.sum("n_readings").alias("n_readings"),
            F.count("*").alias("hours_covered"),
            F.count_if(as_mm("mm") > 0).alias("wet_hours"),
            clock.hour_of_day(peak_hour_no).alias("peak_hour"),
            F.max(as_mm("mm")).alias("peak_hour_mm"),
        )
    )


def compute_monthly_rollup(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Roll daily rainfall up to monthly metrics by city, by state and for the whole network."""
    gauge_months = (
        aggregate_daily_rain(readings)
        .groupBy("codestacao", F.trunc("local_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("days"),
            F.count_if(as_mm("mm") >= HEAVY_DAY_MM).alias("heavy_days"),
            exact_sum("mm").alias("total"),
            F.max(as_mm("mm")).alias("wettest"),
        )
        .join(gauges.select("codestacao", "uf", "cidade"), "codestacao", "left")
        .fillna(UNKNOWN_LABEL, ["uf", "cidade"])
    )
    group_cols = ["month_start", "uf", "cidade"]
    grain = F.when(F.grouping("uf") == 1, "all").when(
        F.grouping("cidade") == 1, "state"
    )
    metric_exprs = {
        "n_gauges": F.count("*"),
        "n_gauge_days": F.sum("days"),
        "n_heavy_days": F.sum("heavy_days"),
        "mean_daily_mm": total_mm("total") / F.sum("days"),
        "max_daily_mm": F.max("wettest"),
    }
    return (
        gauge_months.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            grain.otherwise("city").alias("grain"),
            *(expr.alias(name) for name, expr in metric_exprs.items()),
        )
        .fillna(ALL_LABEL, ["uf", "cidade"])
        .select("month_start", "grain", "uf", "cidade", *metric_exprs)
    )


def compute_rolling_totals(
    readings: DataFrame, window_hours: Sequence[int] = ACCUMULATION_HOURS
) -> DataFrame:
    """Compute each gauge's trailing rainfall per window length, at every full hour of its record."""
    hourly_rain = (
        get_valid_rain(readings)
        .groupBy(
            "codestacao", clock.ceil_hour_number(F.col("datahora")).alias("hour_no")
        )
        .agg(exact_sum("mm").alias("mm"))
    )
    spans_by_col = {f"mm_{span}h": span for span in window_hours}
    return with_blocked_windows(
        fill_gaps(hourly_rain, ["codestacao"], "hour_no", spread=True),
        ["codestacao"],
        "hour_no",
        lambda window: {
            name: as_mm(rolling_rain_sum("mm", "hour_no", window, span))
            for name, span in spans_by_col.items()
        },
        block_size=_HOURS_PER_BLOCK,
        back=max(window_hours),
    ).select(
        "codestacao", clock.hour_start(F.col("hour_no")).alias("as_of"), *spans_by_col
    )


def compute_peak_intensities(
    readings: DataFrame, durations_minutes: Sequence[int] = DURATIONS_MINUTES
) -> DataFrame:
    """Compute each gauge's peak rainfall per duration and its end time (the earliest on ties).

    A peak ends on a nonzero reading, or on the gauge's first reading if it never rained. All other
    zero readings, which are most of the data, are filtered out before the window computation.
    """
    rain = get_valid_rain(readings)
    first_dry_readings = (
        rain.filter(as_mm("mm") == 0)
        .groupBy("codestacao", "mm")
        .agg(F.min("datahora").alias("datahora"))
    )
    candidate_ends = rain.filter(as_mm("mm") > 0).unionByName(first_dry_readings)
    span_micros = {
        minutes: clock.duration_micros(timedelta(minutes=minutes))
        for minutes in durations_minutes
    }
    lookback_micros = max(span_micros.values())
    rolling_sums = with_blocked_windows(
        candidate_ends.withColumn("instant", clock.epoch_micros(F.col("datahora"))),
        ["codestacao"],
        "instant",
        lambda window: {
            f"mm_{minutes}": as_mm(rolling_rain_sum("mm", "instant", window, span))
            for minutes, span in span_micros.items()
        },
        block_size=max(2 * lookback_micros, clock.MICROS_PER_DAY),
        back=lookback_micros,
    )

    def peak_struct(minutes: int) -> Column:
        total = F.col(f"mm_{minutes}").alias("mm")
        peak = F.max(F.struct(total, -F.col("instant"), "datahora"))
        return F.struct(
            F.lit(minutes).alias("duration_minutes"),
            peak["mm"].cast("double").alias("peak_mm"),
            peak["datahora"].alias("peak_end"),
        )

    return (
        rolling_sums.groupBy("codestacao")
        .agg(F.array(*map(peak_struct, durations_minutes)).alias("peaks"))
        .select("codestacao", F.inline("peaks"))
        .withColumn("mm_per_hour", F.col("peak_mm") * 60 / F.col("duration_minutes"))
    )


def compute_antecedent_index(
    readings: DataFrame, decay_factor: float = DAILY_DECAY_FACTOR
) -> DataFrame:
    """Compute each gauge's daily antecedent precipitation index as ``wetness``.

    The index is the day's rain plus ``decay_factor`` times the previous day's index, evaluated as
    a running sum of rain scaled by ``decay_factor ** -day``. That scale would overflow over
    decades, so the sum restarts in multi-year blocks (``era_wetness``), and each block's final
    value is decayed and carried forward to later days.
    """
    if not 0 < decay_factor < 1:
        raise ValueError("retention must lie between 0 and 1")
    block_days = max(1, int(-100 / math.log10(decay_factor)))
    day_no = F.col("day_no")
    rain_mm = F.col("rain_mm")
    day_in_block = F.pmod(day_no, F.lit(block_days))
    block_window = Window.partitionBy(
        "codestacao", F.floor(day_no / block_days)
    ).orderBy(day_no)
    scaled_sum = F.sum(
        F.coalesce(rain_mm, F.lit(0.0)) * F.pow(decay_factor, -day_in_block)
    ).over(block_window)
    block_end_state = F.when(
        day_in_block == block_days - 1, F.struct(day_no, "era_wetness")
    )

    def add_decayed_carryover(acc: Column, block_end: Column) -> Column:
        age_days = day_no - block_end["day_no"]
        return acc + F.when(
            age_days > 0, block_end["era_wetness"] * F.pow(decay_factor, age_days)
        ).otherwise(0)

    daily_rain = aggregate_daily_rain(readings).select(
        "codestacao",
        F.unix_date("local_date").alias("day_no"),
        as_mm("mm").alias("rain_mm"),
    )
    return (
        fill_gaps(daily_rain, ["codestacao"], "day_no")
        .withColumn("era_wetness", scaled_sum * F.pow(decay_factor, day_in_block))
        .withColumn(
            "closings",
            F.collect_list(block_end_state).over(Window.partitionBy("codestacao")),
        )
        .select(
            "codestacao",
            F.date_from_unix_date(day_no).alias("local_date"),
            rain_mm,
            F.aggregate("closings", "era_wetness", add_decayed_carryover).alias(
                "wetness"
            ),
        )
    )
