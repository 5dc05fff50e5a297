"""Flood risk per station and hour: rolling rain sums, hourly index, tide height and risk class.

Risk is scored per station name, so gauges that share a name are aggregated together. Readings are
summed per timestamp before any window function runs, and each window partition covers one day. A
task therefore sees at most one row per timestamp of a day, regardless of how many gauges, files
or deliveries a station has.

``by`` lists additional grouping columns, such as the source file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from raintide import schemas
from raintide.config import DEFAULT_RULE, ScoringRule
from raintide.functions import clock, risk
from raintide.functions.nulls import all_not_null
from raintide.functions.rain import (
    as_mm,
    apply_to_depth_parts,
    to_exact_depth,
    exact_sum,
    has_value,
    rain_index,
)
from raintide.operators.joins import fits_broadcast, lookup_join
from raintide.operators.keyed import keep_last_per_key
from raintide.operators.windows import fill_gaps, with_blocked_windows, rolling_rain_sum
from raintide.operators.workload import make_key_partitioner

RAIN_SUM_COLUMNS = ("chuva_10min", "chuva_2h")
STATION_DAY_KEY = ["nomeestacao", "local_date"]

# Rows a scoring task holds per reading: one each for the aggregation, sort and hourly rollup.
ROWS_HELD = 3


def aggregate_station_readings(
    readings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum exact rainfall ``mm`` per station and timestamp; ``instant`` is epoch microseconds."""
    timestamp = F.col("datahora")
    return (
        readings.filter(all_not_null("nome"))
        .groupBy(*by, "datahora", F.col("nome").alias("nomeestacao"))
        .agg(exact_sum(to_exact_depth(F.col("valor"))).alias("mm"))
        .withColumns(
            {
                "local_date": F.to_date(timestamp),
                "instant": clock.epoch_micros(timestamp),
            }
        )
    )


def _trailing_rain_sums(window: WindowSpec, rule: ScoringRule) -> dict[str, Column]:
    return {
        name: rolling_rain_sum("mm", "instant", window, clock.duration_micros(span))
        for name, span in zip(RAIN_SUM_COLUMNS, (rule.short_span, rule.long_span))
    }


def with_daily_sums(
    station_rain: DataFrame, rule: ScoringRule = DEFAULT_RULE, by: Sequence[str] = ()
) -> DataFrame:
    """Add the short and long rolling sums, both of which reset at local midnight."""
    window = Window.partitionBy(*by, *STATION_DAY_KEY).orderBy("instant")
    return station_rain.withColumns(_trailing_rain_sums(window, rule))


def with_continuous_sums(
    rain: DataFrame, key: str, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Add both rolling sums of ``mm`` over ``instant`` per ``key``, with no midnight reset."""
    return with_blocked_windows(
        rain,
        [key],
        "instant",
        lambda window: _trailing_rain_sums(window, rule),
        block_size=clock.MICROS_PER_DAY,
        back=clock.duration_micros(rule.long_span),
    )


def sums_as_doubles() -> list[Column]:
    """Return the two exact rolling sums as double columns for output."""
    return [as_mm(name).alias(name) for name in RAIN_SUM_COLUMNS]


def compute_sums_at_readings(
    readings: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Join each reading that has a station name to that station's rolling sums at its timestamp."""
    sums = with_daily_sums(aggregate_station_readings(readings), rule).select(
        "datahora", F.col("nomeestacao").alias("nome"), *sums_as_doubles()
    )
    return readings.join(sums, ["datahora", "nome"]).select(
        "codestacao", "datahora", "nome", "valor", *RAIN_SUM_COLUMNS
    )


def hour_of_instant() -> Column:
    """Derive the hour number from ``instant``, which avoids shuffling the timestamp column."""
    return clock.slot_of_instant(F.col("instant"), clock.HOUR)


def latest_known(name: str) -> Column:
    """Aggregate the depth column ``name`` to its latest non-missing value by ``instant``."""
    valid_instant = F.when(has_value(name), F.col("instant"))
    return apply_to_depth_parts(lambda part: F.max_by(part, valid_instant), name).alias(
        name
    )


def aggregate_last_per_hour(
    rolling_sums: DataFrame, keys: Sequence[str], rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Take each sum's latest non-missing value per ``hour_no`` and compute the index ``vp``."""
    return (
        rolling_sums.groupBy(*keys, hour_of_instant().alias("hour_no"))
        .agg(*map(latest_known, RAIN_SUM_COLUMNS))
        .withColumn("vp", rain_index(*map(F.col, RAIN_SUM_COLUMNS), rule))
        .select(*keys, "hour_no", *sums_as_doubles(), "vp")
    )


def compute_hourly_index(
    station_rain: DataFrame, rule: ScoringRule = DEFAULT_RULE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the hourly index from each station-day's first reading to its last; gaps are null."""
    keys = [*by, *STATION_DAY_KEY]
    return fill_gaps(
        aggregate_last_per_hour(with_daily_sums(station_rain, rule, by), keys, rule),
        keys,
        "hour_no",
    )


def get_scored_station_names(gauges: DataFrame) -> DataFrame:
    """Return the station names that have at least one gauge flagged as ``scored``."""
    return gauges.filter("scored").select("nome")


def apply_to_scored_stations(
    readings: DataFrame,
    gauges: DataFrame,
    aggregate_hourly: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate_hourly`` to the readings whose name exactly matches a scored station.

    A small station list is broadcast to filter the readings up front. Joining a large one would
    shuffle all of a station's readings into one task, so that join runs after the aggregation.
    """
    station_names = get_scored_station_names(gauges)
    if fits_broadcast(station_names):
        return aggregate_hourly(
            readings.join(F.broadcast(station_names), "nome", "left_semi")
        )
    return aggregate_hourly(readings).join(
        station_names.toDF("nomeestacao"), "nomeestacao", "left_semi"
    )


def compute_station_index(
    readings: DataFrame,
    gauges: DataFrame,
    rule: ScoringRule = DEFAULT_RULE,
    by: Sequence[str] = (),
    station_days: DataFrame | None = None,
) -> DataFrame:
    """Compute the hourly index of the scored stations, optionally limited to ``station_days``."""

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        station_rain = aggregate_station_readings(df, by)
        if station_days is not None:
            station_rain = station_rain.join(station_days, STATION_DAY_KEY, "left_semi")
        return compute_hourly_index(station_rain, rule, by)

    return apply_to_scored_stations(readings, gauges, aggregate_hourly)


def compute_index_from_store(
    readings: DataFrame,
    gauges: DataFrame,
    rule: ScoringRule = DEFAULT_RULE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run ``compute_station_index`` on readings that are cheap to rescan, adding a ``day`` column.

    Unless a station-day is too large for one task, aggregation and all windows share one shuffle.
    """
    readings_with_day = readings.filter(all_not_null("nome")).withColumn(
        "day", F.to_date("datahora")
    )
    partition_by_station_day = make_key_partitioner(
        readings_with_day, ["day", "nome"], ROWS_HELD
    )
    return compute_station_index(
        partition_by_station_day(readings_with_day), gauges, rule, [*by, "day"]
    )


def compute_continuous_index(
    readings: DataFrame, gauges: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the hourly index over each station's full time series, with no midnight reset."""

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        rolling_sums = with_continuous_sums(
            aggregate_station_readings(df), "nomeestacao", rule
        )
        return aggregate_last_per_hour(rolling_sums, ["nomeestacao"], rule)

    observed_hours = apply_to_scored_stations(readings, gauges, aggregate_hourly)
    filled_hours = fill_gaps(observed_hours, ["nomeestacao"], "hour_no", spread=True)
    hour_start = clock.hour_start(F.col("hour_no")).alias("hour_start")
    return filled_hours.select("nomeestacao", hour_start, *RAIN_SUM_COLUMNS, "vp")


def _select_tide_hours(tide: DataFrame) -> DataFrame:
    return tide.select(
        clock.hour_number(F.col("datahora")).alias("hour_no"), "tide_order", "am"
    )


def get_hourly_tide(tide: DataFrame) -> DataFrame:
    """Return ``(hour_no, am)`` from each hour's last tide row, even if its height is null."""
    return keep_last_per_key(
        _select_tide_hours(tide), ["hour_no"], ["tide_order"]
    ).drop("tide_order")


def join_all_tide_rows(index: DataFrame, tide: DataFrame) -> DataFrame:
    """Left join each hour to all its tide rows, numbered by ``tide_no``; ``am`` is null if none."""
    hour_window = Window.partitionBy("hour_no").orderBy("tide_order")
    numbered_tide = _select_tide_hours(tide).select(
        "hour_no", "am", F.row_number().over(hour_window).alias("_no")
    )
    return (
        lookup_join(index, numbered_tide, "hour_no", "left")
        .withColumn("tide_no", F.coalesce("_no", F.lit(1)))
        .drop("_no")
    )


def _with_score(hourly: DataFrame, score: Column, rule: ScoringRule) -> DataFrame:
    return hourly.withColumn("nivel_risco_valor", score).withColumn(
        "classificacao_risco", risk.risk_class(F.col("nivel_risco_valor"), rule)
    )


def history_risk(
    index: DataFrame,
    tide: DataFrame,
    rule: ScoringRule = DEFAULT_RULE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score an hourly index for the history table.

    The result has the ``schemas.HISTORY_SCHEMA`` columns plus those in ``keep``. Hours with no
    rain or tide data get a null score and class.
    """
    hourly = lookup_join(index, get_hourly_tide(tide), "hour_no", "left").select(
        *clock.hour_labels(F.col("hour_no")), "nomeestacao", "vp", "am", *keep
    )
    scored = _with_score(hourly, risk.history_score(F.col("vp"), F.col("am")), rule)
    return scored.select(*schemas.HISTORY_SCHEMA.names, *keep)


def live_risk(
    index: DataFrame, tide: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Score an hourly index for the live view. Returns no rows if ``tide`` is empty.

    Missing data scores 0 and so shows as low risk; ``vp`` and ``am`` stay null to distinguish it.
    """
    hourly = join_all_tide_rows(index.filter(tide.exists()), tide).select(
        *clock.hour_labels(F.col("hour_no")),
        "nomeestacao",
        "tide_no",
        *RAIN_SUM_COLUMNS,
        "vp",
        "am"
    )
    return _with_score(hourly, risk.live_score(F.col("vp"), F.col("am")), rule)


def compute_flood_risk(
    readings: DataFrame,
    gauges: DataFrame,
    tide: DataFrame,
    rule: ScoringRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute history rows for every scored station and hour from current readings and tide."""
    return history_risk(compute_station_index(readings, gauges, rule), tide, rule)
