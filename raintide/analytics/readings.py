"""From the log of deliveries to the readings and totals that everything else builds on."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide import schemas
from raintide.config import DEFAULT_SCOPE, FeedScope
from raintide.functions import clock, geo
from raintide.functions.nulls import all_not_null
from raintide.functions.rain import to_exact_depth, exact_sum
from raintide.operators.joins import salted_lookup_join
from raintide.operators.keyed import keep_last_per_key
from raintide.operators.workload import find_hot_keys, repartition_by_range

_DATED_READING_KEY = ["local_date", *schemas.READING_KEY]


def _drop_null_keys(deliveries: DataFrame) -> DataFrame:
    # Later joins imply this filter for one side only. Stating it here makes both sides alike, so
    # that they share one scan and one shuffle.
    return deliveries.filter(all_not_null(*schemas.READING_KEY))


def get_latest_readings(deliveries: DataFrame) -> DataFrame:
    """The latest delivery of each gauge and time, so that a correction replaces a value."""
    return keep_last_per_key(
        _drop_null_keys(deliveries), schemas.READING_KEY_BY_TIME, ["seq"]
    )


def _deduplicate_by_day(
    deliveries: DataFrame, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce``, which leaves one row per key, to ranges of days and gauges.

    A key that was delivered often enough to fill a task is reduced once more, beforehand.
    """
    rows, count = with_local_date(deliveries), deliveries.count()
    crowded = find_hot_keys(deliveries, schemas.READING_KEY, count)
    if crowded is not None:
        repeated, others = (
            rows.join(F.broadcast(crowded), schemas.READING_KEY, how).select(
                *rows.columns
            )
            for how in ("left_semi", "left_anti")
        )
        rows = others.unionByName(reduce(repeated))
    return reduce(repartition_by_range(rows, *_DATED_READING_KEY, count=count))


def get_latest_readings_by_day(
    deliveries: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """The ``current_readings`` of a stored log with ``local_date``, arranged by day and gauge.

    For readings that are to be written: they are shuffled once, and only sorted in tasks of
    bounded size, never a whole input split at a time. The last delivery by ``order`` wins.
    """
    return _deduplicate_by_day(
        _drop_null_keys(deliveries),
        lambda rows: keep_last_per_key(rows, _DATED_READING_KEY, order),
    )


def get_latest_values(deliveries: DataFrame) -> DataFrame:
    """Only the key and ``valor`` of the current readings, which needs no sort."""
    latest = F.max_by("valor", "seq").alias("valor")
    return _drop_null_keys(deliveries).groupBy(*schemas.READING_KEY_BY_TIME).agg(latest)


def get_latest_readings_with_counts(deliveries: DataFrame) -> DataFrame:
    """As ``current_by_day``, each with ``n_deliveries``, the number of times it was delivered."""
    latest = F.max_by(
        F.struct("seq", "stored_at", *schemas.READING_DETAILS_SCHEMA.names), "seq"
    )

    def reduce(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*_DATED_READING_KEY)
            .agg(latest.alias("latest"), F.sum("n_deliveries").alias("n_deliveries"))
            .select(*schemas.READING_KEY, "latest.*", "n_deliveries", "local_date")
        )

    once = F.lit(1).cast("long").alias("n_deliveries")
    return _deduplicate_by_day(
        deliveries.select(*schemas.DELIVERIES_SCHEMA.names, once), reduce
    )


def with_local_date(readings: DataFrame) -> DataFrame:
    """Add ``local_date``, the day a reading is stored and scored under."""
    return readings.withColumn("local_date", F.to_date("datahora"))


def classify_timeliness(arrival: Column, scope: FeedScope = DEFAULT_SCOPE) -> Column:
    """``accepted``, ``too_old`` or ``future``, by a reading's date and its local arrival.

    The arrival is part of the data, so a replay after midnight decides the same way.
    """
    late = clock.days_late(F.col("datahora"), arrival)
    return (
        F.when(late < 0, "future")
        .when(late > scope.late_days, "too_old")
        .otherwise("accepted")
    )


def with_scope_flag(
    readings: DataFrame, gauges: DataFrame, scope: FeedScope = DEFAULT_SCOPE
) -> DataFrame:
    """Add ``in_scope``: the reading is from a polled gauge and the wanted state and sensor.

    Against a large registry, the objects of a busy gauge, and those that name none, are dealt out
    by their ``seq`` and ``item_no``.
    """
    wanted = (
        F.col("polled")
        & (F.col("uf") == scope.uf)
        & (F.col("id_sensor") == scope.sensor)
    )
    polled = gauges.filter("polled").select("codestacao", "polled")
    listed = salted_lookup_join(
        readings, polled, ["codestacao"], F.struct("seq", "item_no"), "left"
    )
    return listed.withColumn("in_scope", wanted.eqNullSafe(True)).drop("polled")


def get_valid_rain(readings: DataFrame) -> DataFrame:
    """``(codestacao, datahora, mm)`` of the readings that are neither missing nor negative."""
    return readings.filter(F.col("valor") >= 0).select(
        "codestacao", "datahora", to_exact_depth(F.col("valor")).alias("mm")
    )


def _aggregate_rain_by(readings: DataFrame, period: Column) -> DataFrame:
    totals = get_valid_rain(readings).groupBy("codestacao", period)
    return totals.agg(exact_sum("mm").alias("mm"), F.count("*").alias("n_readings"))


def aggregate_hourly_rain(readings: DataFrame) -> DataFrame:
    """Measured rain per gauge and ``hour_no``; silent hours have no row."""
    return _aggregate_rain_by(
        readings, clock.hour_number(F.col("datahora")).alias("hour_no")
    )


def aggregate_daily_rain(readings: DataFrame) -> DataFrame:
    """Measured rain per gauge and ``local_date``; silent days have no row."""
    return _aggregate_rain_by(readings, F.to_date("datahora").alias("local_date"))


def get_gauge_sites(gauges: DataFrame) -> DataFrame:
    """``(codestacao, site)`` of the gauges with both coordinates.

    A latitude beyond 90 degrees runs on over the pole, as it does in the distance formula.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    from_south = F.pmod(latitude + 90, F.lit(360.0))
    place = (
        F.when(latitude.between(-90, 90), geo.make_site(latitude, longitude))
        .when(from_south <= 180, geo.make_site(from_south - 90, longitude))
        .otherwise(geo.make_site(270 - from_south, geo.wrap_longitude(longitude + 180)))
    )
    return gauges.filter(all_not_null("latitude", "longitude")).select(
        "codestacao", place.alias("site")
    )
