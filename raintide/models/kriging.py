"""Maps of hourly rain with their uncertainty, by ordinary kriging in a moving neighbourhood.

The variogram models how quickly rain decorrelates with distance, which determines the weights. Its
sill is re-estimated at every point and hour from the variance among neighbouring gauges, since a
storm is far more variable than a drizzle. The sill has a fitted lower bound, because dry gauges
do not prove that it is dry between them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from raintide.analytics.network import (
    NEIGHBOUR_RADIUS_KM,
    IMPUTATION_RADIUS_KM,
    GRID_STEPS_PER_DEGREE,
    build_daily_profiles,
)
from raintide.analytics.readings import get_gauge_sites, aggregate_hourly_rain
from raintide.functions import clock, geo
from raintide.functions.rain import as_mm
from raintide.operators import spatial
from raintide.operators.workload import num_partitions_for_rows
from raintide.storage import materialize

NEIGHBOURHOOD_SIZE = 10

_LAG_KM = 1.0
_MIN_NUGGET = 0.01
_PLACE_DAY_BATCH_SIZE = 500
_TILE_DEGREES = 0.5
_PLACES_PER_TILE = 128

# A row with a profile uses about as much memory as this many plain rows.
_PROFILE_WEIGHT = 3


@dataclass(frozen=True)
class Variogram:
    """An exponential variogram normalized to a sill of 1; ``nugget`` is its jump at distance 0.

    ``least_height`` is the minimum sill, in square millimetres, that it is scaled to in any hour.
    """

    nugget: float = 0.1
    range_km: float = 10.0
    least_height: float = 0.01


def site_profiles(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Average each site's hourly rain over its gauges, returning one ``profile`` per day."""
    hourly_rain = aggregate_hourly_rain(readings).join(
        get_gauge_sites(gauges), "codestacao"
    )
    site_means = hourly_rain.groupBy("hour_no", "site").agg(
        F.avg(as_mm("mm")).alias("mm")
    )
    return build_daily_profiles(site_means, "site")


def _join_nearby_profiles(
    places: DataFrame, profiles: DataFrame, own_days: bool = False
) -> DataFrame:
    """Join each place to the daily ``profile`` of every site ``near`` it, adding ``distance_km``.

    With ``own_days``, a place keeps its columns and only matches profiles on its ``local_date``.
    Nearby places are grouped into a ``tile`` of bounded size, and a profile is replicated once per
    tile in range. Pairs are generated after that shuffle and stay partitioned by tile and day.
    """
    grid_cell = [
        F.floor(F.col("site")[axis] / _TILE_DEGREES)
        for axis in ("latitude", "longitude")
    ]
    row_in_cell = F.row_number().over(Window.partitionBy(*grid_cell).orderBy("site"))
    tile = F.xxhash64(*grid_cell, F.ceil(row_in_cell / _PLACES_PER_TILE))
    site_tiles = materialize(places.select("site").distinct().withColumn("tile", tile))
    pairs = spatial.find_sites_within(site_tiles, profiles, IMPUTATION_RADIUS_KM)
    tile_neighbours = materialize(
        pairs.join(site_tiles, "site").groupBy("tile", "near").count()
    )
    tile_profiles = profiles.withColumnRenamed("site", "near").join(
        tile_neighbours.hint("shuffle_hash"), "near"
    )

    join_keys = ["tile", "local_date"]
    pair_counts = materialize(
        tile_profiles.groupBy(*join_keys).agg(F.sum("count").alias("n_pairs"))
    )
    num_partitions = num_partitions_for_rows(
        pair_counts,
        _PROFILE_WEIGHT * (pair_counts.agg(F.sum("n_pairs")).first()[0] or 0),
    )
    place_days = (
        places.join(site_tiles, "site")
        if own_days
        else pair_counts.select(*join_keys).join(site_tiles, "tile")
    )
    return (
        place_days.repartition(num_partitions, *join_keys)
        .join(
            tile_profiles.select(*join_keys, "near", "profile")
            .repartition(num_partitions, *join_keys)
            .hint("merge"),
            join_keys,
        )
        .withColumn("distance_km", geo.distance_km(F.col("site"), F.col("near")))
        .where(F.col("distance_km") <= IMPUTATION_RADIUS_KM)
    )


def _build_neighbourhoods(
    places: DataFrame, profiles: DataFrame, size: int
) -> DataFrame:
    """Per place and day, keep the profiles among the ``size`` nearest with data in any one hour."""
    by_distance = Window.partitionBy("tile", "local_date", "site").orderBy(
        "distance_km", "near"
    )
    running_window = by_distance.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hourly_mm = [F.col("profile")[hour] for hour in range(clock.HOURS_PER_DAY)]
    best_rank = F.least(
        *(F.when(mm.isNotNull(), F.count(mm).over(running_window)) for mm in hourly_mm)
    )
    ranked = _join_nearby_profiles(places, profiles).withColumn("best_rank", best_rank)
    return ranked.where(F.col("best_rank") <= size)


def empirical_variogram(profiles: DataFrame) -> DataFrame:
    """Compute the semivariance per 1 km lag, over hours in which either site of a pair had rain.

    Uses every pair of sites in range and the estimator of Cressie and Hawkins (1980), which is
    robust to gauge spikes. ``n_dry`` counts how often one site of a pair was dry, and
    ``n_missed`` how often the other had rain at that time.
    """
    site_mm = F.col("here")
    neighbour_mm = F.col("there")
    is_wet = site_mm + neighbour_mm > 0
    mean_sqrt_diff = F.avg(F.when(is_wet, F.sqrt(F.abs(site_mm - neighbour_mm))))
    return (
        _join_nearby_profiles(
            profiles.withColumnRenamed("profile", "here"), profiles, own_days=True
        )
        .where(F.col("site") < F.col("near"))
        .withColumnRenamed("profile", "there")
        .select(
            F.col("distance_km").alias("km"),
            F.inline(F.arrays_zip(site_mm, neighbour_mm)),
        )
        .where((site_mm + neighbour_mm).isNotNull())
        .groupBy(F.floor(F.col("km") / _LAG_KM).alias("lag"))
        .agg(
            F.avg(F.when(is_wet, F.col("km"))).alias("distance_km"),
            F.count_if(is_wet).alias("n_pairs"),
            (mean_sqrt_diff**4 / (2 * 0.457)).alias("semivariance"),
            (F.count_if(site_mm == 0) + F.count_if(neighbour_mm == 0)).alias("n_dry"),
            F.count_if(is_wet & (F.least(site_mm, neighbour_mm) == 0)).alias(
                "n_missed"
            ),
        )
        .where(F.col("n_pairs") > 0)
    )


def fit_variogram(lags: Sequence[Row]) -> Variogram:
    """Fit an empirical variogram by grid search, or return the default if data is insufficient."""
    points = np.array(
        [(lag.distance_km, lag.n_pairs, lag.semivariance) for lag in sorted(lags)]
    )
    if len(points) < 3 or not points[:, 2].any():
        return Variogram()
    distance, weight, observed = points.T

    def weighted_squared_error(candidate: Variogram) -> float:
        shape = 1 - (1 - candidate.nugget) * np.exp(-distance / candidate.range_km)
        sill = (weight * shape * observed).sum() / (weight * shape * shape).sum()
        return (weight * (observed - sill * shape) ** 2).sum()

    candidates = (
        Variogram(float(nugget), float(range_km))
        for nugget in np.geomspace(_MIN_NUGGET, 1, 25)
        for range_km in np.geomspace(_LAG_KM, 4 * IMPUTATION_RADIUS_KM, 40)
    )
    miss_rate = (sum(lag.n_missed for lag in lags) + 1) / (
        sum(lag.n_dry for lag in lags) + 1
    )
    min_sill = float(miss_rate * np.average(observed, weights=weight))
    return replace(min(candidates, key=weighted_squared_error), least_height=min_sill)


def krige(
    places: DataFrame,
    profiles: DataFrame,
    variogram: Variogram,
    size: int = NEIGHBOURHOOD_SIZE,
) -> DataFrame:
    """Estimate hourly ``rain_mm`` and its standard error ``sd_mm`` at each place's ``site``.

    Emits a row for each hour in which any site in range reported. The ``size`` nearest of those
    sites are used, and ``n_sites`` counts them. Each place-day is one row of bounded size, and
    rows are solved in vectorized batches.
    """
    nugget, range_km, min_sill = astuple(variogram)
    hours_per_day = clock.HOURS_PER_DAY
    batch_size = _PLACE_DAY_BATCH_SIZE

    def covariance(km: np.ndarray) -> np.ndarray:
        return (1 - nugget) * np.exp(-km / range_km)

    def krige_batch(batch: pd.DataFrame) -> pd.DataFrame:
        neighbours = np.full((len(batch), batch["around"].map(len).max()), np.nan)
        for row, values in zip(neighbours, batch["around"]):
            row[: len(values)] = values
        neighbours = neighbours.reshape(len(batch), -1, 2 + hours_per_day)
        is_missing = np.isnan(neighbours[..., 2:])
        day_idx, hour_idx = np.nonzero(~is_missing.all(axis=1))
        nearest_idx = (
            day_idx[:, None],
            np.argsort(is_missing[day_idx, :, hour_idx], axis=1, kind="stable")[
                :, :size
            ],
        )
        is_observed = ~is_missing[*nearest_idx, hour_idx[:, None]]
        rain = np.nan_to_num(neighbours[*nearest_idx, 2 + hour_idx[:, None]])
        offsets = np.nan_to_num(
            neighbours[*nearest_idx, 0] + 1j * neighbours[*nearest_idx, 1]
        )

        # If too few sites reported, the unused slots get zero covariance, so they have no weight.
        cov_matrices = covariance(np.abs(offsets[:, :, None] - offsets[:, None, :]))
        cov_matrices *= is_observed[:, :, None] & is_observed[:, None, :]
        cov_matrices[:, *np.diag_indices(is_observed.shape[1])] = 1
        rhs = np.stack(
            [is_observed, rain, covariance(np.abs(offsets)) * is_observed], axis=2
        )
        quad_forms = rhs.transpose(0, 2, 1) @ np.linalg.solve(cov_matrices, rhs)

        mean = quad_forms[:, 0, 1] / quad_forms[:, 0, 0]
        mean_weight = 1 - quad_forms[:, 0, 2]
        variance = 1 - quad_forms[:, 2, 2] + mean_weight**2 / quad_forms[:, 0, 0]
        dof = is_observed.sum(axis=1) - 1
        residual_variance = (
            quad_forms[:, 1, 1] - mean * quad_forms[:, 0, 1]
        ) / np.maximum(dof, 1)
        sill = np.maximum(np.where(dof > 0, residual_variance, mean**2), min_sill)
        return (
            batch.drop(columns="around")
            .iloc[day_idx]
            .assign(
                hour=hour_idx,
                n_sites=dof + 1,
                rain_mm=np.maximum(quad_forms[:, 1, 2] + mean_weight * mean, 0),
                sd_mm=np.sqrt(np.maximum(variance * sill, 0)),
            )
        )

    def krige_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield krige_batch(batch.iloc[start : start + batch_size])

    offset = F.array(*geo.offset_km(F.col("site"), F.col("near")))
    neighbour_struct = F.struct(
        "distance_km", "near", F.concat(offset, "profile").alias("values")
    )
    place_days = (
        _build_neighbourhoods(places, profiles, size)
        .groupBy("tile", "local_date", "site")
        .agg(
            F.flatten(F.sort_array(F.collect_list(neighbour_struct))["values"]).alias(
                "around"
            )
        )
        .select("site.*", F.unix_date("local_date").alias("day_no"), "around")
    )
    estimates = place_days.mapInPandas(
        krige_partition,
        "latitude double, longitude double, day_no int, hour int,"
        " n_sites int, rain_mm double, sd_mm double",
    )
    return estimates.select(
        geo.make_site(F.col("latitude"), F.col("longitude")).alias("site"),
        clock.hour_start(F.col("day_no") * hours_per_day + F.col("hour")).alias(
            "hour_start"
        ),
        *("n_sites", "rain_mm", "sd_mm"),
    )


def build_kriged_map(
    readings: DataFrame,
    gauges: DataFrame,
    steps_per_degree: int = GRID_STEPS_PER_DEGREE,
    neighbourhood_size: int = NEIGHBOURHOOD_SIZE,
) -> DataFrame:
    """Fit the variogram and interpolate hourly rain onto a lattice covering the gauge network."""
    profiles = materialize(site_profiles(readings, gauges))
    variogram = fit_variogram(empirical_variogram(profiles).collect())
    sites = profiles.select("site").distinct()
    lattice = spatial.explode_to_lattice(sites, steps_per_degree, NEIGHBOUR_RADIUS_KM)
    points = lattice.select(F.col("near").alias("site"))
    return krige(points, profiles, variogram, neighbourhood_size).select(
        "hour_start",
        F.round(F.col("site.latitude") * steps_per_degree)
        .cast("int")
        .alias("lat_step"),
        F.round(F.col("site.longitude") * steps_per_degree)
        .cast("int")
        .alias("lon_step"),
        *("n_sites", "rain_mm", "sd_mm"),
    )
