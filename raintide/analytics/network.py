"""Spatial gauge analytics: nearest neighbours, outliers, interpolation, coverage and imputation.

Distances are computed between sites rather than individual gauges, and rainfall is pre-aggregated
per site before it is joined to neighbouring sites.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintide.analytics.readings import (
    aggregate_daily_rain,
    get_gauge_sites,
    aggregate_hourly_rain,
)
from raintide.functions import clock
from raintide.functions.nulls import all_not_null
from raintide.functions.rain import as_mm, multiply_add, total_mm
from raintide.operators import spatial
from raintide.operators.joins import lookup_join
from raintide.operators.keyed import union_batches
from raintide.operators.workload import repartition_for_fan_out
from raintide.storage import materialize, scratch_tables

IMPUTATION_RADIUS_KM = 25
NEIGHBOUR_RADIUS_KM = 10
COVERAGE_RADIUS_KM = 5

# A gauge is an outlier when its daily total or its neighbours' median is at least
# OUTLIER_THRESHOLD_MM and more than OUTLIER_RATIO times the other.
MIN_NEIGHBOURS = 3
OUTLIER_THRESHOLD_MM = 10
OUTLIER_RATIO = 10

MIN_COMMON_HOURS = 24
GRID_STEPS_PER_DEGREE = 20
MIN_IDW_DISTANCE_KM = 0.1

_SITE_DAY_KEY = ["local_date", "site"]


def find_nearest_gauges(
    gauges: DataFrame, k: int = 5, radius_km: float = IMPUTATION_RADIUS_KM
) -> DataFrame:
    """Find each gauge's ``k`` nearest neighbours, ranked by distance in whole metres, then code."""
    gauge_sites = get_gauge_sites(gauges)
    neighbour_sites = gauge_sites.withColumnRenamed("codestacao", "neighbour")
    # Fetch k + 1 candidates, since a site's candidate list may include the gauge itself.
    candidates = (
        spatial.find_nearest(
            gauge_sites, neighbour_sites, "neighbour", k + 1, radius_km
        )
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour"))).alias(
                "shortlist"
            )
        )
    )
    without_self = F.filter(
        "shortlist", lambda candidate: candidate["neighbour"] != F.col("codestacao")
    )
    ranked = F.posexplode(F.slice(without_self, 1, k)).alias("place", "other")
    rank_no = (F.col("place") + 1).alias("rank_no")
    return (
        lookup_join(gauge_sites, candidates, "site")
        .select("codestacao", ranked)
        .select("codestacao", rank_no, "other.neighbour", "other.distance_m")
    )


def compare_with_neighbours(
    readings: DataFrame, gauges: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Flag outliers by comparing each gauge's daily rainfall with its neighbours' median.

    Values in a site's neighbourhood, including its own gauges, are ranked once. Excluding one
    gauge shifts the median by at most one rank, so a few middle values are enough to derive
    every gauge's leave-one-out median.
    """
    gauge_sites = spatial.merge_dense_sites(get_gauge_sites(gauges), radius_km)
    daily_rain = materialize(
        aggregate_daily_rain(readings)
        .drop("n_readings")
        .join(gauge_sites, "codestacao")
    )
    value_counts = daily_rain.groupBy(
        "local_date", F.col("site").alias("near"), "mm"
    ).count()
    mm = F.col("mm")
    n_neighbours = F.col("n_neighbours")
    cumulative_window = Window.partitionBy(*_SITE_DAY_KEY).orderBy(mm)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_values_at_rank_and_next(rank: Column) -> Column:
        return F.array(
            *(F.min(F.when(F.col("through") >= rank + offset, mm)) for offset in (0, 1))
        )

    def get_leave_one_out_value(pair: Column) -> Column:
        return F.when(pair[0] < mm, pair[0]).otherwise(pair[1])

    median_candidates = (
        repartition_for_fan_out(
            spatial.find_sites_within(gauge_sites, gauge_sites, radius_km), "near"
        )
        .join(value_counts.hint("merge"), "near")
        .withColumn("through", F.sum("count").over(cumulative_window))
        .withColumn("n_neighbours", F.sum("count").over(full_window) - 1)
        .filter(n_neighbours >= MIN_NEIGHBOURS)
        .groupBy(*_SITE_DAY_KEY, n_neighbours)
        .agg(
            get_values_at_rank_and_next(F.ceil(n_neighbours / 2)).alias("lower"),
            get_values_at_rank_and_next(F.floor(n_neighbours / 2) + 1).alias("upper"),
        )
    )
    # Double both sides to keep the comparisons exact.
    twice_median = F.col("twice_median")
    twice_mm = multiply_add(mm, 1, mm)

    def exceeds_outlier_thresholds(wetter: Column, drier: Column) -> Column:
        excess = as_mm(multiply_add(drier, -OUTLIER_RATIO, wetter))
        return (as_mm(wetter) >= 2 * OUTLIER_THRESHOLD_MM) & (excess > 0)

    lower = get_leave_one_out_value(F.col("lower"))
    upper = get_leave_one_out_value(F.col("upper"))
    outlier_status = (
        F.when(exceeds_outlier_thresholds(twice_median, twice_mm), "too_dry")
        .when(exceeds_outlier_thresholds(twice_mm, twice_median), "too_wet")
        .otherwise("ok")
    )
    return (
        lookup_join(daily_rain, median_candidates, _SITE_DAY_KEY)
        .withColumn("twice_median", multiply_add(lower, 1, upper))
        .select(
            "codestacao",
            "local_date",
            as_mm(mm).alias("total_mm"),
            n_neighbours,
            (as_mm(twice_median) / 2).alias("median_mm"),
            outlier_status.alias("verdict"),
        )
    )


def compute_pairwise_correlations(
    readings: DataFrame, gauges: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compute the Pearson correlation of hourly rainfall for each pair of nearby gauges.

    Each gauge-day is joined as a single array and exploded only after the last join, so the
    hourly rows of each pair are never shuffled. Sort-merge joins spread the fan-out across tasks.
    """
    hourly_rain = aggregate_hourly_rain(readings).withColumn("mm", as_mm("mm"))
    profiles = materialize(build_daily_profiles(hourly_rain, "codestacao"))
    has_min_hours = F.sum(F.size(F.array_compact("profile"))) >= MIN_COMMON_HOURS
    eligible_gauges = (
        profiles.groupBy("codestacao")
        .agg(has_min_hours.alias("has_enough"))
        .filter("has_enough")
    )
    gauge_sites = get_gauge_sites(gauges).join(
        eligible_gauges, "codestacao", "left_semi"
    )
    pairs = materialize(
        spatial.find_sites_within(gauge_sites, gauge_sites, radius_km)
        .join(gauge_sites.toDF("gauge_a", "site"), "site")
        .join(gauge_sites.toDF("gauge_b", "near"), "near")
        .filter(F.col("gauge_a") < F.col("gauge_b"))
        .select("gauge_a", "gauge_b", "distance_km")
    )
    a, b = F.col("a"), F.col("b")
    both_have_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        repartition_for_fan_out(pairs, "gauge_a")
        .join(profiles.toDF("gauge_a", "local_date", "a").hint("merge"), "gauge_a")
        .join(
            profiles.toDF("gauge_b", "local_date", "b").hint("merge"),
            ["gauge_b", "local_date"],
        )
        .select(*pairs.columns, F.inline(F.arrays_zip(a, b)))
        .filter(all_not_null("a", "b"))
        .groupBy(*pairs.columns)
        .agg(
            F.count("*").alias("n_hours"),
            F.when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(F.col("n_hours") >= MIN_COMMON_HOURS)
    )


def build_daily_profiles(hourly_rain: DataFrame, key_col: str) -> DataFrame:
    """Pivot hourly ``mm`` into ``(<key_col>, local_date, profile)``: 24 doubles, null if missing."""
    hour_no = F.col("hour_no")
    hourly_values = [
        F.max(F.when(F.col("hour") == hour, F.col("mm")))
        for hour in range(clock.HOURS_PER_DAY)
    ]
    return (
        hourly_rain.withColumn("hour", clock.hour_of_day(hour_no))
        .groupBy(key_col, clock.hour_date(hour_no).alias("local_date"))
        .agg(F.array(*hourly_values).alias("profile"))
    )


def interpolate_daily_grid(
    readings: DataFrame,
    gauges: DataFrame,
    steps_per_degree: int = GRID_STEPS_PER_DEGREE,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Interpolate daily rainfall onto a lat/lon grid by inverse distance weighting (IDW).

    Gauges within ``radius_km`` of a grid point are weighted by inverse squared distance.
    """
    gauge_sites = get_gauge_sites(gauges)
    weight, mm = F.col("weight"), as_mm("mm")
    weights = spatial.explode_to_lattice(
        gauge_sites.select("site").distinct(), steps_per_degree, radius_km
    ).withColumn(
        "weight", F.pow(F.greatest("distance_km", F.lit(MIN_IDW_DISTANCE_KM)), -2)
    )
    site_days = (
        aggregate_daily_rain(readings)
        .join(gauge_sites, "codestacao")
        .groupBy(*_SITE_DAY_KEY)
        .agg(
            F.count("*").alias("n"),
            total_mm("mm").alias("total"),
            F.min(mm).alias("least"),
            F.max(mm).alias("most"),
        )
    )
    weighted_mean = F.sum(weight * F.col("total")) / F.sum(weight * F.col("n"))
    return (
        site_days.join(weights, "site")
        .groupBy("local_date", "lat_step", "lon_step")
        .agg(
            F.sum("n").alias("n_gauges"),
            F.greatest(F.min("least"), F.least(weighted_mean, F.max("most"))).alias(
                "rain_mm"
            ),
        )
    )


def find_coverage_areas(
    gauges: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Assign each gauge to a connected component, identified by its smallest gauge code.

    A gauge without a location forms its own component.
    """
    clustered = spatial.PatchGrid(radius_km, step=F.lit(0)).cluster(
        get_gauge_sites(gauges), [0]
    )
    members = gauges.select("codestacao", "scored").join(
        clustered, "codestacao", "left"
    )
    areas = members.groupBy("cluster").agg(
        F.min("codestacao").alias("area_id"),
        F.count("*").alias("n_gauges"),
        F.count_if("scored").alias("n_scored"),
    )
    return lookup_join(members, areas, "cluster", "left").select(
        "codestacao",
        F.coalesce("area_id", "codestacao").alias("area_id"),
        F.coalesce("n_gauges", F.lit(1)).alias("n_gauges"),
        F.coalesce("n_scored", F.col("scored").cast("long")).alias("n_scored"),
    )


def fill_daily_gaps(
    readings: DataFrame, gauges: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Return daily rainfall for every gauge, iteratively imputing missing days from neighbours.

    ``fill_round`` is 0 for a measured day, otherwise the number of hops to the nearest
    measurement. Days with no reachable measurement remain null.
    """
    gauge_sites = spatial.merge_dense_sites(get_gauge_sites(gauges), radius_km)
    measured = materialize(
        aggregate_daily_rain(readings).select(
            "codestacao", "local_date", as_mm("mm").alias("mm")
        )
    )
    observed_dates = measured.agg(F.collect_set("local_date")).scalar()
    gauge_days = (
        gauges.select("codestacao", observed_dates.alias("days"))
        .select("codestacao", F.explode("days").alias("local_date"))
        .join(measured, ["codestacao", "local_date"], "left")
        .join(gauge_sites, "codestacao", "left")
    )
    site_days = (
        gauge_days.filter(all_not_null("site"))
        .groupBy(*_SITE_DAY_KEY)
        .agg(
            F.avg("mm").alias("mean"),
            F.count("mm").alias("n_measured"),
            F.count_if(~all_not_null("mm")).alias("n_missing"),
        )
    )
    estimates = _propagate_neighbour_means(
        site_days, spatial.find_sites_within(gauge_sites, gauge_sites, radius_km)
    )
    return gauge_days.join(estimates, _SITE_DAY_KEY, "left").select(
        "codestacao",
        "local_date",
        F.coalesce("mm", "estimate").alias("rain_mm"),
        F.when(all_not_null("mm"), 0).otherwise(F.col("steps")).alias("fill_round"),
    )


def _propagate_neighbour_means(site_days: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute an ``estimate`` for each gap by breadth-first search from the measured site-days.

    All gauges with missing data at a site get the same value. Only the current frontier is
    propagated, since earlier layers have already filled their neighbours. For the same reason,
    the anti-join that excludes visited gaps only needs the last two layers.
    """
    with scratch_tables(site_days.sparkSession) as checkpoint:
        site_days = checkpoint(site_days)
        gaps = site_days.filter(F.col("n_missing") > 0).select(
            *_SITE_DAY_KEY, "n_missing"
        )
        gap_edges = checkpoint(gaps.join(edges.drop("distance_km"), "site"))
        frontier = site_days.filter(all_not_null("mean")).select(
            *_SITE_DAY_KEY, "mean", "n_measured"
        )
        layers = []
        for depth in count(1):
            next_layer = (
                gap_edges.join(
                    frontier.toDF("local_date", "near", "mean", "n"),
                    ["local_date", "near"],
                )
                .groupBy(*gaps.columns)
                .agg((F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("estimate"))
            )
            if layers:
                next_layer = next_layer.join(
                    union_batches(layers[-2:]), _SITE_DAY_KEY, "left_anti"
                )
            layers.append(checkpoint(next_layer.withColumn("steps", F.lit(depth))))
            frontier = layers[-1].select(*_SITE_DAY_KEY, "estimate", "n_missing")
            if frontier.isEmpty():
                return materialize(union_batches(layers).drop("n_missing"))
