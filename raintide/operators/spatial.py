"""Geospatial distance joins, implemented as equi-joins on grid cells.

The globe is divided into latitude bands and each band into cells, so that no cell is taller or
wider than a given side length. A site is compared only with sites in the cells that intersect its
search radius. This also holds at the poles and across the antimeridian.

Every input has a ``site`` column (see ``functions.geo``). Rows are deduplicated by site first, so
many co-located gauges cost no more than one gauge.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintide.functions import geo
from raintide.operators.graph import connected_components
from raintide.operators.joins import lookup_join
from raintide.operators.workload import repartition_for_fan_out, with_columns_once
from raintide.storage import materialize

DENSE_SITE_THRESHOLD = 50

# Pad the search radius by this factor so that rounding errors cannot exclude a cell.
_MARGIN = 1 + 1e-6
_MIN_CELL_SIDE_KM = 0.004
_KM_PER_METRE = 0.001


class _Grid:
    """A grid of cells at most ``side_km`` by ``side_km``, with cell IDs in ``[0, size)``."""

    def __init__(self, side_km: Column) -> None:
        self.step = side_km / geo.KM_PER_DEGREE
        self.widest_band = F.ceil(360 / self.step)
        self.size = (self._band(F.lit(90.0)) + 1) * self.widest_band

    def _band(self, latitude: Column) -> Column:
        return F.floor(
            (F.greatest(F.lit(-90.0), F.least(latitude, F.lit(90.0))) + 90) / self.step
        )

    def _cells_in(self, band: Column) -> Column:
        south_lat = band * self.step - 90
        min_abs_lat = F.greatest(south_lat, -(south_lat + self.step), F.lit(0.0))
        return F.greatest(
            F.ceil(360 * F.cos(F.radians(min_abs_lat)) / self.step), F.lit(1)
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each row's site."""
        band = self._band(F.col("site.latitude"))
        num_cells = self._cells_in(band)
        lon_index = F.floor(F.col("site.longitude") / 360 * num_cells)
        return df.withColumn(
            "cell", band * self.widest_band + F.pmod(lon_index, num_cells)
        )

    def probe(self, df: DataFrame, radius_km: Column) -> DataFrame:
        """Explode each row into one row per ``cell`` within ``radius_km`` of its site."""
        latitude = F.col("site.latitude")
        longitude = F.col("site.longitude")
        lat_delta = radius_km * _MARGIN / geo.KM_PER_DEGREE
        lon_delta = geo.longitude_half_width(latitude, radius_km * _MARGIN)
        bands = F.sequence(
            self._band(latitude - lat_delta), self._band(latitude + lat_delta)
        )
        num_cells = F.col("_count")
        first = F.floor((longitude - lon_delta) / 360 * num_cells)
        last = F.least(
            F.floor((longitude + lon_delta) / 360 * num_cells), first + num_cells - 1
        )
        return (
            df.withColumn("_band", F.explode(bands))
            .withColumn("_count", self._cells_in(F.col("_band")))
            .withColumn("_slot", F.explode(F.sequence(first, last)))
            .withColumn(
                "cell", F.col("_band") * self.widest_band + F.pmod("_slot", num_cells)
            )
            .drop("_band", "_count", "_slot")
        )


def _site_distance_km() -> Column:
    return geo.distance_km(F.col("site"), F.col("near"))


def find_sites_within(
    origins: DataFrame, targets: DataFrame, radius_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(site, near, distance_km)`` for each origin-target site pair within the radius.

    ``by`` lists additional join keys, such as a time step.
    """
    radius = F.lit(float(radius_km))
    grid = _Grid(radius)
    probes = grid.probe(
        repartition_for_fan_out(origins.select("site", *by).distinct(), "site"), radius
    )
    indexed_targets = grid.place(
        targets.select("site", *by).distinct()
    ).withColumnRenamed("site", "near")
    return (
        probes.join(indexed_targets, ["cell", *by])
        .select("site", "near", _site_distance_km().alias("distance_km"), *by)
        .filter(F.col("distance_km") <= radius)
    )


def with_sites_within(df: DataFrame, targets: DataFrame, radius_km: float) -> DataFrame:
    """Join each row to every target site within the radius, added as ``near``.

    Use when ``df`` is much larger than ``targets``. Targets are replicated to their surrounding
    cells, so each row is shuffled at most once and its pairs can be filtered in the same stage.
    """
    radius = F.lit(float(radius_km))
    grid = _Grid(radius)
    replicated_targets = grid.probe(
        targets.select("site").distinct(), radius
    ).withColumnRenamed("site", "near")
    indexed_df = grid.place(with_columns_once(df, site=F.col("site")))
    return (
        indexed_df.join(replicated_targets, "cell")
        .filter(_site_distance_km() <= radius)
        .drop("cell")
    )


def merge_dense_sites(
    df: DataFrame, radius_km: float, max_cell_sites: int = DENSE_SITE_THRESHOLD
) -> DataFrame:
    """Replace sites that have identical neighbourhoods within the radius with one representative.

    This preserves which rows are within the radius of each other, but collapses a dense cluster to
    a few sites, so ``find_sites_within`` does not generate every pair in it. Returns the input
    unchanged unless some cell has more than ``max_cell_sites`` sites.

    Neighbourhoods are compared by a 128-bit sum of their sites' hashes. A cell entirely inside the
    radius contributes its pre-aggregated sum; only boundary cells are checked site by site.
    """
    radius = F.lit(float(radius_km))
    grid = _Grid(radius / 3)
    indexed_sites = grid.place(df.select("site").distinct())
    if (
        indexed_sites.groupBy("cell")
        .count()
        .filter(F.col("count") > max_cell_sites)
        .isEmpty()
    ):
        return df

    hash_cols = ["mark_1", "mark_2"]
    hash_sums = [F.sum(hash_col).alias(hash_col) for hash_col in hash_cols]
    sites = materialize(
        indexed_sites.withColumns(
            {c: F.xxhash64(F.lit(c), "site").cast("decimal(20)") for c in hash_cols}
        )
    )
    anchors = sites.groupBy("cell").agg(F.min("site").alias("near"))
    cells = materialize(
        lookup_join(sites, anchors, "cell")
        .groupBy("cell", "near")
        .agg((F.max(_site_distance_km()) + _KM_PER_METRE).alias("spread"), *hash_sums)
    )
    origins = repartition_for_fan_out(sites.select("site"), "site")
    candidate_cells = grid.probe(origins, radius).join(cells, "cell")
    is_inside = _site_distance_km() + F.col("spread") <= radius
    boundary_pairs = (
        candidate_cells.filter(
            ~is_inside & (_site_distance_km() - F.col("spread") <= radius)
        )
        .select("site", "cell")
        .join(sites.withColumnRenamed("site", "near"), "cell")
        .filter(_site_distance_km() <= radius)
    )
    partial_sums = (
        candidate_cells.filter(is_inside)
        .select("site", *hash_cols)
        .union(boundary_pairs.select("site", *hash_cols))
    )
    neighbourhoods = materialize(partial_sums.groupBy("site").agg(*hash_sums))
    representatives = neighbourhoods.groupBy(*hash_cols).agg(F.min("site").alias("hub"))
    mapped_df = lookup_join(
        df, lookup_join(neighbourhoods, representatives, hash_cols), "site"
    )
    return materialize(mapped_df.withColumn("site", F.col("hub")).select(*df.columns))


def find_nearest(
    origins: DataFrame, targets: DataFrame, id_col: str, k: int, radius_km: float
) -> DataFrame:
    """Return the ``k`` nearest targets to each origin site, within the radius.

    Targets are ranked by distance in whole metres, with ties broken by the unique ``id_col``.
    Returns ``(site, rank_no, <id_col>, near, distance_m)``.

    The search radius adapts to target density. Targets are indexed in a multi-resolution grid whose
    cell side halves at each level. If a site's own cell holds at least ``k`` targets, none beyond
    that cell's diagonal can be in the top ``k``. Each site is therefore compared with a few dozen
    candidates, however many lie within the radius.
    """
    max_side_km = radius_km + _KM_PER_METRE
    max_level = max(1, math.floor(math.log2(max_side_km / _MIN_CELL_SIDE_KM)))
    side_km = max_side_km / F.pow(2, F.col("level"))
    grid = _Grid(side_km)

    def index_all_levels(df: DataFrame) -> DataFrame:
        return grid.place(
            df.withColumn("level", F.explode(F.lit(list(range(max_level + 1)))))
        )

    rank_within_site = F.row_number().over(Window.partitionBy("site").orderBy(id_col))
    candidates = index_all_levels(
        targets.select("site", id_col, rank_within_site.alias("_place"))
        .filter(F.col("_place") <= k)
        .drop("_place")
    )
    dense_cells = (
        candidates.groupBy("level", "cell").count().filter(F.col("count") >= k)
    )
    is_dense = F.col("count").isNotNull()
    search_bounds = (
        index_all_levels(origins.select("site").distinct())
        .join(dense_cells, ["level", "cell"], "left")
        .groupBy("site")
        .agg(
            F.greatest(F.max(F.when(is_dense, F.col("level") - 1)), F.lit(0)).alias(
                "level"
            ),
            F.min(F.when(is_dense, side_km * math.sqrt(2) + _KM_PER_METRE)).alias(
                "diagonal"
            ),
        )
    )
    rank_window = Window.partitionBy("site").orderBy("distance_m", id_col)
    return (
        grid.probe(search_bounds, F.least("diagonal", F.lit(max_side_km)))
        .join(candidates.withColumnRenamed("site", "near"), ["level", "cell"])
        .withColumn("distance_m", F.floor(_site_distance_km() * 1000 + 0.5))
        .filter(F.col("distance_m") <= radius_km * 1000)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= k)
        .select("site", "rank_no", id_col, "near", "distance_m")
    )


def explode_to_lattice(
    df: DataFrame, steps_per_degree: int, radius_km: float
) -> DataFrame:
    """Explode each row to every point of a regular lat/lon grid within the radius of its site.

    Adds ``lat_step`` and ``lon_step``, the grid point as ``near``, and ``distance_km``.
    """
    latitude = F.col("site.latitude")
    longitude = F.col("site.longitude")
    lat_delta = radius_km / geo.KM_PER_DEGREE
    lon_delta = geo.longitude_half_width(latitude, F.lit(float(radius_km)))
    max_lon_step = 180 * steps_per_degree

    def explode_steps(low: Column, high: Column) -> Column:
        first = F.floor(low * steps_per_degree)
        last = F.least(F.ceil(high * steps_per_degree), first + 2 * max_lon_step - 1)
        return F.explode(F.sequence(first.cast("int"), last.cast("int")))

    lat_step = F.col("lat_step")
    lon_step = F.col("lon_step")
    return (
        df.withColumn(
            "lat_step", explode_steps(latitude - lat_delta, latitude + lat_delta)
        )
        .filter(F.abs(lat_step) <= 90 * steps_per_degree)
        .withColumn(
            "lon_step", explode_steps(longitude - lon_delta, longitude + lon_delta)
        )
        .withColumn(
            "lon_step",
            F.pmod(lon_step + max_lon_step, F.lit(2 * max_lon_step)) - max_lon_step,
        )
        .withColumn(
            "near",
            geo.make_site(lat_step / steps_per_degree, lon_step / steps_per_degree),
        )
        .withColumn("distance_km", _site_distance_km())
        .filter(F.col("distance_km") <= radius_km)
    )


class PatchGrid:
    """A clustering grid in which all sites in a cell are within ``radius_km`` of each other.

    Rows have a ``site`` and an integer time ``step``; a patch is one cell at one step. Rows in the
    same patch are connected without a distance check, so connected components can be computed over
    patches, and a dense cluster of sites is never expanded into pairs.
    """

    def __init__(self, radius_km: float, step: Column) -> None:
        self.radius_km = float(radius_km)
        self.step = step
        self.grid = _Grid(F.lit(radius_km / math.sqrt(2) / _MARGIN))

    def _number(self, step: Column) -> Column:
        return step * self.grid.size + F.col("cell")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``patch`` ID."""
        return (
            self.grid.place(df)
            .withColumn("patch", self._number(self.step))
            .drop("cell")
        )

    def touching(self, assigned_df: DataFrame, step_offsets: list[int]) -> DataFrame:
        """Pair each row with every ``other`` patch at ``step_offsets`` that has a site in range.

        Pairs of patches in the same step are returned in one direction only. The semi-join stops
        at the first site within the radius.
        """
        probes = (
            self.grid.probe(assigned_df, F.lit(self.radius_km))
            .withColumn("_ahead", F.explode(F.lit(step_offsets)))
            .withColumn("other", self._number(self.step + F.col("_ahead")))
            .filter(F.col("other") > F.col("patch"))
            .drop("cell", "_ahead")
        )
        members = assigned_df.select(
            F.col("patch").alias("_member"), F.col("site").alias("near")
        )
        join_condition = (F.col("other") == F.col("_member")) & (
            _site_distance_km() <= self.radius_km
        )
        return probes.join(members.distinct(), join_condition, "left_semi")

    def cluster(self, df: DataFrame, step_offsets: list[int]) -> DataFrame:
        """Add ``patch`` and ``cluster``, the ID of the row's connected component."""
        assigned_df = self.assign(df)
        edges = self.touching(assigned_df, step_offsets).select(
            F.col("patch").alias("node"), "other"
        )
        components = connected_components(edges).withColumnRenamed("node", "patch")
        return (
            assigned_df.join(components, "patch", "left")
            .withColumn("cluster", F.coalesce("component", "patch"))
            .drop("component")
        )
