"""Storm detection and tracking by spatiotemporal clustering of heavy rain at gauges."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintide.analytics.readings import (
    get_gauge_sites,
    aggregate_hourly_rain,
    get_valid_rain,
)
from raintide.functions import clock, geo
from raintide.functions.rain import as_mm, exact_sum, total_mm
from raintide.operators import spatial
from raintide.operators.graph import connected_components
from raintide.operators.workload import repartition_for_fan_out, with_columns_once
from raintide.storage import materialize

HEAVY_HOUR_MM = 5
STORM_LINK_KM = 10

# Two cells count as the same cell if their edge has at least this share of each one's edge weight.
_SAME_CELL_MIN_SHARE = 0.75

# Cap contact weights so that a faulty gauge cannot overflow their sum, which is a long.
_MAX_CONTACT_STRENGTH = 1e9


@dataclass(frozen=True)
class TrackingConfig:
    """Parameters for detecting and tracking rain cells.

    A cell is a cluster of gauges, linked within ``link_km``, with at least ``frame_mm`` in one
    ``frame``. Its velocity is averaged over its track's last ``smoothing_frames`` steps and
    extrapolated by ``lead``. A cell that no longer touches its previous position is still tracked
    if the implied speed is at most ``highest_speed_kmh``.
    """

    frame: timedelta = timedelta(minutes=30)
    frame_mm: float = 2.0
    link_km: float = STORM_LINK_KM
    smoothing_frames: int = 4
    lead: timedelta = timedelta(hours=1)
    highest_speed_kmh: float = 70.0


def cluster_storms(
    readings: DataFrame,
    gauges: DataFrame,
    heavy_mm: float = HEAVY_HOUR_MM,
    link_km: float = STORM_LINK_KM,
) -> DataFrame:
    """Cluster nearby heavy-rain gauge-hours in the same or adjacent hours; one row per storm."""
    heavy_hours = materialize(
        aggregate_hourly_rain(readings)
        .filter(as_mm("mm") >= heavy_mm)
        .join(get_gauge_sites(gauges), "codestacao")
        .drop("n_readings")
    )
    # Aggregate per storm and gauge first to count distinct gauges without collecting them.
    return (
        spatial.PatchGrid(link_km, step=F.col("hour_no"))
        .cluster(heavy_hours, [0, 1])
        .groupBy("cluster", "codestacao")
        .agg(
            F.min("hour_no").alias("first"),
            F.max("hour_no").alias("last"),
            F.count("*").alias("hours"),
            exact_sum("mm").alias("total"),
            F.max(as_mm("mm")).alias("peak"),
        )
        .groupBy("cluster")
        .agg(
            clock.hour_start(F.min("first")).alias("first_hour"),
            F.min(F.struct("first", "codestacao"))["codestacao"].alias("first_gauge"),
            clock.hour_start(F.max("last")).alias("last_hour"),
            F.sum("hours").alias("n_cells"),
            F.count("*").alias("n_gauges"),
            total_mm("total").alias("total_mm"),
            F.max("peak").alias("peak_mm"),
        )
        .drop("cluster")
    )


def track_storms(
    readings: DataFrame, gauges: DataFrame, config: TrackingConfig = TrackingConfig()
) -> DataFrame:
    """Return one row per rain cell and frame with its track, origin, velocity and next gauge.

    Cells in consecutive frames share an edge if they touch or, failing that, if they are mutual
    nearest neighbours within range. A track follows the edges that are the strongest for both
    cells, so at a split or merge the dominant cell keeps the track and the others start or end one.
    ``origin`` is ``new``, ``continued``, ``split`` or ``merged``, and ``parent_cell`` is the
    strongest predecessor. ``heading_deg`` is clockwise from north. ``n_gauges_ahead`` counts the
    gauges in the cell's projected path that it has not yet reached, and ``next_gauge`` is the one
    it will reach first.
    """
    gauge_sites = get_gauge_sites(gauges)
    grid = spatial.PatchGrid(config.link_km, step=F.col("frame"))
    members = materialize(
        grid.cluster(_aggregate_wet_frames(readings, gauge_sites, config), [0])
    )
    cells = materialize(
        members.groupBy("cluster", "frame").agg(
            geo.weighted_centroid(F.col("site"), F.col("mm")).alias("centre"),
            F.count("*").alias("n_gauges"),
            F.max("mm").alias("peak_mm"),
        )
    )
    contact_edges = materialize(_build_contact_edges(members, grid))
    lineage = materialize(
        _resolve_lineage(
            contact_edges.union(_build_proximity_edges(cells, contact_edges, config))
        )
    )
    tracks = connected_components(
        lineage.filter("keeps_track").select(
            F.col("cluster").alias("node"), F.col("parent_cell").alias("other")
        )
    )
    tracked_cells = (
        cells.join(lineage, "cluster", "left")
        .join(tracks.withColumnRenamed("node", "cluster"), "cluster", "left")
        .withColumn("track_id", F.coalesce("component", "cluster"))
    )
    cell_motion = materialize(_with_velocity(tracked_cells, config))
    east = F.col("east_kmh")
    north = F.col("north_kmh")
    speed = F.hypot(east, north)
    heading = F.when(speed > 0, F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0)))
    return cell_motion.join(
        _find_gauges_in_path(cell_motion, members, gauge_sites, config),
        "cluster",
        "left",
    ).select(
        "track_id",
        F.col("cluster").alias("cell_id"),
        clock.slot_start(F.col("frame"), config.frame).alias("frame_start"),
        F.coalesce("origin", F.lit("new")).alias("origin"),
        "parent_cell",
        *("centre.latitude", "centre.longitude", "n_gauges", "peak_mm"),
        speed.alias("speed_kmh"),
        heading.alias("heading_deg"),
        F.coalesce("n_gauges_ahead", F.lit(0)).alias("n_gauges_ahead"),
        "next_gauge",
    )


def _aggregate_wet_frames(
    readings: DataFrame, gauge_sites: DataFrame, config: TrackingConfig
) -> DataFrame:
    # A reading covers the preceding interval, so one on a frame boundary goes in the earlier frame.
    adjusted_time = F.col("datahora") - timedelta(microseconds=1)
    return materialize(
        get_valid_rain(readings)
        .filter(as_mm("mm") > 0)
        .groupBy(
            "codestacao", clock.slot_number(adjusted_time, config.frame).alias("frame")
        )
        .agg(total_mm("mm").alias("mm"))
        .filter(F.col("mm") >= config.frame_mm)
        .join(gauge_sites, "codestacao")
    )


def _build_contact_edges(members: DataFrame, grid: spatial.PatchGrid) -> DataFrame:
    """Build ``(parent, child, strength)`` edges, weighting each contact by rain on both sides."""
    child_patches = members.groupBy(
        F.col("patch").alias("other"), F.col("cluster").alias("child")
    ).agg(F.max("mm").alias("child_mm"))
    contact_weight = F.ceil(
        F.least(F.col("mm") * F.col("child_mm"), F.lit(_MAX_CONTACT_STRENGTH))
    )
    return (
        grid.touching(members, [1])
        .join(child_patches, "other")
        .groupBy(F.col("cluster").alias("parent"), "child")
        .agg(F.sum(contact_weight).alias("strength"))
    )


def _build_proximity_edges(
    cells: DataFrame, contact_edges: DataFrame, config: TrackingConfig
) -> DataFrame:
    """Match cells with no outgoing contact edge to mutually nearest cells with no incoming one."""
    unmatched_parents = cells.select(
        F.col("cluster").alias("parent"), (F.col("frame") + 1).alias("frame"), "centre"
    ).join(contact_edges, "parent", "left_anti")
    unmatched_children = cells.withColumnRenamed("cluster", "child").join(
        contact_edges, "child", "left_anti"
    )
    unmatched_parents, unmatched_children = (
        df.withColumnRenamed("centre", "site")
        for df in (unmatched_parents, unmatched_children)
    )

    def is_nearest(partition_col: str, candidate_col: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(partition_col).orderBy("distance_km", candidate_col)
            )
            == 1
        )

    max_distance_km = config.highest_speed_kmh * (config.frame / clock.HOUR)
    return (
        spatial.find_sites_within(
            unmatched_parents, unmatched_children, max_distance_km, by=["frame"]
        )
        .join(unmatched_parents, ["frame", "site"])
        .join(unmatched_children.withColumnRenamed("site", "near"), ["frame", "near"])
        .withColumn(
            "mutual", is_nearest("parent", "child") & is_nearest("child", "parent")
        )
        .filter("mutual")
        .select("parent", "child", F.lit(1).alias("strength"))
    )


def _resolve_lineage(edges: DataFrame) -> DataFrame:
    """For each cell with a predecessor, find its origin, parent and whether it keeps the track."""

    def pick_strongest(col_name: str) -> Column:
        return F.max(F.struct("strength", col_name))[col_name]

    max_edge_share = F.max("strength") / F.sum("strength")
    parents = edges.groupBy(F.col("parent").alias("parent_cell")).agg(
        F.count("*").alias("n_children"),
        pick_strongest("child").alias("heir"),
        max_edge_share.alias("share_passed_on"),
    )
    children = edges.groupBy(F.col("child").alias("cluster")).agg(
        F.count("*").alias("n_parents"),
        pick_strongest("parent").alias("parent_cell"),
        max_edge_share.alias("share_inherited"),
    )
    origin = F.when(F.col("n_parents") > 1, "merged").when(
        F.col("n_children") > 1, "split"
    )
    return children.join(parents, "parent_cell").select(
        "cluster",
        "parent_cell",
        origin.otherwise("continued").alias("origin"),
        (F.col("heir") == F.col("cluster")).alias("keeps_track"),
        F.least("share_passed_on", "share_inherited").alias("sameness"),
    )


def _with_velocity(cells: DataFrame, config: TrackingConfig) -> DataFrame:
    """Add smoothed velocity, excluding steps where a major split or merge shifts the centroid."""
    track_window = Window.partitionBy("track_id").orderBy("frame")
    smoothing_window = track_window.rowsBetween(
        1 - config.smoothing_frames, Window.currentRow
    )
    frames_per_hour = clock.HOUR / config.frame
    previous_centre = F.when(
        F.col("sameness") >= _SAME_CELL_MIN_SHARE, F.lag("centre").over(track_window)
    )
    displacements = zip(
        ("east_kmh", "north_kmh"), geo.offset_km(F.col("before"), F.col("centre"))
    )
    return (
        cells.withColumn("before", previous_centre)
        .withColumns(
            {
                name: F.round(F.avg(km).over(smoothing_window) * frames_per_hour, 6)
                for name, km in displacements
            }
        )
        .drop("before")
    )


def _find_gauges_in_path(
    cell_motion: DataFrame,
    members: DataFrame,
    gauge_sites: DataFrame,
    config: TrackingConfig,
) -> DataFrame:
    """Find gauges in the ``link_km``-wide corridors projected ahead of each cell's wet gauges."""
    width_km = config.link_km
    east = F.col("east")
    north = F.col("north")
    speed = F.hypot("east_kmh", "north_kmh")
    trajectories = cell_motion.filter(speed > 0).select(
        "cluster",
        "centre",
        (F.col("east_kmh") / speed).alias("east"),
        (F.col("north_kmh") / speed).alias("north"),
        (speed * (config.lead / clock.HOUR)).alias("path_km"),
    )
    wet_sites = members.select("cluster", F.col("site").alias("wet")).distinct()
    waypoint_km = F.col("step") * width_km
    waypoints = (
        repartition_for_fan_out(wet_sites, "cluster")
        .join(trajectories, "cluster")
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.ceil(F.col("path_km") / width_km)))
        )
        .withColumn(
            "site",
            geo.translate_site(F.col("wet"), east * waypoint_km, north * waypoint_km),
        )
    )
    candidates = spatial.with_sites_within(
        waypoints, gauge_sites, width_km / math.sqrt(2)
    )
    offset = geo.offset_km(F.col("wet"), F.col("near"))
    to_east = F.col("to_east")
    to_north = F.col("to_north")
    along_track = to_east * east + to_north * north
    cross_track = to_east * north - to_north * east

    def distance_km_from(site_col: str) -> Column:
        return F.round(geo.distance_km(F.col(site_col), F.col("near")), 2)

    gauges_per_site = gauge_sites.groupBy(F.col("site").alias("near")).agg(
        F.count("*").alias("gauges"), F.min("codestacao").alias("codestacao")
    )
    next_gauge = F.min(F.struct("to_go_km", distance_km_from("centre"), "codestacao"))[
        "codestacao"
    ]
    return (
        with_columns_once(candidates, to_east=offset[0], to_north=offset[1])
        .filter(
            (F.round(along_track, 2) > 0)
            & (along_track <= F.col("path_km"))
            & (F.abs(cross_track) <= width_km / 2)
        )
        .groupBy("cluster", "centre", "near")
        .agg(F.min(distance_km_from("wet")).alias("to_go_km"))
        .join(
            wet_sites.withColumnRenamed("wet", "near"), ["cluster", "near"], "left_anti"
        )
        .join(gauges_per_site, "near")
        .groupBy("cluster")
        .agg(F.sum("gauges").alias("n_gauges_ahead"), next_gauge.alias("next_gauge"))
    )
