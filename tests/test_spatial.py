"""Test spatial operators against a brute-force distance matrix.

The test points cover dense clusters, the poles and the antimeridian.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from raintide.functions import geo
from raintide.operators import spatial
from tests.builders import values

DENSE_CLUSTER_SIZE = 150


def generate_points():
    rng = random.Random(5)

    def sample_around(latitude, longitude, spread, count):
        for _ in range(count):
            wrapped_lon = (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180
            yield latitude + rng.uniform(-spread, spread), wrapped_lon

    dense_cluster = sample_around(0, 0, 0.002, DENSE_CLUSTER_SIZE)
    polar_points = [
        (90 - rng.uniform(0, 0.2), rng.uniform(-180, 180)) for _ in range(40)
    ]
    edge_cases = [(90.0, 0.0), (-90.0, 10.0), (45.0, 45.0), *[(0.1, 0.1)] * 12]
    return [
        *dense_cluster,
        *sample_around(0, 0, 0.25, 100),
        *sample_around(-60, 180, 0.2, 60),
        *polar_points,
        *edge_cases,
    ]


def compute_distance_matrix(origins, targets):
    def to_unit_vectors(coordinates):
        lat, lon = np.radians(coordinates).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    chords = to_unit_vectors(origins)[:, :, None] - to_unit_vectors(targets)[:, None, :]
    return (
        2
        * geo.EARTH_RADIUS_KM
        * np.arcsin(np.minimum(np.linalg.norm(chords, axis=0) / 2, 1))
    )


POINTS = generate_points()
DISTANCE_MATRIX_KM = compute_distance_matrix(POINTS, POINTS)


@pytest.fixture
def points(make):
    df = make.table(
        "id int, a double, b double", [(i, *coords) for i, coords in enumerate(POINTS)]
    )
    return df.select("id", geo.make_site(F.col("a"), F.col("b")).alias("site"))


def find_neighbor_pairs(points_df, radius_km):
    pairs_df = spatial.find_sites_within(points_df, points_df, radius_km).join(
        points_df, "site"
    )
    return values(pairs_df.join(points_df.toDF("other", "near"), "near"), "id", "other")


def test_finds_sites_within_radius(points):
    assert find_neighbor_pairs(points, 10) == list(
        zip(*np.nonzero(DISTANCE_MATRIX_KM <= 10))
    )


def test_merging_dense_sites_preserves_neighbor_pairs(points):
    merged_df = spatial.merge_dense_sites(points, 10)
    assert find_neighbor_pairs(merged_df, 10) == list(
        zip(*np.nonzero(DISTANCE_MATRIX_KM <= 10))
    )
    assert (
        merged_df.filter(F.col("id") < DENSE_CLUSTER_SIZE)
        .select("site")
        .distinct()
        .count()
        < 15
    )


def test_finds_k_nearest_neighbors(points):
    distance_matrix_m = np.floor(DISTANCE_MATRIX_KM * 1000 + 0.5)
    expected = [
        (origin, rank, target, row[target])
        for origin, row in enumerate(distance_matrix_m)
        for rank, target in enumerate(np.argsort(row, kind="stable")[:6], 1)
        if row[target] <= 25_000
    ]
    nearest_df = spatial.find_nearest(
        points, points.toDF("other", "site"), "other", 6, 25
    )
    assert (
        values(nearest_df.join(points, "site"), "id", "rank_no", "other", "distance_m")
        == expected
    )


def test_spatiotemporal_clusters_match_connected_components(points):
    time_steps = np.arange(len(POINTS)) % 4 - 2
    adjacency = (DISTANCE_MATRIX_KM <= 5) & (abs(time_steps[:, None] - time_steps) <= 1)
    component_ids = np.arange(len(POINTS))
    for _ in POINTS:
        component_ids = np.where(adjacency, component_ids, len(POINTS)).min(axis=1)

    clustered_df = spatial.PatchGrid(5, step=F.col("id") % 4 - 2).cluster(
        points, [0, 1]
    )
    clusters = [cluster for _, cluster in values(clustered_df, "id", "cluster")]
    assert [clusters.index(cluster) for cluster in clusters] == component_ids.tolist()


def test_finds_lattice_points_within_radius(points):
    lattice = [(lat, lon) for lat in (-90, -60, 0, 45, 90) for lon in range(-180, 180)]
    expected_pairs = zip(*np.nonzero(compute_distance_matrix(POINTS, lattice) <= 50))
    exploded_df = spatial.explode_to_lattice(points, 1, 50)
    assert values(exploded_df, "id", "lat_step", "lon_step") == [
        (i, *lattice[j]) for i, j in expected_pairs
    ]
