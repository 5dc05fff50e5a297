"""Tests for the models against NumPy, held-out data and synthetic weather with known ground truth."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from raintide import schemas
from raintide.analytics import storms
from raintide.analytics.readings import get_latest_values
from raintide.functions.geo import KM_PER_DEGREE
from raintide.models import classifier, examples, kriging, regimes
from raintide.plans import models, network, tide
from raintide.plans.catalog import load_result_sql
from raintide.sources.tables import TableCatalog
from raintide.storage import materialize
from tests.builders import parse_timestamp, values
from tests.comparison import connect_duckdb


@pytest.fixture
def sample(data_root):
    return data_root / "sf0.01"


HELD_OUT_LABELS = {
    models.risk_nowcast: """
        SELECT a.data, a.hora_ref, nomeestacao, b.nivel_risco_valor > 30 AS label
        FROM risk_history a JOIN risk_history b USING (nomeestacao)
        WHERE CAST(b.data || ' ' || b.hora_ref AS TIMESTAMP)
          = CAST(a.data || ' ' || a.hora_ref AS TIMESTAMP) + INTERVAL 1 HOUR
          AND a.data >= '2024-06-01' AND a.nivel_risco_valor + b.nivel_risco_valor IS NOT NULL
    """,
    models.flood_report_model: """
        SELECT data, hora_ref, h.nomeestacao, count(report_id) > 0
        FROM risk_history h LEFT JOIN flood_reports r ON r.nomeestacao = h.nomeestacao
          AND strftime(reported_at, '%Y-%m-%d %H:00:00') = data || ' ' || hora_ref
        WHERE data >= '2024-06-01' AND vp + am IS NOT NULL
        GROUP BY ALL
    """,
    models.suspect_reading_model: """
        SELECT codestacao, datahora, qualificacao = 2
        FROM (FROM rain_readings QUALIFY seq = max(seq) OVER (PARTITION BY codestacao, datahora))
        WHERE datahora >= '2024-06-03' AND valor <> 0 AND qualificacao IS NOT NULL
    """,
}


@pytest.mark.parametrize("query", HELD_OUT_LABELS, ids=lambda query: query.__name__)
def test_predictions_meet_auc_and_brier_thresholds_on_held_out_days(
    spark, sample, query
):
    rows = values(query(spark, str(sample)))
    expected = sorted(connect_duckdb(sample).sql(HELD_OUT_LABELS[query]).fetchall())
    assert [row[:-1] for row in rows] == expected

    labels, probabilities = (
        np.array([row[index] for row in rows]) for index in (-2, -1)
    )
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert (probabilities[labels][:, None] > probabilities[~labels]).mean() > 0.9
    assert ((probabilities - labels) ** 2).mean() < labels.var()


def test_saved_model_has_no_holdout_leakage_and_scores_new_hours(make, tmp_path):
    def build_history(last_score):
        scores = [hour * 7.0 % 60 for hour in range(24)]
        train_rows = [
            ("2030-01-01", f"{n:02d}:00:00", "A", s, 1.0, s)
            for n, s in enumerate(scores)
        ]
        return make.history(
            *train_rows, ("2030-01-02", "00:00:00", "A", None, None, last_score)
        )

    for name, last_score in [("calm", 0.0), ("stormy", 99.0)]:
        examples_df = examples.build_next_hour_risk_examples(build_history(last_score))
        classifier.backtest(
            examples_df, F.to_date("data"), date(2030, 1, 2), str(tmp_path / name)
        )
    calm_model, stormy_model = (
        classifier.load_model(str(tmp_path / name)) for name in ("calm", "stormy")
    )
    np.testing.assert_allclose(calm_model.coefficients, stormy_model.coefficients)

    ((label, probability),) = values(
        classifier.predict(calm_model, examples_df.where("data = '2030-01-02'")),
        "label",
        "probability",
    )
    assert label is None and 0 <= probability <= 1


def test_empty_training_set_predicts_probability_of_one_half(make, tmp_path):
    examples_df = examples.build_suspect_reading_examples(
        make.deliveries(("A", "08:00", 1, {"qualificacao": 2}))
    )
    result = classifier.backtest(
        examples_df, F.col("datahora"), date(2000, 1, 1), str(tmp_path / "m")
    )
    assert values(result, "probability") == [(0.5,)]


def test_regime_clustering_cost_is_close_to_best_k_means_restart(spark, sample):
    actual = (
        models.gauge_regime_clusters(spark, str(sample))
        .toPandas()
        .sort_values("codestacao")
    )
    hourly = connect_duckdb(sample).sql("""
        SELECT codestacao, hour(datahora) AS hour, sum(valor) AS mm
        FROM (FROM rain_readings QUALIFY seq = max(seq) OVER (PARTITION BY codestacao, datahora))
        WHERE valor > 0 GROUP BY ALL
    """)
    rain = (
        hourly.df()
        .pivot(index="codestacao", columns="hour", values="mm")
        .fillna(0)
        .to_numpy()
    )
    shares = rain / rain.sum(axis=1, keepdims=True)
    cluster_ids = actual.cluster_no.to_numpy()

    def centroid_distances(assignments):
        centroids = np.array(
            [
                shares[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
        return np.linalg.norm(shares[:, None] - centroids, axis=2)

    def k_means_cost(seed):
        initial_centroids = np.random.default_rng(seed).choice(shares, 4, replace=False)
        assignments = np.linalg.norm(
            shares[:, None] - initial_centroids, axis=2
        ).argmin(axis=1)
        for _ in range(30):
            assignments = centroid_distances(assignments).argmin(axis=1)
        return (centroid_distances(assignments).min(axis=1) ** 2).sum()

    assert set(cluster_ids) == {0, 1, 2, 3}
    np.testing.assert_allclose(actual.total_mm, rain.sum(axis=1))
    np.testing.assert_allclose(
        actual.distance, centroid_distances(cluster_ids).min(axis=1), atol=1e-12
    )
    assert (actual.distance**2).sum() <= 1.1 * min(map(k_means_cost, range(100)))


def test_cluster_count_is_limited_by_distinct_diurnal_profiles(make):
    readings_df = make.deliveries(
        ("A", "08:00", 1), ("B", "08:30", 5), ("C", "20:00", 1)
    )
    a, b, c = values(
        regimes.cluster_regimes(readings_df), "codestacao", "cluster_no", "distance"
    )
    assert a[1:] == b[1:] == (1 - c[1], 0)


def build_gauges_at(make, positions_km):
    rows = [
        {
            "codestacao": code,
            "latitude": north / KM_PER_DEGREE,
            "longitude": east / KM_PER_DEGREE,
        }
        for code, (east, north) in positions_km.items()
    ]
    return make.records(rows, schemas.GAUGES_SCHEMA)


def test_kriging_matches_numpy_solution_and_skips_non_reporting_sites(make):
    positions_km = {
        "A": (1, 0),
        "B": (0, 4),
        "C": (-6, -1),
        "Silent": (0.1, 0),
        "Here": (0, 0),
    }
    rain = np.array([8.0, 2.0, 0.0])
    deliveries = [*zip("ABC", ["08:10"] * 3, rain), ("Silent", "09:10", 0.0)]
    gauges_df = build_gauges_at(make, positions_km)
    profiles_df = kriging.site_profiles(make.deliveries(*deliveries), gauges_df)
    target_df = kriging.get_gauge_sites(gauges_df).where("codestacao = 'Here'")
    estimates_df = kriging.krige(
        target_df, profiles_df, kriging.Variogram(nugget=0.2, range_km=5)
    )
    wet, dry = values(estimates_df, "hour_start", "n_sites", "rain_mm", "sd_mm")

    points = np.array(
        [complex(*positions_km[name]) for name in ("A", "B", "C", "Here")]
    )
    distances = abs(points[:, None] - points)
    gamma = np.where(distances > 0, 1 - 0.8 * np.exp(-distances / 5), 0)
    kriging_matrix = np.block([[gamma[:3, :3], np.ones((3, 1))], [np.ones(3), 0]])
    weights = np.linalg.solve(kriging_matrix, [*gamma[:3, 3], 1])
    assert (
        wet[:3] == (parse_timestamp("08:00"), 3, pytest.approx(weights[:3] @ rain))
        and wet[3] > 0
    )
    assert dry[:3] == (parse_timestamp("09:00"), 1, 0) and 0 < dry[3] < wet[3]


def test_kriging_uses_nearest_reporting_sites_and_dry_hour_sd_grows_with_distance(make):
    non_reporting = {f"S{n}": (0, n / 10) for n in range(12)}
    deliveries = [
        ("A", "08:10", 30.0),
        ("A", "10:10", 0.0),
        *((code, "09:10", 1.0) for code in non_reporting),
    ]
    gauges_df = build_gauges_at(make, {"A": (2, 0), **non_reporting})
    profiles_df = kriging.site_profiles(make.deliveries(*deliveries), gauges_df)
    targets_df = kriging.get_gauge_sites(
        build_gauges_at(make, {"near": (0, 0), "far": (12, 0)})
    )
    estimates_df = kriging.krige(targets_df, profiles_df, kriging.Variogram())
    rows = values(
        estimates_df, "hour_start", "site.longitude", "n_sites", "rain_mm", "sd_mm"
    )
    assert [(row[2], round(row[3], 9)) for row in rows[::2]] == [
        (1, 30),
        (10, 1),
        (1, 0),
    ]
    assert 0 < rows[4][4] < rows[5][4]


def test_empirical_variogram_uses_all_pairs_within_max_distance(make):
    positions_km = {f"G{n}": (n / 5, 0) for n in range(40)}
    deliveries_df = make.deliveries(*((code, "08:10", 1.0) for code in positions_km))
    lags_df = kriging.empirical_variogram(
        kriging.site_profiles(deliveries_df, build_gauges_at(make, positions_km))
    )
    assert sum(lag.n_pairs for lag in lags_df.collect()) == 40 * 39 // 2


def test_kriging_beats_baseline_on_held_out_gauges_with_calibrated_uncertainty(
    spark, sample
):
    tables = TableCatalog(spark, str(sample))
    readings_df = get_latest_values(tables["rain_readings"])
    profiles_df = materialize(kriging.site_profiles(readings_df, tables["gauges"]))
    is_held_out = F.pmod(F.hash("site"), F.lit(5)) == 0
    held_out_df = profiles_df.where(is_held_out)
    train_df = profiles_df.where(~is_held_out)
    observed_df = held_out_df.select(
        "site", "local_date", F.posexplode("profile").alias("hour", "mm")
    )

    def compute_errors(variogram):
        estimates_df = kriging.krige(held_out_df, train_df, variogram).withColumns(
            {"local_date": F.to_date("hour_start"), "hour": F.hour("hour_start")}
        )
        joined_df = estimates_df.join(
            observed_df, ["site", "local_date", "hour"]
        ).where("mm + rain_mm > 0")
        return joined_df.select(
            F.abs(F.col("mm") - F.col("rain_mm")).alias("error"), "sd_mm"
        ).toPandas()

    fitted = compute_errors(
        kriging.fit_variogram(kriging.empirical_variogram(train_df).collect())
    )
    mean_baseline = compute_errors(kriging.Variogram(nugget=1))
    assert fitted.error.mean() < 0.9 * mean_baseline.error.mean()
    assert 0.85 < (fitted.error <= 2 * fitted.sd_mm).mean()
    assert (fitted.error <= fitted.sd_mm / 4).mean() < 0.6


def test_kriged_map_has_one_finite_row_per_grid_point_and_hour(spark, awkward_dir):
    cells = models.rain_kriged_map(spark, str(awkward_dir)).toPandas()
    assert (
        len(cells) > 0
        and not cells.duplicated(["hour_start", "lat_step", "lon_step"]).any()
    )
    estimates = cells[["rain_mm", "sd_mm"]].to_numpy()
    assert np.isfinite(estimates).all() and (estimates >= 0).all()


def track_showers(make, *paths):
    """Simulate and track small showers on a 4 km gauge grid, with one path centre per half hour."""
    grid = {f"{x}/{y}": (x, y) for x in range(-40, 81, 4) for y in range(-56, 57, 4)}
    deliveries = {
        (code, f"{parse_timestamp('08:30') + frame * timedelta(minutes=30)}", 5.0)
        for path in paths
        for frame, centre in enumerate(path)
        for code, position in grid.items()
        if math.dist(position, centre) <= 6
    }
    tracks_df = storms.track_storms(
        make.deliveries(*deliveries), build_gauges_at(make, grid)
    )
    return tracks_df.orderBy("frame_start", "cell_id").collect()


def test_storm_tracking_estimates_speed_heading_and_next_gauge(make):
    y_by_speed = {16: -48, 40: 0, 64: 48}
    paths = [
        [(speed // 2 * frame - 32, y) for frame in range(4)]
        for speed, y in y_by_speed.items()
    ]
    cells = track_showers(make, *paths)
    for (speed, y), path in zip(y_by_speed.items(), paths):
        first, *rest = (
            cell for cell in cells if abs(cell.latitude * KM_PER_DEGREE - y) < 1
        )
        assert (first.frame_start, first.origin, first.speed_kmh) == (
            parse_timestamp("08:00"),
            "new",
            None,
        )
        assert {(cell.track_id, cell.origin) for cell in rest} == {
            (first.cell_id, "continued")
        }
        for (x, _), cell in zip(path[1:], rest, strict=True):
            assert (cell.speed_kmh, cell.heading_deg) == pytest.approx(
                (speed, 90), abs=0.01
            )
            assert cell.next_gauge == f"{x + 8}/{y}" and cell.n_gauges_ahead > 10


def test_crossing_storms_merge_then_split(make):
    northward = [(0, y) for y in (-16, -4, 4, 16)]
    cells = track_showers(make, northward, northward[::-1])
    origins = [cell.origin for cell in cells]
    assert origins == ["new", "new", "merged", "continued", "split", "split"]
    assert len({cell.track_id for cell in cells}) == 3
    assert cells[4].parent_cell == cells[5].parent_cell == cells[3].cell_id


def test_each_track_has_one_cell_per_consecutive_frame(spark, awkward_dir):
    cells = network.storm_motion_tracks(spark, str(awkward_dir)).toPandas()
    intervals = (
        cells.sort_values("frame_start").groupby("track_id").frame_start.diff().dropna()
    )
    assert cells.cell_id.is_unique and set(intervals) == {timedelta(minutes=30)}
    assert cells.speed_kmh.max() < 100
