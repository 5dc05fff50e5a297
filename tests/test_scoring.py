"""Test risk scores and diagrams against hand-computed examples."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from raintide import ScoringRule
from raintide.analytics import diagram, rainfall, scoring
from tests.builders import values


@pytest.fixture
def readings(make):
    return make.deliveries(
        *[("A", "08:00", 1), ("A", "08:40", 2), ("A", "08:50", 3), ("A", "10:40", 1)],
        *[
            ("A", "11:10", 2),
            ("A", "11:50", None),
            ("A", "12:10", 1),
            ("A", "12:50", None),
        ],
        *[("A", "13:30", None), ("B", "23:50", 10), ("B", "2030-01-02 00:00", 1)],
        *[("a", "08:00", 1), ("A ", "08:00", 1), ("Á", "08:00", 1)],
    )


@pytest.fixture
def tide(make):
    return make.tide(
        *[
            ("08:00", 1.25),
            ("09:00", 2.0),
            ("10:00", 5.0),
            ("12:00", -0.1),
            ("13:00", 1.0),
        ],
        *[("23:00", 0.5), ("23:30", 1.5), ("2030-01-02 00:00", 8.0)],
    )


def test_history_scoring(make, readings, tide):
    assert values(
        scoring.compute_flood_risk(readings, make.gauges("A", "B"), tide)
    ) == [
        ("2030-01-01", "08:00:00", "A", 24, 1.25, 30, "Baixo"),
        ("2030-01-01", "09:00:00", "A", None, 2.0, None, None),
        ("2030-01-01", "10:00:00", "A", 10, 5.0, 50, "Moderado"),
        ("2030-01-01", "11:00:00", "A", 15, None, None, None),
        ("2030-01-01", "12:00:00", "A", 9, -0.1, -0.9, "Baixo"),
        ("2030-01-01", "13:00:00", "A", None, 1.0, None, None),
        ("2030-01-01", "23:00:00", "B", 70, 1.5, 105, "Alto"),
        ("2030-01-02", "00:00:00", "B", 7, 8.0, 56, "Moderado Alto"),
    ]


def test_live_scoring_fills_nulls_with_zero_and_keeps_all_tide_rows(
    make, readings, tide
):
    live_df = scoring.live_risk(
        scoring.compute_station_index(readings, make.gauges("A", "B")), tide
    )
    assert values(
        live_df, "hora_ref", "tide_no", "nivel_risco_valor", "classificacao_risco"
    ) == [
        ("00:00:00", 1, 56, "Moderado Alto"),
        ("08:00:00", 1, 30, "Baixo"),
        ("09:00:00", 1, 0, "Baixo"),
        ("10:00:00", 1, 50, "Moderado"),
        ("11:00:00", 1, 0, "Baixo"),
        ("12:00:00", 1, -0.9, "Baixo"),
        ("13:00:00", 1, 0, "Baixo"),
        ("23:00:00", 1, 35, "Moderado"),
        ("23:00:00", 2, 105, "Alto"),
    ]
    points_df = diagram.build_diagram_points(live_df, ["en"]).filter(
        F.col("hora_ref") == "23:00:00"
    )
    assert values(points_df, "step", "am", "colour") == [
        (1, 0.5, "#FFC107"),
        (2, 1.5, "#D32F2F"),
    ]


def test_continuous_index_window_spans_midnight(make, readings):
    assert values(
        scoring.compute_continuous_index(readings, make.gauges("B")), "vp"
    ) == [(17,), (70,)]


def test_rolling_window_excludes_reading_at_lower_bound(make):
    storm_df = make.deliveries(
        *[("A", "13:40", 0.2), ("A", "14:10", 160.9166), ("A", "14:20", 54.1284)],
        *[("A", "15:20", 0), ("A", "16:20", 0)],
    )
    index_rows = values(
        scoring.compute_station_index(storm_df, make.gauges("A")), "hour_no", "vp"
    )
    assert [vp for _, vp in index_rows] == [1.4, 540.0154, 215.245, 0]


def test_gauges_with_same_name_are_summed_without_rounding_error(make):
    same_name_df = make.deliveries(
        ("A", "08:00", 0.1), ("A2", "08:00", 0.2, {"nome": "A"})
    )
    assert values(
        scoring.compute_station_index(same_name_df, make.gauges("A")), "chuva_2h", "vp"
    ) == [(0.3, 2.1)]


def test_custom_scoring_rule_changes_index_and_risk_class(make, readings, tide):
    rule = ScoringRule(timedelta(minutes=30), timedelta(hours=1), 2, (5, 10, 15))
    scored_df = scoring.compute_flood_risk(readings, make.gauges("A"), tide, rule)
    assert values(scored_df)[0] == ("2030-01-01", "08:00:00", "A", 16, 1.25, 20, "Alto")


def test_surface_grid_grows_with_peak_index(make):
    peaks = {"calm": 24.0, "silent": None, "wet": 100.5, "wild": 1000.0}
    history_df = make.history(
        *(("2030-01-01", "08:00:00", name, vp) for name, vp in peaks.items())
    )
    grid_sizes_df = (
        diagram.surface(history_df).groupBy("nomeestacao").agg(F.count("*"), F.max("y"))
    )
    assert values(grid_sizes_df) == [
        ("calm", 11_000, 5),
        ("silent", 11_000, 5),
        ("wet", 12_100, 5),
        ("wild", 120_000, 5),
    ]


def test_antecedent_index_matches_recurrence_over_decades(make):
    rows = [
        ("A", f"{year}-0{1 + year % 9}-01 12:00", 10.0) for year in range(1960, 1990)
    ]
    daily_rows = values(rainfall.compute_antecedent_index(make.deliveries(*rows)))
    expected = 0.0
    for _, _, rain_mm, actual in daily_rows:
        expected = 0.9 * expected + (rain_mm or 0)
        assert actual == pytest.approx(expected, rel=1e-9, abs=0)
    assert len(daily_rows) == (daily_rows[-1][1] - daily_rows[0][1]).days + 1 > 10_000
