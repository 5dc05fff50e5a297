"""Test hand-computed results on synthetic readings, independently of the reference SQL."""

from datetime import date

import pytest

from raintide import schemas
from raintide.analytics import events, planning, rainfall, rescoring, scoring
from raintide.analytics.readings import get_gauge_sites
from raintide.jobs import maintenance
from tests.builders import parse_timestamp, values


def test_extreme_rainfall_is_scored_without_precision_loss_in_later_readings(make):
    rows = [
        ("A", "02:00", 1e30),
        ("A", "08:00", 1e14),
        ("A", "14:00", 0.1),
        ("A", "14:05", 0.2),
    ]
    readings_df = make.deliveries(*rows)
    index_df = scoring.compute_station_index(readings_df, make.gauges("A")).filter(
        "vp IS NOT NULL"
    )
    tide_df = make.tide(("02:00", 1.0), ("08:00", 1.0), ("14:00", 1.0))
    expected = [(2.1, "Baixo"), (7e14, "Alto"), (pytest.approx(7e30), "Alto")]
    for score_fn in (scoring.history_risk, scoring.live_risk):
        assert (
            values(score_fn(index_df, tide_df), "vp", "classificacao_risco") == expected
        )

    expected_total = pytest.approx(1e30)
    assert values(
        rainfall.compute_daily_totals(readings_df), "total_mm", "peak_hour"
    ) == [(expected_total, 2)]
    peaks_df = rainfall.compute_peak_intensities(readings_df, [10])
    assert values(peaks_df, "peak_mm", "peak_end") == [(1e30, parse_timestamp("02:00"))]
    assert values(events.detect_rain_events(readings_df), "total_mm", "half_at") == [
        (expected_total, parse_timestamp("02:00"))
    ]


def test_out_of_range_latitude_wraps_over_pole(make):
    gauges_df = make.records(
        [{"codestacao": "A", "latitude": 95, "longitude": 10}], schemas.GAUGES_SCHEMA
    )
    assert values(get_gauge_sites(gauges_df), "site.*") == [(85, -170)]


def test_alert_is_spurious_only_when_caused_by_faulty_value(make):
    deliveries_df = make.deliveries(
        ("A", "08:55", 20), ("A", "09:00", None), ("B", "09:10", 500)
    )
    tide_df = make.tide(("08:00", 1.0), ("09:00", 1.0))
    spurious_df = rescoring.find_spurious_alerts(
        deliveries_df, make.gauges("A", "B"), tide_df
    )
    assert values(spurious_df, "nomeestacao", "vp", "sound_vp") == [("B", 3500, None)]


def test_late_and_corrected_readings_cause_missed_and_withdrawn_alerts(make):
    late_arrival = {"stored_at": parse_timestamp("09:30")}
    deliveries_df = make.deliveries(
        *[("A", "08:10", 10), ("B", "08:10", 10, late_arrival), ("C", "08:10", 10)],
        *[("C", "08:10", 1, late_arrival), ("D", "08:10", 1)],
    )
    comparison_df = rescoring.compare_provisional_to_final(
        deliveries_df, make.gauges(*"ABCD"), make.tide(("08:00", 1.0))
    )
    assert values(comparison_df, "nomeestacao", "early_vp", "final_vp", "outcome") == [
        ("A", 70, 70, "confirmed"),
        ("B", None, 70, "missed"),
        ("C", 70, 7, "withdrawn"),
        ("D", 7, 7, "quiet"),
    ]


def test_backtest_auc_counts_ties_as_half(make):
    deliveries_df = make.deliveries(*zip("ABCD", ["08:10"] * 4, [3, 2, 2, 1]))
    reports = [
        {"report_id": 1, "reported_at": parse_timestamp("08:59"), "nomeestacao": name}
        for name in "AAB"
    ]
    inputs = make.gauges(*"ABCD"), make.tide(("08:00", 1.0))
    metrics_df = planning.backtest_formulas(
        deliveries_df,
        *inputs,
        make.records(reports, schemas.FLOOD_REPORTS_SCHEMA),
        [2],
        [6],
    )
    assert values(metrics_df) == [(2, 6, 4, 2, 3.5 / 4, pytest.approx((1 + 2 / 3) / 2))]


def test_tide_calendar_scores_historical_rain_against_predicted_tide(make):
    rain_indices = [15, 15, 25, 51, None]
    history_rows = [
        (f"2029-01-0{n}", "08:00:00", "A", vp) for n, vp in enumerate(rain_indices, 1)
    ]
    inputs = (
        make.history(*history_rows),
        make.gauges("A"),
        make.tide(("08:00", 9.0), ("08:30", 2.0)),
    )
    assert values(
        planning.build_tide_calendar(*inputs, date(2029, 12, 31), days=2)
    ) == [
        ("2030-01-01", "08:00:00", "A", 2, 25, 4, 0.5, 0.25, 0, 0.25),
        ("2030-01-02", "08:00:00", "A", None, None, 4, None, None, None, None),
    ]


def test_tide_repair_writes_empty_files_when_no_lines_remain(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in {
        "empty": "",
        "only=markers": "<<<<\n====\n",
        "sound": "a\n",
    }.items():
        (tmp_path / "in" / name).write_text(text)
    maintenance.repair_tide_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    part_files = (tmp_path / "out").glob("*/part-*")
    assert {
        part.parent.name.removeprefix("file_name="): part.read_text()
        for part in part_files
    } == {
        "empty": "",
        "only%3Dmarkers": "",
        "sound": "a\n",
    }
