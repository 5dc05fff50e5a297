"""Test reports and models against hand-computed synthetic examples, independently of the reference SQL."""

import math
from datetime import date, timedelta

import pytest

from raintide import schemas
from raintide.analytics import floods, network, tides
from raintide.models import escalation, extremes
from raintide.sources.tide import load_tolerant
from tests.builders import parse_timestamp, values

KM_PER_DEGREE = math.radians(6371)


def build_tide_csv(*lines: str) -> str:
    """Build tide CSV text, prefixing time/height lines (those starting with a digit) with 2030-01-01."""
    dated_lines = (
        f"2030-01-01 {line}" if line[0].isdigit() else line for line in lines
    )
    return "\n".join(["Hora_Exata;Altura_m", *dated_lines])


def build_equator_gauges(make, **offsets_km: float | None):
    records = [
        {
            "codestacao": code,
            "nome": code,
            "latitude": 0,
            "longitude": km and km / KM_PER_DEGREE,
        }
        for code, km in offsets_km.items()
    ]
    return make.records(records, schemas.GAUGES_SCHEMA)


def test_merge_conflict_sides_are_compared_by_hour(make):
    ours = ["01:00:00;9", "01:30:00;1,5", "02:00:00;2", "03:00:00;3", "05:00:00;junk"]
    theirs = ["01:00:00;1.5", "02:00:00;2,1", "04:00:00;4", "05:00:00;"]
    incomplete_conflict = ["<<<<<<<", "06:00:00;6", ">>>>>>>"]
    text = build_tide_csv(
        "00:00:00;0",
        "<<<<<<<",
        *ours,
        "=======",
        *theirs,
        ">>>>>>>",
        *incomplete_conflict,
    )
    assert values(tides.conflicts(make.files({"a": text})).drop("file_name")) == [
        (3, parse_timestamp("01:00"), 1.5, 1.5, "same"),
        (3, parse_timestamp("02:00"), 2, 2.1, "different"),
        (3, parse_timestamp("03:00"), 3, None, "ours_only"),
        (3, parse_timestamp("04:00"), None, 4, "theirs_only"),
        (3, parse_timestamp("05:00"), None, None, "same"),
    ]


def test_adjacent_missing_hours_and_unparseable_heights_form_one_gap(make):
    text = build_tide_csv(
        *["00:00:00;1", "02:00:00;1", "02:30:00;junk"],
        *["04:00:00;", "04:00:00;1", "05:00:00;"],
    )
    files_df = make.files(
        {"a": text, "full": build_tide_csv("00:00:00;1", "01:00:00;1"), "none": ""}
    )
    assert values(tides.find_coverage_gaps(load_tolerant(files_df))) == [
        ("a", parse_timestamp("01:00"), parse_timestamp("03:00"), 3, 2),
        ("a", parse_timestamp("05:00"), parse_timestamp("05:00"), 1, 0),
    ]


def test_lead_time_starts_at_end_of_warning_hour_with_six_hour_lookback(make):
    scores = {"02": 90, "03": 31, "08": 30, "10": 5, "11": None, "12": 99}
    history_rows = [
        ("2030-01-01", f"{hour}:00:00", "A", 1, 1, score)
        for hour, score in scores.items()
    ]
    report_rows = [
        (1, "12:00", "A"),
        (1, "12:00", "A"),
        (2, "10:00", "A"),
        (3, "12:00", "B"),
    ]
    reports = [
        {
            "report_id": report_id,
            "reported_at": parse_timestamp(time),
            "nomeestacao": name,
        }
        for report_id, time, name in [*report_rows, (4, "12:00", None)]
    ]
    lead_times_df = floods.compute_lead_times(
        make.records(reports, schemas.FLOOD_REPORTS_SCHEMA), make.history(*history_rows)
    )
    assert values(lead_times_df.drop("nomeestacao", "reported_at")) == [
        (1, parse_timestamp("11:00"), 5, None, None),
        (2, parse_timestamp("09:00"), 30, parse_timestamp("04:00"), 6 * 3600),
        (3, None, None, None, None),
    ]


def test_gauge_outliers_are_flagged_against_neighbor_median(make):
    gauges_df = build_equator_gauges(make, A=0, B=1, C=2, D=3, E=4, F=50, G=None)
    rain_by_gauge = {"A": 0.5, "B": 10, "C": 12, "D": 20, "E": 111, "F": 500, "G": 500}
    readings_df = make.deliveries(
        *[(code, "08:00", mm) for code, mm in rain_by_gauge.items()]
    )
    comparison_df = network.compare_with_neighbours(
        readings_df.union(make.deliveries(("A", "09:00", -1))), gauges_df
    )
    assert values(comparison_df.drop("local_date")) == [
        ("A", 0.5, 4, 16, "too_dry"),
        ("B", 10, 4, 16, "ok"),
        ("C", 12, 4, 15, "ok"),
        ("D", 20, 4, 11, "ok"),
        ("E", 111, 4, 11, "too_wet"),
    ]


def test_gap_filling_propagates_estimates_one_hop_per_iteration(make):
    gauges_df = build_equator_gauges(make, A=0, B=1, C=4, D=8, E=12, F=30, G=None)
    readings_df = make.deliveries(
        ("A", "08:00", 2), ("B", "08:00", 6), ("C", "08:00", None)
    )
    assert values(
        network.fill_daily_gaps(readings_df, gauges_df).drop("local_date")
    ) == [
        *[("A", 2, 0), ("B", 6, 0), ("C", 4, 1), ("D", 4, 2), ("E", 4, 3)],
        *[("F", None, None), ("G", None, None)],
    ]


def test_return_levels_satisfy_gumbel_likelihood_equations_for_weekly_maxima(make):
    maxima = [12, 30, 18, 55, 22, 9, 41, 27, 16, 80]
    mondays = [date(2030, 1, 7) + timedelta(weeks=week) for week in range(10)]
    rows = [("A", f"{day} 08:00", mm) for day, mm in zip(mondays, maxima)]
    rows += [("A", f"{day + timedelta(days=6)} 08:00", 5) for day in mondays]
    rows += [("even", f"{day} 08:00", 7) for day in mondays]
    rows += [("short", f"{day} 08:00", mm) for day, mm in zip(mondays[1:], maxima)]
    gauge_records = [
        {"codestacao": n, "nome": n, "uf": "PE", "cidade": n}
        for n in ("A", "even", "short")
    ]
    levels_df = extremes.return_levels(
        make.deliveries(*rows), make.records(gauge_records, schemas.GAUGES_SCHEMA)
    )

    ((_, city, count, location, scale, one_year_level),) = values(levels_df)
    reduced_variates = [(mm - location) / scale for mm in maxima]
    assert (city, count) == ("A", 10)
    assert sum(math.exp(-z) for z in reduced_variates) == pytest.approx(10)
    assert sum(z * (1 - math.exp(-z)) for z in reduced_variates) == pytest.approx(10)
    assert math.exp(-math.exp((location - one_year_level) / scale)) == pytest.approx(
        51 / 52
    )


def test_escalation_outlook_uses_only_transitions_between_consecutive_hours(make):
    class_by_hour = {
        0: "Baixo",
        1: "Baixo",
        2: "Moderado",
        3: "Alto",
        4: None,
        5: "Baixo",
        7: "Alto",
    }
    history_rows = [
        ("2030-01-01", f"0{hour}:00:00", "A", 1, 1, 1, name)
        for hour, name in class_by_hour.items()
    ]
    history_rows += [("2030-01-01", "23:00:00", "B", 1, 1, 1, "Baixo")]
    history_rows += [("2030-01-02", "00:00:00", "B", 1, 1, 1, "Moderado")]
    horizons = range(1, 25)
    assert values(escalation.escalation_outlook(make.history(*history_rows))) == [
        *[("A", "Baixo", n, pytest.approx(1 - 0.5 ** (n - 1))) for n in horizons],
        *[("A", "Moderado", n, 1) for n in horizons],
        *[("B", "Baixo", n, 0) for n in horizons],
    ]
