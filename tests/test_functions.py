"""Column expressions, against hand-worked values and Python's own results."""

import csv
import math
import random
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from raintide import ScoringRule
from raintide.functions import clock, geo, labels, parsing, risk
from raintide.functions.names import folded_name
from tests.builders import parse_timestamp


@pytest.fixture
def apply(make):
    """Evaluates a column function on a list of values of one type."""

    def evaluate(function, kind, inputs):
        rows = make.table(f"place int, value {kind}", enumerate(inputs))
        results = rows.select("place", function(F.col("value"))).collect()
        return [result for _, result in sorted(results)]

    return evaluate


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parsing.parse_time,
            {
                "2024-02-29 23:59:59": parse_timestamp("2024-02-29 23:59:59"),
                "2024-03-10 02:30:00.1234567": parse_timestamp(
                    "2024-03-10 02:30:00.123456"
                ),
                "2023-02-29 00:00:00": None,
                "2024-01-01 24:00:00": None,
                "2024-01-01 00:00:60": None,
                "2024-01-01T00:00:00": None,
                "2024-01-01 00:00:00Z": None,
                "2024-01-01 00:00:00\n": None,
                "0000-01-01 00:00:00": None,
                "2024-01-01": None,
            },
        ),
        (
            parsing.parse_leading_time,
            {"2030-01-01 08:00:00;1,2": parse_timestamp("08:00"), ";08:00": None},
        ),
        (
            parsing.parse_number,
            {"-1.5": -1.5, ".5": 0.5, "2.": 2.0, "1e-05": 1e-5}
            | dict.fromkeys(["NaN", "inf", "1e999", "1d", "1,5", " 1", "", "."]),
        ),
        (
            parsing.parse_integer,
            {"0004": 4, "4.0": 4, "4.5": None, "99999999999": None},
        ),
        (
            parsing.parse_decimal_comma,
            {"1,25": 1.25, "-0.1": -0.1, "1,2 m": None, "1,2,3": None},
        ),
        (
            parsing.first_date,
            {
                "a_2024-06-14_b_2024-06-16.csv": date(2024, 6, 14),
                "a_2024-02-30_b_2024-06-16.csv": None,
                "antigo.csv": None,
            },
        ),
        (labels.class_colour, {"Alto": "#D32F2F", "alto": "black", None: "black"}),
        (
            folded_name,
            {
                " TORREÃO ": "torreao",
                "Torrea\N{COMBINING TILDE}o": "torreao",
                "\tA": "\ta",
            }
            | {None: None},
        ),
    ],
)
def test_text_functions(apply, function, cases):
    assert dict(zip(cases, apply(function, "string", cases))) == cases


def test_a_required_time_may_be_missing_but_not_malformed(apply):
    assert apply(parsing.require_time, "string", [None]) == [None]
    with pytest.raises(PySparkException, match="not a valid time: soon"):
        apply(parsing.require_time, "string", ["soon"])


@pytest.mark.parametrize("separator", [",", ";"])
def test_fields_split_as_the_csv_module_splits_them(apply, separator):
    rng = random.Random(0)
    pieces = ["", "a", " b ", '"c,d;e"', '""', '"say ""hi"""', 'mid"quote', "é\\"]
    lines = [
        separator.join(rng.choices(pieces, k=rng.randint(2, 6))) for _ in range(300)
    ]
    lines += [
        '"' + 'x""' * 20_000 + '"' + separator,
        f'a{separator}"never{separator}closed',
    ]

    expected = [next(csv.reader([line], delimiter=separator)) for line in lines]
    assert (
        apply(lambda line: parsing.split_fields(line, separator), "string", lines)
        == expected
    )


def test_scores_and_classes_at_the_limits(apply):
    def outcomes(product):
        stored = risk.history_score(product, F.lit(1.0))
        live = risk.live_score(product, F.lit(1.0))
        return F.struct(stored, risk.risk_class(stored), risk.risk_class(live))

    cases = {
        0.125: (0.12, "Baixo", "Baixo"),
        1.015: (1.01, "Baixo", "Baixo"),
        30.0: (30.0, "Baixo", "Baixo"),
        30.005: (30.0, "Baixo", "Moderado"),
        50.005: (50.0, "Moderado", "Moderado Alto"),
        100.005: (100.0, "Moderado Alto", "Alto"),
        100.01: (100.01, "Alto", "Alto"),
        None: (None, None, "Baixo"),
    }
    assert apply(outcomes, "double", cases) == list(cases.values())


def test_a_dry_hour_at_negative_tide_scores_plain_zero(apply):
    (score,) = apply(lambda vp: risk.history_score(vp, F.lit(-0.1)), "double", [0.0])
    assert str(score) == "0.0"


@pytest.mark.parametrize(
    "wrong",
    [
        {"class_limits": (50, 30, 100)},
        {"class_limits": (30,)},
        {"long_span": timedelta(minutes=5)},
    ],
)
def test_an_inconsistent_rule_is_refused(wrong):
    with pytest.raises(ValueError):
        ScoringRule(**wrong)


def test_label_numbers_round_as_python_does(apply):
    numbers = [step / 1000 for step in range(-500, 5000, 5)] + [-0.0, 1234567.125, 1e-9]
    expected = [f"{number:.2f}" for number in numbers]
    assert apply(labels.two_decimals, "double", [*numbers, None]) == [*expected, "nan"]


def test_a_title_shows_an_unreadable_date_as_it_is(apply):
    def title(day):
        return labels.diagram_title(day, F.lit("Ponte"), labels.CAPTIONS["pt"])

    assert apply(title, "string", ["2030-01-02", "ontem"]) == [
        "Diagrama de Risco: Ponte - 02/01/2030",
        "Diagrama de Risco: Ponte - ontem",
    ]


def test_wall_clock_arithmetic_ignores_the_session_zone(apply):
    def readings(time):
        hour = clock.hour_number(time)
        later = clock.hour_start(clock.ceil_hour_number(time))
        return F.struct(
            clock.epoch_micros(time),
            clock.hour_start(hour),
            later,
            *clock.hour_labels(hour),
        )

    times = [
        parse_timestamp("2024-03-10 02:00:00"),
        parse_timestamp("1969-12-31 23:59:59.999999"),
    ]
    assert apply(readings, "timestamp_ntz", times) == [
        (1710036000000000, times[0], times[0], "2024-03-10", "02:00:00"),
        (
            -1,
            parse_timestamp("1969-12-31 23:00"),
            parse_timestamp("1970-01-01 00:00"),
            "1969-12-31",
            "23:00:00",
        ),
    ]
    assert apply(
        clock.to_local, "timestamp_ntz", [parse_timestamp("2030-01-02 02:40")]
    ) == [parse_timestamp("23:40")]


def test_slots_are_exact_where_doubles_are_not(apply):
    def slot_start(time):
        return clock.slot_start(clock.slot_number(time, clock.HOUR), clock.HOUR)

    times = [
        parse_timestamp("2400-12-31 23:59:59.999999"),
        parse_timestamp("1500-12-31 23:59:59.999999"),
    ]
    expected = [
        parse_timestamp("2400-12-31 23:00"),
        parse_timestamp("1500-12-31 23:00"),
    ]
    assert apply(slot_start, "timestamp_ntz", times) == expected


def test_distances_across_the_date_line_and_to_the_antipode(apply):
    def from_date_line(longitude):
        return geo.distance_km(
            geo.make_site(F.lit(0.0), F.lit(179.5)),
            geo.make_site(F.lit(0.0), longitude),
        )

    expected = [geo.KM_PER_DEGREE, math.pi * geo.EARTH_RADIUS_KM]
    assert apply(from_date_line, "double", [-179.5, -0.5]) == pytest.approx(expected)
