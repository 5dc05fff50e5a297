"""Test parsing of synthetic feed responses, tide files and archive files, most deliberately malformed."""

import json
from datetime import date

import pytest

from raintide.analytics import feed_audit, tides
from raintide.sources import archive, feed, tide
from raintide.sources.text_files import read_text_files
from tests.builders import parse_timestamp, values

SAMPLE_READING = {
    "codestacao": "A",
    "datahora": "2030-01-02 02:40:00.9",
    "qualificacao": "0004",
}

MERGE_CONFLICT_TIDE_LINES = [
    "<<<<<<< ours",
    "Hora_Exata;Altura_m",
    "2030-01-01 08:00:00;1,25",
    "=======",
    "Hora_Exata;Altura_m",
    "2030-01-01 08:00:00;1,30",
    ">>>>>>> theirs",
    "",
    "2030-01-01 09:30:00;2.0",
    "2030-01-01 10:00:00;junk",
    "not a time;1,0",
]


def test_classifies_responses_by_body(make):
    cases = {
        json.dumps([SAMPLE_READING, SAMPLE_READING]): ("readings", 2),
        json.dumps(SAMPLE_READING, indent=2): ("readings", 1),
        '[1, "two", null]': ("readings", 3),
        '{"Info": "Nenhum resultado foi encontrado."}': ("no_result", 0),
        '{"Info": {"code": 7}}': ("notice", 0),
        "\n[ ]": ("empty", 0),
        "{ }": ("empty", 0),
    }
    malformed_bodies = [
        None,
        "",
        "<html>",
        "7",
        "[{}",
        "[{}] x",
        "[{}]]",
        "{},{}",
        "[1,]",
        '{"a": NaN}',
    ]
    cases |= dict.fromkeys(
        [*malformed_bodies, "[1],null]", "[1],[2]", "{'a': 1}"], ("unparseable", 0)
    )
    outcomes = values(
        feed_audit.classify_responses(make.responses(*cases)),
        "seq",
        "outcome",
        "n_items",
    )
    assert {body: outcome[1:] for body, outcome in zip(cases, outcomes)} == cases


@pytest.mark.parametrize("status", [None, 400])
def test_failed_response_yields_no_readings(make, status):
    assert feed.extract_readings(
        make.responses(json.dumps(SAMPLE_READING), status=status)
    ).isEmpty()


def test_invalid_fields_are_nulled_and_invalid_elements_dropped(make):
    bad_latitude = {**SAMPLE_READING, "latitude": [1], "valor": "0.2"}
    bad_timestamp = {**SAMPLE_READING, "datahora": "?"}
    body = json.dumps([5, bad_latitude, bad_timestamp, json.dumps(SAMPLE_READING)])
    readings_df = feed.extract_readings(make.responses(body))
    assert values(
        readings_df, "item_no", "datahora", "qualificacao", "latitude", "valor"
    ) == [(2, parse_timestamp("23:40"), 4, None, 0.2)]


def test_tolerant_reader_keeps_both_sides_of_merge_conflict(make):
    files_df = make.files({"mare.csv": "\r\n".join(MERGE_CONFLICT_TIDE_LINES)})
    heights_df = tide.add_hour_keys(tide.load_tolerant(files_df))
    assert values(heights_df, "line_no", "hora_ref", "am") == [
        (3, "08:00:00", 1.25),
        (6, "08:00:00", 1.3),
        (9, "09:00:00", 2.0),
        (10, "10:00:00", None),
    ]
    assert values(tides.conflicts(files_df)) == [
        ("mare.csv", 1, parse_timestamp("08:00"), 1.25, 1.3, "different")
    ]


def test_strict_reader_reports_first_error_per_rejected_file(make):
    valid_csv = "Hora_Exata;Altura_m\n2030-01-01 08:00:00;1,25\n"
    files_df = make.files(
        {
            "conflict": "\n".join(MERGE_CONFLICT_TIDE_LINES),
            "empty": "",
            "good": valid_csv,
            "height": valid_csv + "2030-01-01 09:00:00;high\nlater;1",
            "long": valid_csv + "2030-01-01 09:00:00;1;2",
            "time": valid_csv + "\nsoon;1",
        }
    )
    assert values(tide.load_strict(files_df)) == [
        ("good", 2, parse_timestamp("08:00"), 1.25)
    ]
    assert values(tide.find_rejected_files(files_df)) == [
        ("conflict", "bad_header", 1),
        ("empty", "empty", None),
        ("height", "bad_height", 3),
        ("long", "overlong_line", 3),
        ("time", "bad_time", 4),
    ]


def test_invalid_cell_rejects_file_only_on_scored_rows(make):
    header = "valor,nome,datahora\n"
    contents = {
        "a": header + '1,"A, B",2030-01-01 08:00:00\n\n=====\n1,Other,soon',
        "b": header + "1,A,soon",
        "c": header + "1,Other,,",
        "d": "nome,datahora\nA,",
        "e": header,
    }
    files_df = make.files(
        {f"chuva_{area}_2030-01-01.csv": text for area, text in contents.items()}
    )
    audit_rows = values(
        archive.audit_files(archive.parse_lines(files_df), make.gauges("A"))
    )
    assert [row[2:] for row in audit_rows] == [
        ("ok", 3),
        ("bad_row", 1),
        ("bad_row", 1),
        ("bad_header", 1),
        ("empty", 0),
    ]


def test_parses_daily_file_with_custom_separator(make):
    files_df = make.files(
        {"chuva_a_2030-01-01.csv": "nome;datahora;valor\nA,B;2030-01-01 08:00:00;1"}
    )
    readings_df = archive.parse_readings_for_day(
        files_df, date(2030, 1, 1), separator=";"
    )
    assert values(readings_df, "nome", "valor") == [("A,B", 1.0)]


def test_read_text_files_preserves_file_names_and_strips_bom(spark, tmp_path):
    def read_lines(path, file_name=None):
        files_df = read_text_files(spark, str(path), file_name)
        return values(tide.split_numbered_lines(files_df), "file_name", "line_text")

    (tmp_path / "maré a+b 100%.csv").write_text("é\n", encoding="utf-8-sig")
    (tmp_path / "other.csv").write_text("x")
    expected = [("maré a+b 100%.csv", "é"), ("other.csv", "x")]
    assert read_lines(tmp_path) == expected
    assert read_lines(tmp_path, expected[0][0]) == expected[:1]
    assert read_lines(tmp_path / "other.csv") == expected[1:]
    assert read_lines(tmp_path / "missing") == []


@pytest.mark.parametrize(
    ("table", "load"),
    [
        ("rain_files", archive.archived_readings),
        ("tide_files", tide.load_tolerant),
        ("tide_files", tides.conflicts),
        ("tide_files", tides.without_markers),
    ],
)
def test_files_split_across_partitions_match_whole_file_reads(
    spark, awkward_dir, settings, tmp_path, table, load
):
    whole_files_df = read_text_files(spark, str(awkward_dir / f"{table}.parquet"))
    for name, content in whole_files_df.collect():
        (tmp_path / name).write_bytes(content.encode())
    expected = values(load(whole_files_df))
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert values(load(read_text_files(spark, str(tmp_path)))) == expected
