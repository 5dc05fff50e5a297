"""Tests for batch job outputs, partition-level overwrites and failure recovery."""

import json
import shutil
from datetime import date
from itertools import pairwise

import pytest
from raintide.jobs import consolidate, maintenance
from tests.builders import parse_timestamp, snapshot_files, values
from tests.faults import stopped_at

TIDE_CSV = "Hora_Exata;Altura_m\n2030-01-01 08:00:00;1,0\n2030-01-01 08:00:00;2,0\n"


def day(day_of_month):
    return date(2030, 1, day_of_month)


def build_response_body(*readings, **overrides):
    """Build a JSON response body from ``(UTC time, valor)`` pairs."""
    base_fields = {
        "codestacao": "A",
        "nome": "A",
        "uf": "PE",
        "id_sensor": 10,
        **overrides,
    }
    return json.dumps(
        [{**base_fields, "datahora": time, "valor": valor} for time, valor in readings]
    )


@pytest.fixture
def history(spark, tmp_path):
    return consolidate.get_history_table(spark, str(tmp_path / "history"))


def test_incremental_refresh_resumes_from_checkpoint(make, history, tmp_path):
    def refresh(deliveries, today):
        inputs = (
            make.deliveries(*deliveries),
            make.gauges("A", "B"),
            make.tide(("08:00", 1.0)),
        )
        refreshed_df = consolidate.refresh_incrementally(*inputs, history, today)
        return values(refreshed_df, "data", "nomeestacao", "vp")

    deliveries = [("A", "08:00", 1), ("B", "08:00", 1), ("A", "2030-01-02 08:00", 2)]
    deliveries += [("Unscored", "2030-01-02 09:00", 0)]
    with stopped_at("raintide.sinks.day_table.DayTable.upsert"):
        refresh(deliveries, day(2))
    assert refresh(deliveries, day(2)) == [
        ("2030-01-01", "A", 7),
        ("2030-01-01", "B", 7),
    ]
    assert consolidate.read_checkpoint(history).stored_from == parse_timestamp(
        "2030-01-02 09:00"
    )

    first_day_files = snapshot_files(tmp_path / "history" / "data=2030-01-01")
    assert refresh(deliveries, day(3)) == [("2030-01-02", "A", 14)]
    assert snapshot_files(tmp_path / "history" / "data=2030-01-01") == first_day_files

    deliveries += [
        ("B", "08:00", 3, {"stored_at": parse_timestamp("2030-01-03 10:00")})
    ]
    assert refresh(deliveries, day(3)) == [("2030-01-01", "B", 21)]
    assert values(history.read(), "vp") == [(7,), (14,), (21,)]


class TestMaintenance:

    def test_missing_source_logs_warning_and_writes_nothing(
        self, spark, tmp_path, caplog
    ):
        lines_df = maintenance.repair_tide_files(
            spark, str(tmp_path / "no"), str(tmp_path / "out")
        )
        assert values(lines_df) == [] and not list(tmp_path.iterdir())
        assert "no tide files" in caplog.text

    def test_migration_quarantines_rejected_archive_lines(self, spark, make, tmp_path):
        lines = [
            "codestacao,datahora",
            "A,2030-01-01 08:00:00",
            "",
            "A,soon",
            ",",
            "A,,extra",
        ]
        files_df = make.files({"chuva_a_2030-01-02.csv": "\n".join(lines)})
        table = maintenance.migrate_archive(
            files_df, str(tmp_path / "ok"), str(tmp_path / "refused")
        )
        assert table.totals() == {day(2): 1}
        assert [
            row[1:] for row in values(spark.read.parquet(str(tmp_path / "refused")))
        ] == [
            (4, "no_valid_time", "A,soon"),
            (5, "no_gauge", ","),
            (6, "overlong", "A,,extra"),
        ]

    def test_daily_export_overwrites_only_affected_partitions(self, make, tmp_path):
        initial_df = make.deliveries(("A", "08:00", 1), ("A", "2030-01-02 08:00", 2))
        maintenance.publish_daily_files(initial_df, str(tmp_path))
        corrected_df = make.deliveries(
            ("B", "09:00", None, {"nome": ' Açude "Sul", 2'})
        )
        totals_df = maintenance.publish_daily_files(corrected_df, str(tmp_path))
        assert values(totals_df) == [
            (day(1), 1, 1, 1, 1, None),
            (day(2), 1, 1, 1, 0, 2.0),
        ]
        (csv_file,) = (tmp_path / "local_date=2030-01-01").glob("*.csv")
        assert csv_file.read_text(encoding="utf-8").splitlines() == [
            "cidade,codestacao,datahora,id_sensor,latitude,longitude,nome,offset,"
            "qualificacao,uf,valor",
            ',B,2030-01-01 09:00:00,,,," Açude ""Sul"", 2",,,,',
        ]

    def test_routes_each_reading_to_either_clean_or_quarantine(
        self, spark, make, tmp_path
    ):
        depths = [2, 2, 2, 2, 2, None, 2, 2, 2, 2, 2, 2, 40, 41, -1]
        deliveries = [
            ("A", f"{day(1 + n // 2)} 0{n % 2}:00", valor)
            for n, valor in enumerate(depths)
        ]
        quarantine_df = maintenance.quarantine_flagged_readings(
            make.deliveries(*deliveries), str(tmp_path / "out")
        )
        flags = [flag for _, flag in values(quarantine_df, "datahora", "flag")]
        assert flags == ["missing", *["stuck"] * 6, "spike", "negative"]
        clean_df = spark.read.parquet(str(tmp_path / "out" / "screen=clean"))
        assert values(clean_df, "valor") == [(2,)] * 5 + [(40,)]
