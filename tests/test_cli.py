"""End-to-end tests for the CLI using local files."""

import json

import pytest

from raintide.cli import main
from raintide.sources.exports import read_history
from tests.builders import snapshot_files, values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    (tmp_path / "gauges.csv").write_text(
        "codestacao,nome,cidade,uf,latitude,longitude,polled,scored\n1,Ponte,,PE,,,true,true\n"
    )
    (tmp_path / "tide.csv").write_text(
        "Hora_Exata;Altura_m\n<<<<\n2030-01-01 08:00:00;1,5\n"
    )
    (tmp_path / "rain").mkdir()
    (tmp_path / "rain" / "chuva_a_2030-01-01.csv").write_text(
        "nome,datahora,valor\nPonte,2030-01-01 08:00:00,10\n"
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_tide_file_with_conflict_markers_is_rejected_until_repaired(
    spark, run, tmp_path, caplog
):
    refresh_cmd = (
        "refresh-history --archive @rain --gauges @gauges.csv --history @history --tide"
    )
    assert run(f"{refresh_cmd} @tide.csv") == 1
    assert "tide.csv, line 2: bad_time" in caplog.text
    assert run("repair-tide --source @tide.csv --destination @fixed") == 0
    assert run(f"{refresh_cmd} @fixed --today 2030-01-02") == 0
    assert values(read_history(spark, str(tmp_path / "history"))) == [
        ("2030-01-01", "08:00:00", "Ponte", 70, 1.5, 105, "Alto")
    ]


def test_live_prints_diagram(run, capsys):
    input_args = "--archive @rain --gauges @gauges.csv --tide @tide.csv"
    assert run(f"live {input_args} --today 2030-01-01 --diagram pt") == 0
    assert "Diagrama de Risco: Ponte - 01/01/2030" in capsys.readouterr().out


def test_pipeline_from_ingestion_to_live_board_and_exports(
    spark, run, data_root, tmp_path
):
    def list_partition_dates(table_dir):
        return sorted({path.stem[-10:] for path in (tmp_path / table_dir).glob("*=*")})

    data_dir = data_root / "sf0.001"
    common_args = f"--store @store --gauges {data_dir}/gauges.parquet"
    response_args = f"--responses {data_dir}/feed_payloads.parquet"
    tide_args = f"--tide {data_dir}/tide_files.parquet --tide-name mare_publicada.csv"
    assert run(f"ingest {common_args} {response_args}") == 0
    assert (
        run(f"cycle {common_args} {response_args} {tide_args} --history @history") == 0
    )
    *closed_days, today = list_partition_dates("store")
    assert list_partition_dates("history") == closed_days

    assert run(f"live {common_args} {tide_args} --today {today} --output @live") == 0
    assert set(values(spark.read.parquet(str(tmp_path / "live")), "data")) == {(today,)}
    assert run("export-readings --store @store --destination @daily") == 0
    assert list_partition_dates("daily") == list_partition_dates("store")
    assert run("export-history --history @history --destination @csv") == 0
    assert run("export-history --history @typo --destination @csv") == 1
    assert {
        row.data for row in read_history(spark, str(tmp_path / "csv")).collect()
    } == set(closed_days)


def test_first_incremental_run_backfills_all_closed_days(spark, make, run, tmp_path):
    deliveries_df = make.deliveries(
        ("Ponte", "08:00", 1), ("Ponte", "2030-01-02 08:00", 1)
    )
    deliveries_df.write.parquet(str(tmp_path / "log"))
    (tmp_path / "tide.csv").write_text("Hora_Exata;Altura_m\n2030-01-01 08:00:00;2\n")
    input_args = "--deliveries @log --gauges @gauges.csv --tide @tide.csv"
    assert (
        run(f"rescore-changes {input_args} --history @history --today 2030-01-02") == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "history")), "nivel_risco_valor"
    ) == [(14,)]


def test_lists_and_runs_named_queries(spark, run, data_root, tmp_path, capsys):
    assert run("list") == 0
    assert "ten worst hours" in capsys.readouterr().out
    query_cmd = f"query risk_top_hours --data {data_root}/sf0.001"
    assert run(f"{query_cmd} --output @top") == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() > 0
    assert run(f"{query_cmd} --today 2030-01-01") == 1
    assert run(f"{query_cmd} --output @rain") == 1


def test_builds_history_and_live_view_from_exported_daily_files(
    spark, make, run, tmp_path
):
    def write_responses(output_dir, first_seq, *readings):
        gauge = {"codestacao": "1", "nome": "Ponte", "uf": "PE", "id_sensor": 10}
        body = json.dumps(
            [{**gauge, "datahora": time, "valor": mm} for time, mm in readings]
        )
        responses_df = make.responses(
            body, landed="2030-01-02 15:00", first_seq=first_seq
        )
        responses_df.write.parquet(str(tmp_path / output_dir))

    def collect_scores(df):
        return values(df, "data", "nivel_risco_valor")

    (tmp_path / "tide.csv").write_text(
        "datahora;AM\n2030-01-01 08:00:00;2\n2030-01-02 08:00:00;3"
    )
    write_responses("first", 1, ("2030-01-01 11:00:00", 1), ("2030-01-02 11:00:00", 2))
    input_args = (
        "--archive @daily --gauges @gauges.csv --tide @tide.csv --today 2030-01-02"
    )
    assert run("ingest --responses @first --store @store --gauges @gauges.csv") == 0
    assert run("export-readings --store @store --destination @daily") == 0
    assert run(f"refresh-history {input_args} --history @history") == 0
    assert run(f"live {input_args} --output @live") == 0
    assert collect_scores(spark.read.parquet(str(tmp_path / "live"))) == [
        ("2030-01-02", 42)
    ]

    write_responses("second", 2, ("2030-01-02 11:00:00", 4))
    before = snapshot_files(tmp_path / "daily")
    cycle_cmd = (
        f"file-cycle --responses @second --store @store {input_args} --history @history"
    )
    assert run(f"{cycle_cmd} --output @later") == 0
    assert collect_scores(spark.read.parquet(str(tmp_path / "later"))) == [
        ("2030-01-02", 84)
    ]
    assert collect_scores(read_history(spark, str(tmp_path / "history"))) == [
        ("2030-01-01", 14)
    ]
    assert all(
        "2030-01-02" in path
        for path in before.keys() ^ snapshot_files(tmp_path / "daily")
    )


def test_warns_when_archive_has_no_matching_filenames(run, caplog):
    assert run("live --archive @gauges.csv --gauges @gauges.csv --tide @tide.csv") == 0
    assert "holds no file named chuva_" in caplog.text


def test_watch_writes_live_board(spark, make, run, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.streaming.StreamingQuery.awaitTermination",
        lambda query: (query.processAllAvailable(), query.stop()),
    )
    make.deliveries(("Ponte", "08:00", 2)).write.parquet(str(tmp_path / "log"))
    input_args = "--deliveries @log --gauges @gauges.csv --tide @tide.csv"
    assert run(f"watch {input_args} --home @home --every 0.1") == 0
    board_df = spark.read.parquet(str(tmp_path / "home" / "board"))
    assert values(board_df, "nivel_risco_valor") == [(21,)]
