"""Test that streaming jobs match their batch results for any split of the input into micro-batches."""

import random
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from raintide import schemas, storage
from raintide.plans import streams
from raintide.plans.catalog import load_result_sql
from raintide.sources.tables import SCHEMAS, read_table_stream
from raintide.sources.text_files import read_text_files_stream
from raintide.sources.tide import TideError
from raintide.streaming.job import StreamJob
from raintide.streaming.rain import (
    HourlyRain,
    RainEventsStream,
    ReportRain,
    OnTimeDeliveriesStream,
)
from raintide.streaming.risk import ArchiveToHistoryStream, LiveRisk, RiskAlerts
from tests.builders import parse_timestamp, snapshot_files, values
from tests.comparison import assert_tables_equal, connect_duckdb
from tests.faults import Stopped

NUM_BATCHES = 3
STREAMED_TABLES = {
    streams.stream_ingest_upsert: ["feed_payloads"],
    streams.stream_reading_changes: ["feed_payloads"],
    streams.stream_feed_health: ["feed_payloads"],
    streams.stream_late_horizon: ["rain_readings"],
    streams.stream_hourly_rain: ["rain_readings"],
    streams.stream_rain_events: ["rain_readings"],
    streams.stream_gauge_status: ["rain_readings"],
    streams.stream_live_risk: ["rain_readings"],
    streams.stream_risk_alerts: ["rain_readings"],
    streams.stream_report_rain_match: ["rain_readings", "flood_reports"],
    streams.stream_archive_to_history: ["rain_files"],
}


@contextmanager
def stopped_before_checkpoint():
    """Fail a job after a micro-batch is written but before it is checkpointed, forcing a replay."""
    run_batch = StreamJob._run_batch

    def run_batch_then_fail(*args):
        run_batch(*args)
        raise Stopped

    with (
        mock.patch.object(StreamJob, "_run_batch", run_batch_then_fail),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        yield


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_matches_sql_with_out_of_order_input_restarts_and_replay(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr("raintide.streaming.delivery_log.BATCHES_PER_COMPACTION", 2)
    rows_by_landing_path = {}
    for name in SCHEMAS:
        source_path = awkward_dir / f"{name}.parquet"
        landing_path = tmp_path / f"{name}.parquet"
        if name not in STREAMED_TABLES[query]:
            landing_path.symlink_to(source_path)
            continue
        landing_path.mkdir()
        rows = pq.read_table(source_path)
        rows_by_landing_path[landing_path] = rows.take(
            random.Random(6).sample(range(len(rows)), len(rows))
        )

    for batch_id in range(NUM_BATCHES):
        for landing_path, rows in rows_by_landing_path.items():
            batch_size = len(rows) // NUM_BATCHES + 1
            pq.write_table(
                rows.slice(batch_id * batch_size, batch_size),
                landing_path / f"{batch_id}.parquet",
            )
        if batch_id == 1:
            with stopped_before_checkpoint():
                query(spark, str(tmp_path), home=str(tmp_path / "home"))
        else:
            result_df = query(spark, str(tmp_path), home=str(tmp_path / "home"))

    expected = connect_duckdb(awkward_dir).sql(load_result_sql(query)).to_arrow_table()
    assert expected.num_rows > 0
    assert_tables_equal(result_df.toArrow(), expected)


@pytest.fixture
def deliver(spark, make, tmp_path):
    """Return a function that appends deliveries to the landing directory and returns a stream over it.

    Sequence numbers continue from the previous call.
    """
    landing_path = str(tmp_path / "landing")
    delivered_rows = []

    def append_deliveries(*rows):
        batch_df = make.deliveries(*rows, first_seq=len(delivered_rows))
        batch_df.coalesce(1).write.mode("append").parquet(landing_path)
        delivered_rows.extend(rows)
        return read_table_stream(spark, landing_path, schemas.DELIVERIES_SCHEMA)

    return append_deliveries


def test_alerts_are_raised_revised_and_withdrawn(spark, make, deliver, tmp_path):
    tide_df = make.tide(("23:00", 1.0), ("2030-01-02 00:00", 1.0))
    job = RiskAlerts(spark, str(tmp_path / "job"), make.gauges("A"), tide_df)
    job.catch_up(deliver(("A", "2030-01-02 00:10", 20)))
    job.catch_up(deliver(("A", "23:10", 1)))
    active_alerts_df = job.catch_up(
        deliver(("A", "2030-01-02 00:10", 20, {"nome": "Renamed"}))
    )
    assert values(active_alerts_df) == []
    assert values(job.journal.read(), "batch_id", "action", "previous_class") == [
        (0, "raised", None),
        (1, "revised", "Baixo"),
        (2, "withdrawn", "Baixo"),
    ]


def test_rain_events_merge_split_and_close(spark, deliver, tmp_path):
    job = RainEventsStream(spark, str(tmp_path / "job"))

    def process_batch(*rows):
        return values(job.catch_up(deliver(*rows)), "start_at", "total_mm", "is_open")

    evening = "20:00"
    night = "2030-01-02 02:00"
    morning = "2030-01-02 08:00"
    separate_events = [
        (parse_timestamp(evening), 1, False),
        (parse_timestamp(morning), 4, True),
    ]
    assert process_batch(("A", evening, 1), ("A", morning, 4)) == separate_events
    assert process_batch(("A", night, 2)) == [(parse_timestamp(evening), 7, True)]
    assert process_batch(("A", night, 0)) == separate_events
    assert process_batch(("A", "2030-02-01 00:00", None)) == [
        separate_events[0],
        (parse_timestamp(morning), 4, False),
    ]


def test_live_risk_stream_applies_corrections_and_rolls_over_at_midnight(
    spark, make, deliver, tmp_path
):
    job = LiveRisk(
        spark, str(tmp_path / "job"), make.gauges("A"), make.tide(("08:00", 1.0))
    )
    future_dated_row = (
        "A",
        "2030-01-02 00:05",
        3,
        {"stored_at": parse_timestamp("09:00")},
    )
    query = job.start(
        deliver(("A", "08:00", 1), future_dated_row), every=timedelta(milliseconds=100)
    )

    def await_live_scores():
        query.processAllAvailable()
        return values(job.result(), "data", "vp")

    try:
        assert await_live_scores() == [("2030-01-01", 7)]
        deliver(("A", "08:00", 2))
        assert await_live_scores() == [("2030-01-01", 14)]
        deliver(("A", "23:50", 9, {"stored_at": parse_timestamp("2030-01-02 00:01")}))
        assert await_live_scores() == [("2030-01-02", 21)]
    finally:
        query.stop()


def test_large_backlog_is_split_into_multiple_micro_batches(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("raintide.sources.tables.BATCH_BYTES_PER_CORE", 1)
    job = OnTimeDeliveriesStream(spark, str(tmp_path / "job"))
    deliver(("A", "08:00", 1))
    job.catch_up(deliver(("A", "09:00", 2)))
    assert values(job.timely.read(), "batch_id") == [(0,), (1,)]


@pytest.mark.parametrize("table", ["hours", "board", "scores"])
def test_single_row_batch_rewrites_only_its_hour_partition(
    spark, make, deliver, tmp_path, table
):
    scoring_inputs = make.gauges("A", "B"), make.tide(("20:00", 1.0))
    job_class, inputs = {
        "hours": (HourlyRain, ()),
        "board": (LiveRisk, scoring_inputs),
        "scores": (RiskAlerts, scoring_inputs),
    }[table]
    job = job_class(spark, str(tmp_path / "job"), *inputs)
    job.catch_up(
        deliver(*((gauge, f"{hour}:10", 1) for gauge in "AB" for hour in (18, 19, 20)))
    )
    files_before = snapshot_files(tmp_path / "job" / table)
    job.catch_up(deliver(("A", "20:20", 5)))
    rewritten_paths = (
        snapshot_files(tmp_path / "job" / table).keys() ^ files_before.keys()
    )
    assert {Path(path).parent.name for path in rewritten_paths} == {"hour_of_day=20"}


def test_streams_handle_extreme_timestamps(spark, make, tmp_path):
    timestamps = [
        parse_timestamp("0001-01-01 00:10"),
        parse_timestamp("9999-12-31 23:50"),
    ]
    deliveries_df = make.deliveries(*(("A", str(ts), 30) for ts in timestamps))
    tide_df = make.tide(*((str(ts), 1.0) for ts in timestamps))
    reports = [
        {"report_id": ts.year, "reported_at": ts, "nomeestacao": "A"}
        for ts in timestamps
    ]
    combined_df = ReportRain.both(
        make.records(reports, schemas.FLOOD_REPORTS_SCHEMA), deliveries_df
    )
    for job, batch_df in (
        (
            RiskAlerts(spark, str(tmp_path / "alerts"), make.gauges("A"), tide_df),
            deliveries_df,
        ),
        (RainEventsStream(spark, str(tmp_path / "events")), deliveries_df),
        (ReportRain(spark, str(tmp_path / "reports")), combined_df),
    ):
        job.update(job.prepare(batch_df), 0)
        assert job.result().count() == 2


def test_late_and_future_dated_deliveries_are_rejected_and_counted(
    spark, deliver, tmp_path
):
    job = HourlyRain(spark, str(tmp_path / "job"))
    arrival_times = [
        "2029-12-31 23:59",
        "2030-01-02 23:59",
        "2030-01-03 00:00",
        "2030-01-09 00:00",
    ]
    stream_df = deliver(
        *(
            ("A", "08:00", n, {"stored_at": parse_timestamp(t)})
            for n, t in enumerate(arrival_times)
        )
    )
    assert values(job.catch_up(stream_df)) == [("A", parse_timestamp("08:00"), 1, 1, 1)]
    assert values(job.refused()) == [("future", 1, 0), ("too_old", 2, 0)]


def test_archive_stream_scores_valid_files_and_reports_rejected_files(
    spark, make, tmp_path
):
    (tmp_path / "in").mkdir()
    for area, rain_value in [("a", "1"), ("b", "junk")]:
        text = f"nome,datahora,valor\nA,2030-01-01 08:00:00,{rain_value}\n"
        (tmp_path / "in" / f"chuva_{area}_2030-01-01.csv").write_text(text)

    def create_job(tide_line):
        tide_files_df = make.files({"tide.csv": f"datahora;AM\n{tide_line}"})
        return ArchiveToHistoryStream(
            spark, str(tmp_path / "job"), make.gauges("A"), tide_files_df, date.max
        )

    with pytest.raises(TideError):
        create_job("soon;1")
    assert not (tmp_path / "job").exists()

    stream_df = read_text_files_stream(spark, str(tmp_path / "in"))
    job = create_job("2030-01-01 08:00:00;2")
    scratch_entries_before = storage.list_names(spark, storage.get_shared_dir(spark))
    history_df = job.catch_up(stream_df)
    assert (
        storage.list_names(spark, storage.get_shared_dir(spark))
        == scratch_entries_before
    )
    assert values(history_df, "nivel_risco_valor", "file_name") == [
        (14, "chuva_a_2030-01-01.csv")
    ]
    rejected_df = spark.read.parquet(
        str(tmp_path / "job" / "batches" / "*" / "rejected_files")
    )
    assert values(rejected_df, "file_name") == [("chuva_b_2030-01-01.csv",)]
