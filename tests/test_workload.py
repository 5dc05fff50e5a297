"""Test that query plans minimize shuffles of large tables and bound task size. All data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from raintide import storage
from raintide.analytics import readings, rescoring, risk_reports, scoring
from raintide.functions import geo
from raintide.jobs import maintenance
from raintide.models import kriging
from raintide.operators import keyed, spatial
from raintide.operators.joins import prefilter
from raintide.operators.ranks import with_position
from raintide.plans import archive, quality, reports, risk, stages, streams
from raintide.sinks.day_table import DayTable
from tests.builders import parse_timestamp, values

# Matches the map-side group limit, which sorts a whole input split. It appears when
# ``keep_last_per_key`` runs on rows that were not repartitioned first.
PARTIAL_GROUP_LIMIT_PATTERN = r"WindowGroupLimit \[\w+#\d+, codestacao.*Partial"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(plan: str) -> list[str]:
    """Return a plan's shuffles in reverse execution order, excluding those for the tide join."""
    return re.findall(r"Exchange (\w+partitioning\((?!hour_no#\d+L, \d).*)", plan)


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet or CSV write during a test."""
    plans = []

    def with_plan_capture(write_fn):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_executed_plan(writer._df))
            return write_fn(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("raintide.operators.workload.ROWS_PER_TASK", 100)


def test_merge_does_not_broadcast_highly_compressed_keys(spark):
    existing_df, updates_df = (
        storage.materialize(spark.range(start, start + 1_000)) for start in (0, 500)
    )
    merged_df = keyed.merge(existing_df, updates_df, ["id"])
    assert "Broadcast" not in get_executed_plan(merged_df)
    assert values(merged_df) == [(n,) for n in range(1_500)]


def test_upsert_does_not_broadcast_existing_partitions(spark, make, written, tmp_path):
    day = parse_timestamp("08:00").date()
    schema = "day date, k int, seq int"
    existing_df = make.table(schema, [(day, 1, 5), (day, 2, 5), (day, 3, None)])
    table = DayTable(spark, str(tmp_path), existing_df.schema, "day", ["k"])
    table.upsert(existing_df)
    table.upsert(
        make.table(schema, [(day, 1, 4), (day, 2, 6), (day, 3, 1)]), order=["seq"]
    )
    assert values(table.read(), "k", "seq") == [(1, 5), (2, 6), (3, 1)]
    assert "Broadcast" not in "".join(written)


@pytest.mark.usefixtures("no_broadcasts")
def test_kriging_has_no_shuffle_after_join_and_is_independent_of_tile_size(
    make, monkeypatch
):
    rows = [(f"G{n}", 0.04 * n - 0.1, 0.45 + 0.03 * n) for n in range(6)]
    gauges_df = make.table("codestacao string, latitude double, longitude double", rows)
    deliveries_df = make.deliveries(*((f"G{n}", "08:10", n) for n in range(6)))
    profiles_df = storage.materialize(kriging.site_profiles(deliveries_df, gauges_df))
    estimates_df = kriging.krige(profiles_df, profiles_df, kriging.Variogram(), size=3)
    assert not find_shuffles(get_executed_plan(estimates_df).partition("Join")[0])
    monkeypatch.setattr(kriging, "_PLACES_PER_TILE", 1)
    single_site_tile_rows = values(
        kriging.krige(profiles_df, profiles_df, kriging.Variogram(), size=3)
    )
    assert len(single_site_tile_rows) == 6
    assert values(estimates_df) == single_site_tile_rows


@pytest.mark.usefixtures("small_tasks")
def test_skewed_reading_key_is_deduplicated_before_shuffle(make):
    deliveries_df = make.deliveries(
        *(("A", "08:00", n) for n in range(300)), ("B", "08:00", 1)
    )
    latest_df = readings.get_latest_readings_by_day(deliveries_df)
    assert re.search(PARTIAL_GROUP_LIMIT_PATTERN, get_executed_plan(latest_df))
    assert values(latest_df, "codestacao", "valor") == [("A", 299), ("B", 1)]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(("n_gauges", "n_shuffles"), [(10, 1), (300, 2)])
def test_only_skewed_station_day_adds_aggregation_shuffle(make, n_gauges, n_shuffles):
    rows = [
        (f"G{n}", f"{2 * n % 24:02d}:00", 1, {"nome": "A"}) for n in range(n_gauges)
    ]
    deliveries_df = make.deliveries(*rows)
    gauges_df = make.gauges("A")
    index_df = scoring.compute_index_from_store(deliveries_df, gauges_df).drop("day")
    assert len(find_shuffles(get_executed_plan(index_df))) == n_shuffles
    assert values(index_df) == values(
        scoring.compute_station_index(deliveries_df, gauges_df)
    )


@pytest.mark.usefixtures("small_tasks")
def test_provisional_and_final_scores_share_two_shuffles(make):
    late_arrival = {"stored_at": parse_timestamp("12:00")}
    deliveries_df = make.deliveries(
        *(("A", time, 1) for time in ("07:30", "08:30", "09:30", "10:30")),
        *(("A", time, 1, late_arrival | {"nome": "B"}) for time in ("07:30", "09:30")),
    )
    comparison_df = rescoring.compare_provisional_to_final(
        deliveries_df, make.gauges("A"), make.tide(("08:00", 1))
    )
    assert len(find_shuffles(get_executed_plan(comparison_df))) == 2
    assert values(comparison_df, "hora_ref", "early_vp", "final_vp") == [
        ("08:00:00", 8, 7),
        ("09:00:00", 8, None),
        ("10:00:00", 8, 7),
    ]


def test_batch_upserts_avoid_map_side_sort(spark, awkward_dir, written):
    result_df = stages.imported_store(spark, str(awkward_dir))
    assert not re.search(
        PARTIAL_GROUP_LIMIT_PATTERN, "".join([*written, get_executed_plan(result_df)])
    )
    assert "REBALANCE" not in "".join(written)


@pytest.mark.usefixtures("no_broadcasts")
def test_prefilter_prunes_rows_when_keys_are_too_large_to_broadcast(spark):
    keys_df = spark.range(0, 10_000, 100).select(F.col("id").cast("int"))
    filtered_rows = values(prefilter(spark.range(10_000), keys_df))
    assert set(values(keys_df)) <= set(filtered_rows)
    assert len(filtered_rows) < 110


@pytest.mark.usefixtures("small_tasks")
def test_delivery_log_compaction_uses_one_shuffle(make, written, tmp_path):
    deliveries_df = make.deliveries(*(("A", "08:00", n) for n in range(9)))
    table = maintenance.compact_deliveries(deliveries_df, str(tmp_path))
    assert len(find_shuffles("".join(written))) == 1
    assert values(table.read(), "valor", "n_deliveries") == [(8, 9)]


@pytest.mark.usefixtures("small_tasks")
def test_counts_all_deliveries_for_skewed_reading_key(make):
    deliveries_df = make.deliveries(
        *(("A", "08:00", n) for n in range(300)), ("B", "08:00", 1)
    )
    assert values(
        readings.get_latest_readings_with_counts(deliveries_df), "valor", "n_deliveries"
    ) == [(1, 1), (299, 300)]


def test_quality_flags_avoid_map_side_sort(spark, awkward_dir, written):
    result_df = quality.reading_quality_flags(spark, str(awkward_dir))
    assert not re.search(
        PARTIAL_GROUP_LIMIT_PATTERN, "".join([*written, get_executed_plan(result_df)])
    )


def test_alert_prefilter_prunes_hours_and_preserves_alerts_across_midnight(make):
    low_risk_rows = [
        ("2030-01-01", f"{hour:02d}:00:00", "A", 1.0, 1.0, 1.0, "Baixo")
        for hour in range(24)
    ]
    history_df = make.history(
        *low_risk_rows, ("2030-01-02", "00:00:00", "A", 200.0, 1.0, 200.0, "Alto")
    )
    candidates_df = risk_reports.prefilter_alert_hours(history_df)
    assert values(candidates_df, "hora_ref") == [("00:00:00",), ("23:00:00",)]
    assert values(risk_reports.detect_alerts(candidates_df)) == values(
        risk_reports.detect_alerts(history_df)
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("latitude", [-8.0, 89.8])
def test_radius_search_uses_one_join_across_antimeridian(spark, latitude):
    longitude = geo.wrap_longitude(179.9 + F.col("id") / 200)
    sites_df = spark.range(40).select(
        geo.make_site(latitude + F.col("id") % 7 / 35, longitude).alias("site")
    )
    pairs_df = spatial.with_sites_within(sites_df, sites_df, 7)
    assert get_executed_plan(pairs_df).count("Join") == 1
    expected = values(spatial.find_sites_within(sites_df, sites_df, 7), "site", "near")
    assert values(pairs_df, "site", "near") == expected


def test_ingest_stream_does_not_cache_raw_responses(spark, awkward_dir, written):
    assert not streams.stream_ingest_upsert(spark, str(awkward_dir)).isEmpty()
    assert not re.search(r"InMemoryRelation .*body#", "".join(written))


def test_change_feed_does_not_cache_raw_responses(spark, awkward_dir, written):
    assert not streams.stream_reading_changes(spark, str(awkward_dir)).isEmpty()
    assert not re.search(r"InMemoryRelation .*body#", "".join(written))


@pytest.mark.usefixtures("small_tasks")
def test_with_position_scales_partitions_with_row_count(spark):
    ranked_df = with_position(spark.range(1_000), F.desc("id"))
    assert ranked_df.rdd.getNumPartitions() == 10
    assert [tuple(row) for row in ranked_df.collect()] == list(
        enumerate(range(999, -1, -1), 1)
    )


def test_daily_files_export_uses_one_shuffle(spark, awkward_dir, written):
    result_df = archive.daily_files_export(spark, str(awkward_dir))
    assert not re.search(
        PARTIAL_GROUP_LIMIT_PATTERN, "".join([*written, get_executed_plan(result_df)])
    )
    assert "".join(written).count("Exchange") == 1


@pytest.mark.usefixtures("small_tasks")
def test_latest_readings_scales_partitions_with_row_count(spark, make, tmp_path):
    deliveries_df = make.deliveries(
        *((f"G{n % 500:03d}", "08:00", n) for n in range(1_000))
    )
    deliveries_df.write.parquet(str(tmp_path / "rain_readings.parquet"))
    latest_df = stages.latest_readings(spark, str(tmp_path))
    assert not re.search(PARTIAL_GROUP_LIMIT_PATTERN, get_executed_plan(latest_df))
    assert latest_df.rdd.getNumPartitions() == 10
    assert values(latest_df, "valor") == [(n,) for n in range(500, 1_000)]


@pytest.mark.usefixtures("small_tasks")
def test_tide_calendar_aggregates_without_shuffle_after_join(spark, awkward_dir):
    plan = get_executed_plan(reports.tide_risk_calendar(spark, str(awkward_dir)))
    assert "Exchange" not in plan.partition("Join")[0]


def test_alerts_from_faulty_readings_avoids_map_side_sort(spark, awkward_dir, written):
    result_df = risk.alerts_from_faulty_readings(spark, str(awkward_dir))
    assert not re.search(
        PARTIAL_GROUP_LIMIT_PATTERN, "".join([*written, get_executed_plan(result_df)])
    )


def test_merged_history_scans_readings_once(spark, awkward_dir, written):
    merged_df = stages.merged_history(spark, str(awkward_dir))
    plans = "".join([*written, get_executed_plan(merged_df)])
    assert len(re.findall(r"FileScan parquet \[\S*seq#", plans)) == 1
