"""Tests that physical plans and partitioning scale to large and skewed tables."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from raintide.analytics import scoring
from raintide.analytics.rainfall import compute_rolling_totals
from raintide.analytics.readings import with_scope_flag
from raintide.config import DEFAULT_SCOPE
from raintide.functions import clock
from raintide.operators.joins import lookup_join, filter_groups, salted_lookup_join
from raintide.plans import quality, rainfall, risk, tide
from raintide.sources import archive


def get_executed_plan(df) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("\n+- == Initial Plan ==")[0]


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def unmerged_tasks(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_scoring_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, sample
):
    plan = get_executed_plan(risk.flood_risk_hourly(spark, sample))
    (scan,) = re.findall(r"FileScan parquet \[(\S*valor\S*)\]", plan)
    assert set(re.findall(r"(\w+)#", scan)) == {
        "codestacao",
        "datahora",
        "nome",
        "valor",
        "seq",
    }
    assert re.search(
        r"WindowGroupLimit \[datahora#\d+, codestacao#\d+\].*Partial", plan
    )
    assert len(re.findall(r"Exchange hashpartitioning\((?!hour_no)", plan)) == 3
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        risk.rain_trailing_sums,
        rainfall.rain_events,
        rainfall.rain_peak_intensity,
        quality.gauge_metadata_history,
        tide.tide_tolerant_load,
    ],
    ids=lambda query: query.__name__,
)
def test_reused_input_is_scanned_once(spark, sample, query):
    assert get_executed_plan(query(spark, sample)).count("FileScan") == 1


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0)
    df = spark.range(50_000).withColumn("k", skewed_key)
    assert "skew=true" in get_executed_plan(
        lookup_join(df, df.groupBy("k").count(), "k")
    )


@pytest.mark.usefixtures("no_broadcasts", "unmerged_tasks")
def test_salted_joins_distribute_hot_key_without_dropping_rows(spark):
    df = spark.range(10_000).withColumn("k", F.greatest(F.col("id") - 8_999, F.lit(0)))
    lookup_df = spark.range(1).toDF("k")
    for joined_df in (
        salted_lookup_join(df, lookup_df, ["k"], spread_by=F.col("id")),
        filter_groups(df, ["k"], F.count("*") > 1, spread_by=F.col("id")),
    ):
        assert joined_df.count() == 9_000
        assert max_partition_fraction(joined_df) < 0.5


@pytest.mark.usefixtures("no_broadcasts", "unmerged_tasks")
@pytest.mark.parametrize("code", ["A", None])
def test_scope_check_for_single_gauge_is_parallelised(spark, make, code):
    constant_cols = {
        "item_no": 1,
        "uf": DEFAULT_SCOPE.uf,
        "id_sensor": DEFAULT_SCOPE.sensor,
    }
    items_df = (
        spark.range(10_000)
        .toDF("seq")
        .withColumn("codestacao", F.lit(code).cast("string"))
    )
    items_df = items_df.withColumns(
        {name: F.lit(value) for name, value in constant_cols.items()}
    )
    flagged_df = with_scope_flag(items_df, make.gauges("A"))
    correctly_flagged_df = flagged_df.where(F.col("in_scope") == (code == "A"))
    assert correctly_flagged_df.count() == 10_000
    assert max_partition_fraction(correctly_flagged_df) < 0.5


@pytest.mark.usefixtures("unmerged_tasks")
def test_scoring_single_station_is_parallelised(spark, make):
    time = clock.timestamp_ntz_literal(datetime(2030, 1, 1)) + F.lit(
        timedelta(minutes=5)
    ) * F.col("id")
    readings_df = spark.range(20_000).select(
        F.lit("A").alias("nome"), time.alias("datahora"), F.lit(0.2).alias("valor")
    )
    assert (
        max_partition_fraction(
            scoring.compute_station_index(readings_df, make.gauges("A"))
        )
        < 0.5
    )


def test_parsing_single_large_file_is_parallelised(make):
    content = "codestacao,datahora\n" + "A,2030-01-01 08:00:00\n" * 100_000
    readings_df = archive.archived_readings(
        make.files({"chuva_a_2030-01-01.csv": content})
    )
    assert max_partition_fraction(readings_df) < 0.5


@pytest.mark.usefixtures("unmerged_tasks")
def test_filling_long_gap_is_parallelised(make):
    readings_df = make.deliveries(("A", "08:00", 1), ("A", "2060-01-01 08:00", 1))
    assert (
        max_partition_fraction(
            scoring.compute_continuous_index(readings_df, make.gauges("A"))
        )
        < 0.5
    )
    assert max_partition_fraction(compute_rolling_totals(readings_df)) < 0.5
