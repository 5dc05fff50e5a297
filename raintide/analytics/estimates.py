"""Approximate quantiles and counts from sketches that are built per partition and then merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from raintide import schemas
from raintide.config import ALL_LABEL
from raintide.functions import clock

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Sketches have 2 ** SKETCH_BITS registers, for a standard error below one percent.
SKETCH_BITS = 14

DAILY_SKETCH_SCHEMA = schemas.schema(
    local_date=schemas.DATE,
    n_rows=schemas.LONG,
    gauges=BinaryType(),
    readings=BinaryType(),
)


def _approx_percentiles(value_col: str, percentiles: Sequence[int]) -> list[Column]:
    estimates = F.percentile_approx(
        value_col, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]


def compute_score_quantiles(history: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 of positive risk scores, per station and overall."""
    grain = F.when(F.grouping("nomeestacao") == 1, "all").otherwise("station")
    return (
        history.filter(F.col("nivel_risco_valor") > 0)
        .rollup("nomeestacao")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("n_hours"),
            *_approx_percentiles("nivel_risco_valor", (50, 90, 99)),
        )
        .fillna({"nomeestacao": ALL_LABEL})
        .select("grain", "nomeestacao", "n_hours", "p50", "p90", "p99")
    )


def compute_delivery_delays(deliveries: DataFrame) -> DataFrame:
    """Compute daily latency statistics in seconds, based on each reading's first delivery."""
    delay = clock.seconds_between(F.col("datahora"), F.min_by("stored_at", "seq"))
    return (
        deliveries.groupBy(*schemas.READING_KEY)
        .agg(delay.alias("delay"))
        .groupBy(F.to_date("datahora").alias("local_date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.max("delay").alias("max_seconds"),
            *_approx_percentiles("delay", (50, 95, 99)),
        )
    )


def build_daily_sketches(deliveries: DataFrame) -> DataFrame:
    """Build daily row counts and HyperLogLog sketches of distinct gauges and readings."""
    return deliveries.groupBy(F.to_date("datahora").alias("local_date")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("codestacao"), SKETCH_BITS).alias("gauges"),
        F.hll_sketch_agg(F.xxhash64(*schemas.READING_KEY), SKETCH_BITS).alias(
            "readings"
        ),
    )


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into row, gauge and distinct reading counts by day, week and month."""
    day = F.col("local_date")
    period_starts = {
        "day": day,
        "week": clock.week_start(day),
        "month": F.trunc(day, "month"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("gauges")).alias("approx_gauges"),
            F.hll_sketch_estimate(F.hll_union_agg("readings")).alias("approx_readings"),
        )
    )


def find_heavy_hitters(deliveries: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Return the gauges that account for at least ``min_fraction`` of all deliveries.

    Partial aggregation before the shuffle makes per-gauge counts as cheap as a sketch, so
    ``approx_rows`` is exact.
    """
    return (
        deliveries.groupBy("codestacao")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", deliveries.agg(F.count("*")).scalar())
        .filter(F.col("approx_rows") >= F.col("total_rows") * min_fraction)
    )
