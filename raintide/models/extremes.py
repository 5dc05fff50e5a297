"""Return levels of daily rain, from a Gumbel distribution fitted to weekly maxima."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintide.analytics.readings import aggregate_daily_rain
from raintide.functions import clock
from raintide.functions.nulls import all_not_null
from raintide.functions.rain import as_mm
from raintide.operators.joins import salted_lookup_join
from raintide.storage import materialize, scratch_tables

MIN_MAXIMA = 10
WEEKS_PER_YEAR = 52

_CITY_KEY = ["uf", "cidade"]
_TOLERANCE = 1e-11


def weekly_maxima(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Compute each gauge's weekly maximum daily rain, ``mm``, and count each value per city."""
    return (
        aggregate_daily_rain(readings)
        .groupBy("codestacao", clock.week_start(F.col("local_date")))
        .agg(F.max(as_mm("mm")).alias("mm"))
        .join(gauges.filter(all_not_null(*_CITY_KEY)), "codestacao")
        .groupBy(*_CITY_KEY, "mm")
        .agg(F.count("*").alias("n"))
    )


def _initial_estimate(maxima: DataFrame) -> DataFrame:
    """Compute the method-of-moments scale estimate, and bounds guaranteed to bracket the MLE."""
    mm, n = F.col("mm"), F.col("n")
    mean = F.sum(mm * n) / F.sum(n)
    stddev = F.sqrt(F.abs(F.sum(mm * mm * n) / F.sum(n) - mean * mean))
    high = F.max(mm) - F.min(mm)
    initial_scale = F.least(
        F.greatest(stddev * math.sqrt(6) / math.pi, high / F.sum(n)), high
    )
    return (
        maxima.groupBy(*_CITY_KEY)
        .agg(
            F.sum(n).alias("n_maxima"),
            F.min(mm).alias("least"),
            F.lit(0.0).alias("low"),
            high.alias("high"),
            initial_scale.alias("scale"),
        )
        .filter((F.col("n_maxima") >= MIN_MAXIMA) & (F.col("high") > 0))
    )


def _newton_step(maxima: DataFrame, estimates: DataFrame) -> DataFrame:
    """Run one Newton step on the likelihood equation, bisecting if it would leave the bounds."""
    state_cols = [*_CITY_KEY, "n_maxima", "least", "low", "high", "scale"]
    scale, error = F.col("scale"), F.col("error")
    excess = F.col("mm") - F.col("least")
    weight = F.col("n") * F.exp(-excess / scale)
    weighted_mean = F.sum(weight * excess) / F.sum(weight)
    weighted_variance = (
        F.sum(weight * excess * excess) / F.sum(weight) - weighted_mean**2
    )
    mean = F.sum(F.col("n") * excess) / F.col("n_maxima")
    newton_scale = scale - error / F.col("slope")
    low, high = F.col("low"), F.col("high")
    in_bounds = newton_scale.between(low, high) & (newton_scale > 0)
    next_scale = F.when(in_bounds, newton_scale).otherwise((low + high) / 2)
    return (
        salted_lookup_join(
            maxima, estimates.select(*state_cols), _CITY_KEY, spread_by=F.col("mm")
        )
        .groupBy(*state_cols)
        .agg(
            (scale - mean + weighted_mean).alias("error"),
            (1 + weighted_variance / scale**2).alias("slope"),
            (F.col("least") - scale * F.log(F.sum(weight) / F.col("n_maxima"))).alias(
                "location"
            ),
        )
        .withColumns(
            {
                "low": F.when(error < 0, scale).otherwise(low),
                "high": F.when(error > 0, scale).otherwise(high),
            }
        )
        .withColumns(
            {
                "moving": F.abs(next_scale - scale) > _TOLERANCE * scale,
                "scale": next_scale,
            }
        )
    )


def return_levels(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Compute each city's maximum-likelihood Gumbel fit and one-year return level of daily rain.

    All cities are fitted together, with one aggregation per iteration, so a city's maxima are
    never collected into a single task.
    """
    reduced_variate = -math.log(-math.log(1 - 1 / WEEKS_PER_YEAR))
    with scratch_tables(readings.sparkSession) as checkpoint:
        maxima = checkpoint(weekly_maxima(readings, gauges))
        estimates = checkpoint(
            _newton_step(maxima, checkpoint(_initial_estimate(maxima)))
        )
        while not estimates.filter("moving").isEmpty():
            estimates = checkpoint(_newton_step(maxima, estimates))
        levels = estimates.select(
            *_CITY_KEY,
            "n_maxima",
            F.col("location").alias("location_mm"),
            F.col("scale").alias("scale_mm"),
            (F.col("location") + F.col("scale") * reduced_variate).alias(
                "yearly_level_mm"
            ),
        )
        return materialize(levels)
