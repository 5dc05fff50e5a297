"""A harmonic model of the tide, fitted to each file by least squares."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide.analytics.tides import get_hourly_heights
from raintide.functions import clock
from raintide.functions.nulls import all_not_null
from raintide.operators.workload import repartition_for_fan_out
from raintide.storage import materialize

# Periods in hours of the main tidal constituents: M2, S2, N2, K1 and O1.
CONSTITUENT_PERIODS = (12.4206, 12.0, 12.6583, 23.9345, 25.8193)
MIN_OBSERVED_HOURS = 300
FORECAST_HOURS = 48

_HOURS_PER_BLOCK = 1_000


def _harmonic_terms(periods: Sequence[float]) -> list[Column]:
    phases = [F.col("hour_no") % period * (2 * math.pi / period) for period in periods]
    return [
        F.lit(1.0),
        *(trig_fn(phase) for phase in phases for trig_fn in (F.sin, F.cos)),
    ]


def _solve_normal_equations(equations: Column, num_unknowns: int) -> Column:
    """Solve normal equations given as an augmented matrix, flattened in row-major order."""

    @F.pandas_udf("array<double>")
    def solve_batch(flattened: pd.Series) -> pd.Series:
        systems = np.array(flattened.tolist()).reshape(
            -1, num_unknowns, num_unknowns + 1
        )
        inverses = np.linalg.pinv(systems[..., :-1], rcond=1e-13, hermitian=True)
        return pd.Series(list((inverses @ systems[..., -1:])[..., 0]))

    return solve_batch(equations)


def fit_constituents(
    observed: DataFrame, periods: Sequence[float] = CONSTITUENT_PERIODS
) -> DataFrame:
    """Fit each file's ``weights``: the intercept and each period's sine and cosine coefficients.

    The normal equations are aggregated in Spark, so the UDF receives one small matrix per file,
    regardless of file length.
    """
    terms = _harmonic_terms(periods)
    row_sums = [F.sum(F.col("term") * F.col("row")[i]) for i in range(len(terms) + 1)]
    matrix_rows = F.sort_array(F.collect_list(F.struct("equation", "sums")))
    return (
        observed.withColumn("row", F.array(*terms, "am"))
        .select(
            "*", F.posexplode(F.slice("row", 1, len(terms))).alias("equation", "term")
        )
        .groupBy("file_name", "equation")
        .agg(
            F.array(*row_sums).alias("sums"),
            F.count("*").alias("n_hours"),
            F.min("hour_no").alias("first"),
            F.max("hour_no").alias("last"),
        )
        .where(F.col("n_hours") >= MIN_OBSERVED_HOURS)
        .groupBy("file_name", "first", "last")
        .agg(F.flatten(matrix_rows["sums"]).alias("equations"))
        .withColumn("weights", _solve_normal_equations(F.col("equations"), len(terms)))
        .drop("equations")
    )


def predict_tide(
    heights: DataFrame,
    periods: Sequence[float] = CONSTITUENT_PERIODS,
    forecast_hours: int = FORECAST_HOURS,
) -> DataFrame:
    """Return hourly observed and fitted heights, plus a forecast, for files with enough data."""
    observed = materialize(get_hourly_heights(heights).where(all_not_null("am")))
    forecast_end = F.col("last") + forecast_hours
    block_start = F.col("stretch")
    block_end = F.least(block_start + (_HOURS_PER_BLOCK - 1), forecast_end)
    fitted_height = sum(
        F.col("weights")[i] * term for i, term in enumerate(_harmonic_terms(periods))
    )
    blocks = fit_constituents(observed, periods).withColumn(
        "stretch", F.explode(F.sequence("first", forecast_end, F.lit(_HOURS_PER_BLOCK)))
    )
    return (
        repartition_for_fan_out(blocks, "file_name", "stretch")
        .withColumn("hour_no", F.explode(F.sequence(block_start, block_end)))
        .select("file_name", "hour_no", fitted_height.alias("fitted_am"))
        .join(observed, ["hour_no", "file_name"], "left")
        .withColumn("hour_start", clock.hour_start(F.col("hour_no")))
        .select("file_name", "hour_start", "am", "fitted_am")
    )
