"""Window functions ordered by a numeric position, such as microseconds or hour numbers."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from raintide.functions.rain import DECIMAL_TOTAL_TYPE, depth, has_value
from raintide.operators.workload import repartition_for_fan_out

_BLOCK_COLUMN = "_block"
_MAX_SEQUENCE_LENGTH = 10_000


def with_blocked_windows(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    block_size: int,
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that read at most ``back`` positions before and ``ahead`` after each row.

    A plain window sends all rows of a key to one task. To avoid that skew, each key is split into
    independent blocks of ``block_size`` positions, and rows near a boundary are replicated to the
    adjacent blocks. ``build_columns`` takes the ordered window and returns the new columns by name.
    """
    position = F.col(position_col)
    block_ids = F.sequence(
        F.floor((position - ahead) / block_size),
        F.floor((position + back) / block_size),
    )
    window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(position_col)
    return (
        df.withColumn(_BLOCK_COLUMN, F.explode(block_ids))
        .withColumns(dict(build_columns(window)))
        .filter(F.col(_BLOCK_COLUMN) == F.floor(position / block_size))
        .drop(_BLOCK_COLUMN)
    )


def adjacent_value(
    value_col: str, position_col: str, window: WindowSpec, offset: int
) -> Column:
    """Return ``value_col`` at the next (``offset`` 1) or previous (-1) position, or null if absent.

    Positions must be unique within the window.
    """
    is_adjacent = (
        F.lead(position_col, offset).over(window) == F.col(position_col) + offset
    )
    return F.when(is_adjacent, F.lead(value_col, offset).over(window))


def rolling_sum(value: Column, window: WindowSpec, span: int) -> Column:
    """Sum an integer or decimal ``value`` over positions in (p - span, p]; 0 if there are none.

    Spark recomputes a sliding frame for every row, which is quadratic for a gauge that reports
    every second. The difference of two cumulative sums is linear and equally exact.
    """

    def cumulative_sum(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(value).over(frame), F.lit(0)).cast(DECIMAL_TOTAL_TYPE)

    return (cumulative_sum(0) - cumulative_sum(-span)).cast(DECIMAL_TOTAL_TYPE)


def rolling_rain_sum(
    rain_col: str, position_col: str, window: WindowSpec, span: int
) -> Column:
    """Sum the depth in ``rain_col`` over positions in (p - span, p]; missing if there are no values.

    In a cumulative sum of doubles, one extreme value would cause all later, smaller values to be
    lost to rounding. Such outliers are rare, so they are collected into an array per window
    partition, and each row sums those in its own span.
    """
    position = F.col(position_col)
    outlier_mm = F.col(rain_col)["vast"]
    cumulative_frame = window.rangeBetween(Window.unboundedPreceding, 0)
    span_has_value = (
        F.max(F.when(has_value(rain_col), position)).over(cumulative_frame)
        > position - span
    )

    def add_if_in_span(acc: Column, outlier: Column) -> Column:
        in_span = outlier["at"].between(position - span + 1, position)
        return acc + F.when(in_span, outlier["mm"]).otherwise(0)

    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    outliers = F.collect_list(
        F.when(outlier_mm != 0, F.struct(position.alias("at"), outlier_mm.alias("mm")))
    )
    outlier_total = F.aggregate(outliers.over(full_frame), F.lit(0.0), add_if_in_span)
    return depth(
        outlier_total,
        F.when(span_has_value, rolling_sum(F.col(rain_col)["fine"], window, span)),
    )


def fill_gaps(
    df: DataFrame, keys: Sequence[str], position_col: str, spread: bool = False
) -> DataFrame:
    """Add a row of nulls for each missing position between a key's first and last.

    Intended for data already aggregated to one row per hour or day. If gaps can be very long, set
    ``spread`` to repartition their chunks before they are filled, at the cost of a shuffle.
    """
    position = F.col(position_col)
    next_position = F.lead(position_col).over(
        Window.partitionBy(*keys).orderBy(position_col)
    )
    chunk_starts = F.sequence(position, F.col("_last"), F.lit(_MAX_SEQUENCE_LENGTH))
    chunk_end = F.least(F.col("_stretch") + (_MAX_SEQUENCE_LENGTH - 1), F.col("_last"))
    value_cols = [name for name in df.columns if name not in (*keys, position_col)]
    ranges_df = df.withColumn("_last", F.coalesce(next_position - 1, position))
    chunks_df = ranges_df.withColumn("_stretch", F.explode(chunk_starts))
    return (
        (repartition_for_fan_out(chunks_df, *keys, "_stretch") if spread else chunks_df)
        .withColumn("_filled", F.explode(F.sequence(F.col("_stretch"), chunk_end)))
        .select(
            *keys,
            F.col("_filled").alias(position_col),
            *(
                F.when(F.col("_filled") == position, F.col(name)).alias(name)
                for name in value_cols
            ),
        )
    )
