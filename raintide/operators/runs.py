"""Number runs of consecutive rows (gaps and islands), for keys of any size.

A run can span its whole key, so overlapping blocks are not enough. Each block is numbered
independently, one summary row per block resolves the runs that cross block boundaries, and the
resulting offset is added to each block. Only a key's summary rows are collected in one task.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from raintide.functions.nulls import all_not_null
from raintide.operators.windows import with_blocked_windows
from raintide.operators.workload import cluster_parallelism

_RUNS_PER_BLOCK = 10_000
_BLOCKS_PER_TASK = 2


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _is_unchanged(previous: Column, current: Column) -> Column:
    return previous == current


def with_run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_id: Column,
    tracked_cols: Sequence[str],
    is_same_run: Callable[[Column, Column], Column] = _is_unchanged,
) -> DataFrame:
    """Add ``run_no``, starting at 1 within each key, and ``previous``, the preceding row's values.

    ``previous`` is a struct of ``tracked_cols``, null for a key's first row. A row continues the
    run if ``is_same_run`` is true for the previous struct and its own; the default is null-safe
    equality. Rows with a null key or ``order_col`` are dropped. ``order_col`` must be unique within
    a key, and ``block_id`` must be non-decreasing in ``order_col``.
    """
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(order_col)
    key_window = Window.partitionBy(*keys).orderBy("_block")

    def starts_new_run(previous: str, current: str) -> Column:
        return F.col(previous).isNotNull() & ~is_same_run(
            F.col(previous), F.col(current)
        )

    blocked_df = (
        df.filter(all_not_null(*keys, order_col))
        .withColumns({"_block": block_id, "_state": F.struct(*tracked_cols)})
        .withColumn("_before", F.lag("_state").over(block_window))
        .withColumn(
            "_breaks",
            F.count_if(starts_new_run("_before", "_state")).over(
                _cumulative_window(block_window)
            ),
        )
    )
    boundary_count = F.sum(
        F.col("_inner") + starts_new_run("_carried", "_head").cast("long")
    )
    block_offsets = (
        blocked_df.groupBy(*block_keys)
        .agg(
            F.min_by("_state", order_col).alias("_head"),
            F.max_by("_state", order_col).alias("_tail"),
            F.max("_breaks").alias("_inner"),
        )
        .withColumn("_carried", F.lag("_tail").over(key_window))
        .withColumn(
            "_earlier",
            boundary_count.over(_cumulative_window(key_window)) - F.col("_inner"),
        )
        .select(*block_keys, "_carried", "_earlier")
    )
    return blocked_df.join(block_offsets, block_keys, "left").select(
        *df.columns,
        (F.col("_earlier") + F.col("_breaks") + 1).alias("run_no"),
        F.coalesce("_before", "_carried").alias("previous"),
    )


def with_streak_numbers(
    df: DataFrame, keys: Sequence[str], position_col: str, block_size: int
) -> DataFrame:
    """Add ``run_no`` for runs of consecutive integer positions."""
    numbered_df = with_run_numbers(
        df,
        keys,
        position_col,
        F.floor(F.col(position_col) / block_size),
        [position_col],
        lambda previous, current: current[position_col] == previous[position_col] + 1,
    )
    return numbered_df.drop("previous")


def with_next_run(
    runs: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the next run's ``value_col`` as ``output_col``. Expects one row per key and ``run_no``."""
    return with_blocked_windows(
        runs,
        keys,
        "run_no",
        lambda window: {output_col: F.lead(value_col).over(window)},
        block_size=_RUNS_PER_BLOCK,
        ahead=1,
    )


def quantile_blocks(df: DataFrame, order_col: str) -> Column:
    """Return a block ID for an ordering with no natural unit, such as a sequence number with gaps.

    Block boundaries are approximate quantiles, a few per task, computed in one pass. Each row's
    block is found by a two-level search: first across groups of boundaries, then within a group.
    """
    num_blocks = cluster_parallelism(df) * _BLOCKS_PER_TASK
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    bounds = [
        -math.inf,
        *sorted(set(df.approxQuantile(order_col, probabilities, 0.25 / num_blocks))),
    ]
    group_size = math.isqrt(len(bounds))

    def count_lower_bounds(candidates: Column) -> Column:
        return F.size(F.filter(candidates, lambda bound: bound <= F.col(order_col)))

    offset = (count_lower_bounds(F.lit(bounds[::group_size])) - 1) * group_size
    return offset + count_lower_bounds(F.slice(F.lit(bounds), offset + 1, group_size))
