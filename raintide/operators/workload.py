"""Partitioning and evaluation helpers for work that costs far more than its input size suggests."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide.storage import materialize

ROWS_PER_TASK = 500_000

# Expected number of sampled rows for a key with ROWS_PER_TASK rows, when sampling for hot keys.
_HOT_KEY_SAMPLE_HITS = 100

# Up to this many partitions, Spark by default writes shuffle output directly to disk, without
# buffering it (spark.shuffle.sort.bypassMergeThreshold).
_SHUFFLE_BYPASS_THRESHOLD = 200


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating them once per row regardless of downstream filters.

    Predicate pushdown inlines projected expressions into the filter, which would reparse a line
    for every reference to one of its fields. The optimizer cannot push a filter below the
    generator that produces the column.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(computed)))


def cluster_parallelism(df: DataFrame) -> int:
    """Return the task count needed to use the whole cluster, even before its executors start."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def num_partitions_for_text(source_df: DataFrame) -> int:
    """Return the partition count for raw text: one per input split, but at least one per core.

    Text compresses so well that Spark's size-based partitioning would leave most cores idle.
    """
    num_splits = min(source_df.rdd.getNumPartitions(), cluster_parallelism(source_df))
    return max(num_splits, source_df.sparkSession.sparkContext.defaultParallelism)


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out, which Spark would otherwise run in only a few tasks."""
    return df.repartition(cluster_parallelism(df), *keys)


def ensure_min_partitions(source_df: DataFrame) -> DataFrame:
    """Repartition a batch scan that has fewer splits than cores. Larger scans are not shuffled."""
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    if source_df.isStreaming or source_df.rdd.getNumPartitions() >= num_cores:
        return source_df
    return source_df.repartition(num_cores)


def num_partitions_for_rows(df: DataFrame, count: int) -> int:
    """Return a partition count for ``count`` rows that lets each partition be sorted in memory.

    Spark sizes partitions by compressed bytes, a poor estimate of the in-memory size of repetitive
    rows. Partitions shrink to keep all cores busy, and grow to at most five times ``ROWS_PER_TASK``
    to stay within the shuffle bypass threshold and avoid buffering.
    """
    base_partitions = count / ROWS_PER_TASK
    usable_cores = min(
        50 * base_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(
        max(
            1,
            usable_cores,
            min(base_partitions, _SHUFFLE_BYPASS_THRESHOLD),
            base_partitions / 5,
        )
    )


def repartition_by_range(
    df: DataFrame, *sort_cols: Column | str, count: int | None = None
) -> DataFrame:
    """Range-partition to a bounded partition size. Rescans ``df`` to count rows and sample bounds."""
    num_partitions = num_partitions_for_rows(df, df.count() if count is None else count)
    return df.repartitionByRange(num_partitions, *sort_cols)


def find_hot_keys(
    source_df: DataFrame, keys: Sequence[str], count: int
) -> DataFrame | None:
    """Return keys with roughly ``ROWS_PER_TASK`` or more of the ``count`` rows, or None if none do.

    Hot keys are estimated from a sample, so they may guide partitioning but must not affect results.
    """
    if count <= ROWS_PER_TASK:
        return None
    sample_counts = (
        source_df.select(*keys)
        .sample(_HOT_KEY_SAMPLE_HITS / ROWS_PER_TASK, seed=0)
        .groupBy(*keys)
        .count()
    )
    hot_keys = materialize(
        sample_counts.filter(F.col("count") >= _HOT_KEY_SAMPLE_HITS).select(*keys)
    )
    return None if hot_keys.isEmpty() else hot_keys


def make_key_partitioner(
    source_df: DataFrame, keys: Sequence[str], row_multiplier: int = 1
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that repartitions ``source_df``, or a DataFrame derived from it, by ``keys``.

    Grouping by those keys or a superset then needs no further shuffle. If there is a hot key, the
    function is a no-op, and each grouping does a partial aggregation before its own shuffle.
    ``row_multiplier`` is the number of rows a task will hold per source row.
    """
    count = source_df.count()
    if find_hot_keys(source_df, keys, count) is not None:
        return lambda df: df
    return lambda df: df.repartition(
        num_partitions_for_rows(df, count * row_multiplier), *keys
    )
