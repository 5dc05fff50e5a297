"""Compute global ranks and prefix sums without a single-partition window."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raintide.llm.arrays import sizes_to_offsets
from raintide.storage import materialize


def with_prefix_sums(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add ``rank`` and ``offset``: the count and total ``size`` of all preceding rows.

    Rows are range-partitioned and sorted once. Each partition computes local prefix sums, which
    are then shifted by the totals of the preceding partitions. The partitions are materialized to
    shared storage so that task retries cannot change their boundaries.

    Returns the resulting DataFrame and the total size of all rows.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumn("partition", F.spark_partition_id())
    schema = StructType(
        [*sorted_df.schema, *StructType.fromDDL("rank long, offset long")]
    )
    local_sums = materialize(sorted_df.mapInArrow(_sum_within_partition, schema))

    totals = local_sums.groupBy("partition").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    totals = totals.toArrow().sort_by("partition")
    ranks = sizes_to_offsets(totals["n"].to_numpy())
    offsets = sizes_to_offsets(totals["size"].to_numpy())
    partition_starts = pa.table(
        {
            "partition": totals["partition"],
            "first_rank": ranks[:-1],
            "first_offset": offsets[:-1],
        }
    )
    global_sums = local_sums.join(
        F.broadcast(df.sparkSession.createDataFrame(partition_starts)), "partition"
    ).select(
        *df.columns,
        (F.col("first_rank") + F.col("rank")).alias("rank"),
        (F.col("first_offset") + F.col("offset")).alias("offset"),
    )
    return global_sums, int(offsets[-1])


def midpoint_bucket(
    offset: Column, size: Column, total: int, num_buckets: int
) -> Column:
    """Split ``total`` into equal-width buckets and return the one holding a range's midpoint."""
    twice_midpoint = (2 * offset + size).cast("decimal(20, 0)")
    return F.call_function(
        "div", twice_midpoint * num_buckets, F.lit(max(2 * total, 1))
    ).cast("int")


def _sum_within_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rank = offset = 0
    for batch in batches:
        ranks = rank + np.arange(len(batch))
        offsets = offset + sizes_to_offsets(batch["size"].to_numpy())
        yield batch.append_column("rank", pa.array(ranks)).append_column(
            "offset", pa.array(offsets[:-1])
        )
        rank, offset = rank + len(batch), offsets[-1]
