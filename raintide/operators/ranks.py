"""Global row numbering without an unpartitioned window, which would put all rows in one task."""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide.operators.workload import repartition_by_range
from raintide.storage import materialize, scratch_tables


def with_position(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort the rows by ``order_cols`` and add a 1-based global ``position``.

    Rows are numbered within sorted range partitions; only per-partition statistics are collected.
    """
    id_cols = {"_range": F.spark_partition_id(), "_no": F.monotonically_increasing_id()}
    with scratch_tables(df.sparkSession) as checkpoint:
        sorted_df = repartition_by_range(
            checkpoint(df), *order_cols
        ).sortWithinPartitions(*order_cols)
        numbered_df = materialize(sorted_df.withColumns(id_cols))
    partition_stats = numbered_df.groupBy("_range").agg(
        F.count("*").alias("_n"), F.max("_no").alias("_last")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    end_offsets = partition_stats.append_column(
        "_through", pc.cumulative_sum(partition_stats["_n"])
    )
    position = F.col("_through") - F.col("_last") + F.col("_no")
    positioned_df = numbered_df.join(
        F.broadcast(df.sparkSession.createDataFrame(end_offsets)), "_range"
    )
    positioned_df = positioned_df.select(position.alias("position"), *df.columns)
    return repartition_by_range(
        positioned_df, "position", count=numbered_df.count()
    ).sortWithinPartitions("position")
