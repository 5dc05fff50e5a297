"""Two-dimensional dominance sums, computed without pairwise comparison of points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dominating_totals(
    points: DataFrame, x_col: str, y_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """For each distinct integer point, sum the weights of all points >= it in both coordinates.

    Returns ``(<x_col>, <y_col>, <output_col>)``. Two different y values share a binary prefix,
    followed by a bit that is 1 in the larger and 0 in the smaller. Each point is therefore exploded
    into one row per bit and partitioned by the prefix before that bit. It contributes its weight
    where the bit is 1 and receives the total where it is 0; one extra row handles equal y values.
    A running sum over descending x within each partition then counts every pair exactly once.
    """
    min_y = points.agg(F.min(y_col)).scalar()
    num_bits = points.agg(F.length(F.bin(F.max(y_col) - F.min(y_col)))).scalar()
    y_offset = F.col(y_col) - min_y
    level = F.col("_level")
    is_bit_set = F.getbit(y_offset, F.greatest(level - 1, F.lit(0))) == 1
    prefix_window = Window.partitionBy("_level", "_leading").orderBy(F.desc(x_col))
    return (
        points.withColumn("_bits", num_bits)
        .withColumn("_level", F.explode(F.sequence(F.lit(0), "_bits")))
        .withColumns(
            {
                "_leading": F.call_function("shiftright", y_offset, level),
                "_given": F.when((level == 0) | is_bit_set, F.col(weight_col)),
                "_receives": (level == 0) | ~is_bit_set,
            }
        )
        .withColumn("_above", F.sum("_given").over(prefix_window))
        .filter("_receives")
        .groupBy(x_col, y_col)
        .agg(F.sum("_above").alias(output_col))
    )
