"""Exact arithmetic on rainfall depths.

Floating-point sums depend on the order of their terms, so results would vary with partitioning
and could push a score across a class threshold. A depth is therefore a struct of two parts that
are summed separately. ``fine`` is a decimal with scale 10, used for all values below 1e14 mm.
``vast`` is a double for overflow values that a faulty gauge may report. The parts are only
combined into a double in final results.
"""

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructType

from raintide.config import DEFAULT_RULE, ScoringRule

# Totals stay four digits below Spark's maximum decimal precision, so that weighting and
# subtracting them never reduces the scale.
_DECIMAL_VALUE_TYPE = DecimalType(24, 10)
DECIMAL_TOTAL_TYPE = DecimalType(34, 10)

DEPTH_TYPE = StructType().add("vast", DoubleType()).add("fine", DECIMAL_TOTAL_TYPE)


def depth(overflow_part: Column, decimal_part: Column) -> Column:
    """Build a depth struct from its overflow and decimal parts."""
    return F.struct(
        overflow_part.alias("vast"), decimal_part.cast(DECIMAL_TOTAL_TYPE).alias("fine")
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def to_exact_depth(value_mm: Column) -> Column:
    """Convert a measurement to a depth struct. Both parts are null for null input."""
    decimal_part = value_mm.try_cast(_DECIMAL_VALUE_TYPE)
    overflow_part = F.when(decimal_part.isNull(), value_mm).otherwise(0.0)
    return depth(
        overflow_part, F.coalesce(decimal_part, F.when(value_mm.isNotNull(), 0))
    )


def apply_to_depth_parts(
    func: Callable[[Column], Column], rain: Column | str
) -> Column:
    """Apply an aggregate or window function to each part of a depth, returning a new depth."""
    return depth(func(_to_column(rain)["vast"]), func(_to_column(rain)["fine"]))


def has_value(rain: Column | str) -> Column:
    """Check whether a depth holds a non-null value."""
    return _to_column(rain)["fine"].isNotNull()


def as_mm(rain: Column | str) -> Column:
    """Convert a depth to millimetres as a double."""
    return _to_column(rain)["vast"] + _to_column(rain)["fine"].cast("double")


def exact_sum(rain: Column | str) -> Column:
    """Sum depths. Both parts of the result are null if there are no values."""
    return apply_to_depth_parts(F.sum, rain)


def total_mm(rain: Column | str) -> Column:
    """Sum depths and return a double, or null if there are no values."""
    return as_mm(exact_sum(rain))


def exact_window_sum(rain: Column | str, window: WindowSpec) -> Column:
    """Sum depths over a window, defaulting to 0 if there are no values."""
    return apply_to_depth_parts(
        lambda part: F.coalesce(F.sum(part).over(window), F.lit(0)), rain
    )


def multiply_add(
    base: Column | str, weight: Column | int, addend: Column | str
) -> Column:
    """Return the depth ``base * weight + addend``, with null parts if either depth is missing."""
    base, addend = _to_column(base), _to_column(addend)
    return depth(*(base[part] * weight + addend[part] for part in DEPTH_TYPE.names))


def rain_index(
    short_sum: Column, long_sum: Column, rule: ScoringRule = DEFAULT_RULE
) -> Column:
    """Compute the rain index ``vp`` from two exact rolling sums; null if either is missing."""
    return as_mm(multiply_add(short_sum, rule.short_weight, long_sum))
