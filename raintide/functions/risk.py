"""Risk scores and classes. Historical and live scores differ in rounding and null handling."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from raintide.config import DEFAULT_RULE, RISK_CLASSES, ScoringRule


def history_score(vp: Column, am: Column) -> Column:
    """Return rain index times tide, rounded half to even to two decimals; null if either is null.

    ``round`` and ``bround`` use the decimal representation of a double and give different results
    near ties. Adding zero normalises the ``-0.0`` of a dry hour at negative tide to ``0.0``.
    """
    return F.rint(vp * am * 100) / 100 + 0.0


def live_score(vp: Column, am: Column) -> Column:
    """Return rain index times tide, unrounded; 0 if either is null."""
    return F.coalesce(vp * am + 0.0, F.lit(0.0))


def risk_class(score: Column, rule: ScoringRule = DEFAULT_RULE) -> Column:
    """Map a score to its risk class. Upper bounds are inclusive, and a null score yields null."""
    top_case = F.when(score > rule.class_limits[-1], RISK_CLASSES[-1])
    bands = zip(rule.class_limits, RISK_CLASSES)
    return reduce(
        lambda acc, band: acc.when(score <= band[0], band[1]), bands, top_case
    )


def class_rank(label: Column) -> Column:
    """Return the rank of a risk class, starting at 1 for the lowest; 0 if null or unknown."""
    return F.coalesce(F.array_position(F.lit(list(RISK_CLASSES)), label), F.lit(0))


def class_count_aggregates(label: Column) -> list[Column]:
    """Build one row count aggregate per risk class, named ``hours_baixo`` to ``hours_alto``."""
    return [
        F.count_if(label == name).alias("hours_" + name.lower().replace(" ", "_"))
        for name in RISK_CLASSES
    ]
