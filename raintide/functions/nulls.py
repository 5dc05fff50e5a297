"""Null-handling predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*column_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this supports pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Check null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)
