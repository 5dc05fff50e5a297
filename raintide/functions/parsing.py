"""Strict parsers for timestamps, numbers and CSV fields in raw text.

Spark's own casts accept far more than the exchange formats allow (``2024``, ``NaN``, ``1d``),
so each parser validates the format first. Malformed input yields null.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line prefixes of merge conflict markers: start, separator and end.
CONFLICT_MARKERS = ("<<<<", "====", ">>>>")

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
_NUMBER_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++(\.0*+)?\z"
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def parse_time(text: Column, whole_seconds: bool = False) -> Column:
    """Parse a valid yyyy-MM-dd HH:mm:ss timestamp with optional fractional seconds."""
    timestamp_text = F.substring_index(text, ".", 1) if whole_seconds else text
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), timestamp_text.try_cast("timestamp_ntz")
    )


def require_time(text: Column) -> Column:
    """Parse like ``parse_time``, but fail the job on malformed non-null input."""
    parse_error = F.raise_error(F.concat(F.lit("not a valid time: "), text))
    return F.coalesce(parse_time(text), F.when(text.isNotNull(), parse_error))


def parse_leading_time(text: Column) -> Column:
    """Parse the timestamp before the first semicolon in ``text``."""
    return parse_time(F.substring_index(text, ";", 1))


def first_date(text: Column) -> Column:
    """Extract the first yyyy-MM-dd match in ``text``, or null if it is not a valid date."""
    parsed_date = F.regexp_substr(text, F.lit(_DATE_PATTERN)).try_cast("date")
    return F.when(F.year(parsed_date) > 0, parsed_date)


def finite_or_null(number: Column) -> Column:
    """Replace infinity and NaN with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse an integer; ``0004`` and ``4.0`` both yield 4."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number whose decimal separator is either a comma or a point."""
    return parse_number(F.replace(text, F.lit(","), F.lit(".")))


def extract_conflict_marker(line: Column) -> Column:
    """Return the conflict marker that ``line`` starts with, or null if there is none."""
    prefix = F.substring(line, 1, len(CONFLICT_MARKERS[0]))
    return F.when(prefix.isin(*CONFLICT_MARKERS), prefix)


def is_blank(line: Column) -> Column:
    """Check whether ``line`` is empty or contains only whitespace."""
    return ~line.rlike(r"(?U)\S")


def _unquote(field: Column) -> Column:
    content = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: Column, separator: str) -> Column:
    """Split a CSV line into unquoted fields, ignoring separators inside quotes."""
    escaped_sep = re.escape(separator)
    field_pattern = rf'{escaped_sep}((?:"{_QUOTED_TEXT_PATTERN}"?)?[^{escaped_sep}]*+)'
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, escaped_sep))


def find_field_position(header: Column, *names: str) -> Column:
    """Return the 1-based position of the first of ``names`` found in ``header``, else null."""
    positions = (F.nullifzero(F.array_position(header, name)) for name in names)
    return F.coalesce(*positions).cast("int")


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at the 1-based ``position``, or null if it is empty or out of range."""
    return F.nullif(F.try_element_at(fields, position), F.lit(""))
