"""Strict and tolerant readers for hourly tide tables in CSV format.

Both readers return ``(file_name, line_no, datahora, am)``. Duplicate hours are kept, because the
history and the live view resolve them differently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide import storage
from raintide.functions import clock, parsing
from raintide.functions.nulls import all_not_null
from raintide.operators.workload import with_columns_once
from raintide.sources.text_files import (
    LinePredicate,
    split_into_chunks,
    explode_chunks,
    drop_invalid_files,
)

# Header names of the time and height columns; only the tolerant reader accepts ``altura``.
TIME_HEADERS = ("Hora_Exata", "datahora")
STRICT_HEIGHT_HEADERS = ("Altura_m", "AM")
TOLERANT_HEIGHT_HEADERS = ("Altura_m", "altura", "AM")


class TideError(ValueError):
    """Raised when the tide data is missing, empty or malformed, so nothing can be scored."""


def is_noise(line: Column) -> Column:
    """Return whether a line is blank or a merge conflict marker."""
    return parsing.extract_conflict_marker(line).isNotNull() | parsing.is_blank(line)


def split_numbered_lines(files: DataFrame) -> DataFrame:
    """Return ``(file_name, chunk_no, line_no, line_text)``, keeping blanks and conflict markers."""
    lines = explode_chunks(split_into_chunks(files, is_noise), is_noise)
    return lines.filter(all_not_null("line_text")).select(
        "file_name", "chunk_no", "line_no", "line_text"
    )


def _extract_raw_fields(
    files: DataFrame,
    should_skip: LinePredicate,
    split_line: Callable[[Column], Column],
    height_headers: Sequence[str],
) -> DataFrame:
    """Extract the unparsed ``time`` and ``height`` fields from every line."""
    header_fields = F.col("titles")
    chunks = with_columns_once(
        split_into_chunks(files, should_skip).withColumn(
            "titles", split_line(F.col("header"))
        ),
        width=F.size(header_fields),
        time_place=parsing.find_field_position(header_fields, *TIME_HEADERS),
        height_place=parsing.find_field_position(header_fields, *height_headers),
    )
    fields = F.when(F.col("is_row"), split_line(F.col("line_text")))
    return with_columns_once(
        explode_chunks(chunks, should_skip), fields=fields
    ).withColumns(
        {
            "has_columns": F.col("time_place").isNotNull()
            & F.col("height_place").isNotNull(),
            "overlong": F.size("fields") > F.col("width"),
            "time": parsing.field_at(F.col("fields"), F.col("time_place")),
            "height": parsing.field_at(F.col("fields"), F.col("height_place")),
        }
    )


def _select_valid_heights(lines: DataFrame, is_invalid: Column) -> DataFrame:
    accepted_lines = with_columns_once(
        drop_invalid_files(lines, is_invalid), datahora=F.col("datahora")
    )
    return accepted_lines.filter(all_not_null("datahora")).select(
        "file_name", "line_no", "datahora", "am"
    )


def _parse_lines_strict(files: DataFrame) -> DataFrame:
    raw_df = _extract_raw_fields(
        files,
        parsing.is_blank,
        lambda line: parsing.split_fields(line, ";"),
        STRICT_HEIGHT_HEADERS,
    )
    rejection_reason = (
        F.when(F.col("header").isNull(), "empty")
        .when(~F.col("has_columns"), "bad_header")
        .when(F.col("overlong"), "overlong_line")
        .when(F.col("is_row") & F.col("datahora").isNull(), "bad_time")
        .when(F.col("height").isNotNull() & F.col("am").isNull(), "bad_height")
    )
    return with_columns_once(
        raw_df,
        datahora=parsing.parse_time(F.col("time")),
        am=parsing.parse_decimal_comma(F.col("height")),
    ).withColumn("fault", rejection_reason)


def load_strict(files: DataFrame) -> DataFrame:
    """Load tide heights from semicolon-delimited files, skipping files with any invalid line."""
    return _select_valid_heights(_parse_lines_strict(files), F.col("fault").isNotNull())


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files ``load_strict`` rejects, each with its first error and line number."""
    return (
        _parse_lines_strict(files)
        .filter(all_not_null("fault"))
        .groupBy("file_name")
        .agg(F.min(F.struct("line_no", F.col("fault").alias("reason"))).alias("first"))
        .select("file_name", "first.reason", "first.line_no")
    )


def parse_lines_tolerant(files: DataFrame) -> DataFrame:
    """Return every line with its raw ``time`` and ``height`` and, where valid, their parsed values."""

    def split_line(line: Column) -> Column:
        semicolon_fields = F.when(
            F.col("header").contains(";"), parsing.split_fields(line, ";")
        )
        return semicolon_fields.otherwise(parsing.split_fields(line, ","))

    return _extract_raw_fields(
        files, is_noise, split_line, TOLERANT_HEIGHT_HEADERS
    ).withColumns(
        {
            "datahora": parsing.parse_leading_time(F.col("time")),
            "am": parsing.parse_decimal_comma(F.col("height")),
        }
    )


def load_tolerant(files: DataFrame) -> DataFrame:
    """Load tide heights, tolerating merge conflicts, malformed lines and either delimiter.

    Lines without a valid timestamp are dropped and unparseable heights become null. A whole file
    is rejected only for an unrecognized header or a line with too many fields, since both make
    the column mapping unreliable.
    """
    return _select_valid_heights(
        parse_lines_tolerant(files), ~F.col("has_columns") | F.col("overlong")
    )


def add_hour_keys(heights: DataFrame) -> DataFrame:
    """Key tide heights by ``data`` and ``hora_ref`` to match the history table."""
    hour_key_cols = clock.hour_labels(clock.hour_number(F.col("datahora")))
    return heights.select("file_name", "line_no", *hour_key_cols, "am")


def to_tide_table(heights: DataFrame) -> DataFrame:
    """Convert heights to a tide table for scoring. ``tide_order`` sorts by file name, then line."""
    return heights.select(
        F.struct("file_name", "line_no").alias("tide_order"), "datahora", "am"
    )


def require_non_empty_tide(tide: DataFrame) -> DataFrame:
    """Return ``tide``, or raise if it is empty, as scoring would then clear every stored score."""
    if tide.isEmpty():
        raise TideError("the tide is missing or has no rows")
    return tide


def load_validated_tide(files: DataFrame) -> DataFrame:
    """Load the history's tide table, materialized for reuse. Raise ``TideError`` if it is invalid."""
    lines = storage.materialize(
        _parse_lines_strict(files).select(
            "file_name", "line_no", "datahora", "am", "fault"
        )
    )
    first_error = (
        lines.filter(all_not_null("fault")).orderBy("file_name", "line_no").first()
    )
    if first_error:
        raise TideError(
            f"{first_error.file_name}, line {first_error.line_no or 1}: {first_error.fault}"
        )
    return require_non_empty_tide(to_tide_table(lines.filter(all_not_null("datahora"))))
