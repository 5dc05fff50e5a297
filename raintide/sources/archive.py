"""Parsing and validation of archived daily rain files, named ``chuva_<area>_<yyyy-MM-dd>.csv``."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide import schemas
from raintide.functions import parsing
from raintide.functions.nulls import all_not_null
from raintide.operators.joins import lookup_join
from raintide.operators.workload import with_columns_once
from raintide.sources.text_files import (
    CHUNK_KEY,
    MaterializeFn,
    split_into_chunks,
    explode_chunks,
    drop_invalid_files,
)
from raintide.storage import materialize

logger = logging.getLogger(__name__)

# Without these columns a file cannot be scored.
REQUIRED_COLUMNS = ("nome", "datahora", "valor")

ARCHIVED_READING_SCHEMA = schemas.schema(
    schemas.schema(
        file_name=schemas.STRING, line_no=schemas.LONG, file_date=schemas.DATE
    ),
    schemas.READING_SCHEMA,
)

_PARSERS = {
    schemas.STRING: lambda text: text,
    schemas.TIMESTAMP_NTZ: parsing.parse_time,
    schemas.INT: parsing.parse_integer,
    schemas.DOUBLE: parsing.parse_number,
}


def extract_file_date() -> Column:
    """Extract the first date in ``file_name``."""
    return parsing.first_date(F.col("file_name"))


def _is_daily_file() -> Column:
    return F.col("file_name").like(r"chuva\_%.csv") & extract_file_date().isNotNull()


def filter_daily_files(files: DataFrame) -> DataFrame:
    """Keep the daily archive files, excluding backups and files with no date in their name."""
    return files.filter(_is_daily_file())


def warn_if_no_daily_files(files: DataFrame, location: str) -> None:
    """Log a warning if no file matches the daily naming pattern, as nothing would be scored."""
    if filter_daily_files(files).isEmpty():
        logger.warning("%s holds no file named chuva_<area>_<yyyy-MM-dd>.csv", location)


def filter_closed_files(files: DataFrame, today: date) -> DataFrame:
    """Keep all daily files except today's, which are still being written. Future dates are kept."""
    return filter_daily_files(files).filter(extract_file_date() != today)


def filter_files_for_day(files: DataFrame, day: date) -> DataFrame:
    """Keep the files for ``day``, excluding copies with an extra suffix in their name."""
    return files.filter(F.col("file_name").like(rf"chuva\_%\_{day.isoformat()}.csv"))


def matches_file_date() -> Column:
    """Return whether a reading's date equals its ``file_date``."""
    return F.to_date("datahora") == F.col("file_date")


def _is_empty(line: Column) -> Column:
    return line == ""


def parse_lines(
    files: DataFrame, separator: str = ",", save: MaterializeFn = materialize
) -> DataFrame:
    """Parse every line into ``schemas.READING_SCHEMA``, resolving columns by header name.

    Unparseable fields become null. ``is_row`` flags data lines, ``overlong`` flags lines with more
    fields than the header, and ``bad_cell`` flags lines whose timestamp or value is present but
    unparseable. ``has_columns`` is true if the header contains all required columns.
    """
    header_fields = F.col("titles")
    field_positions = [
        parsing.find_field_position(header_fields, header_name).alias(name)
        for header_name, name in schemas.DAILY_FILE_HEADER.items()
    ]
    chunks = with_columns_once(
        split_into_chunks(files, _is_empty, save).withColumn(
            "titles", parsing.split_fields(F.col("header"), separator)
        ),
        file_date=extract_file_date(),
        width=F.size(header_fields),
        places=F.struct(*field_positions),
    )
    lines = with_columns_once(
        explode_chunks(chunks, _is_empty),
        fields=F.when(
            F.col("is_row"), parsing.split_fields(F.col("line_text"), separator)
        ),
    )
    raw_df = lines.withColumns(
        {
            f"{name}_text": parsing.field_at(F.col("fields"), F.col(f"places.{name}"))
            for name in schemas.READING_SCHEMA.names
        }
    )
    parsed_cols = {
        field.name: _PARSERS[field.dataType](F.col(f"{field.name}_text"))
        for field in schemas.READING_SCHEMA
    }
    typed_df = with_columns_once(
        raw_df, datahora=parsed_cols.pop("datahora")
    ).withColumns(parsed_cols)

    def is_unparseable(name: str) -> Column:
        return all_not_null(f"{name}_text") & ~all_not_null(name)

    return typed_df.select(
        *CHUNK_KEY,
        *("file_date", "line_no", "line_text", "is_row"),
        all_not_null(*(f"places.{name}" for name in REQUIRED_COLUMNS)).alias(
            "has_columns"
        ),
        (F.col("is_row") & (F.size("fields") > F.col("width"))).alias("overlong"),
        (is_unparseable("datahora") | is_unparseable("valor")).alias("bad_cell"),
        *schemas.READING_SCHEMA.names,
    )


def parse_lines_for_scoring(
    files: DataFrame, save: MaterializeFn = materialize
) -> DataFrame:
    """Parse lines and select the columns for auditing and scoring, so both can share one parse."""
    flag_cols = ["is_row", "has_columns", "overlong", "bad_cell"]
    lines = parse_lines(files, save=save)
    return lines.select("file_name", "file_date", *flag_cols, *REQUIRED_COLUMNS)


def parse_and_validate_lines(files: DataFrame) -> DataFrame:
    """Return the daily files' data lines with a rejection reason in ``refusal``, null if valid."""
    return validate_lines(parse_lines(filter_daily_files(files)))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate already parsed lines; see ``parse_and_validate_lines``."""
    rejection_reason = (
        F.when(F.col("overlong"), "overlong")
        .when(F.col("codestacao").isNull(), "no_gauge")
        .when(F.col("datahora").isNull(), "no_valid_time")
    )
    return lines.filter("is_row").withColumn("refusal", rejection_reason)


def filter_valid_readings(validated_lines: DataFrame) -> DataFrame:
    """Keep the valid readings from the output of ``parse_and_validate_lines``."""
    return validated_lines.filter(F.col("refusal").isNull()).select(
        *ARCHIVED_READING_SCHEMA.names
    )


def archived_readings(files: DataFrame) -> DataFrame:
    """Parse the daily files into typed readings, dropping invalid lines rather than whole files."""
    return filter_valid_readings(parse_and_validate_lines(files))


def parse_readings_for_day(
    files: DataFrame, day: date, separator: str = ","
) -> DataFrame:
    """Parse the readings for ``day`` from all of its files, skipping files with a malformed line."""
    lines = parse_lines(filter_files_for_day(files, day), separator)
    is_invalid = ~F.col("has_columns") | F.col("overlong") | F.col("bad_cell")
    return (
        drop_invalid_files(lines, is_invalid)
        .filter(F.to_date("datahora") == day)
        .select(*ARCHIVED_READING_SCHEMA.names)
    )


def audit_files(lines: DataFrame, gauges: DataFrame) -> DataFrame:
    """Return each file's ``verdict``: ``ok`` or the reason it is excluded from the history.

    ``lines`` is the output of ``parse_lines``. Any line with too many fields invalidates its file.
    An unparseable timestamp or value does so only if the line belongs to a scored station.
    """
    scored_stations = gauges.filter("scored").select(
        F.col("nome").alias("suspect"), "scored"
    )
    bad_cell_station = F.when(F.col("bad_cell"), F.col("nome"))
    line_stats = lines.groupBy("file_name", bad_cell_station.alias("suspect")).agg(
        F.count_if("is_row").alias("n_lines"),
        F.bool_and("has_columns").alias("has_columns"),
        F.bool_or("overlong").alias("overlong"),
    )
    file_status = (
        F.when(~_is_daily_file(), "ignored")
        .when(F.sum("n_lines") == 0, "empty")
        .when(~F.bool_and("has_columns"), "bad_header")
        .when(F.bool_or(F.col("overlong") | F.col("scored")), "bad_row")
        .otherwise("ok")
    )
    return (
        line_stats.join(scored_stations.distinct(), "suspect", "left")
        .groupBy("file_name")
        .agg(
            extract_file_date().alias("file_date"),
            file_status.alias("verdict"),
            F.sum("n_lines").alias("n_lines"),
        )
    )


def filter_by_accepted_files(df: DataFrame, audit: DataFrame) -> DataFrame:
    """Keep the rows whose ``file_name`` passed the audit."""
    return lookup_join(
        df, audit.filter(F.col("verdict") == "ok"), "file_name", "left_semi"
    )


def rejected_files(audit: DataFrame) -> DataFrame:
    """Keep the audited files that contain data but cannot be scored."""
    return audit.filter(F.col("verdict").isin("bad_header", "bad_row"))
