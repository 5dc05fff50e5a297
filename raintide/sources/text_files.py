"""Read text files into DataFrames of numbered lines.

Spark's CSV reader resolves columns by position, handles errors per line and discards line numbers.
The exchange files need columns resolved by name, vary in header and delimiter, and are accepted or
rejected as a whole. They are therefore read as plain text and parsed with column expressions.

A ``files`` DataFrame has one of two layouts, both with a ``file_name`` column to filter on. A table
of files has one row per file, with its ``content``. Files on disk have one row per line, so Spark
can split them. Both layouts are converted to chunks of lines, which are distributed across the
cluster before parsing. Every chunk includes its file's header.
"""

from collections.abc import Callable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raintide import schemas, storage
from raintide.functions.nulls import all_not_null
from raintide.operators.workload import num_partitions_for_text
from raintide.sources.tables import read_table, build_stream_reader, read_table_stream

LINES_PER_CHUNK = 2_000
CHUNK_KEY = ["file_name", "chunk_no"]

LinePredicate = Callable[[Column], Column]
MaterializeFn = Callable[[DataFrame], DataFrame]


def _is_parquet_path(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _add_file_metadata(df: DataFrame) -> DataFrame:
    """Add each line's ``file_name`` and the input ``split`` it was read from.

    For output of ``write_text_files``, ``file_name`` comes from the partition directory.
    """
    part_name = F.col("_metadata.file_name")
    if "file_name" not in df.columns:
        decoded_name = F.url_decode(F.replace(part_name, F.lit("+"), F.lit("%2B")))
        df = df.withColumn("file_name", decoded_name)
    input_split = F.struct(part_name.alias("part"), "_metadata.file_block_start")
    line = F.regexp_replace("value", r"\r\z", "")
    return df.select("file_name", input_split.alias("split"), line.alias("line"))


def read_text_files(
    spark: SparkSession, location: str, file_name: str | None = None
) -> DataFrame:
    """Read the files at ``location``, optionally filtered to ``file_name``.

    The location can be a text file, a directory of text files, or a Parquet table of files whose
    path ends in ``.parquet``. A missing location returns an empty DataFrame.
    """
    if not storage.exists(spark, location):
        files = schemas.empty_table(spark, schemas.TEXT_FILES_SCHEMA)
    elif _is_parquet_path(location):
        files = read_table(spark, location, schemas.TEXT_FILES_SCHEMA)
    else:
        files = _add_file_metadata(spark.read.text(location, lineSep="\n"))
    return files.filter(F.col("file_name") == file_name) if file_name else files


def list_file_names(spark: SparkSession, location: str) -> DataFrame:
    """List every ``file_name`` at ``location``, including empty files that a scan would miss."""
    if _is_parquet_path(location):
        return (
            read_text_files(spark, location)
            .select("file_name")
            .filter(all_not_null("file_name"))
        )
    names = [
        (
            unquote(name.removeprefix("file_name="))
            if name.startswith("file_name=")
            else name
        )
        for name in storage.list_names(spark, location)
        if not name.startswith(("_", "."))
    ]
    return spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string())}))


def read_text_files_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the files arriving at ``location``. A file never spans two micro-batches."""
    if _is_parquet_path(location):
        return read_table_stream(spark, location, schemas.TEXT_FILES_SCHEMA)
    return _add_file_metadata(build_stream_reader(spark).text(location, lineSep="\n"))


def prefilter_by_content(files: DataFrame, text: str) -> DataFrame:
    """Keep the files containing ``text``. No-op for files on disk, where the check is expensive."""
    return (
        files.filter(F.col("content").contains(text))
        if "content" in files.columns
        else files
    )


def _find_header_position(lines: Column, should_skip: LinePredicate) -> Column:
    """Return the 1-based position of the first non-skipped line, or 0 if all are skipped."""
    position = F.array_position(
        F.transform(lines, lambda line: ~should_skip(line)), True
    )
    return F.when(~should_skip(F.get(lines, 0)), 1).otherwise(position.cast("int"))


def _chunk_file_contents(files: DataFrame, should_skip: LinePredicate) -> DataFrame:
    content = F.col("content")
    lines = F.col("pieces")
    offset = F.col("lines_before")
    has_trailing_empty = (content == "") | content.endswith("\n")
    last_index = F.greatest(F.col("n_lines") - 1, F.lit(0))
    chunk_offsets = F.sequence(F.lit(0), last_index, F.lit(LINES_PER_CHUNK))
    chunk_size = F.least(F.col("n_lines") - offset, F.lit(LINES_PER_CHUNK))
    return (
        files.withColumn(
            "pieces", F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")
        )
        .withColumn("n_lines", F.size(lines) - has_trailing_empty.cast("int"))
        .withColumn("header_no", _find_header_position(lines, should_skip))
        .select("*", F.posexplode(chunk_offsets).alias("chunk_no", "lines_before"))
        .select(
            *CHUNK_KEY,
            "lines_before",
            "header_no",
            F.get(lines, F.col("header_no") - 1).alias("header"),
            F.slice(lines, offset + 1, chunk_size).alias("lines"),
        )
        .repartition(num_partitions_for_text(files), *CHUNK_KEY)
    )


def _chunk_scanned_lines(
    files: DataFrame, should_skip: LinePredicate, save: MaterializeFn
) -> DataFrame:
    """Group scanned lines into chunks, then derive chunk numbers and headers from chunk metadata.

    Line order is only available during the scan, so the chunks are materialized once.
    """
    key_cols = ["file_name", "split", "bundle"]
    lines = F.col("lines")
    header_pos = F.col("first")
    chunks = save(
        files.withColumn("scan_order", F.monotonically_increasing_id())
        .groupBy(
            *key_cols[:2], F.expr(f"scan_order div {LINES_PER_CHUNK}").alias("bundle")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("scan_order", "line")))["line"].alias(
                "lines"
            )
        )
        .withColumns(
            {"size": F.size(lines), "first": _find_header_position(lines, should_skip)}
        )
        .withColumn("first_text", F.get(lines, header_pos - 1))
    )
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("split", "bundle")
    header_candidate = F.struct(
        (F.col("lines_before") + header_pos).alias("header_no"),
        F.col("first_text").alias("header"),
    )
    chunk_metadata = (
        chunks.withColumn("chunk_no", F.row_number().over(ordered_window) - 1)
        .withColumn("lines_before", F.sum("size").over(ordered_window) - F.col("size"))
        .withColumn(
            "opening", F.min(F.when(header_pos > 0, header_candidate)).over(file_window)
        )
        .select(*key_cols, "chunk_no", "lines_before", "opening.*")
    )
    return (
        chunks.select(*key_cols, lines)
        .join(chunk_metadata, key_cols, "left")
        .drop("split", "bundle")
    )


def split_into_chunks(
    files: DataFrame,
    should_skip: LinePredicate,
    save: MaterializeFn = storage.materialize,
) -> DataFrame:
    """Split files into chunks of ``lines``. An empty file in a table still yields one chunk.

    ``header`` is the file's first non-skipped line and ``header_no`` is its line number. Add
    header-derived columns to this result so they are computed once per chunk. Files on disk
    require an intermediate table; long-running jobs should pass a ``save`` that cleans it up.
    """
    named_files = files.filter(all_not_null("file_name"))
    if "content" in files.columns:
        return _chunk_file_contents(named_files, should_skip)
    return _chunk_scanned_lines(named_files, should_skip, save)


def explode_chunks(chunks: DataFrame, should_skip: LinePredicate) -> DataFrame:
    """Return one row per line, with a 1-based ``line_no``, ``line_text`` and the chunk's columns.

    ``is_row`` flags the non-skipped lines after the header. A file with no lines yields one row
    with null text.
    """
    is_after_header = F.col("line_no") > F.col("header_no")
    return (
        chunks.select("*", F.posexplode_outer("lines").alias("_place", "line_text"))
        .withColumn("line_no", F.col("lines_before").cast("long") + F.col("_place") + 1)
        .withColumn(
            "is_row",
            (is_after_header & ~should_skip(F.col("line_text"))).eqNullSafe(True),
        )
        .drop("lines", "_place")
    )


def drop_invalid_files(lines: DataFrame, is_invalid: Column) -> DataFrame:
    """Drop all lines of any file that contains an invalid line.

    The anti join uses the chunk key rather than the file name, so large files do not cause skew.
    """
    rejected_chunks = (
        lines.groupBy(*CHUNK_KEY)
        .agg(F.bool_or(is_invalid).alias("faulty"))
        .withColumn(
            "spoiled", F.bool_or("faulty").over(Window.partitionBy("file_name"))
        )
        .filter("spoiled")
    )
    return lines.join(rejected_chunks, CHUNK_KEY, "left_anti")
