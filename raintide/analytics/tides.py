"""Merge-conflict cleanup, data quality checks and summaries for tide files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintide.functions import clock, parsing
from raintide.functions.nulls import is_distinct_from, all_not_null
from raintide.operators.keyed import keep_last_per_key
from raintide.operators.runs import with_run_numbers
from raintide.operators.windows import adjacent_value, with_blocked_windows
from raintide.sources.text_files import CHUNK_KEY, LINES_PER_CHUNK, prefilter_by_content
from raintide.sources.tide import split_numbered_lines
from raintide.storage import materialize

_HOURS_PER_BLOCK = 4 * clock.HOURS_PER_WEEK


def without_markers(files: DataFrame) -> DataFrame:
    """Drop merge-conflict markers and renumber the lines, keeping both sides of each conflict."""
    content_lines = split_numbered_lines(files).filter(
        parsing.extract_conflict_marker(F.col("line_text")).isNull()
    )
    running_total = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("chunk_no")
    )
    chunk_offsets = (
        content_lines.groupBy(*CHUNK_KEY)
        .count()
        .withColumn("lines_before", running_total - F.col("count"))
    )
    row_in_chunk = F.row_number().over(
        Window.partitionBy(*CHUNK_KEY).orderBy("line_no")
    )
    return content_lines.join(chunk_offsets, CHUNK_KEY).select(
        "file_name",
        (F.col("lines_before") + row_in_chunk).alias("line_no"),
        F.col("line_no").alias("source_line_no"),
        "line_text",
    )


def _parse_conflict_sections(files: DataFrame) -> DataFrame:
    """Parse markers and timestamped lines in conflicted files; each marker starts a ``run_no``."""
    line = F.col("line_text")
    height = parsing.field_at(parsing.split_fields(line, ";"), F.lit(2))
    parsed = split_numbered_lines(
        prefilter_by_content(files, parsing.CONFLICT_MARKERS[0])
    ).select(
        *CHUNK_KEY,
        "line_no",
        parsing.extract_conflict_marker(line).alias("marker"),
        clock.hour_number(parsing.parse_leading_time(line)).alias("hour_no"),
        parsing.parse_decimal_comma(height).alias("am"),
    )

    def is_not_marker(_: Column, current: Column) -> Column:
        return current["marker"].isNull()

    numbered = with_run_numbers(
        parsed, ["file_name"], "line_no", F.col("chunk_no"), ["marker"], is_not_marker
    )
    return numbered.filter(all_not_null("marker") | all_not_null("hour_no")).drop(
        "previous", "chunk_no"
    )


def conflicts(files: DataFrame) -> DataFrame:
    """Compare the "ours" and "theirs" tide heights for each merge-conflict block and hour."""
    sections = materialize(_parse_conflict_sections(files))
    markers = with_blocked_windows(
        sections.filter(all_not_null("marker")),
        ["file_name"],
        "run_no",
        lambda window: {
            "three": F.array(*(F.lead("marker", n).over(window) for n in range(3)))
        },
        block_size=LINES_PER_CHUNK,
        ahead=2,
    )
    sides = markers.filter(
        F.col("three") == F.lit(list(parsing.CONFLICT_MARKERS))
    ).select(
        "file_name",
        F.col("line_no").alias("block_line"),
        F.posexplode(F.array("run_no", F.col("run_no") + 1)).alias("side", "run_no"),
    )

    def last_height_for_side(side: int) -> Column:
        return F.max_by(F.struct("am"), F.when(F.col("side") == side, F.col("line_no")))

    status = (
        F.when(~all_not_null("theirs"), "ours_only")
        .when(~all_not_null("ours"), "theirs_only")
        .when(is_distinct_from("ours.am", "theirs.am"), "different")
        .otherwise("same")
    )
    heights = sections.filter(all_not_null("hour_no")).drop("marker")
    return (
        keep_last_per_key(heights, ["file_name", "run_no", "hour_no"], ["line_no"])
        .join(sides, ["file_name", "run_no"])
        .groupBy(
            "file_name",
            "block_line",
            clock.hour_start(F.col("hour_no")).alias("hour_start"),
        )
        .agg(
            last_height_for_side(0).alias("ours"),
            last_height_for_side(1).alias("theirs"),
        )
        .withColumns({"am_ours": F.col("ours.am"), "am_theirs": F.col("theirs.am")})
        .withColumn("status", status)
        .drop("ours", "theirs")
    )


def get_hourly_heights(heights: DataFrame) -> DataFrame:
    """Return ``(file_name, hour_no, am)`` from each hour's last line, even if ``am`` is null."""
    hourly = heights.select(
        "file_name",
        clock.hour_number(F.col("datahora")).alias("hour_no"),
        "line_no",
        "am",
    )
    return keep_last_per_key(hourly, ["file_name", "hour_no"], ["line_no"]).drop(
        "line_no"
    )


def _hour_block() -> Column:
    return F.floor(F.col("hour_no") / _HOURS_PER_BLOCK)


def find_coverage_gaps(heights: DataFrame) -> DataFrame:
    """Find runs of consecutive hours in each file that are missing or have a null height.

    Hours are grouped so that each group ends with the first non-null height after its gap.
    """
    hour_no = F.col("hour_no")
    n_hours = F.col("last") - F.col("first") + 1

    def is_previous_height_null(previous: Column, _: Column) -> Column:
        return previous["am"].isNull()

    hourly = materialize(get_hourly_heights(heights))
    return (
        with_run_numbers(
            hourly,
            ["file_name"],
            "hour_no",
            _hour_block(),
            ["hour_no", "am"],
            is_previous_height_null,
        )
        .groupBy("file_name", "run_no")
        .agg(
            F.min(F.coalesce(F.col("previous.hour_no") + 1, hour_no)).alias("first"),
            F.max(hour_no - all_not_null("am").cast("int")).alias("last"),
            F.count_if(~all_not_null("am")).alias("n_empty"),
        )
        .filter(n_hours > 0)
        .select(
            "file_name",
            clock.hour_start(F.col("first")).alias("first_hour"),
            clock.hour_start(F.col("last")).alias("last_hour"),
            n_hours.alias("n_hours"),
            (n_hours - F.col("n_empty")).alias("n_absent"),
        )
    )


def find_tide_extrema(heights: DataFrame) -> DataFrame:
    """Find each file's high and low tides, with the range from the preceding opposite extremum."""
    am = F.col("am")
    previous_am = F.col("before")
    next_am = F.col("after")
    hourly = with_blocked_windows(
        get_hourly_heights(heights),
        ["file_name"],
        "hour_no",
        lambda window: {
            "before": adjacent_value("am", "hour_no", window, -1),
            "after": adjacent_value("am", "hour_no", window, 1),
        },
        block_size=_HOURS_PER_BLOCK,
        back=1,
        ahead=1,
    )
    kind = F.when((am > previous_am) & (am >= next_am), "high").when(
        (am < previous_am) & (am <= next_am), "low"
    )
    extrema = materialize(
        hourly.select("file_name", "hour_no", kind.alias("kind"), am).filter(
            all_not_null("kind")
        )
    )
    kind_changed = F.col("kind") != F.col("previous.kind")
    return with_run_numbers(
        extrema, ["file_name"], "hour_no", _hour_block(), ["kind", "am"]
    ).select(
        "file_name",
        clock.hour_start(F.col("hour_no")).alias("hour_start"),
        "kind",
        am,
        F.when(kind_changed, F.abs(am - F.col("previous.am"))).alias("range_m"),
    )
