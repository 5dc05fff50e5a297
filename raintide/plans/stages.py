"""Queries that expose the intermediate stages of each job, for debugging and tracing lineage.

They are in pipeline order: responses, store, archive, tide, scoring, merging and diagram.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintide import schemas
from raintide.analytics import diagram, feed_audit, scoring
from raintide.analytics.readings import (
    get_latest_readings_by_day,
    with_local_date,
    with_scope_flag,
)
from raintide.functions import clock, labels, parsing, risk
from raintide.functions.nulls import all_not_null
from raintide.functions.rain import rain_index
from raintide.jobs import ingest
from raintide.operators import keyed
from raintide.operators.days import around, on_days
from raintide.operators.joins import salted_lookup_join
from raintide.operators.ranks import with_position
from raintide.plans import defaults
from raintide.plans.risk import flood_risk_hourly
from raintide.sinks.exports import export_history, newest_first
from raintide.sources import archive, feed, tide
from raintide.sources.exports import read_history
from raintide.sources.tables import TableCatalog
from raintide.storage import materialize, make_temp_path


def responses_with_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed responses, excluding failed, unparseable, empty and no-result ones."""
    outcomes = feed_audit.classify_responses(
        TableCatalog(spark, data_dir)["feed_payloads"]
    )
    return outcomes.filter(F.col("outcome").isin("readings", "notice"))


def response_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response item that has a gauge code, with its raw, unvalidated timestamp."""
    items = feed.explode_responses(
        TableCatalog(spark, data_dir)["feed_payloads"]
    ).filter(all_not_null("codestacao"))
    return items.select(
        "seq",
        "item_no",
        "codestacao",
        "raw_time",
        *schemas.READING_DETAILS_SCHEMA.names
    )


def local_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw UTC timestamp from the feed with the local timestamp it is stored as."""
    items = feed.explode_responses(
        TableCatalog(spark, data_dir)["feed_payloads"]
    ).filter(all_not_null("raw_time"))
    return items.select("seq", "item_no", "raw_time", "datahora")


def open_days_on_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local dates each response may cover: its landing date and the day before."""
    today = clock.local_date(F.col("landed_at"))
    return TableCatalog(spark, data_dir)["feed_payloads"].select(
        "seq",
        "landed_at",
        today.alias("today"),
        F.date_sub(today, 1).alias("yesterday"),
    )


def readings_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed readings to polled gauges and the target state and sensor."""
    tables = TableCatalog(spark, data_dir)
    flagged = with_scope_flag(
        feed.extract_readings(tables["feed_payloads"]), tables["gauges"]
    )
    return flagged.filter("in_scope").select(
        "seq", "item_no", *schemas.READING_SCHEMA.names
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the latest delivery per gauge and timestamp."""
    return get_latest_readings_by_day(
        TableCatalog(spark, data_dir)["rain_readings"]
    ).select(*schemas.READING_SCHEMA.names)


def readings_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings with row numbers, ordered by station and timestamp."""
    return with_position(
        latest_readings(spark, data_dir), "nome", "datahora", "codestacao"
    )


def readings_of_open_days(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the latest readings dated today or yesterday, which the feed can still update."""
    is_open = on_days(F.col("datahora"), around([today], before=1))
    return latest_readings(spark, data_dir).filter(is_open)


def row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated readings per day and the total rows in the history."""
    readings = with_local_date(latest_readings(spark, data_dir))
    row_count = F.count("*").alias("n_rows")
    daily_counts = readings.groupBy(
        F.lit("readings").alias("counted"), "local_date"
    ).agg(row_count)
    history_count = _load_history(spark, data_dir).agg(
        F.lit("history").alias("counted"), row_count
    )
    return keyed.union_batches([daily_counts, history_count])


def imported_store(
    spark: SparkSession, data_dir: str, last_run: datetime = defaults.LAST_REFRESH
) -> DataFrame:
    """Build a readings store from the deliveries before ``last_run``, then upsert the rest."""
    deliveries = TableCatalog(spark, data_dir)["rain_readings"]
    store = ingest.reading_store(spark, make_temp_path(spark, "readings"))
    is_before_last_run = F.col("stored_at") < clock.timestamp_ntz_literal(last_run)
    for batch in (
        deliveries.filter(is_before_last_run),
        deliveries.filter(~is_before_last_run),
    ):
        store.upsert(get_latest_readings_by_day(batch), order=["seq"], arranged=True)
    return store.read().drop("seq")


def readings_from_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the log, feed and archive readings, keeping the provenance of each row."""
    tables = TableCatalog(spark, data_dir)
    sources = {
        "log": tables["rain_readings"],
        "feed": feed.extract_readings(tables["feed_payloads"]),
        "archive": archive.archived_readings(tables["rain_files"]),
    }
    combined = keyed.union_batches(
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    return combined.select(
        "source", "seq", "file_name", "codestacao", "datahora", "valor"
    )


def archive_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date parsed from each archive file name, or null if it has none."""
    files = TableCatalog(spark, data_dir)["rain_files"]
    return files.select("file_name", archive.extract_file_date().alias("file_date"))


def closed_archive_files(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the daily files that are eligible for a history refresh."""
    files = archive.filter_closed_files(
        TableCatalog(spark, data_dir)["rain_files"], today
    )
    return files.select("file_name", archive.extract_file_date().alias("file_date"))


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line of the daily files with its file date and rejection reason, if any."""
    lines = archive.parse_and_validate_lines(
        TableCatalog(spark, data_dir)["rain_files"]
    )
    return lines.select(*archive.ARCHIVED_READING_SCHEMA.names, "refusal")


def readings_of_accepted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings from accepted archive files, plus one row per rejected file."""
    tables = TableCatalog(spark, data_dir)
    lines = archive.parse_lines(archive.filter_daily_files(tables["rain_files"]))
    lines = materialize(lines.drop("line_text"))
    audit = archive.audit_files(lines, tables["gauges"])
    readings = archive.filter_by_accepted_files(
        archive.filter_valid_readings(archive.validate_lines(lines)), audit
    )
    rejected = archive.rejected_files(audit).drop("n_lines")
    return keyed.union_batches([readings.withColumn("verdict", F.lit("ok")), rejected])


def rightly_filed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived readings whose date matches their file date."""
    readings = archive.archived_readings(TableCatalog(spark, data_dir)["rain_files"])
    return readings.filter(archive.matches_file_date())


def archive_of_today(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the lines that the live view reads from today's archive files."""
    return archive.parse_readings_for_day(
        TableCatalog(spark, data_dir)["rain_files"], today
    )


def clean_tide_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tide file lines, excluding blank lines and merge conflict markers."""
    lines = tide.split_numbered_lines(TableCatalog(spark, data_dir)["tide_files"])
    return lines.filter(~tide.is_noise(F.col("line_text"))).drop("chunk_no")


def tide_line_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tide line's raw time field and the timestamp from the tolerant parser."""
    lines = tide.parse_lines_tolerant(
        TableCatalog(spark, data_dir)["tide_files"]
    ).filter("is_row")
    return lines.select("file_name", "line_no", "time", "datahora")


def tide_line_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tide line's raw height field and the value from the tolerant parser."""
    lines = tide.parse_lines_tolerant(
        TableCatalog(spark, data_dir)["tide_files"]
    ).filter("is_row")
    return lines.select("file_name", "line_no", "height", "am")


def timed_tide_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tide rows with a valid timestamp, left untruncated; the height may be null."""
    return tide.load_tolerant(TableCatalog(spark, data_dir)["tide_files"])


def canonical_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rain and tide files under canonical column names, regardless of their headers."""
    tables = TableCatalog(spark, data_dir)
    rain = archive.archived_readings(tables["rain_files"]).withColumnRenamed(
        "nome", "nomeestacao"
    )
    combined = keyed.union_batches([rain, tide.load_tolerant(tables["tide_files"])])
    return combined.select(
        "file_name", "line_no", "datahora", "nomeestacao", "valor", "am"
    )


def station_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scoring columns of the latest readings, aliasing ``nome`` to match the history."""
    station = F.col("nome").alias("nomeestacao")
    return latest_readings(spark, data_dir).select(
        station, "codestacao", "datahora", "valor"
    )


def scored_station_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements whose station name exactly matches a scored station."""
    station_names = scoring.get_scored_station_names(
        TableCatalog(spark, data_dir)["gauges"]
    ).toDF("nomeestacao")
    measurements = station_measurements(spark, data_dir)
    return salted_lookup_join(
        measurements, station_names, ["nomeestacao"], F.col("datahora"), "left_semi"
    )


def reading_hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and hour keys used to score each reading."""
    hour_keys = clock.hour_labels(clock.hour_number(F.col("datahora")))
    return latest_readings(spark, data_dir).select("codestacao", "datahora", *hour_keys)


def _compute_rain_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_daily_sums(
        scoring.aggregate_station_readings(latest_readings(spark, data_dir))
    )


def short_rain_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 10-minute rain sum per station and reading timestamp."""
    short_sum, _ = scoring.sums_as_doubles()
    return _compute_rain_sums(spark, data_dir).select(
        "nomeestacao", "datahora", short_sum
    )


def long_rain_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 2-hour rain sum per station and reading timestamp."""
    _, long_sum = scoring.sums_as_doubles()
    return _compute_rain_sums(spark, data_dir).select(
        "nomeestacao", "datahora", long_sum
    )


def _select_with_hour_labels(hours: DataFrame, *columns: str) -> DataFrame:
    return hours.select(*clock.hour_labels(F.col("hour_no")), "nomeestacao", *columns)


def hourly_last_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known value of each trailing sum for every station-hour with readings."""
    hours = scoring.aggregate_last_per_hour(
        _compute_rain_sums(spark, data_dir), scoring.STATION_DAY_KEY
    )
    return _select_with_hour_labels(hours, *scoring.RAIN_SUM_COLUMNS)


def hourly_sums_with_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly sums, filling gaps within each station-day with null rows."""
    hours = scoring.compute_hourly_index(
        scoring.aggregate_station_readings(latest_readings(spark, data_dir))
    )
    return _select_with_hour_labels(hours, *scoring.RAIN_SUM_COLUMNS)


def _compute_rain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    gauges = TableCatalog(spark, data_dir)["gauges"]
    return scoring.compute_station_index(latest_readings(spark, data_dir), gauges)


def rain_index_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rain index and its two component sums for the scored stations."""
    return _select_with_hour_labels(
        _compute_rain_index(spark, data_dir), *scoring.RAIN_SUM_COLUMNS, "vp"
    )


def rain_index_at_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rain index per station and reading timestamp."""
    vp = rain_index(*map(F.col, scoring.RAIN_SUM_COLUMNS)).alias("vp")
    return _compute_rain_sums(spark, data_dir).select("nomeestacao", "datahora", vp)


def rain_index_for_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rain index with only the columns stored in the history."""
    return _select_with_hour_labels(_compute_rain_index(spark, data_dir), "vp")


def rain_index_with_tide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the hourly rain index to every tide row for the same hour."""
    tide_heights = TableCatalog(spark, data_dir)["tide_hours"]
    joined = scoring.join_all_tide_rows(
        _compute_rain_index(spark, data_dir), tide_heights
    )
    return _select_with_hour_labels(joined, "tide_no", "vp", "am")


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, TableCatalog(spark, data_dir).path("risk_history"))


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to CSV and read it back as a refresh would; empty if there is none."""
    export_path = make_temp_path(spark, "history-csv")
    export_history(_load_history(spark, data_dir), export_path)
    return read_history(spark, export_path)


def history_hour_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start timestamp of each stored hour. A malformed key fails the query."""
    hour_start = parsing.require_time(F.concat_ws(" ", "data", "hora_ref"))
    return _load_history(spark, data_dir).select(
        *schemas.HISTORY_KEY, hour_start.alias("hour_start")
    )


def history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounded risk score from each stored rain index and tide height."""
    score = risk.history_score(F.col("vp"), F.col("am")).alias("score")
    return _load_history(spark, data_dir).select(*schemas.HISTORY_KEY, score)


def live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded live-view score from each stored rain index and tide height."""
    score = risk.live_score(F.col("vp"), F.col("am")).alias("score")
    return _load_history(spark, data_dir).select(*schemas.HISTORY_KEY, score)


def score_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk class of each stored score."""
    score_class = risk.risk_class(F.col("nivel_risco_valor")).alias("score_class")
    return _load_history(spark, data_dir).select(*schemas.HISTORY_KEY, score_class)


def stored_and_rescored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored history with a full rescore, without deduplicating."""
    return keyed.union_stored_and_new(
        _load_history(spark, data_dir), flood_risk_hourly(spark, data_dir)
    )


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a full rescore into the history without writing the result."""
    rescored = materialize(flood_risk_hourly(spark, data_dir))
    return keyed.merge(_load_history(spark, data_dir), rescored, schemas.HISTORY_KEY)


def history_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history with row numbers, in export order (newest first)."""
    return with_position(_load_history(spark, data_dir), *newest_first())


def diagram_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagram axis limits for each station-day."""
    return diagram.compute_axis_limits(_load_history(spark, data_dir))


def diagram_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each diagram, numbered in trajectory order."""
    trajectory = diagram.with_trajectory_step(_load_history(spark, data_dir))
    return trajectory.select(*diagram.DIAGRAM_KEY, "step", "vp", "am")


def diagram_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marker colour of each stored hour."""
    colour = labels.class_colour(F.col("classificacao_risco")).alias("colour")
    return _load_history(spark, data_dir).select(*schemas.HISTORY_KEY, colour)


def diagram_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title of each diagram in each language."""
    points = diagram.build_diagram_points(_load_history(spark, data_dir))
    return points.filter(F.col("step") == 1).select(
        *diagram.DIAGRAM_KEY, "lang", "title"
    )


def diagram_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hover text of each point in each language."""
    points = diagram.build_diagram_points(_load_history(spark, data_dir))
    return points.select(*schemas.HISTORY_KEY, "lang", "label")
