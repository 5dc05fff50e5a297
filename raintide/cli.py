"""Command-line interface: one subcommand per scheduled job, plus ``query`` for named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from raintide import schemas, storage
from raintide.analytics import diagram
from raintide.config import DEFAULT_SCOPE, FeedScope, local_today
from raintide.functions.labels import CAPTIONS
from raintide.jobs import consolidate, daily_files, history, ingest, live, maintenance
from raintide.plans.catalog import get_named_queries
from raintide.session import build_session
from raintide.sinks.exports import ARCHIVE_AREAS, export_archive, export_history
from raintide.sources.archive import parse_readings_for_day, warn_if_no_daily_files
from raintide.sources.tables import read_gauges, read_table, read_table_stream
from raintide.sources.text_files import read_text_files
from raintide.sources.tide import (
    TideError,
    to_tide_table,
    load_tolerant,
    load_validated_tide,
)
from raintide.streaming.job import REFRESH_INTERVAL
from raintide.streaming.risk import LiveRisk

logger = logging.getLogger(__name__)

_PATH_OPTIONS = {
    "responses": "Parquet table of landed responses",
    "deliveries": "Parquet log of delivered readings",
    "store": "folder of the readings store",
    "gauges": "gauge registry, as Parquet or CSV",
    "archive": "folder or Parquet table of daily rain files",
    "tide": "tide file, or a folder or Parquet table of them",
    "history": "where the history is kept",
    "source": "tide file, or a folder or Parquet table of them",
    "destination": "folder to write to",
    "home": "folder for the job's tables and checkpoint",
    "data": "folder of input tables",
}


class UsageError(ValueError):
    """Raised when an option does not apply to the selected query."""


def _build_scope(options: argparse.Namespace) -> FeedScope:
    return FeedScope(uf=options.uf, sensor=options.sensor, zone=options.zone)


def _read_tide_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_text_files(spark, options.tide, options.tide_name)


def _require_path_exists(spark: SparkSession, path: str) -> None:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")


def _require_path_absent(spark: SparkSession, path: str) -> None:
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        _require_path_absent(result.sparkSession, output_path)
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def _cmd_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load landed responses into the readings store."""
    gauges = read_gauges(spark, options.gauges)
    ingest.ingest(
        spark, options.responses, options.store, gauges, _build_scope(options)
    )


def _cmd_cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest landed responses, then score every closed day into a Parquet history."""
    consolidate.run_cycle(
        read_table(spark, options.responses, schemas.RESPONSES_SCHEMA),
        read_gauges(spark, options.gauges),
        load_validated_tide(_read_tide_files(spark, options)),
        ingest.reading_store(spark, options.store),
        consolidate.get_history_table(spark, options.history),
        _build_scope(options),
    )


def _cmd_rescore_changes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rescore into a Parquet history only the station-days that changed since the last run."""
    consolidate.refresh_incrementally(
        read_table(spark, options.deliveries, schemas.DELIVERIES_SCHEMA),
        read_gauges(spark, options.gauges),
        load_validated_tide(_read_tide_files(spark, options)),
        consolidate.get_history_table(spark, options.history),
        options.today or local_today(),
    )


def _cmd_refresh_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rescore the archive's closed days into the CSV history."""
    history.refresh_history(
        spark,
        options.archive,
        options.tide,
        options.history,
        read_gauges(spark, options.gauges),
        options.today or local_today(),
        tide_name=options.tide_name,
        output=options.output,
    )


def _cmd_live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score today's readings, from the daily files or from the store."""
    today = options.today or local_today()
    if options.store:
        readings = ingest.reading_store(spark, options.store).read([today])
    else:
        files = read_text_files(spark, options.archive)
        warn_if_no_daily_files(files, options.archive)
        readings = parse_readings_for_day(files, today)
    gauges = read_gauges(spark, options.gauges)
    result = live.score_live(readings, _read_tide_files(spark, options), gauges, today)
    if options.diagram:
        result = diagram.build_diagram_points(result, [options.diagram])
    elif options.surface:
        result = diagram.build_labelled_surface(result, options.surface)
    _write_or_show(result, options.output)


def _cmd_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep today's risk current in <home>/board as deliveries land, until stopped."""
    tide = to_tide_table(
        storage.materialize(load_tolerant(_read_tide_files(spark, options)))
    )
    job = LiveRisk(spark, options.home, read_gauges(spark, options.gauges), tide)
    deliveries = read_table_stream(spark, options.deliveries, schemas.DELIVERIES_SCHEMA)
    job.start(deliveries, timedelta(seconds=options.every)).awaitTermination()


def _cmd_file_cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest responses, publish daily files, and score the CSV history and today from them."""
    locations = daily_files.Locations(
        *(
            options.responses,
            options.store,
            options.archive,
            options.tide,
            options.history,
        ),
        history_tide_name=options.tide_name,
        live_tide_name=options.tide_name,
    )
    gauges = read_gauges(spark, options.gauges)
    today = options.today or local_today(options.zone)
    report = daily_files.run_file_cycle(
        spark, locations, gauges, today, _build_scope(options)
    )
    _write_or_show(report.board, options.output)


def _cmd_export_readings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the readings store as an archive of daily CSV files."""
    _require_path_exists(spark, options.store)
    store = ingest.reading_store(spark, options.store)
    export_archive(store.read(), options.destination, options.areas)
    for day, total in store.totals().items():
        logger.info("%s: %d readings published", day, total)


def _cmd_export_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a Parquet history as ordered CSV."""
    _require_path_exists(spark, options.history)
    export_history(
        read_table(spark, options.history, schemas.HISTORY_SCHEMA), options.destination
    )


def _cmd_repair_tide(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite tide files without their merge-conflict markers."""
    _require_path_exists(spark, options.source)
    _require_path_absent(spark, options.destination)
    maintenance.repair_tide_files(spark, options.source, options.destination)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query."""
    query = get_named_queries()[options.name]
    query_kwargs = {
        name: value
        for name in ("today", "cutoff", "home")
        if (value := vars(options)[name])
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise UsageError(f"{options.name} takes no --{min(unsupported)}")
    _write_or_show(query(spark, options.data, **query_kwargs), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="raintide", description="Flood risk from rain and tide."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_option in path_options:
            subparser.add_argument(
                f"--{path_option}", required=True, help=_PATH_OPTIONS[path_option]
            )
        return subparser

    ingest_cmd = add_command("ingest", _cmd_ingest, "responses", "store", "gauges")
    cycle_cmd = add_command(
        "cycle", _cmd_cycle, "responses", "store", "gauges", "tide", "history"
    )
    rescore_cmd = add_command(
        "rescore-changes",
        _cmd_rescore_changes,
        "deliveries",
        "gauges",
        "tide",
        "history",
    )
    refresh_cmd = add_command(
        "refresh-history", _cmd_refresh_history, "archive", "tide", "history", "gauges"
    )
    live_cmd = add_command("live", _cmd_live, "tide", "gauges")
    watch_cmd = add_command("watch", _cmd_watch, "deliveries", "tide", "gauges", "home")
    file_cycle_cmd = add_command(
        "file-cycle",
        _cmd_file_cycle,
        "responses",
        "store",
        "archive",
        "tide",
        "history",
        "gauges",
    )
    export_readings_cmd = add_command(
        "export-readings", _cmd_export_readings, "store", "destination"
    )
    add_command("export-history", _cmd_export_history, "history", "destination")
    add_command("repair-tide", _cmd_repair_tide, "source", "destination")
    query_cmd = add_command("query", _cmd_query, "data")

    rain_source_group = live_cmd.add_mutually_exclusive_group(required=True)
    for path_option in ("archive", "store"):
        rain_source_group.add_argument(
            f"--{path_option}", help=_PATH_OPTIONS[path_option]
        )
    for cmd in (ingest_cmd, cycle_cmd, file_cycle_cmd):
        cmd.add_argument("--uf", default=DEFAULT_SCOPE.uf, help="state to keep")
        cmd.add_argument(
            "--sensor", type=int, default=DEFAULT_SCOPE.sensor, help="sensor kind"
        )
        cmd.add_argument("--zone", default=DEFAULT_SCOPE.zone, help="local time zone")
    for cmd in (rescore_cmd, refresh_cmd, live_cmd, file_cycle_cmd, query_cmd):
        cmd.add_argument(
            "--today", type=date.fromisoformat, help="the day that is still open"
        )
    for cmd in (
        cycle_cmd,
        rescore_cmd,
        refresh_cmd,
        live_cmd,
        watch_cmd,
        file_cycle_cmd,
    ):
        cmd.add_argument(
            "--tide-name", help="which file to use, if the location has several"
        )
    for cmd in (live_cmd, file_cycle_cmd, query_cmd):
        cmd.add_argument(
            "--output", help="new folder for Parquet; else some rows are shown"
        )
    refresh_cmd.add_argument(
        "--output", help="write the merged history here instead of in place"
    )
    chart_group = live_cmd.add_mutually_exclusive_group()
    chart_group.add_argument(
        "--diagram", choices=CAPTIONS, help="give chart points in this language"
    )
    chart_group.add_argument(
        "--surface", choices=CAPTIONS, help="give the background in this language"
    )
    refresh_seconds = REFRESH_INTERVAL.total_seconds()
    watch_cmd.add_argument(
        "--every", type=float, default=refresh_seconds, help="seconds between refreshes"
    )
    export_readings_cmd.add_argument(
        "--areas", type=int, default=ARCHIVE_AREAS, help="files per day"
    )
    query_cmd.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the list command"
    )
    query_cmd.add_argument(
        "--cutoff", type=date.fromisoformat, help="a model's first held-out day"
    )
    query_cmd.add_argument(
        "--home", help="where a stream resumes from or a model is stored"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:<30}{query.__doc__}"
                for name, query in get_named_queries().items()
            )
        )
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("raintide").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (TideError, UsageError, FileExistsError, FileNotFoundError) as exc:
        logger.error("%s", exc)
        return 1
    return 0
