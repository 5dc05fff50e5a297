"""Data quality checks for gauges and readings: revisions, metadata changes, outages and anomalies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintide import schemas
from raintide.analytics.readings import get_latest_values
from raintide.functions import clock
from raintide.functions.names import folded_name
from raintide.functions.nulls import all_not_null
from raintide.operators.joins import lookup_join, filter_groups
from raintide.operators.runs import quantile_blocks, with_run_numbers, with_next_run
from raintide.operators.workload import num_partitions_for_rows
from raintide.storage import materialize, scratch_tables

OUTAGE_THRESHOLD = timedelta(hours=2)

# A reading above SPIKE_THRESHOLD_MM is a spike. A value of at least STUCK_THRESHOLD_MM is stuck
# if it occurs in MIN_STUCK_RUN_LENGTH or more consecutive readings.
SPIKE_THRESHOLD_MM = 40
STUCK_THRESHOLD_MM = 1
MIN_STUCK_RUN_LENGTH = 6


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Return every version of each corrected reading, with its validity interval by storage time."""
    key = schemas.READING_KEY
    has_multiple_values = (F.min("valor") < F.max("valor")) | F.count("valor").between(
        1, F.count("*") - 1
    )
    values = deliveries.select(*key, "seq", "stored_at", "valor")
    corrected = materialize(
        filter_groups(values, key, has_multiple_values, spread_by=F.col("seq"))
    )
    versions = (
        with_run_numbers(
            corrected, key, "seq", quantile_blocks(corrected, "seq"), ["valor"]
        )
        .groupBy(*key, "run_no")
        .agg(
            F.min_by("valor", "seq").alias("valor"),
            F.count("*").alias("n_deliveries"),
            F.min_by("stored_at", "seq").alias("valid_from"),
        )
    )
    return with_next_run(versions, key, "valid_from", "valid_to").select(
        "codestacao",
        "datahora",
        F.col("run_no").cast("int").alias("version_no"),
        *("valor", "n_deliveries", "valid_from", "valid_to"),
    )


def build_metadata_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each gauge's reported name and coordinates."""
    metadata_cols = ["nome", "latitude", "longitude"]
    metadata = readings.filter(all_not_null(*metadata_cols)).select(
        *schemas.READING_KEY, *metadata_cols
    )
    periods = (
        with_run_numbers(
            metadata, ["codestacao"], "datahora", F.to_date("datahora"), metadata_cols
        )
        .groupBy("codestacao", "run_no", *metadata_cols)
        .agg(F.min("datahora").alias("valid_from"), F.count("*").alias("n_readings"))
    )
    return with_next_run(periods, ["codestacao"], "valid_from", "valid_to").select(
        "codestacao",
        F.col("run_no").cast("int").alias("period_no"),
        *metadata_cols,
        *("valid_from", "valid_to", "n_readings"),
    )


def find_unmatched_names(deliveries: DataFrame, gauges: DataFrame) -> DataFrame:
    """Find delivered names missing from the registry and suggest a match by normalized name."""
    unmatched = (
        deliveries.filter(all_not_null("nome"))
        .groupBy("nome")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("codestacao").alias("n_gauges"),
            F.min("datahora").alias("first_at"),
            F.max("datahora").alias("last_at"),
        )
        .join(gauges, "nome", "left_anti")
    )
    normalized_name = folded_name(F.col("nome"))
    suggestions = (
        gauges.withColumn("folded", normalized_name)
        .groupBy("folded")
        .agg(F.min("nome").alias("suggested_nome"))
    )
    return (
        unmatched.withColumn("folded", normalized_name)
        .join(suggestions, "folded", "left")
        .drop("folded")
    )


def detect_outages(
    deliveries: DataFrame, max_gap: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find measurement gaps longer than ``max_gap``, including those still open at the end of the log.

    An outage cannot fit inside a time bucket of length ``max_gap``, so only the first and last
    reading of each bucket need to be sorted.
    """
    reading_time = F.col("datahora")
    gap_end = F.coalesce("back_at", deliveries.agg(F.max(reading_time)).scalar())
    gauge_window = Window.partitionBy("codestacao").orderBy("last_seen")
    return (
        get_latest_values(deliveries)
        .filter(all_not_null("valor"))
        .groupBy("codestacao", clock.slot_number(reading_time, max_gap))
        .agg(
            F.min(reading_time).alias("first_seen"),
            F.max(reading_time).alias("last_seen"),
        )
        .select(
            "codestacao",
            "last_seen",
            F.lead("first_seen").over(gauge_window).alias("back_at"),
        )
        .filter(gap_end - F.col("last_seen") > max_gap)
        .withColumn("gap_seconds", clock.seconds_between(F.col("last_seen"), gap_end))
    )


def compute_weekly_availability(deliveries: DataFrame, gauges: DataFrame) -> DataFrame:
    """Compute coverage per registered gauge and week of the log, zero-filling weeks without data."""
    day = F.to_date("datahora")
    first_week = clock.week_start(F.min(day))
    last_week = clock.week_start(F.max(day))
    weeks = deliveries.agg(
        F.sequence(first_week, last_week, F.lit(timedelta(weeks=1)))
    ).scalar()
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("datahora"))
    covered_hours_mask = F.bit_or(F.when(all_not_null("valor"), hour_bit).otherwise(0))
    count_cols = ["n_readings", "n_missing", "hours_covered"]
    coverage = (
        get_latest_values(deliveries)
        .groupBy("codestacao", day.alias("local_date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(~all_not_null("valor")).alias("n_missing"),
            F.bit_count(covered_hours_mask).alias("hours_covered"),
        )
        .groupBy(
            "codestacao", clock.week_start(F.col("local_date")).alias("week_start")
        )
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_if(F.col("hours_covered") == clock.HOURS_PER_DAY).alias(
                "full_days"
            ),
        )
    )
    return (
        gauges.select("codestacao", weeks.alias("weeks"))
        .select("codestacao", F.explode("weeks").alias("week_start"))
        .join(coverage, ["codestacao", "week_start"], "left")
        .fillna(0)
        .withColumn("availability", F.col("hours_covered") / clock.HOURS_PER_WEEK)
    )


def _find_stuck_readings(readings: DataFrame) -> DataFrame:
    """Return the keys of readings in a long run of one value at or above ``STUCK_THRESHOLD_MM``."""
    run_key = ["codestacao", "run_no"]

    def has_same_value(previous: Column, current: Column) -> Column:
        return previous["valor"].eqNullSafe(current["valor"])

    tracked_cols = ["datahora", "valor"]
    day = F.to_date("datahora")
    repartitioned = readings.repartition(
        num_partitions_for_rows(readings, readings.count()), "codestacao", day
    )
    with_runs = with_run_numbers(
        repartitioned, ["codestacao"], "datahora", day, tracked_cols, has_same_value
    )
    repeats = materialize(
        with_runs.filter(
            (F.col("valor") >= STUCK_THRESHOLD_MM)
            & (F.col("valor") == F.col("previous.valor"))
        )
        .withColumn("both_times", F.array("previous.datahora", "datahora"))
        .select(*run_key, "both_times")
    )
    long_runs = (
        repeats.groupBy(*run_key)
        .count()
        .filter(F.col("count") + 1 >= MIN_STUCK_RUN_LENGTH)
    )
    return (
        lookup_join(repeats, long_runs, run_key, "left_semi")
        .select("codestacao", F.explode("both_times").alias("datahora"))
        .distinct()
    )


def flag_readings(readings: DataFrame) -> DataFrame:
    """Add a quality ``flag`` of missing, negative, spike or stuck; null for a valid reading.

    Runs are detected on the key and value columns only, then joined back only to readings at or
    above ``STUCK_THRESHOLD_MM``, since no others can be stuck.
    """
    valor = F.col("valor")
    with scratch_tables(readings.sparkSession) as save:
        values = save(readings.select(*schemas.READING_KEY, valor))
        stuck_keys = _find_stuck_readings(values).withColumn("is_stuck", F.lit(True))
    flag = (
        F.when(valor.isNull(), "missing")
        .when(valor < 0, "negative")
        .when(valor > SPIKE_THRESHOLD_MM, "spike")
        .when(F.col("is_stuck"), "stuck")
    )
    is_stuck_candidate = (valor >= STUCK_THRESHOLD_MM).eqNullSafe(True)
    candidates = readings.filter(is_stuck_candidate).join(
        stuck_keys.hint("merge"), schemas.READING_KEY, "left"
    )
    combined = candidates.unionByName(
        readings.filter(~is_stuck_candidate), allowMissingColumns=True
    )
    return combined.withColumn("flag", flag).drop("is_stuck")
