"""Summary reports built from the risk history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raintide import schemas
from raintide.config import ALERT_CLASSES, DEFAULT_RULE, RISK_CLASSES, ScoringRule
from raintide.functions import clock, risk
from raintide.functions.nulls import all_not_null
from raintide.operators.joins import salted_lookup_join
from raintide.operators.joins import prefilter
from raintide.operators.runs import with_streak_numbers
from raintide.operators.windows import adjacent_value, with_blocked_windows

SCORE = "nivel_risco_valor"
CLASS_COLUMN = "classificacao_risco"


def with_adjacent_hours(
    history: DataFrame, column_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add ``hour_no`` and values from the station's previous or next clock hour.

    ``column_specs`` maps each new column to a source column and an offset of -1 (lag) or 1 (lead).
    The value is null if the adjacent hour is missing.
    """
    offsets = {offset for _, offset in column_specs.values()}
    return with_blocked_windows(
        history.withColumn("hour_no", clock.hour_number_from_labels()),
        ["nomeestacao"],
        "hour_no",
        lambda window: {
            name: adjacent_value(source_col, "hour_no", window, offset)
            for name, (source_col, offset) in column_specs.items()
        },
        block_size=clock.HOURS_PER_WEEK,
        back=int(-1 in offsets),
        ahead=int(1 in offsets),
    )


def build_daily_summary(history: DataFrame) -> DataFrame:
    """Summarize each station-day with its hours per class and peak hour (the earliest on ties)."""
    has_known_class = F.col(CLASS_COLUMN).isin(*RISK_CLASSES)
    peak_sort_key = F.struct(
        (-F.col(SCORE)).alias("rank"), "hora_ref", SCORE, "vp", "am"
    )
    return (
        history.groupBy("nomeestacao", "data")
        .agg(
            *risk.class_count_aggregates(F.col(CLASS_COLUMN)),
            (F.count("*") - F.count_if(has_known_class)).alias("hours_unknown"),
            F.min(F.when(all_not_null(SCORE), peak_sort_key)).alias("peak"),
        )
        .withColumns(
            {
                "peak_score": F.col("peak")[SCORE],
                "peak_hour": F.col("peak.hora_ref"),
                "peak_vp": F.col("peak.vp"),
                "peak_am": F.col("peak.am"),
            }
        )
        .drop("peak")
    )


def detect_risk_episodes(
    history: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Find runs of consecutive elevated-risk hours; ``end_seen`` is true if the next hour was scored."""
    hour_no = F.col("hour_no")
    elevated_hours = (
        with_adjacent_hours(
            history.filter(all_not_null(SCORE)), {"next_score": (SCORE, 1)}
        )
        .filter(F.col(SCORE) > rule.raised_above)
        .select("nomeestacao", "hour_no", SCORE, "next_score")
    )
    return (
        with_streak_numbers(
            elevated_hours, ["nomeestacao"], "hour_no", clock.HOURS_PER_WEEK
        )
        .groupBy("nomeestacao", "run_no")
        .agg(
            clock.hour_start(F.min(hour_no)).alias("start_at"),
            clock.hour_start(F.max(hour_no) + 1).alias("end_at"),
            F.count("*").alias("n_hours"),
            F.max(SCORE).alias("peak_score"),
            clock.hour_start(F.max_by(hour_no, F.struct(SCORE, -hour_no))).alias(
                "peak_at"
            ),
            F.max_by(all_not_null("next_score"), hour_no).alias("end_seen"),
        )
        .drop("run_no")
    )


def get_top_risk_hours(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each station's ``top_n`` hours by score, the latest first on ties.

    Spark applies the per-station limit before the shuffle.
    """
    rank_window = Window.partitionBy("nomeestacao").orderBy(
        F.desc(SCORE), F.desc("data"), F.desc("hora_ref")
    )
    return (
        history.filter(all_not_null(SCORE))
        .select(
            F.row_number().over(rank_window).alias("rank_no"),
            *schemas.HISTORY_SCHEMA.names,
        )
        .filter(F.col("rank_no") <= top_n)
    )


def count_class_transitions(history: DataFrame) -> DataFrame:
    """Count hour-to-hour class transitions per station, with each one's share of its ``from_class``."""
    from_class_window = Window.partitionBy("nomeestacao", "from_class")
    return (
        with_adjacent_hours(
            history.filter(all_not_null(CLASS_COLUMN)), {"to_class": (CLASS_COLUMN, 1)}
        )
        .filter(all_not_null("to_class"))
        .groupBy("nomeestacao", F.col(CLASS_COLUMN).alias("from_class"), "to_class")
        .agg(F.count("*").alias("n_transitions"))
        .withColumn(
            "share",
            F.col("n_transitions") / F.sum("n_transitions").over(from_class_window),
        )
    )


def prefilter_alert_hours(history: DataFrame) -> DataFrame:
    """Prefilter a stored history for ``detect_alerts``, keeping each alert hour and the hour before."""
    with_hour_no = history.withColumn("hour_no", clock.hour_number_from_labels())
    required_hours = F.explode(F.array(F.col("hour_no") - 1, "hour_no")).alias(
        "hour_no"
    )
    required_keys = with_hour_no.filter(
        F.col(CLASS_COLUMN).isin(*ALERT_CLASSES)
    ).select("nomeestacao", required_hours)
    return prefilter(with_hour_no, required_keys).select(*history.columns)


def detect_alerts(history: DataFrame) -> DataFrame:
    """Return the hours in which a station escalates into an alert class, with its previous class."""
    is_escalation = risk.class_rank(F.col(CLASS_COLUMN)) > risk.class_rank(
        F.col("previous_class")
    )
    return (
        with_adjacent_hours(
            history.filter(all_not_null(CLASS_COLUMN)),
            {"previous_class": (CLASS_COLUMN, -1)},
        )
        .filter(F.col(CLASS_COLUMN).isin(*ALERT_CLASSES) & is_escalation)
        .select(*schemas.HISTORY_KEY, SCORE, CLASS_COLUMN, "previous_class")
    )


def aggregate_city_hours(
    history: DataFrame, gauges: DataFrame, rule: ScoringRule = DEFAULT_RULE
) -> DataFrame:
    """Count stations at elevated risk and find the highest-scoring station, per city and hour.

    A station name shared by several gauges maps to the city of the gauge with the smallest code.
    """
    station_cities = (
        gauges.groupBy(F.col("nome").alias("nomeestacao"))
        .agg(*(F.min_by(name, "codestacao").alias(name) for name in ("uf", "cidade")))
        .filter(all_not_null("uf", "cidade"))
    )
    station_sort_key = F.when(
        all_not_null(SCORE), F.struct(-F.col(SCORE), "nomeestacao")
    )
    return (
        salted_lookup_join(
            history, station_cities, ["nomeestacao"], spread_by=F.col("data")
        )
        .groupBy("uf", "cidade", "data", "hora_ref")
        .agg(
            F.count("*").alias("n_stations"),
            F.count(SCORE).alias("n_scored"),
            F.count_if(F.col(SCORE) > rule.raised_above).alias("n_raised"),
            F.max(SCORE).alias("worst_score"),
            F.min(station_sort_key)["nomeestacao"].alias("worst_station"),
        )
        .withColumn("city_class", risk.risk_class(F.col("worst_score"), rule))
    )
