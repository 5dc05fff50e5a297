"""Chart-ready tables for the risk diagram, which plots the rain index against the tide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintide import schemas
from raintide.functions import labels
from raintide.functions.nulls import all_not_null
from raintide.operators.dominance import dominating_totals
from raintide.operators.workload import repartition_for_fan_out
from raintide.storage import materialize

# The rain axis extends 20% past the daily peak, with a minimum of 110. The tide axis is 5 metres.
MIN_RAIN_AXIS_LIMIT = 110.0
RAIN_AXIS_PADDING_FACTOR = 1.2
TIDE_AXIS_LIMIT = 5.0

# Number of tide levels in the background grid, and the score at which its colour scale saturates.
TIDE_GRID_SIZE = 100
COLOUR_SCALE_MAX = 100.0

DIAGRAM_KEY = ["data", "nomeestacao"]
_GRID_COLUMNS_PER_CHUNK = 128


def _rain_axis_limit(peak_vp: Column) -> Column:
    return F.greatest(F.lit(MIN_RAIN_AXIS_LIMIT), peak_vp * RAIN_AXIS_PADDING_FACTOR)


def compute_axis_limits(risk: DataFrame) -> DataFrame:
    """Compute the axis limits ``lim_x`` and ``lim_y`` for each station-day's diagram."""
    return risk.groupBy(*DIAGRAM_KEY).agg(
        _rain_axis_limit(F.max("vp")).alias("lim_x"),
        F.lit(TIDE_AXIS_LIMIT).alias("lim_y"),
    )


def with_trajectory_step(risk: DataFrame) -> DataFrame:
    """Add ``step``, the row number within each station-day. Live rows also sort by ``tide_no``."""
    order_cols = [name for name in ("hora_ref", "tide_no") if name in risk.columns]
    window = Window.partitionBy(*DIAGRAM_KEY).orderBy(*order_cols)
    return risk.withColumn("step", F.row_number().over(window))


def build_diagram_points(
    risk: DataFrame, languages: Sequence[str] = tuple(labels.CAPTIONS)
) -> DataFrame:
    """Return one row per scored hour and language, with the point's plot attributes and labels."""
    hour = F.col("hora_ref")
    risk_class = F.col("classificacao_risco")

    def build_localized_labels(language: str) -> Column:
        captions = labels.CAPTIONS[language]
        return F.struct(
            F.lit(language).alias("lang"),
            labels.diagram_title(F.col("data"), F.col("nomeestacao"), captions).alias(
                "title"
            ),
            labels.point_label(
                hour, risk_class, F.col("vp"), F.col("am"), captions
            ).alias("label"),
        )

    return (
        with_trajectory_step(risk)
        .withColumn(
            "lim_x",
            _rain_axis_limit(F.max("vp").over(Window.partitionBy(*DIAGRAM_KEY))),
        )
        .withColumns(
            {"lim_y": F.lit(TIDE_AXIS_LIMIT), "colour": labels.class_colour(risk_class)}
        )
        .select("*", F.inline(F.array(*map(build_localized_labels, languages))))
        .select(
            *schemas.HISTORY_KEY,
            *("lang", "step", "vp", "am", "colour", "lim_x", "lim_y", "title", "label"),
        )
    )


def filter_latest_day(history: DataFrame) -> DataFrame:
    """Return the rows for the most recent day in the history."""
    return history.filter(F.col("data") == history.agg(F.max("data")).scalar())


def surface(risk: DataFrame) -> DataFrame:
    """Build each station-day's background grid, with a score for every rain and tide level."""
    return _generate_grid_cells(risk).drop("lim_x")


def build_labelled_surface(risk: DataFrame, language: str) -> DataFrame:
    """Build the ``surface`` grid with the rain axis limit and both axis titles."""
    captions = labels.CAPTIONS[language]
    return _generate_grid_cells(risk).select(
        *DIAGRAM_KEY,
        *("x", "y_step", "y", "z", "shade", "lim_x"),
        F.lit(captions.rain_axis).alias("x_title"),
        F.lit(captions.tide_axis).alias("y_title"),
    )


def _generate_grid_cells(risk: DataFrame) -> DataFrame:
    """Generate the background grid cells for each diagram.

    Each diagram has at least 11,000 cells. They are generated in chunks of grid columns to avoid
    task skew when a rainfall spike extends the rain axis.
    """
    x, chunk_start = F.col("x"), F.col("strip")
    max_x = (F.ceil("lim_x") - 1).cast("int")
    chunks = compute_axis_limits(risk).withColumn(
        "strip", F.explode(F.sequence(F.lit(0), max_x, F.lit(_GRID_COLUMNS_PER_CHUNK)))
    )
    chunk_end = F.least(chunk_start + (_GRID_COLUMNS_PER_CHUNK - 1), max_x)
    return (
        repartition_for_fan_out(chunks, *DIAGRAM_KEY, "strip")
        .select(
            *DIAGRAM_KEY,
            "lim_x",
            F.explode(F.sequence(chunk_start, chunk_end)).alias("x"),
        )
        .withColumn(
            "y_step", F.explode(F.sequence(F.lit(0), F.lit(TIDE_GRID_SIZE - 1)))
        )
        .withColumn("y", F.col("y_step") * TIDE_AXIS_LIMIT / (TIDE_GRID_SIZE - 1))
        .withColumn("z", x * F.col("y"))
        .withColumn("shade", F.least("z", F.lit(COLOUR_SCALE_MAX)))
    )


def compute_density(
    history: DataFrame, rain_bin_width: float = 10, bins_per_metre: int = 4
) -> DataFrame:
    """Compute a 2D histogram of hours by rain and tide, with each bin's exceedance frequency."""
    bins = materialize(
        history.filter(all_not_null("vp", "am"))
        .groupBy(
            F.floor(F.col("vp") / rain_bin_width).alias("vp_bin"),
            F.floor(F.col("am") * bins_per_metre).alias("am_bin"),
        )
        .agg(
            F.count("*").alias("n_hours"),
            F.count_distinct("nomeestacao").alias("n_stations"),
        )
    )
    exceedance_counts = dominating_totals(
        bins, "vp_bin", "am_bin", "n_hours", "n_at_least"
    )
    total_hours = bins.agg(F.sum("n_hours")).scalar()
    return bins.join(exceedance_counts, ["vp_bin", "am_bin"]).withColumn(
        "exceedance", F.col("n_at_least") / total_hours
    )
