"""Colours and labels for the risk diagram."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker colour of each risk class.
CLASS_COLOURS = {
    "Baixo": "#4CAF50",
    "Moderado": "#FFC107",
    "Moderado Alto": "#FFA500",
    "Alto": "#D32F2F",
}
UNCLASSIFIED_COLOUR = "black"
MISSING_TEXT = "nan"


@dataclass(frozen=True)
class Captions:
    """Localised diagram captions for one language."""

    heading: str
    date_pattern: str
    time: str
    risk: str
    rain: str
    tide: str
    rain_axis: str
    tide_axis: str


# Diagram captions by language code. Risk class names are never translated.
CAPTIONS = {
    "pt": Captions(
        "Diagrama de Risco",
        "dd/MM/yyyy",
        "Hora",
        "Risco",
        "VP",
        "AM",
        "Chuva (mm)",
        "Maré (m)",
    ),
    "en": Captions(
        "Risk Diagram",
        "yyyy-MM-dd",
        "Time",
        "Risk",
        "RVI",
        "THI",
        "Rainfall (mm)",
        "Tide (m)",
    ),
}


def class_colour(label: Column) -> Column:
    """Look up the marker colour for a risk class."""
    colour_map = F.map_from_arrays(
        F.lit(list(CLASS_COLOURS)), F.lit(list(CLASS_COLOURS.values()))
    )
    return F.coalesce(F.try_element_at(colour_map, label), F.lit(UNCLASSIFIED_COLOUR))


def two_decimals(number: Column) -> Column:
    """Format ``number`` to two decimal places, rounding its exact binary value half to even.

    ``format_string`` would round the shortest decimal representation half up instead.
    """
    formatted = F.call_function("format_number", number, F.lit("0.00"))
    return F.coalesce(formatted, F.lit(MISSING_TEXT))


def diagram_title(day: Column, station: Column, captions: Captions) -> Column:
    """Build the diagram title for a station-day. An unparseable date is shown unchanged."""
    display_date = F.coalesce(
        F.date_format(day.try_cast("date"), captions.date_pattern), day
    )
    return F.concat(F.lit(f"{captions.heading}: "), station, F.lit(" - "), display_date)


def point_label(
    hour: Column, label: Column, vp: Column, am: Column, captions: Captions
) -> Column:
    """Build the HTML hover text for a data point."""
    lines = [
        (captions.time, hour),
        (captions.risk, F.coalesce(label, F.lit(MISSING_TEXT))),
        (captions.rain, two_decimals(vp)),
        (captions.tide, two_decimals(am)),
    ]
    return F.concat_ws(
        "<br>", *(F.concat(F.lit(f"<b>{name}:</b> "), text) for name, text in lines)
    )
