"""Configuration for filtering and scoring readings."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

# UTC-3 all year; the sign of an Etc zone is inverted by convention.
LOCAL_ZONE = "Etc/GMT+3"

# The gauge service's code for a rain sensor.
RAIN_SENSOR = 10

# Risk classes from lowest to highest, and the subset that triggers an alert.
RISK_CLASSES = ("Baixo", "Moderado", "Moderado Alto", "Alto")
ALERT_CLASSES = RISK_CLASSES[2:]

# Report labels for an unknown location and for the total across all locations.
UNKNOWN_LABEL = "?"
ALL_LABEL = "*"


@dataclass(frozen=True)
class FeedScope:
    """Filter criteria for ingesting gauge feed readings into the store.

    ``late_days`` is the allowed lateness, in local calendar days after the reading's date.
    """

    uf: str = "PE"
    sensor: int = RAIN_SENSOR
    zone: str = LOCAL_ZONE
    late_days: int = 1


@dataclass(frozen=True)
class ScoringRule:
    """Parameters for computing the rain index and classifying risk scores.

    The index is the rainfall over ``short_span`` times ``short_weight``, which converts it to an
    hourly rate, plus the rainfall over ``long_span``. ``class_limits`` are the inclusive upper
    bounds of every risk class except the last.
    """

    short_span: timedelta = timedelta(minutes=10)
    long_span: timedelta = timedelta(hours=2)
    short_weight: int = 6
    class_limits: tuple[float, ...] = (30, 50, 100)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.short_span <= self.long_span:
            raise ValueError(
                "spans must be positive, and the short one no longer than the long"
            )
        limits = list(self.class_limits)
        if len(limits) != len(RISK_CLASSES) - 1 or limits != sorted(set(limits)):
            raise ValueError(
                f"class_limits must be {len(RISK_CLASSES) - 1} rising numbers"
            )

    @property
    def raised_above(self) -> float:
        """The score threshold above which risk is considered elevated."""
        return self.class_limits[0]


DEFAULT_SCOPE = FeedScope()
DEFAULT_RULE = ScoringRule()


def local_today(zone: str = LOCAL_ZONE) -> date:
    """Return the current date in ``zone``."""
    return datetime.now(ZoneInfo(zone)).date()
