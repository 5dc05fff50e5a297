"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the
session time zone, which shifts it around daylight-saving transitions. These helpers avoid that.

Hours are represented as *hour numbers*, whole hours since 1970-01-01, so that the next hour is
always ``+ 1``.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from raintide.config import LOCAL_ZONE

HOUR = timedelta(hours=1)
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal; a plain date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_local(utc_time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)


def local_date(utc_time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to the local date in ``zone``."""
    return to_local(utc_time, zone).cast("date")


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    seconds = (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("long")


def hour_number(timestamp: Column) -> Column:
    """Return the number of the hour that contains ``timestamp``."""
    return F.unix_date(timestamp.cast("date")).cast("long") * HOURS_PER_DAY + F.hour(
        timestamp
    )


def ceil_hour_number(timestamp: Column) -> Column:
    """Return the number of the first hour that starts at or after ``timestamp``."""
    return hour_number(timestamp - timedelta(microseconds=1)) + 1


def hour_start(hour_no: Column) -> Column:
    """Convert an hour number to its start timestamp."""
    return F.timestamp_add("HOUR", hour_no, timestamp_ntz_literal(_EPOCH))


def hour_date(hour_no: Column) -> Column:
    """Convert an hour number to its date."""
    return F.date_from_unix_date(F.floor(hour_no / HOURS_PER_DAY).cast("int"))


def hour_of_day(hour_no: Column) -> Column:
    """Convert an hour number to the hour of the day, 0 to 23."""
    return F.pmod(hour_no, F.lit(HOURS_PER_DAY)).cast("int")


def hour_labels(hour_no: Column) -> list[Column]:
    """Format an hour number as the key columns ``data`` (yyyy-MM-dd) and ``hora_ref`` (HH:00:00)."""
    padded_hour = F.lpad(hour_of_day(hour_no).cast("string"), 2, "0")
    return [
        hour_date(hour_no).cast("string").alias("data"),
        F.concat(padded_hour, F.lit(":00:00")).alias("hora_ref"),
    ]


def hour_number_from_labels() -> Column:
    """Parse the ``data`` and ``hora_ref`` columns into an hour number."""
    epoch_day = F.unix_date(F.to_date("data")).cast("long")
    return epoch_day * HOURS_PER_DAY + F.substring("hora_ref", 1, 2).cast("int")


def slot_of_instant(instant: Column, duration: timedelta) -> Column:
    """Floor-divide epoch microseconds by ``duration``, without casting to double."""
    slot_micros = F.lit(duration_micros(duration))
    return F.call_function("div", instant - F.pmod(instant, slot_micros), slot_micros)


def slot_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the number of the fixed-length time slot that contains ``timestamp``."""
    return slot_of_instant(epoch_micros(timestamp), duration)


def slot_start(slot_no: Column, duration: timedelta) -> Column:
    """Convert a slot number to its start timestamp."""
    return timestamp_ntz_literal(_EPOCH) + F.lit(duration) * slot_no


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def days_late(event_time: Column, arrival_time: Column) -> Column:
    """Return calendar days from event time to arrival; negative for a future-dated reading."""
    return F.datediff(arrival_time.cast("date"), event_time.cast("date"))
