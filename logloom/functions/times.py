"""Logged times and UTC calendar arithmetic. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.numbers import to_fixed_point
from logloom.functions.text import as_column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

UNDATED = "undated"

_LOCAL_CLOCK_LENGTH = len("27/Feb/2024:15:10:45")
_LOCAL_TIME = rf"\A.{{{_LOCAL_CLOCK_LENGTH}}} [+-]\d\d[0-5]\d\z"
_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?=(?:Z|[+-]\d\d:[0-5]\d)\z)"


def parse_duration(text: Column | str) -> Column:
    """Seconds such as ``0.250`` as whole microseconds, or null."""
    return to_fixed_point(text, whole_digits=9, scale=6)


def parse_epoch_time(text: Column | str) -> Column:
    """Epoch seconds such as ``1709059245.250``, cut to milliseconds, or null."""
    return F.timestamp_millis(to_fixed_point(text, whole_digits=10, scale=3))


def parse_local_time(text: Column | str) -> Column:
    """A time such as ``27/Feb/2024:15:10:45 -0330``, or null."""
    text = as_column(text)
    in_utc = F.concat(F.substring(text, 1, _LOCAL_CLOCK_LENGTH), F.lit("Z"))
    clock = F.try_to_timestamp(in_utc, F.lit("dd/MMM/yyyy:HH:mm:ssX"))
    return F.when(
        text.rlike(_LOCAL_TIME), _subtract_utc_offset(clock, F.substring(text, -5, 5))
    )


def parse_iso_time(text: Column | str) -> Column:
    """A time such as ``2024-02-27T15:10:45.5-03:30``, or null. The offset is required."""
    text = as_column(text)
    clock = F.concat(F.regexp_extract(text, _ISO_TIME, 0), F.lit("Z")).try_cast(
        "timestamp_ltz"
    )
    offset = F.when(text.endswith("Z"), "0").otherwise(
        F.replace(F.substring(text, -6, 6), F.lit(":"))
    )
    return _subtract_utc_offset(clock, offset)


def slot_number(time: Column | str, seconds: Column | int) -> Column:
    """Which slot of the given length holds the time, counting from the epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def slot_start(time: Column | str, seconds: int) -> Column:
    """The time rounded down to a whole slot, such as a UTC hour."""
    return F.timestamp_seconds(slot_number(time, seconds) * seconds)


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(slot_number(time, DAY).cast("int"))


def day_label(time: Column | str) -> Column:
    """The UTC date as ``yyyy-MM-dd``, or ``undated`` for null: a folder name for every row."""
    return F.coalesce(utc_date(time).cast("string"), F.lit(UNDATED))


def seconds_before(time: Column | str, seconds: Column | int) -> Column:
    """The instant so many seconds earlier, whatever the local clocks do meanwhile."""
    return F.timestamp_micros(F.unix_micros(time) - seconds * MICROS_PER_SECOND)


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """``later`` minus ``earlier`` in microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def _subtract_utc_offset(clock: Column, hhmm: Column) -> Column:
    """The instant of a clock time that was read as UTC. Java's own offsets end at 18 hours."""
    number = hhmm.try_cast("long")
    return seconds_before(
        clock, (number / 100).cast("long") * HOUR + number % 100 * MINUTE
    )
