"""Arithmetic and parsing for timezone-naive (``TIMESTAMP_NTZ``) timestamps.

``date_trunc``, ``date_format``, ``timestampdiff`` and ``to_timestamp`` all convert through the
session time zone, which shifts timestamps that fall in a daylight saving time (DST) gap. These
functions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockroutes.schemas import TIME

EPOCH = datetime(1970, 1, 1)

# Trip files use M/d/yyyy H:mm:ss and request files use yyyyMMddHHmmss. Year 0000 is invalid.
SLASHED_TIME = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d:\d\d)\z"
COMPACT_TIME = r"\A(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. Plain ``F.lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast(TIME)


def day_of(time: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return time.cast("date")


def month_of(time: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_of(time), "month")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast(TIME) + F.make_dt_interval(hours=F.hour(time))


def is_weekend(time: Column) -> Column:
    """Check whether a timestamp or date falls on a Saturday or Sunday."""
    return F.weekday(day_of(time)) >= 5


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the seconds from ``earlier`` to ``later``, rounded toward negative infinity."""
    elapsed = later - earlier
    truncated = elapsed.cast("long")
    return truncated - (elapsed < truncated.cast("interval second")).cast("long")


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch, ignoring time zones and DST."""
    return seconds_between(timestamp_ntz_literal(EPOCH), time)


def _parse_as(text: Column, pattern: str, iso_template: str) -> Column:
    return F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, iso_template)
    ).try_cast(TIME)


def parse_slashed_time(text: Column) -> Column:
    """Strictly parse ``M/d/yyyy H:mm:ss``, returning null for malformed or invalid timestamps."""
    return _parse_as(text, SLASHED_TIME, "$3-$1-$2 $4")


def parse_packed_time(text: Column) -> Column:
    """Strictly parse ``yyyyMMddHHmmss``, returning null for malformed or invalid timestamps."""
    return _parse_as(text, COMPACT_TIME, "$1-$2-$3 $4:$5:$6")
