"""Single-column keys for timestamps and routes, and report line formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTE_SEPARATOR = ">"
# Delimiter between the key and the count in a text report.
REPORT_SEPARATOR = ": "


def time_key(time: Column) -> Column:
    """Encode a timestamp as a ``yyyyMMddHHmmss`` integer that sorts chronologically."""
    key = F.year(time).cast("long")
    for extract_part in (F.month, F.day, F.hour, F.minute, F.second):
        key = key * 100 + extract_part(time)
    return key


def contains_separator(start: Column, end: Column) -> Column:
    """Check whether either station id contains the separator, making the route key ambiguous."""
    return start.contains(ROUTE_SEPARATOR) | end.contains(ROUTE_SEPARATOR)


def route_key(start: Column, end: Column) -> Column:
    """Return the ``start>end`` key, or null if either id is null or contains the separator."""
    return F.when(
        ~contains_separator(start, end), F.concat(start, F.lit(ROUTE_SEPARATOR), end)
    )


def split_route_key(key: Column) -> tuple[Column, Column]:
    """Split a route key into its start and end station ids."""
    separator = F.lit(ROUTE_SEPARATOR)
    return F.split_part(key, separator, F.lit(1)), F.split_part(
        key, separator, F.lit(2)
    )


def format_report_line(
    key: Column, count: Column, separator: str = REPORT_SEPARATOR
) -> Column:
    """Format a key and count as a text report line, such as ``17: 250``."""
    return F.concat(key, F.lit(separator), count.cast("string"))
