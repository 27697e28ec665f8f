"""Event times as the log writes them, without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def event_time(requestdate: str = "requestdate") -> Column:
    """The time as 'yyyy-MM-dd HH:mm:ss' text ('/' reads as '-'), null when it isn't valid."""
    text = F.translate(requestdate, "/", "-")
    return F.when(text.rlike(_PATTERN) & text.try_cast("timestamp_ntz").isNotNull(), text)


def micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without a zone."""
    plain = time.cast("timestamp_ntz")
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, plain)


def seconds(time: Column) -> Column:
    """Whole seconds since 1970 of a time without a zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time.cast("timestamp_ntz"))
