"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, hour, lit, make_dt_interval


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since 1970-01-01."""
    return call_function(
        "div",
        ts - timestamp_ntz_literal(datetime(1970, 1, 1)),
        lit(timedelta(microseconds=1)),
    )


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts hours that fall in a DST gap."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def is_on_time(allowed_delay: timedelta) -> Column:
    """Return true if ``arrival_time`` is between ``event_time`` and ``event_time + allowed_delay``, inclusive."""
    event_time = col("event_time")
    return col("arrival_time").between(event_time, event_time + lit(allowed_delay))
