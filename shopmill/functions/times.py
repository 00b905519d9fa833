"""Date and time helpers for UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    make_dt_interval,
    timestamp_add,
    trunc,
    unix_micros,
)


def truncate_to_day(col_name: str) -> Column:
    """Return the timestamp's calendar date."""
    return col(col_name).cast("date")


def truncate_to_month(col_name: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(col_name), "month")


def truncate_to_hour(col_name: str) -> Column:
    """Truncate to the hour without ``date_trunc``, which converts via the session time zone."""
    return truncate_to_day(col_name).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(col_name)
    )


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz``."""
    return lit("1970-01-01").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, truncated toward zero."""
    return (end - start).cast("bigint")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch())
