"""Strict parsers for numeric and timestamp strings.

Spark's built-in casts are too lenient for dirty input: they parse ``12d`` as 12 and a time-only
string as that time today. Values are therefore validated against a pattern before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring, trim, when

# A decimal number with optional sign, point and exponent, or case-insensitive "inf" or "infinity".
NUMBER_PATTERN = (
    r"^[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))\z"
)

# An ISO date with optional time, fractional seconds and time zone. Group 1 excludes the time zone.
TIMESTAMP_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\d(?:\z|[ T]\d\d:\d\d:\d\d(?:\.\d++)?))"
    r"(?: UTC|Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def parse_number(text: Column) -> Column:
    """Parse text as a double, ignoring surrounding spaces. Invalid numbers return null."""
    trimmed = trim(text)
    return when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse text as a UTC ``timestamp_ntz``, regardless of the session time zone.

    Values without a time zone are assumed to be UTC. Invalid dates, day-first dates and time-only
    strings return null. Each value is parsed independently of other rows.
    """
    trimmed = trim(text)
    local_time = regexp_extract(trimmed, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    suffix = substring(trimmed, -6, 6)
    utc_offset = suffix.try_cast("interval hour to minute")
    return when(suffix.rlike(r"^[+-]\d\d:"), local_time - utc_offset).otherwise(
        local_time
    )
