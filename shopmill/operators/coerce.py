"""Idempotent type coercion for dirty columns. Missing columns are skipped."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    to_timestamp_ntz,
    trim,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import DataType, NumericType, TimestampNTZType, TimestampType

from shopmill.functions.columns import named
from shopmill.functions.parsing import parse_number, parse_timestamp
from shopmill.functions.times import to_utc_timestamp_ntz


def coerce_timestamps(
    rows: DataFrame, columns: Sequence[str], fmt: str | None = None
) -> DataFrame:
    """Convert the columns to UTC ``timestamp_ntz``; unparseable values become null.

    Strings are parsed as ISO dates and times or, if ``fmt`` is given, as UTC times in that Spark
    datetime pattern (such as ``dd/MM/yyyy``).
    """

    def convert(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, TimestampNTZType):
            return value
        if isinstance(data_type, TimestampType):
            return to_utc_timestamp_ntz(value)
        text = value.cast("string")
        if fmt is None:
            return parse_timestamp(text)
        is_parseable = try_to_timestamp(trim(text), lit(fmt)).isNotNull()
        return when(is_parseable, to_timestamp_ntz(trim(text), lit(fmt)))

    return _convert_columns(rows, columns, convert)


def coerce_numeric(
    rows: DataFrame, columns: Sequence[str], default: float = 0.0
) -> DataFrame:
    """Convert the columns to doubles; null, NaN and unparseable values become ``default``."""

    def convert(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, NumericType):
            number = when(~isnan(value), value.cast("double"))
        else:
            number = parse_number(value.cast("string"))
        return coalesce(number, lit(float(default)))

    return _convert_columns(rows, columns, convert)


def fill_text(rows: DataFrame, columns: Sequence[str], default: str) -> DataFrame:
    """Cast the columns to strings and fill nulls with ``default``. Empty strings are kept."""
    return _convert_columns(
        rows, columns, lambda value, _: coalesce(value.cast("string"), lit(default))
    )


def _convert_columns(
    rows: DataFrame,
    columns: Sequence[str],
    convert: Callable[[Column, DataType], Column],
) -> DataFrame:
    fields = [field for field in rows.schema if field.name in columns]
    return rows.withColumns(
        {f.name: convert(named(f.name), f.dataType) for f in fields}
    )
