"""Helpers for columns whose names or types are only known at run time."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, isnan
from pyspark.sql.types import DoubleType, FloatType, StructField


def named(name: str) -> Column:
    """Return the top-level column ``name``, quoted so dots are not parsed as struct access."""
    return col("`" + name.replace("`", "``") + "`")


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Append underscores to empty or duplicate names until all are unique, ignoring case."""
    seen: dict[str, str] = {}
    for name in names:
        while not name or name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def is_missing(field: StructField) -> Column:
    """Return true where the column is null or, for floating-point columns, NaN."""
    column = named(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return column.isNull() | isnan(column)
    return column.isNull()


def join_values(values: Column, separator: str) -> Column:
    """Join an array into a string. Null elements become empty strings; a null array stays null."""
    return array_join(values.cast("array<string>"), separator, "")
