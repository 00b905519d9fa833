"""Rename, select and flatten columns. No operator here adds, drops or shuffles rows."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    get,
    lit,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

from shopmill.functions.columns import named


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"missing required columns: {', '.join(columns)}")
        self.columns = list(columns)


def flatten_structs(rows: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into columns like ``address.region.id``, leaving arrays intact."""

    def iter_leaves(
        name: str, value: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from iter_leaves(
                    name + separator + child.name, value[child.name], child.dataType
                )
        else:
            yield name, value

    leaves = [
        leaf
        for f in rows.schema
        for leaf in iter_leaves(f.name, named(f.name), f.dataType)
    ]
    _require_unique_names([name for name, _ in leaves])
    return rows.select(*(value.alias(name) for name, value in leaves))


def strip_column_prefix(rows: DataFrame, prefix: str) -> DataFrame:
    """Remove one leading occurrence of ``prefix`` from each column name."""
    names = [name.removeprefix(prefix) for name in rows.columns]
    _require_unique_names(names)
    return rows.toDF(*names)


def select_required(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, or raise ``MissingColumnsError`` listing all missing ones."""
    if missing := [name for name in columns if name not in rows.columns]:
        raise MissingColumnsError(missing)
    return rows.select(*map(named, columns))


def select_available(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, skipping any that are missing."""
    return rows.select(*(named(name) for name in columns if name in rows.columns))


def conform(
    rows: DataFrame, target_types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Conform an inferred schema to a fixed one: ``keep``, then the columns of ``target_types``.

    Missing columns and values that cannot be cast become null.
    """
    source_types = {field.name: field.dataType for field in rows.schema}

    def conform_column(name: str, target_type: DataType) -> Column:
        if name not in source_types:
            return lit(None).cast(target_type)
        return _cast_nested(named(name), source_types[name], target_type)

    return rows.select(
        *map(named, keep),
        *(
            conform_column(name, DataType.fromDDL(ddl)).alias(name)
            for name, ddl in target_types.items()
        ),
    )


def pluck_field(
    rows: DataFrame, column: str, field: str, output_column: str
) -> DataFrame:
    """Extract ``field`` from an array of structs into ``output_column``, preserving order."""
    return rows.withColumn(output_column, named(column).getField(field))


def longest_array(rows: DataFrame, column: str) -> int:
    """Return the maximum length of an array column, or 0 if it has no elements."""
    return rows.agg(F.max(array_size(named(column)))).first()[0] or 0


def spread_array(rows: DataFrame, column: str, width: int | None = None) -> DataFrame:
    """Replace an array with the columns ``<column>_0``, ``<column>_1``, ..., padded with nulls.

    ``width`` defaults to the maximum array length, which takes an extra pass to compute.
    """
    if width is None:
        width = longest_array(rows, column)
    passthrough_columns = [name for name in rows.columns if name != column]
    elements = {
        f"{column}_{index}": get(named(column), index) for index in range(width)
    }
    _require_unique_names([*passthrough_columns, *elements])
    return rows.select(
        *map(named, passthrough_columns),
        *(value.alias(name) for name, value in elements.items()),
    )


def _cast_nested(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        # Cast via decimal to accept "7.0" and "1e3" without the precision loss of a double.
        return value.try_cast("decimal(38,18)").try_cast(target_type)
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = (
            (
                _cast_nested(
                    value[f.name], source_type[f.name].dataType, f.dataType
                ).alias(f.name)
                if f.name in source_type.names
                else lit(None).cast(f.dataType).alias(f.name)
            )
            for f in target_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(target_type, StructType):
        return lit(None).cast(target_type)
    if not isinstance(target_type, ArrayType):
        is_nested = isinstance(source_type, ArrayType | StructType)
        return (to_json(value) if is_nested else value).try_cast(target_type)
    if not isinstance(source_type, ArrayType):
        return try_parse_json(value.cast(StringType())).try_cast(target_type)
    return transform(
        value,
        lambda x: _cast_nested(x, source_type.elementType, target_type.elementType),
    )


def _require_unique_names(names: Sequence[str]) -> None:
    counts = Counter(name.lower() for name in names)
    if duplicates := sorted({name for name in names if counts[name.lower()] > 1}):
        raise ValueError(f"column names would clash: {', '.join(duplicates)}")
