"""Data profiling: schema, null counts, distinct values and row lookup by position."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from shopmill.functions.columns import is_missing, named
from shopmill.operators.coerce import coerce_timestamps
from shopmill.operators.ordered import ordered_window, preceding_count
from shopmill.operators.reshape import select_available

# HyperLogLog sketches use 2**14 buckets, for a standard error of 0.8%.
SKETCH_BITS = 14

_NESTED_TYPES = (ArrayType, MapType, StructType)


def null_counts(rows: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for each column, counting NaN as null."""
    metrics = {"null_count": lambda field: count_if(is_missing(field))}
    return _aggregate_per_column(rows, metrics).drop("ordinal")


def schema_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and non-null and null counts."""

    def get_type_name(field: StructField) -> Column:
        is_nested = isinstance(field.dataType, _NESTED_TYPES)
        return lit(
            field.dataType.typeName() if is_nested else field.dataType.simpleString()
        )

    return _aggregate_per_column(
        rows,
        {
            "data_type": get_type_name,
            "non_null": lambda field: count_if(~is_missing(field)),
            "null_count": lambda field: count_if(is_missing(field)),
            "row_count": lambda _: F.count("*"),
        },
    )


def column_cardinality(rows: DataFrame) -> DataFrame:
    """Return the exact ``non_null`` count and a ``distinct_estimate`` for each scalar column."""

    def estimate_distinct(field: StructField) -> Column:
        # Hash first so the sketch accepts any type and counts empty strings as values.
        value = named(field.name)
        hashed = when(value.isNotNull(), xxhash64(value))
        return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS))

    scalar_columns = [
        f.name for f in rows.schema if not isinstance(f.dataType, _NESTED_TYPES)
    ]
    metrics = {
        "non_null": lambda f: F.count(named(f.name)),
        "distinct_estimate": estimate_distinct,
    }
    return _aggregate_per_column(select_available(rows, scalar_columns), metrics).drop(
        "ordinal"
    )


def timestamp_null_audit(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null counts for the timestamp columns with missing or unparseable values."""
    parsed = coerce_timestamps(select_available(rows, columns), columns)
    return null_counts(parsed).filter(col("null_count") > 0)


def distinct_values(rows: DataFrame, column: str, order_by: str) -> DataFrame:
    """Return distinct ``column`` values, including null, with a ``position`` by first occurrence."""
    first_seen = f"first_{order_by}"
    values = rows.groupBy(named(column)).agg(F.min(named(order_by)).alias(first_seen))
    numbered = ordered_window(values, [], [first_seen], {"position": preceding_count()})
    return numbered.select("position", named(column), named(first_seen))


def head_rows(rows: DataFrame, count: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``count`` rows with their ``position``, using a per-task top-N."""
    sort_columns = [named(name) for name in order_by]
    position = row_number().over(Window.orderBy(*sort_columns)).cast("bigint") - 1
    return (
        rows.orderBy(*sort_columns).limit(count).select(position.alias("position"), "*")
    )


def rows_at_positions(
    rows: DataFrame, positions: Sequence[int], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows at the given zero-based positions, ignoring any that are out of range.

    The ``order_by`` columns must form a non-null unique key. Only they are sorted; the other
    columns are joined back for the matching rows, of which there is at most one per position.
    """
    sort_keys = rows.select(*map(named, order_by))
    numbered = ordered_window(sort_keys, [], order_by, {"position": preceding_count()})
    matched_keys = numbered.filter(col("position").isin(list(positions)))
    joined = rows.join(broadcast(matched_keys), list(order_by))
    return joined.select("position", *map(named, rows.columns))


def _aggregate_per_column(
    rows: DataFrame, metrics: Mapping[str, Callable[[StructField], Column]]
) -> DataFrame:
    """Aggregate every column in one pass and unpivot the result to one row per column."""
    if not rows.columns:
        return _aggregate_per_column(rows.select(lit(0)), metrics).limit(0)
    summaries = [
        struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            *(metric(field).alias(name) for name, metric in metrics.items()),
        )
        for ordinal, field in enumerate(rows.schema)
    ]
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
