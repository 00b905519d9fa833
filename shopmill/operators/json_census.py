"""Profile the key paths and JSON types in a table's records.

Keys and nesting depth are unknown in advance, so built-in functions would need one pass per level.
Instead, a Python task computes partial counts for each Arrow batch, and Spark sums them.
"""

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    asc_nulls_first,
    col,
    collect_set,
    desc,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from shopmill.operators.skew import lookup_join
from shopmill.session import set_default_arrow_batch_size
from shopmill.sources.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_EXACT_IN_DOUBLE = range(-(2**53), 2**53 + 1)
_INT64 = range(-(2**63), 2**63)

NUMBER_KINDS = frozenset({"integer", "long", "huge", "number"})


def count_kinds_by_path(
    pages: DataFrame, by: Sequence[str] = (), enter_lists: bool = False
) -> DataFrame:
    """Count the values of each ``kind`` at each path of ``keys``, grouped by the ``by`` columns.

    ``pages.body`` holds valid JSON arrays, whose elements are at the empty path. Integers are of
    kind ``integer``, ``long`` if a double would round them, or ``huge`` beyond 64 bits; other
    numbers are of kind ``number``. With ``enter_lists``, array elements are counted too, under a
    null key.
    """
    set_default_arrow_batch_size(pages.sparkSession)
    by = list(by)
    count_schema = StructType.fromDDL("keys array<string>, kind string, records bigint")
    schema = StructType([*pages.select(*by).schema, *count_schema])

    def tally_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _tally_batch(batch, by, enter_lists)

    partial_counts = pages.select(*by, "body").mapInArrow(tally_batches, schema)
    return partial_counts.groupBy(*by, "keys", "kind").agg(
        F.sum("records").alias("records")
    )


def schema_paths(
    pages: DataFrame, max_paths: int
) -> list[tuple[list[str | None], list[str], bool]]:
    """Return up to ``max_paths`` schema paths as (keys, kinds, whether children were omitted).

    Above the limit, paths outside arrays take priority, then those in arrays with the fewest
    paths, each by descending frequency. A path is therefore never returned without its parent.
    """
    kind_counts = count_kinds_by_path(pages, enter_lists=True).filter(
        col("kind") != "null"
    )
    if len(first_rows := kind_counts.take(max_paths + 1)) <= max_paths:
        return [(keys, [kind], False) for keys, kind, _ in first_rows]

    keys = col("keys")
    array_depth = array_position(transform(keys, lambda key: key.isNull()), True).cast(
        "int"
    )
    paths = materialize(
        kind_counts.groupBy(keys)
        .agg(collect_set("kind").alias("kinds"), F.sum("records").alias("records"))
        .withColumn("in_list", F.slice(keys, 1, array_depth))
    )
    paths_per_array = paths.filter(size("in_list") > 0).groupBy("in_list").count()
    selected_paths = (
        lookup_join(paths, paths_per_array, ["in_list"], "left")
        .orderBy(asc_nulls_first("count"), "in_list", desc("records"), keys)
        .limit(max_paths)
        .select("keys", "kinds")
    )
    parent = F.slice(keys, 1, size(keys) - 1).alias("keys")
    child_counts = paths.filter(size(keys) > 0).groupBy(parent).count()
    path_rows = selected_paths.join(child_counts, "keys", "left").collect()
    selected_child_counts = Counter(
        tuple(keys[:-1]) for keys, _, _ in path_rows if keys
    )
    return [
        (keys, kinds, selected_child_counts[tuple(keys)] < (count or 0))
        for keys, kinds, count in path_rows
    ]


def path_kinds(pages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the records with each dotted ``path`` and ``kind``, grouped by the ``by`` columns.

    Objects are flattened and arrays are not. Kinds are string, number, boolean, array and null.
    """
    kind = when(col("kind").isin(*NUMBER_KINDS), "number").otherwise(col("kind"))
    return (
        count_kinds_by_path(pages, by)
        .filter((col("kind") != "object") & (array_size("keys") > 0))
        .groupBy(*by, array_join("keys", ".").alias("path"), kind.alias("kind"))
        .agg(F.sum("records").alias("records"))
    )


def _tally_batch(
    batch: pa.RecordBatch, by: list[str], enter_lists: bool
) -> pa.RecordBatch:
    """Count the values in one Arrow batch by group, path and kind.

    Bodies are decoded one at a time, as a Python string can take four times their encoded size.
    """
    first_row_of_group, counts = {}, Counter()
    group_columns = [batch[name].to_pylist() for name in by]
    for index, body in enumerate(batch["body"]):
        group_row = first_row_of_group.setdefault(
            tuple(values[index] for values in group_columns), index
        )
        for keys, kind, count in _count_value_kinds(
            json.loads(body.as_py()), (), enter_lists
        ):
            counts[group_row, keys, kind] += count
    group_rows = pa.array([row for row, _, _ in counts], pa.int64())
    return pa.record_batch(
        {
            **{name: batch[name].take(group_rows) for name in by},
            "keys": pa.array([keys for _, keys, _ in counts], pa.list_(pa.string())),
            "kind": pa.array([kind for _, _, kind in counts], pa.string()),
            "records": pa.array(counts.values(), pa.int64()),
        }
    )


def _count_value_kinds(
    values: list, keys: tuple, enter_lists: bool
) -> Iterator[tuple[tuple, str, int]]:
    """Count the values at one path by kind, then recurse into their children."""
    type_counts = Counter(map(type, values))
    if int in type_counts:
        large_ints = [
            value
            for value in values
            if type(value) is int and value not in _EXACT_IN_DOUBLE
        ]
        type_counts[int] -= len(large_ints)
        for value in large_ints:
            yield keys, "long" if value in _INT64 else "huge", 1
    for value_type, count in type_counts.items():
        if count:
            yield keys, _KINDS[value_type], count

    children = defaultdict(list)
    if dict in type_counts:
        for value in values:
            if type(value) is dict:
                for key, child in value.items():
                    children[key].append(child)
    if enter_lists and list in type_counts:
        children[None] = [
            element for value in values if type(value) is list for element in value
        ]
    for key, child_values in children.items():
        yield from _count_value_kinds(child_values, (*keys, key), enter_lists)
