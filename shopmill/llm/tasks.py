"""Helpers for running Python functions on Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from shopmill.operators.skew import estimated_bytes, repartition_by_keys
from shopmill.session import set_default_arrow_batch_size

ROW_KEY = ["row_id", "row_check"]

_ROWS_PER_BATCH = 128
_MIN_BYTES_PER_CORE = 8 * 2**20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("string"), lit("")).cast("binary")


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python UDFs: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(to_utf8_bytes(text).cast("string"))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns: the id and a checksum to distinguish null/duplicate ids."""
    return [
        coalesce("doc_id", lit(-1)).cast("long").alias("row_id"),
        F.hash("doc_id", to_utf8_bytes("text")).alias("row_check"),
    ]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it is too small for its scan to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimated_bytes(df) < cores * _MIN_BYTES_PER_CORE
        else df
    )


def per_row(function: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF.

    Integer arrays are passed as NumPy views. Rows are converted to Python objects in small batches
    to limit memory use.
    """
    set_default_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
            values = [
                _to_python_list(column.slice(start, _ROWS_PER_BATCH))
                for column in columns
            ]
            chunks.append(pa.array(list(map(function, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return arrow_udf(apply, data_type)


def map_rows(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_size: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Stream each partition's rows through ``function``, which consumes and yields tuples."""
    set_default_arrow_batch_size(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                yield from zip(
                    *map(_to_python_list, batch.slice(start, batch_size).columns),
                    strict=True
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(function(iter_rows(batches)), batch_size):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(process_partition, struct_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``function`` once per group with the key and the non-key columns of the group's rows.

    Intended for a large number of groups known to be small, where ``applyInArrow`` would send each
    group as a separate Arrow stream.
    """
    n_keys = len(keys)

    def process_groups(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(sorted_rows, lambda row: row[:n_keys]):
            yield from function(key, [row[n_keys:] for row in group])

    keys_first = df.select(*keys, *(name for name in df.columns if name not in keys))
    return map_rows(
        repartition_by_keys(keys_first, keys).sortWithinPartitions(*keys),
        process_groups,
        schema,
        2048,
    )


def _to_python_list(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return [row.values.to_numpy(False) if row.is_valid else None for row in column]
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
