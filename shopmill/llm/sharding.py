"""Partition documents into shards of roughly equal byte size using histogram sort.

Based on Kalé and Krishnan, "A comparison based parallel sorting algorithm" (ICPP 1993). The sort
key concatenates the hexadecimal hashes of the text and the id, and its prefixes serve as probes.
Each pass computes exact byte counts between probes and refines only the *buckets* in which a
splitter is still too far from its target. The bucket counts also provide row offsets, so the
documents are shuffled only once.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Collection, Sequence
from itertools import accumulate
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    from_json,
    inline,
    lit,
    lpad,
    octet_length,
    row_number,
    substring,
    when,
    xxhash64,
)

from shopmill.operators.skew import shuffle_partitions
from shopmill.sources.workspace import materialize

_HASH_DIGITS = 16
_DIGITS_PER_PASS = 2
_MIN_ROWS_TO_SPLIT = 256
_ADDED_COLUMNS = ("size", "shard", "slot")


def assign_shards(
    documents: DataFrame, shards: int = 8, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Assign rows to shards in pseudorandom order, adding ``size``, ``shard`` and ``slot``.

    Slots are consecutive from 0 within each shard. A row's size is the UTF-8 byte length of its
    text plus 1, with null text treated as empty. Each shard boundary deviates from its target by at
    most ``tolerance`` times the shard size or half the largest row, whichever is greater. Identical
    texts get adjacent slots and share a shard unless that would violate this bound.

    Null and duplicate ids need no special handling; rows with the same id and text always share a
    shard. Existing ``size``, ``shard`` and ``slot`` columns are overwritten.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    hashes = (xxhash64(lit(seed), value) for value in (text, col("doc_id")))
    key = concat(*(lpad(F.hex(value), _HASH_DIGITS, "0") for value in hashes))
    size = octet_length(text).cast("long") + 1

    sizes = materialize(documents.select(key.alias("key"), size.alias("size")))
    buckets = _build_histogram(sizes, shards, tolerance)

    # Prefix the temporary columns so they cannot collide with input columns, regardless of case.
    prefix = "_" * (1 + max(map(len, documents.columns)))
    key_col, bucket_col, offset_col = (
        prefix + name for name in ("key", "cell", "slot")
    )
    offsets = _assign_bucket_offsets(documents, buckets, shards).toDF(
        bucket_col, "shard", offset_col
    )

    keyed = documents.drop(*_ADDED_COLUMNS).withColumns({"size": size, key_col: key})
    bucketed = keyed.withColumn(
        bucket_col, _bucket_prefix(col(key_col), _prefix_lengths_by_parent(buckets))
    ).join(broadcast(offsets), bucket_col)
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket_col).orderBy(key_col)) - 1
    )
    with_slots = bucketed.withColumn("slot", col(offset_col) + index_in_bucket)
    return with_slots.drop(key_col, bucket_col, offset_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory per shard, sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _build_histogram(sizes: DataFrame, shards: int, tolerance: float) -> list[Row]:
    """Return buckets in key order, small enough to locate every splitter and sort in one task each.

    The number of buckets depends on the shard and shuffle partition counts, not on the row count.
    """
    partitions = shuffle_partitions(sizes)
    digits = max(
        _DIGITS_PER_PASS, math.ceil(math.log(16 * max(partitions, shards), 16))
    )
    buckets = _collect_bucket_counts(sizes, substring("key", 1, digits))
    key = col("key")
    while to_split := _find_buckets_to_split(buckets, shards, tolerance, partitions):
        # Skip each bucket's common key prefix so a large group of duplicates splits in one pass.
        parents = [commonprefix([bucket.lowest, bucket.highest]) for bucket in to_split]
        sub_buckets = _collect_bucket_counts(
            sizes,
            _bucket_prefix(
                key, {parent: len(parent) + _DIGITS_PER_PASS for parent in parents}
            ),
        )
        buckets = sorted([*set(buckets) - to_split, *sub_buckets])
    return buckets


def _collect_bucket_counts(sizes: DataFrame, prefix: Column) -> list[Row]:
    bucket_stats = (
        sizes.withColumn("prefix", prefix)
        .filter("prefix IS NOT NULL")
        .groupBy("prefix")
        .agg(
            count("*").alias("rows"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest"),
            F.min("key").alias("lowest"),
            F.max("key").alias("highest"),
        )
    )
    return sorted(bucket_stats.collect())


def _find_buckets_to_split(
    buckets: Sequence[Row], shards: int, tolerance: float, partitions: int
) -> set[Row]:
    """Return splittable buckets that need a more precise splitter or are too large for one task."""
    if not buckets:
        return set()
    total_bytes = sum(bucket.bytes for bucket in buckets)
    max_row_size = max(bucket.largest for bucket in buckets)
    to_split = set()
    for bucket_index, _, error in _find_splitters(buckets, shards):
        bucket = buckets[bucket_index]
        has_single_text = bucket.lowest[:_HASH_DIGITS] == bucket.highest[:_HASH_DIGITS]
        if error > max(
            tolerance * total_bytes / shards, max_row_size / 2 if has_single_text else 0
        ):
            to_split.add(bucket)
    rows_per_partition = sum(bucket.rows for bucket in buckets) / partitions
    to_split.update(
        bucket
        for bucket in buckets
        if bucket.rows > _MIN_ROWS_TO_SPLIT
        and (
            bucket.rows > rows_per_partition / 2
            or bucket.bytes > total_bytes / partitions / 2
        )
    )
    return {bucket for bucket in to_split if bucket.lowest != bucket.highest}


def _find_splitters(
    buckets: Sequence[Row], shards: int
) -> list[tuple[int, int, float]]:
    """Return (containing bucket index, nearest probe index, error in bytes) per shard boundary."""
    byte_offsets = list(accumulate((bucket.bytes for bucket in buckets), initial=0))
    splitters = []
    for shard in range(1, shards if buckets else 0):
        target = byte_offsets[-1] * shard / shards
        bucket_index = bisect_right(byte_offsets, target) - 1
        error, nearest_probe = min(
            (abs(byte_offsets[probe] - target), probe)
            for probe in (bucket_index, bucket_index + 1)
        )
        splitters.append((bucket_index, nearest_probe, error))
    return splitters


def _assign_bucket_offsets(
    documents: DataFrame, buckets: Sequence[Row], shards: int
) -> DataFrame:
    """Build a lookup table of each bucket's prefix, shard and first slot."""
    splitters = [
        nearest_probe for _, nearest_probe, _ in _find_splitters(buckets, shards)
    ]
    next_slots, assignments = [0] * shards, []
    for index, bucket in enumerate(buckets):
        shard = bisect_right(splitters, index)
        assignments.append(
            {"cell": bucket.prefix, "shard": shard, "slot": next_slots[shard]}
        )
        next_slots[shard] += bucket.rows
    schema = "array<struct<cell: string, shard: int, slot: long>>"
    entries = from_json(lit(json.dumps(assignments)), schema)
    return documents.sparkSession.range(1).select(inline(entries))


def _prefix_lengths_by_parent(buckets: Collection[Row]) -> dict[str, int]:
    """Map each parent prefix that was split to the prefix length of its child buckets."""
    min_length = min((len(bucket.prefix) for bucket in buckets), default=0)
    child_prefixes = (
        bucket.prefix for bucket in buckets if len(bucket.prefix) > min_length
    )
    return {"": min_length} | {
        prefix[:-_DIGITS_PER_PASS]: len(prefix) for prefix in child_prefixes
    }


def _bucket_prefix(key: Column, digits_by_parent: dict[str, int]) -> Column:
    """Truncate ``key`` to the length set for its longest matching parent; null if none matches."""
    groups: dict[tuple[int, int], list[str]] = {}
    for parent, digits in digits_by_parent.items():
        groups.setdefault((len(parent), digits), []).append(parent)
    return coalesce(
        *(
            when(substring(key, 1, length).isin(parents), substring(key, 1, digits))
            for (length, digits), parents in sorted(groups.items(), reverse=True)
        )
    )
