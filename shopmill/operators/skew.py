"""Skew-aware joins for data in which a few keys account for a large share of the rows.

Spark's adaptive skew handling only applies when both sides come straight from a shuffle. The
lookup side here is usually an aggregate on the join key, so hot keys are salted explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import DataType

# Session config: keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS_SETTING = "shopmill.skew.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALT_BUCKETS_PER_PARTITION = 4
# Spark estimates sizes from compressed files; in-memory size is larger by roughly this factor.
_COMPRESSION_RATIO = 4
# Maximum Bloom filter size in 64-bit words, enough for a few million keys.
_BLOOM_FILTER_WORDS = 2**19


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each hot key to the number of salt buckets it needs.

    A key is hot if it would fill more than a quarter of a shuffle partition, so there are at most
    four per partition regardless of table size. Counts are estimated from a sample; they affect
    partitioning only, never the output rows. Results are cached per table and key.
    """
    keys_df = df.select(*keys)
    if is_small(keys_df):
        return {}

    min_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    all_slices = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df)
    cache_key = _optimized_plan(keys_df).semanticHash(), estimated_bytes(keys_df)
    return _search_hot_keys(_KeyColumns(cache_key, keys_df), min_rows, all_slices)


@dataclass(frozen=True)
class _KeyColumns:
    """Hashable DataFrame wrapper, compared by plan hash and estimated size for caching."""

    identity: tuple[int, int]
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _search_hot_keys(
    keys: _KeyColumns, min_rows: int, all_slices: int
) -> dict[int, int]:
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample = keys.rows.sample(fraction, seed=0)
    counts = sample.groupBy(xxhash64(*sample.columns).alias("key_hash")).count()
    buckets = ceil(col("count") * all_slices / counts.select(F.sum("count")).scalar())
    frequent = counts.filter(col("count") >= min_rows * fraction)
    return dict(
        frequent.select("key_hash", buckets.alias("slices"))
        .filter("slices > 1")
        .collect()
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for a single task."""
    return bool(find_hot_keys(df, keys))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to ``lookup``, which has few rows per key.

    The result equals ``facts.join(lookup, keys, how)``. A lookup well within Spark's broadcast
    threshold is broadcast. Otherwise the fact rows of each hot key, including null, are salted
    across several tasks and only those keys' lookup rows are replicated.

    Detecting hot keys takes one pass over the key columns. If ``facts`` is expensive to compute,
    pass a materialized table with a similar key distribution as ``probe``.

    ``condition`` is an optional join predicate applied in addition to key equality.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if condition is None:
            return left.join(right, on, how)
        aliases = {key: f"_lookup_{key}" for key in on}
        predicates = [*(col(key) == col(aliases[key]) for key in on), condition]
        return left.join(right.withColumnsRenamed(aliases), predicates, how).drop(
            *aliases.values()
        )

    keys = list(keys)
    if is_small(lookup):
        return join(facts, broadcast(lookup), keys)
    hot_keys = find_hot_keys(facts if probe is None else probe, keys)
    if not hot_keys:
        return join(facts, lookup, keys)

    hot_keys_df = facts.sparkSession.createDataFrame(
        pa.table({"_key_hash": list(hot_keys), "_slices": list(hot_keys.values())})
    )
    key_hash = xxhash64(*(col(key).try_cast(_key_type(facts, key)) for key in keys))
    bucket_count = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_buckets = df.join(
            broadcast(hot_keys_df), key_hash == col("_key_hash"), "left"
        )
        return with_buckets.withColumn("_salt", salt).drop("_key_hash", "_slices")

    # Salt with a row hash rather than a random number so that task retries are deterministic.
    fact_salt = coalesce(pmod(xxhash64(*facts.columns), "_slices"), lit(0))
    lookup_salt = explode(sequence(lit(0), bucket_count - 1))
    joined = join(
        add_salt(facts, fact_salt), add_salt(lookup, lookup_salt), [*keys, "_salt"]
    )
    return joined.drop("_salt")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose ``keys`` are not in ``keys_df``, without shuffling ``df``.

    Use before joining wide rows. False positives are possible, but matching rows are never dropped.
    The Bloom filter is broadcast as a table whose size is bounded regardless of the number of keys.
    """
    key_hash = xxhash64(*(col(key).cast(_key_type(df, key)) for key in keys))
    word_index = pmod(shiftright(key_hash, 12), lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pmod(part, lit(64)).cast("int"))
        for part in (key_hash, shiftright(key_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` across all shuffle partitions, regardless of data size.

    Use for rows that are about to fan out or are expensive to process. Adaptive execution would
    otherwise coalesce them into a few tasks based on their size.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a file-backed DataFrame to one partition if it is small enough to broadcast.

    A single partition can be grouped, sorted and joined without a shuffle. Adaptive execution would
    also coalesce such a small input, but only after running a separate job for each shuffle.
    """
    return df.coalesce(1) if is_small(df) else df


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without scanning any rows."""
    return int(str(_optimized_plan(df).stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Whether the rows fit ``spark.sql.autoBroadcastJoinThreshold``, by Spark's own estimate."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) * _COMPRESSION_RATIO <= threshold


def _key_type(df: DataFrame, key: str) -> DataType:
    """Return the type for hashing a join key, nullable as the other side may have nested nulls."""
    return df.schema.toNullable()[key].dataType


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
