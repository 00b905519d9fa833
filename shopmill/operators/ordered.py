"""Skew-resistant running totals, lag/lead values and as-of joins.

A standard window sends a whole group to one task. These operators range-partition the rows instead,
so a large group spans many partitions. Each partition evaluates the window locally, then combines
the result with values from other partitions, held in a carryover table with at most two rows per
partition.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from shopmill.functions.columns import named
from shopmill.sources.workspace import materialize


@dataclass(frozen=True)
class RangeWindowFunction:
    """A window function that can be evaluated per range partition."""

    value: Column
    # Applies the function to values within a partition, and to summaries across partitions.
    over: Callable[[Column, WindowSpec], Column]
    # Given the sort key, aggregates a partition to the summary value that other partitions need.
    digest: Callable[[Column], Column]
    # Combines a partition's local result with the carryover. Either may be null.
    combine: Callable[[Column, Column], Column] = coalesce


def preceding_sum(value: Column) -> RangeWindowFunction:
    """Sum ``value`` over the group's preceding rows, or return 0 if there are none."""
    return RangeWindowFunction(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_rows_frame(window)),
        digest=lambda _: F.sum(value),
        combine=lambda local, carryover: coalesce(local, lit(0))
        + coalesce(carryover, lit(0)),
    )


def preceding_count() -> RangeWindowFunction:
    """Return the row's zero-based position in its group."""
    return preceding_sum(lit(1))


def preceding_non_null(value: Column) -> RangeWindowFunction:
    """Return the last non-null ``value`` among the group's preceding rows."""
    return RangeWindowFunction(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        digest=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
    )


def next_value(value: Column) -> RangeWindowFunction:
    """Return the group's next ``value``, or null for the last row. ``value`` must not be null."""
    return RangeWindowFunction(
        value,
        over=lambda column, window: lead(column).over(window),
        digest=lambda sort_key: min_by(value, sort_key),
    )


def ordered_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    outputs: Mapping[str, RangeWindowFunction],
    split: bool = True,
) -> DataFrame:
    """Add ``outputs``, computed over each group of ``keys`` in ascending ``order``.

    Without keys the whole table is one group. ``order`` should be unique within a group, since
    tied rows cannot be ordered deterministically or split across partitions.

    If no group is too large for one task (see ``skew.has_hot_key``), pass ``split=False`` to use a
    standard window and save a shuffle.
    """
    if not split:
        window = Window.partitionBy(*keys).orderBy(*map(named, order))
        return rows.withColumns(
            {
                name: fn.combine(fn.over(fn.value, window), lit(None))
                for name, fn in outputs.items()
            }
        )

    # Range boundaries are sampled, so materialize to give both reads the same partitions.
    ranges = rows.repartitionByRange(*keys, *map(named, order))
    partitioned = materialize(ranges.withColumn("_range", spark_partition_id()))
    partitioned = partitioned.withColumn("_group", struct(*keys) if keys else lit(0))
    carryover = _compute_range_carryover(partitioned, bool(keys), order, outputs)

    window = Window.partitionBy("_range", *keys).orderBy(*map(named, order))
    # Each range is one file. Hash partitioning would distribute them unevenly across tasks.
    partitioned = partitioned.repartitionById(len(partitioned.inputFiles()), "_range")
    return partitioned.join(broadcast(carryover), ["_range", "_group"], "left").select(
        *map(named, rows.columns),
        *(
            fn.combine(fn.over(fn.value, window), col(f"_carried_{name}")).alias(name)
            for name, fn in outputs.items()
        ),
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time: str,
    event_id: str,
    split: bool = True,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    Both tables have the ``key`` and ``time`` columns, which must uniquely identify a state.
    Unmatched events get nulls. Events and states are unioned into one timeline, so the cost per key
    scales with the sum of their row counts rather than the product, as it would in a range join.
    """
    state_columns = [name for name in states.columns if name not in (key, time)]
    valid_states = states.dropna(subset=[key, time])
    timeline = events.withColumn("_is_event", lit(True)).unionByName(
        valid_states.select(
            key,
            time,
            lit(False).alias("_is_event"),
            struct(*state_columns).alias("_state"),
        ),
        allowMissingColumns=True,
    )
    forward_fill = {"_in_force": preceding_non_null(col("_state"))}
    filled = ordered_window(
        timeline, [key], [time, "_is_event", event_id], forward_fill, split
    )
    return filled.filter("_is_event").select(*events.columns, "_in_force.*")


def _compute_range_carryover(
    partitioned: DataFrame,
    is_grouped: bool,
    order: Sequence[str],
    outputs: Mapping[str, RangeWindowFunction],
) -> DataFrame:
    """Compute the carryover from other partitions for each partition's first and last group."""
    if is_grouped:
        boundaries = partitioned.groupBy("_range").agg(
            array(F.min("_group"), F.max("_group")).alias("ends")
        )
        boundaries = boundaries.select("_range", explode("ends").alias("_group"))
        partitioned = partitioned.join(
            broadcast(boundaries), ["_range", "_group"], "left_semi"
        )
    sort_key = struct(*map(named, order))
    summaries = partitioned.groupBy("_range", "_group").agg(
        *(fn.digest(sort_key).alias(name) for name, fn in outputs.items())
    )
    window = Window.partitionBy("_group").orderBy("_range")
    return summaries.select(
        "_range",
        "_group",
        *(
            fn.over(col(name), window).alias(f"_carried_{name}")
            for name, fn in outputs.items()
        ),
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
