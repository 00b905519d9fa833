"""Reporting helpers for subtotals and trailing daily windows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from shopmill.sources.workspace import materialize

# Placeholder for a dimension that is rolled up in a subtotal row.
ALL_VALUES = "*"
GRAND_TOTAL = "total"


def subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` for each named grouping set of string dimensions, plus a grand total.

    The ``level`` column identifies the grouping set, so a literal ``*`` value stays distinct. Empty
    sums are 0, and the grand total is returned even for empty input. The input is pre-aggregated to
    the finest grain, so only the aggregated rows are replicated for each level.
    """
    levels = {**levels, GRAND_TOTAL: []}
    dimensions = list(
        dict.fromkeys(name for names in levels.values() for name in names)
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]

    def build_key(level: str) -> Column:
        values = {
            d: col(d) if d in levels[level] else lit(ALL_VALUES) for d in dimensions
        }
        return struct(
            lit(level).alias("level"), *(v.alias(d) for d, v in values.items())
        )

    preaggregated = df.groupBy(*dimensions).agg(*sums)
    expanded = preaggregated.select(inline(array(*map(build_key, levels))), *measures)
    total_row = df.sparkSession.range(0, 1, 1, 1).select(
        inline(array(build_key(GRAND_TOTAL)))
    )
    with_total = expanded.unionByName(total_row, allowMissingColumns=True)
    return with_total.groupBy("level", *dimensions).agg(*sums)


def expand_trailing_windows(daily: DataFrame, window_days: int) -> DataFrame:
    """Pair each day in the input's date range with the rows in its trailing ``window_days`` days.

    ``daily`` has one row per ``day``. In the result, ``day`` is the inclusive window end and
    ``age`` is how many days earlier the row's values were recorded. An empty window produces one
    row of nulls, so grouping by ``day`` gives a calendar without gaps.
    """
    daily = materialize(daily)
    date_range = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = date_range.select(explode(sequence("first", "last")).alias("day"))
    expanded = daily.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
    return calendar.join(
        expanded.withColumn("day", date_add("day", "age")), "day", "left"
    )
