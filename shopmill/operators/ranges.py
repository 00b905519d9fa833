"""Build range predicates from one table's keys to push down to another table's Parquet scan."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

_MAX_RANGES = 64
_MAX_INSPECTED_VALUES = 20_000


def covering_ranges(rows: DataFrame, column: str) -> Column:
    """Build a range predicate covering every value of an integer column, split at its widest gaps.

    Falls back to a single min/max range if there are too many distinct values to inspect.
    """
    distinct = rows.select(column).dropna().distinct()
    values = sorted(distinct.limit(_MAX_INSPECTED_VALUES + 1).toArrow()[0].to_pylist())
    if not values:
        return lit(False)
    if len(values) > _MAX_INSPECTED_VALUES:
        return col(column).between(*rows.agg(F.min(column), F.max(column)).first())

    gaps = sorted((a - b, a, b) for a, b in pairwise(values) if b - a > 1)[
        : _MAX_RANGES - 1
    ]
    if 2 * sum(b - a for _, a, b in gaps) < values[-1] - values[0]:
        # These gaps prune too little data to justify a longer predicate.
        gaps = []
    bounds = sorted(
        [values[0], values[-1], *(bound for _, *gap in gaps for bound in gap)]
    )
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return expr(
        " OR ".join(f"`{column}` BETWEEN {low} AND {high}" for low, high in ranges)
    )
