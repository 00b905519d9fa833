"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from shopmill.functions.columns import named


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each key.

    The last ``order_by`` column must not be null; in the others, nulls sort first.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    grouped = rows.groupBy(*map(named, keys))
    value_columns = [name for name in rows.columns if name not in keys]
    if len(order_by) == 1:
        # One aggregate per column allows column pruning, but each one stores the sort key.
        latest = grouped.agg(
            *(
                max_by(named(name), named(*order_by)).alias(name)
                for name in value_columns
            )
        )
    else:
        latest_row = max_by(
            struct(*map(named, value_columns)), struct(*map(named, order_by))
        )
        latest = grouped.agg(latest_row.alias("_row")).select(
            *map(named, keys), "_row.*"
        )
    return latest.select(*map(named, rows.columns))


def current_records(records: DataFrame) -> DataFrame:
    """Return the last record received (highest ``record_no``) for each non-null ``id``."""
    return latest_per_key(records.filter(col("id").isNotNull()), ["id"], ["record_no"])
