"""Split stored tables into batches by arrival time, for backfills."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopmill.functions.times import epoch, seconds_between


def split_by_arrival(
    tables: Sequence[DataFrame], arrival_col: str, periods: int
) -> list[list[DataFrame]]:
    """Split the tables' time range into equal periods and return the filtered tables for each.

    ``arrival_col`` must be a non-null timestamp column in every table. Each row falls in exactly
    one period.
    """
    epoch_seconds = seconds_between(epoch(), col(arrival_col))
    times = reduce(
        DataFrame.union, (df.select(epoch_seconds.alias("second")) for df in tables)
    )
    min_ts, max_ts = (
        value or 0 for value in times.agg(F.min("second"), F.max("second")).first()
    )
    period_seconds = (max_ts - min_ts) // periods + 1
    period_starts = [min_ts + index * period_seconds for index in range(periods)]
    return [
        [
            df.filter(epoch_seconds.between(start, start + period_seconds - 1))
            for df in tables
        ]
        for start in period_starts
    ]
