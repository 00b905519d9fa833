"""Streaming jobs on order records and order lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    inline,
    isnull,
    lit,
    make_dt_interval,
    rank,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from shopmill.functions.times import epoch, truncate_to_hour, seconds_between
from shopmill.operators.latest import current_records
from shopmill.operators.ranges import covering_ranges
from shopmill.operators.skew import is_small, lookup_join, coalesce_if_small
from shopmill.plans.sales.orders import sale_time
from shopmill.sources.stored import StoredTable
from shopmill.sources.workspace import materialize
from shopmill.streaming.runner import start_batches

# Maximum difference in arrival time for a line to match a record of its order.
MATCH_SECONDS = 3600


def start_hourly_sales(
    order_records: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_sales``: the order count and exact revenue for each hour with sales.

    A newer order record retracts the order's previous contribution, which a streaming aggregation
    cannot do. ``order_contributions`` stores each order's current contribution, and each batch
    applies only the deltas to the totals.
    """
    spark = order_records.sparkSession
    totals = StoredTable(spark, f"{output_dir}/hourly_sales")
    contributions = StoredTable(
        spark, f"{output_dir}/order_contributions", sorted_by="id"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = current_records(batch)
        stored = contributions.read_or_empty(latest, matching=batch.select("id"))
        stored = stored.select("id", struct("*").alias("old"))
        newer = latest.join(stored, "id", "left").filter(
            "old IS NULL OR record_no > old.record_no"
        )
        changes = materialize(newer, spark=spark)
        # Commit totals first: until contributions are committed, a replay derives the same changes.
        totals.replace(_apply_changes(totals, changes), batch_id)
        contributions.upsert(changes.drop("old"), ["id"], batch_id=batch_id)

    order_amounts = order_records.withColumn("sold_at", sale_time()).select(
        "id", "record_no", truncate_to_hour("sold_at").alias("hour_start"), "total"
    )
    return start_batches(order_amounts, write_batch, totals.path, interval)


def start_order_line_match(
    order_lines: DataFrame,
    order_records: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``line_matches``: each line joined to its order's records received within an hour.

    An unmatched line is emitted immediately with a null ``record_no``, and that row is retracted
    when a match arrives. A stream-stream outer join would need a watermark, which would drop late
    rows and withhold the unmatched lines at the end of the streams.
    """
    spark = order_lines.sparkSession
    arrivals = StoredTable(
        spark,
        f"{output_dir}/order_arrivals",
        sorted_by="slot",
        grouped_by=[isnull("line_id")],
    )
    matches = StoredTable(spark, f"{output_dir}/line_matches")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_df = arrivals.append(
            batch.distinct().withColumn("batch_id", lit(batch_id)), batch_id
        )
        if matches.exists():
            history = _find_match_candidates(new_df, arrivals).filter(
                col("batch_id") < batch_id
            )
            new_in_range = new_df.filter(
                covering_ranges(_get_candidate_slots(history), "slot")
            )
            late = materialize(_join_lines_to_records(history, new_in_range, "inner"))
            pairs = _join_lines_to_records(
                new_df, new_df.unionByName(history), "left"
            ).union(late)
            null_record_no = lit(None).cast("bigint").alias("record_no")
            retractions = late.select("line_id", null_record_no).distinct()
        else:
            pairs = _join_lines_to_records(new_df, new_df, "left")
            retractions = None
        matches.upsert(
            _deduplicate_matches(pairs), ["line_id", "record_no"], retractions, batch_id
        )

    lines = order_lines.select("order_id", "received_at", "line_id", "product_id")
    records = order_records.selectExpr(
        "id AS order_id", "received_at", "record_no", "status"
    )
    slot = floor(seconds_between(epoch(), col("received_at")) / MATCH_SECONDS)
    events = lines.unionByName(records, allowMissingColumns=True).withColumn(
        "slot", slot
    )
    return start_batches(events, write_batch, matches.path, interval)


def _apply_changes(totals: StoredTable, changes: DataFrame) -> DataFrame:
    """Return the hourly totals with each changed order's old contribution replaced by the new."""

    def build_delta(prefix: str, sign: int) -> Column:
        return struct(
            col(f"{prefix}hour_start").alias("hour_start"),
            lit(sign).alias("orders"),
            (sign * zeroifnull(f"{prefix}total")).alias("revenue"),
        )

    deltas = changes.select(inline(array(build_delta("old.", -1), build_delta("", 1))))
    return (
        totals.read_or_empty(deltas)
        .unionByName(deltas.dropna(subset="hour_start"))
        .groupBy("hour_start")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        )
        .filter(col("orders") > 0)
    )


def _explode_adjacent_slots() -> Column:
    return explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot")


def _get_candidate_slots(df: DataFrame) -> DataFrame:
    return df.select("slot").distinct().select(_explode_adjacent_slots()).distinct()


def _find_match_candidates(new_df: DataFrame, arrivals: StoredTable) -> DataFrame:
    """Return stored arrivals that could match a new row, from the same or adjacent time slots."""
    stored = arrivals.read(
        matching=coalesce_if_small(materialize(_get_candidate_slots(new_df)))
    )
    # The outer join cannot broadcast the lines, so prefilter for small batches to cut the shuffle.
    orders = new_df.select("order_id")
    return (
        lookup_join(stored, orders, ["order_id"], "left_semi")
        if is_small(orders)
        else stored
    )


def _join_lines_to_records(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join the order lines in ``left`` to the order records in ``right``.

    The arrival hour is part of the join key, so rows of a hot order are only compared within the
    same or adjacent hours.
    """
    lines = left.filter("line_id IS NOT NULL").drop("record_no", "status", "batch_id")
    records = right.filter("record_no IS NOT NULL").select(
        "order_id",
        _explode_adjacent_slots(),
        "record_no",
        "status",
        col("received_at").alias("recorded_at"),
    )
    line_time = col("received_at")
    record_time = col("recorded_at")
    in_window = F.abs(line_time - record_time) <= make_dt_interval(
        secs=lit(MATCH_SECONDS)
    )
    gap = seconds_between(record_time, line_time).alias("gap_seconds")
    joined = lookup_join(lines, records, ["order_id", "slot"], how, condition=in_window)
    return joined.select(
        "line_id", "record_no", "order_id", "product_id", "status", gap
    )


def _deduplicate_matches(pairs: DataFrame) -> DataFrame:
    """Deduplicate matches, keeping rows with a null ``record_no`` only for lines with no match."""
    line_window = (
        Window.partitionBy("line_id")
        .orderBy(
            asc_nulls_last("record_no"),
            "order_id",
            "product_id",
            "status",
            "gap_seconds",
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_first_occurrence = row_number().over(line_window) == rank().over(line_window)
    has_no_match = count("record_no").over(line_window) == 0
    should_keep = when(isnull("record_no"), has_no_match).otherwise(is_first_occurrence)
    return pairs.withColumn("stays", should_keep).filter("stays").drop("stays")
