"""Streaming jobs on API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from shopmill.concurrency import run_concurrently
from shopmill.functions.json_text import is_empty_value
from shopmill.operators.ranges import covering_ranges
from shopmill.operators.skew import has_hot_key, lookup_join
from shopmill.plans.extraction.scans import (
    EMPTY,
    HAS_RECORDS,
    OUTCOME_COLUMNS,
    PAGE_KEY,
    RESPONSE_KEY,
    SCAN_KEY,
    classify_responses,
    build_ledger_from_last_attempts,
    record_texts,
    summarize_scans,
)
from shopmill.session import default_setting
from shopmill.sources.stored import StoredTable
from shopmill.sources.workspace import materialize
from shopmill.streaming.runner import start_batches, without_copies

# Default restart point for a scan with no recorded progress.
_INITIAL_PROGRESS = {"start": 1, "earlier_stop": 1, "earlier_records": 0}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_SETTING = "parquet.block.size"


def start_page_landing(
    responses: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate responses and append their records to ``landed_records``.

    A response with an error status or a malformed body goes to ``rejected_responses`` with its
    ``outcome`` instead. The state store holds only the keys of the responses seen.
    """
    spark = responses.sparkSession
    landed = StoredTable(spark, f"{output_dir}/landed_records")
    rejected = StoredTable(spark, f"{output_dir}/rejected_responses")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Drop empty pages up front. Filtering on the outcome would parse each body again.
        is_empty = (col("status") == 200) & is_empty_value(col("body"))
        non_empty = classify_responses(batch.filter(~is_empty.eqNullSafe(True)))
        flagged = non_empty.withColumn("failed", col("outcome") != HAS_RECORDS)
        with (
            # Reaching this limit makes a task sort the bodies, so set it above the two partitions.
            default_setting(batch.sparkSession, _OPEN_FILES_SETTING, "3"),
            # Each of the two open writers buffers a row group, so halve the default size.
            default_setting(batch.sparkSession, _ROW_GROUP_SETTING, str(64 * 2**20)),
        ):
            classified = materialize(flagged, partition_by=["failed"], spark=spark)
        pages = classified.filter(~col("failed"))
        records = record_texts(pages.select(*RESPONSE_KEY, "fetched_at", "body"))
        failures = classified.filter("failed").drop("records", "failed")
        run_concurrently(
            spark,
            lambda: landed.append(records, batch_id),
            lambda: rejected.append(failures, batch_id),
        )

    return start_batches(
        without_copies(responses, RESPONSE_KEY), write_batch, landed.path, interval
    )


def start_scan_progress(
    responses: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``scan_progress``: each scan's next page, record count and completion status.

    A retry can fix or invalidate any earlier page, so every response's outcome is stored, without
    its body. Each affected scan is recomputed from its lowest new page or the page where it had
    stopped, whichever comes first.
    """
    spark = responses.sparkSession
    outcomes = StoredTable(
        spark, f"{output_dir}/response_outcomes", sorted_by="shop_id"
    )
    progress = StoredTable(spark, f"{output_dir}/scan_progress", sorted_by="shop_id")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_df = outcomes.append(batch.withColumn("batch_id", lit(batch_id)), batch_id)
        if progress.exists():
            affected, is_skewed = _get_outcomes_since_restart(
                new_df, outcomes, progress, batch_id
            )
        else:
            affected = new_df.withColumns(
                {k: lit(v) for k, v in _INITIAL_PROGRESS.items()}
            )
            is_skewed = has_hot_key(new_df, SCAN_KEY)
        progress.upsert(
            _compute_progress(affected, batch_id, is_skewed),
            SCAN_KEY,
            batch_id=batch_id,
        )

    classified = classify_responses(responses).select(*OUTCOME_COLUMNS)
    return start_batches(classified, write_batch, progress.path, interval)


def _get_outcomes_since_restart(
    new_df: DataFrame, outcomes: StoredTable, progress: StoredTable, batch_id: int
) -> tuple[DataFrame, bool]:
    """Return affected scans' outcomes from their restart points on, and whether any key is hot."""
    restarts = materialize(_restart_points(new_df, progress))
    first_run, first_page = restarts.agg(F.min("run_no"), F.min("start")).first()
    is_prior = col("batch_id") < batch_id
    in_range = (col("run_no") >= first_run) & (col("page") >= first_page)
    history = outcomes.read().filter(
        covering_ranges(restarts, "shop_id") & is_prior & in_range
    )
    combined = new_df.unionByName(history)
    affected = lookup_join(combined, restarts, SCAN_KEY).filter(
        ~is_prior | expr("page >= start")
    )
    return affected, has_hot_key(combined, SCAN_KEY)


def _restart_points(new_df: DataFrame, progress: StoredTable) -> DataFrame:
    """Return each affected scan's prior progress and ``start``, the first page that can change."""
    affected_scans = new_df.groupBy(*SCAN_KEY).agg(F.min("page").alias("first_new"))
    start_page = greatest(least("first_new", coalesce("next_page", lit(1))), lit(1))
    return (
        affected_scans.join(
            progress.read(matching=new_df.select(*SCAN_KEY)), SCAN_KEY, "left"
        )
        .select(
            *SCAN_KEY,
            start_page.alias("start"),
            col("next_page").alias("earlier_stop"),
            col("records").alias("earlier_records"),
        )
        .fillna(_INITIAL_PROGRESS)
    )


def _compute_progress(outcomes: DataFrame, batch_id: int, is_skewed: bool) -> DataFrame:
    """Compute each scan's progress in a single pass over its outcomes from page ``start`` on."""
    was_counted = (col("batch_id") < batch_id) & (col("page") < col("earlier_stop"))
    pages = outcomes.groupBy(*PAGE_KEY, "start", "earlier_records").agg(
        *(
            max_by(name, "attempt").alias(name)
            for name in ("status", "outcome", "records")
        ),
        max_by("records", when(was_counted, col("attempt"))).alias("taken_back"),
    )
    renumbered = pages.withColumn("page", col("page") - col("start") + 1)
    return summarize_scans(
        build_ledger_from_last_attempts(renumbered, is_skewed),
        F.max("start").alias("start"),
        (F.max("earlier_records") - F.sum(zeroifnull("taken_back"))).alias("settled"),
    ).select(
        *SCAN_KEY,
        (col("start") + col("pages")).alias("next_page"),
        (col("settled") + col("records")).alias("records"),
        "waiting_pages",
        (col("stop_reason") == EMPTY).alias("complete"),
    )
