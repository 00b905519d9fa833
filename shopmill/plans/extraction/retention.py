"""Prune the response log, retaining what is needed to rebuild the current snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when

from shopmill.operators.skew import lookup_join, bloom_prefilter
from shopmill.plans.extraction.scans import (
    EMPTY,
    PAGE_KEY,
    RESPONSE_KEY,
    SCAN_KEY,
    SHOP_ENDPOINT_KEY,
    page_ledger,
    summarize_scans,
)
from shopmill.plans.extraction.snapshots import get_latest_scans
from shopmill.sources.snapshot import parquet_snapshot
from shopmill.sources.workspace import materialize


def prune_log(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write the retained responses, deduplicated, to ``api_pages`` and return a retention report.

    A response's retention status (``fate``) is ``expired`` if a later run completed a scan of the
    same shop and endpoint, or ``superseded`` if its page was retried. All other responses are
    ``kept``, including failed ones.
    """
    classified = materialize(_classify_retention(responses))
    retained = classified.filter(col("fate") == "kept").select(*RESPONSE_KEY)
    deduped = bloom_prefilter(responses, retained, SCAN_KEY).dropDuplicates(
        RESPONSE_KEY
    )
    pruned = deduped.join(retained.hint("shuffle_hash"), RESPONSE_KEY).select(
        *responses.columns
    )
    stored_log = parquet_snapshot(pruned, output_dir, "api_pages")

    retained_counts = stored_log.groupBy(*RESPONSE_KEY).agg(
        count("*").alias("copies_left")
    )
    freed_bytes = (col("copies") - col("copies_left")) * col("body_bytes")
    return (
        classified.join(retained_counts, RESPONSE_KEY, "left")
        .fillna(0, ["copies_left", "body_bytes"])
        .select(
            *RESPONSE_KEY,
            "fate",
            "copies",
            "copies_left",
            freed_bytes.alias("freed_bytes")
        )
    )


def _classify_retention(responses: DataFrame) -> DataFrame:
    ledger = page_ledger(responses)
    latest_complete = get_latest_scans(summarize_scans(ledger), [EMPTY]).toDF(
        *SHOP_ENDPOINT_KEY, "complete_run_no"
    )
    stats = responses.groupBy(*RESPONSE_KEY).agg(
        count("*").alias("copies"), F.max(octet_length("body")).alias("body_bytes")
    )
    attempts = stats.join(
        ledger.select(*PAGE_KEY, col("attempt").alias("last_attempt")), PAGE_KEY
    )
    retention_status = (
        when(col("run_no") < col("complete_run_no"), "expired")
        .when(col("attempt") < col("last_attempt"), "superseded")
        .otherwise("kept")
    )
    joined = lookup_join(
        attempts, latest_complete, SHOP_ENDPOINT_KEY, "left", probe=responses
    )
    return joined.select(
        *RESPONSE_KEY, retention_status.alias("fate"), "copies", "body_bytes"
    )
