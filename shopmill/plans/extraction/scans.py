"""Process an API response log with sequential pagination semantics.

A *scan* is one shop's download of one endpoint in one run. Only the latest attempt for each page is
used. Pages are *accepted* from page 1 until one is missing or does not return status 200 with a
non-empty JSON array. That page is the scan's *stop page*, and all later pages are ignored.

These rules are evaluated on a *ledger* of lightweight per-page metadata. Response bodies are joined
in last, so they are shuffled only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    substr,
    substring,
    to_json,
    try_variant_get,
    upper,
    when,
)

from shopmill.functions.json_text import is_empty_value, strict_array_length
from shopmill.operators.json_records import explode_records
from shopmill.operators.latest import latest_per_key
from shopmill.operators.ordered import ordered_window, preceding_sum
from shopmill.operators.skew import has_hot_key, lookup_join, bloom_prefilter
from shopmill.session import allow_duplicate_json_keys
from shopmill.sources.workspace import materialize

SCAN_KEY = ["shop_id", "run_no", "endpoint"]
PAGE_KEY = [*SCAN_KEY, "page"]
RESPONSE_KEY = [*PAGE_KEY, "attempt"]
# Groups the scans of the same shop and endpoint across runs.
SHOP_ENDPOINT_KEY = ["shop_id", "endpoint"]

# Maps each endpoint to the JSON envelope key that wraps each of its records.
ENVELOPES = {"products": "product", "customers": "customer", "orders": "order"}

# Request outcomes. Any outcome other than HAS_RECORDS stops the scan.
HAS_RECORDS = "has_records"
EMPTY = "empty"
HTTP_ERROR = "http_error"
NO_RESPONSE = "no_response"
BAD_BODY = "bad_body"

# The columns of a classified response needed to build the page ledger.
OUTCOME_COLUMNS = [*RESPONSE_KEY, "status", "outcome", "records"]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and record count (``records``)."""
    allow_duplicate_json_keys(responses.sparkSession)
    status, body = col("status"), col("body")
    record_count = coalesce(when(status == 200, strict_array_length(body)), lit(0))
    outcome = (
        when(status.isNull(), NO_RESPONSE)
        .when(status != 200, HTTP_ERROR)
        .when(col("records") > 0, HAS_RECORDS)
        .when(is_empty_value(body), EMPTY)
        .otherwise(BAD_BODY)
    )
    return responses.withColumn("records", record_count).withColumn("outcome", outcome)


def build_ledger_from_responses(classified: DataFrame) -> DataFrame:
    """Build the page ledger from classified responses, keeping the latest attempt per page.

    ``accepted`` and ``is_stop`` flag accepted pages and the stop page. For an accepted page,
    ``records_before`` is the total record count of the preceding pages in the scan.
    """
    pages = latest_per_key(classified.select(*OUTCOME_COLUMNS), PAGE_KEY, ["attempt"])
    return build_ledger_from_last_attempts(
        pages, split=has_hot_key(classified, SCAN_KEY)
    )


def build_ledger_from_last_attempts(pages: DataFrame, split: bool) -> DataFrame:
    """Build the page ledger from one row per page; see ``build_ledger_from_responses``.

    ``split`` distributes a large scan across multiple tasks to mitigate skew.
    """
    is_usable = (col("outcome") == HAS_RECORDS) & (col("page") >= 1)
    running_totals = {
        "usable_before": preceding_sum(is_usable.cast("int")),
        "records_before": preceding_sum(when(is_usable, col("records"))),
    }
    is_contiguous = col("usable_before") + 1 == col("page")
    return (
        ordered_window(pages, SCAN_KEY, ["page"], running_totals, split)
        .withColumns(
            {
                "accepted": is_contiguous & is_usable,
                "is_stop": is_contiguous & ~is_usable,
            }
        )
        .drop("usable_before")
    )


def page_ledger(responses: DataFrame) -> DataFrame:
    """Build and materialize a response log's page ledger; see ``build_ledger_from_responses``."""
    return materialize(build_ledger_from_responses(classify_responses(responses)))


def summarize_scans(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per scan with its accepted ``pages`` and ``records`` counts and stop reason.

    ``stop_status`` is only set for an HTTP error. ``waiting_pages`` counts the pages with records
    after the stop page. ``extra_aggs`` are appended as additional columns.
    """
    accepted = col("accepted")
    is_stop = col("is_stop")
    outcome = col("outcome")
    has_records_after_stop = (outcome == HAS_RECORDS) & ~accepted & (col("page") >= 1)
    return ledger.groupBy(*SCAN_KEY).agg(
        count_if(accepted).alias("pages"),
        F.sum(when(accepted, col("records")).otherwise(0)).alias("records"),
        coalesce(F.max(when(is_stop, outcome)), lit(NO_RESPONSE)).alias("stop_reason"),
        F.max(when(is_stop & (outcome == HTTP_ERROR), col("status"))).alias(
            "stop_status"
        ),
        count_if(has_records_after_stop).alias("waiting_pages"),
        *extra_aggs,
    )


def accepted_pages(
    responses: DataFrame, ledger: DataFrame, scans: DataFrame | None = None
) -> DataFrame:
    """Return the accepted pages with their ``body``, ``records`` and ``records_before``.

    If ``scans`` is given, only pages from those scans are returned, along with any extra columns in
    ``scans``. Bodies from other scans are filtered out before the shuffle.
    """
    pages = ledger.filter("accepted").select(*RESPONSE_KEY, "records", "records_before")
    if scans is not None:
        pages = lookup_join(pages, scans, SCAN_KEY)
        responses = bloom_prefilter(responses, scans, SCAN_KEY)
    # Duplicate log rows are identical, so it does not matter which one is kept.
    bodies = (
        responses.filter("status = 200")
        .select(*RESPONSE_KEY, "body")
        .dropDuplicates(RESPONSE_KEY)
    )
    # Hint a shuffle hash join: bodies compress so well that Spark would otherwise broadcast them.
    return bodies.join(pages.hint("shuffle_hash"), RESPONSE_KEY).drop("attempt")


def page_cutoff(responses: DataFrame) -> DataFrame:
    """Return the accepted pages of every scan in a response log."""
    return accepted_pages(
        responses, build_ledger_from_responses(classify_responses(responses))
    )


def ingest_summary(responses: DataFrame) -> DataFrame:
    """Return the accepted page and record counts and the stop reason for each scan."""
    label = concat(upper(substring("endpoint", 1, 1)), substr("endpoint", lit(2)))
    return summarize_scans(
        build_ledger_from_responses(classify_responses(responses))
    ).select(
        *SCAN_KEY,
        label.alias("label"),
        "pages",
        "records",
        "stop_reason",
        "stop_status",
    )


def concat_pages(responses: DataFrame) -> DataFrame:
    """Return the records from all accepted pages as JSON strings, indexed from 0 per scan."""
    row_index = col("records_before") + col("pos")
    return record_texts(page_cutoff(responses)).select(
        *PAGE_KEY, "pos", row_index.alias("row_index"), "record_id", "record"
    )


def record_texts(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with ``pos``, ``record_id`` and JSON ``record``."""
    records = explode_records(pages)
    record_cols = record_id().alias("record_id"), to_json("record").alias("record")
    return records.select(*records.drop("record").columns, *record_cols)


def record_id() -> Column:
    """Extract the id from the product, customer or order envelope of a parsed ``record``."""
    return coalesce(
        *(
            try_variant_get("record", f"$.{key}.id", "bigint")
            for key in ENVELOPES.values()
        )
    )
