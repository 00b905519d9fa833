"""Resumable extraction that can be safely interrupted at any point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, xxhash64

from shopmill.plans.extraction.scans import (
    PAGE_KEY,
    RESPONSE_KEY,
    accepted_pages,
    classify_responses,
    build_ledger_from_responses,
    record_texts,
)
from shopmill.sources.stored import StoredTable
from shopmill.sources.workspace import materialize


def store_records(
    responses: DataFrame,
    output_dir: str,
    instalments: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """Append records from accepted pages not yet stored to ``records``, and return that table.

    Pending pages are committed in up to ``instalments`` batches, so an interruption loses at most
    one batch. The table doubles as the checkpoint: a page is committed if and only if its records
    are present, so progress and data cannot diverge. ``start_no`` identifies the job invocation
    that wrote each record. ``stop_after`` limits the number of batches in this invocation, for
    jobs that must finish within a time window.

    The log may grow between invocations, but later attempts for a committed page are ignored.
    """
    table = StoredTable(responses.sparkSession, f"{output_dir}/records")
    pending = _load_or_build_ledger(responses, output_dir).filter("accepted")
    start_no = 1
    if table.exists():
        committed = table.read().filter(col("pos") == 0)
        pending = materialize(pending.join(committed, PAGE_KEY, "left_anti"))
        if pending.isEmpty():
            return table.read()
        start_no += committed.agg(F.max("start_no")).first()[0] or 0

    # Batch by hash range so batches are evenly sized and bodies are filtered before the shuffle.
    page_hash = xxhash64(*PAGE_KEY)
    min_hash, max_hash = pending.agg(F.min(page_hash), F.max(page_hash)).first()
    for start, end in _split_range(min_hash or 0, max_hash or 0, instalments)[
        :stop_after
    ]:
        in_batch = page_hash.between(start, end)
        pages = accepted_pages(
            responses.filter(in_batch), pending.filter(in_batch)
        ).select(*PAGE_KEY, "body")
        table.append(record_texts(pages).withColumn("start_no", lit(start_no)))
    return table.read()


def stored_page_report(records: DataFrame) -> DataFrame:
    """Return each stored page's record count, first and last id, and ``start_no``."""
    return records.groupBy(*PAGE_KEY).agg(
        count("*").alias("records"),
        min_by("record_id", "pos").alias("first_id"),
        max_by("record_id", "pos").alias("last_id"),
        F.max("start_no").alias("start_no"),
    )


def _load_or_build_ledger(responses: DataFrame, output_dir: str) -> DataFrame:
    """Load the saved page ledger, or build it if it is missing or the log has grown.

    Reusing the ledger avoids parsing the response bodies again on restart.
    """
    table = StoredTable(responses.sparkSession, f"{output_dir}/page_ledger")
    last_attempts = responses.groupBy(*PAGE_KEY).agg(F.max("attempt").alias("attempt"))
    if (
        table.exists()
        and last_attempts.join(table.read(), RESPONSE_KEY, "left_anti").isEmpty()
    ):
        return table.read()
    return table.replace(build_ledger_from_responses(classify_responses(responses)))


def _split_range(lower: int, upper: int, parts: int) -> list[tuple[int, int]]:
    """Split ``[lower, upper]`` into at most ``parts`` inclusive ranges.

    The ranges have equal width, except that the last may be shorter.
    """
    width = (upper - lower) // parts + 1
    return [
        (start, min(start + width - 1, upper))
        for start in range(lower, upper + 1, width)
    ]
