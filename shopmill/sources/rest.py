"""Read a paginated REST API into a DataFrame in parallel, without knowing the page count."""

import logging
import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, pmod, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmill.operators.skew import lookup_join, shuffle_partitions
from shopmill.sources.api_client import PagedApi
from shopmill.sources.workspace import materialize

log = logging.getLogger(__name__)

_RESPONSE_COLUMNS = (
    "page bigint, attempt int, status int, body string, fetched_at timestamp_ntz, "
    "request string, ends_scan boolean"
)
_WAVE_GROWTH = 8
# Maximum pages per reader per wave. Limits how many pages are refetched when a task is retried.
_PAGES_PER_READER = 1024
_RESPONSES_PER_BATCH = 256


def rest_page_scan(
    scans: DataFrame,
    api: PagedApi,
    first_wave_pages: int = 16,
    max_readers_per_scan: int = 32,
    max_pages: int | None = None,
) -> DataFrame:
    """Read each scan from page 1 up to and including its first page without records.

    ``scans`` has an ``endpoint`` column plus any other key columns, such as ``shop_id``.
    The result adds ``page``, ``attempt``, ``status``, ``body``, ``fetched_at`` and ``request``,
    with one row per request that a sequential reader would have made.

    Pages are fetched in waves (rounds of parallel requests) that grow eightfold up to the
    per-reader page limit. A scan's pages are assigned round-robin to at most
    ``max_readers_per_scan`` readers, so even the last wave is balanced. Each reader stops at its
    first page without records, so reading past the end costs one request per reader. Each wave is
    materialized when fetched, so actions on the result never call the API again.

    ``max_pages`` guards against an API that ignores the page number. A scan that reaches the limit
    has no terminal page and is treated as incomplete; other scans are unaffected.
    """
    keys = scans.columns
    active_scans = scans.distinct()
    first_page = 1
    wave_pages = first_wave_pages
    waves = []
    while not waves or not active_scans.isEmpty():
        if first_page > (max_pages or math.inf):
            log.warning(
                "giving up on %d scans after %d pages", active_scans.count(), max_pages
            )
            break
        num_readers = min(
            math.ceil(wave_pages / first_wave_pages), max_readers_per_scan
        )
        last_page = min(first_page + wave_pages - 1, max_pages or math.inf)
        wave = materialize(
            _fetch_wave(active_scans, api, first_page, last_page, num_readers)
        )

        end_pages = wave.groupBy(*keys).agg(
            F.min(when(wave.ends_scan, wave.page)).alias("end")
        )
        if num_readers > 1:
            wave = (
                lookup_join(wave, end_pages, keys)
                .where("end IS NULL OR page <= end")
                .drop("end")
            )
        waves.append(wave)
        active_scans = end_pages.where(isnull("end")).select(*keys)
        first_page = last_page + 1
        wave_pages = min(
            wave_pages * _WAVE_GROWTH, max_readers_per_scan * _PAGES_PER_READER
        )
    return reduce(DataFrame.unionByName, waves).drop("ends_scan")


def _fetch_wave(
    scans: DataFrame, api: PagedApi, first_page: int, last_page: int, num_readers: int
) -> DataFrame:
    schema = StructType([*scans.schema, *StructType.fromDDL(_RESPONSE_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_responses() -> Iterator[dict]:
            for batch in batches:
                for scan in batch.to_pylist():
                    start_page = first_page + scan.pop("reader")
                    yield from api.read_pages(
                        scan, start_page, last_page, step=num_readers
                    )

        responses = iter_responses()
        while rows := list(islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    df = scans.withColumn("reader", explode(sequence(lit(0), lit(num_readers - 1))))
    # Assign a scan's readers to consecutive partitions; hashing them would cause collisions.
    num_partitions = shuffle_partitions(scans)
    partition = pmod(
        F.hash(*scans.columns).cast("long") + col("reader"), lit(num_partitions)
    )
    return df.repartitionById(num_partitions, partition.cast("int")).mapInArrow(
        fetch, schema
    )
