"""Write the raw snapshots: one flat Parquet table per endpoint, with one scan per shop.

``ingest_all`` does a full rebuild from a log of all runs. It selects each shop's latest scan that
either completed or stopped on an HTTP error, in which case only the pages before the error are
stored. ``apply_reload`` applies the same rule incrementally to the existing output.
``publish_scans`` is also incremental, but by default publishes only complete scans, so a failed
scan never overwrites existing data.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    size,
)

from shopmill.concurrency import run_concurrently
from shopmill.functions.columns import named
from shopmill.operators.json_records import derive_layout, parse_records
from shopmill.operators.profile import schema_profile
from shopmill.operators.skew import lookup_join
from shopmill.plans.extraction.scans import (
    EMPTY,
    ENVELOPES,
    HTTP_ERROR,
    PAGE_KEY,
    SCAN_KEY,
    SHOP_ENDPOINT_KEY,
    accepted_pages,
    page_ledger,
    summarize_scans,
)
from shopmill.sources.snapshot import has_snapshot, merge_snapshot, parquet_snapshot
from shopmill.sources.tables import read_table
from shopmill.sources.workspace import materialize

ENDPOINTS = tuple(ENVELOPES)

# Stop reasons for which ``ingest_all`` lets a scan replace the shop's rows.
REPLACING_STOPS = (EMPTY, HTTP_ERROR)

# Lineage columns that identify the source of each snapshot record.
ORIGIN = ["shop_id", "run_no", "page", "pos"]

# Shops send these fields as numbers or strings; they are stored as is and parsed during cleaning.
TEXT_PATHS = ("product.price",)

_PUBLISHED_PAGES = "published_pages"

# Parquet skips data by page (20,000 rows by default), so each endpoint would otherwise read all
# the response bodies.
_SMALL_BLOCKS = {"parquet.page.row.count.limit": "64"}


@dataclass(frozen=True)
class ExtractionResult:
    """The written snapshots by endpoint, and a summary of every scan in the response log."""

    snapshots: dict[str, DataFrame]
    scans: DataFrame

    def report(self) -> DataFrame:
        """Return the stored run and its snapshot statistics for every shop and endpoint."""
        endpoint = explode(array(*map(lit, self.snapshots)))
        shop_endpoints = (
            self.scans.select("shop_id").distinct().withColumn("endpoint", endpoint)
        )
        return (
            shop_endpoints.join(
                get_latest_scans(self.scans, REPLACING_STOPS), SHOP_ENDPOINT_KEY, "left"
            )
            .join(snapshot_contents(self.snapshots), SHOP_ENDPOINT_KEY, "left")
            .fillna(0, ["pages", "records", "filled_columns"])
        )

    def column_report(self) -> DataFrame:
        """Return the non-null and total row counts for every inferred column of each snapshot."""
        profiles = [
            schema_profile(snapshot.drop(*ORIGIN)).select(
                lit(endpoint).alias("endpoint"), "column_name", "non_null", "row_count"
            )
            for endpoint, snapshot in self.snapshots.items()
        ]
        return reduce(DataFrame.unionByName, profiles)


@dataclass(frozen=True)
class PublishResult:
    """The written snapshots, the published scans, all input scans, and the quarantined pages."""

    snapshots: dict[str, DataFrame]
    published_scans: DataFrame
    scans: DataFrame
    quarantine: DataFrame

    def report(self) -> DataFrame:
        """Return the latest run, published run and record counts per shop and endpoint."""
        latest_runs = self.scans.groupBy(*SHOP_ENDPOINT_KEY).agg(
            F.max("run_no").alias("last_run_no"),
            max_by("stop_reason", "run_no").alias("last_stop_reason"),
        )
        published_runs = self.published_scans.withColumnRenamed(
            "run_no", "published_run_no"
        )
        quarantine_counts = self.quarantine.groupBy(*SHOP_ENDPOINT_KEY).agg(
            F.sum("records").alias("held_records")
        )
        return (
            latest_runs.join(published_runs, SHOP_ENDPOINT_KEY, "left")
            .join(
                snapshot_contents(self.snapshots).select(*SHOP_ENDPOINT_KEY, "records"),
                SHOP_ENDPOINT_KEY,
                "left",
            )
            .join(quarantine_counts, SHOP_ENDPOINT_KEY, "left")
            .fillna(0, ["records", "held_records"])
        )


def ingest_all(
    responses: DataFrame, output_dir: str, endpoints: Sequence[str] = ENDPOINTS
) -> ExtractionResult:
    """Write ``<endpoint>_raw.parquet`` for each endpoint, overwriting any existing snapshot.

    The source pages are stored in ``published_pages`` for later incremental reloads.
    """
    ledger = page_ledger(responses)
    scans = summarize_scans(ledger)
    latest_scans = get_latest_scans(
        scans.filter(col("endpoint").isin(*endpoints)), REPLACING_STOPS
    )
    pages = _get_scan_pages(responses, ledger, latest_scans).sortWithinPartitions(
        "endpoint"
    )
    rebuilt_endpoints = responses.sparkSession.tvf.explode(lit(list(endpoints))).toDF(
        "endpoint"
    )
    published_pages = merge_snapshot(
        pages, output_dir, _PUBLISHED_PAGES, rebuilt_endpoints, ["endpoint"]
    )
    return ExtractionResult(
        _write_snapshots(published_pages, endpoints, output_dir), scans
    )


def ingest_endpoint(responses: DataFrame, output_dir: str, endpoint: str) -> DataFrame:
    """Write one endpoint's snapshot and return it."""
    endpoint_responses = responses.filter(col("endpoint") == endpoint)
    return ingest_all(endpoint_responses, output_dir, [endpoint]).snapshots[endpoint]


def publish_scans(
    responses: DataFrame,
    output_dir: str,
    endpoints: Sequence[str] = ENDPOINTS,
    accept_partial: bool = False,
) -> PublishResult:
    """Write the snapshots from complete scans and quarantine the pages of incomplete scans.

    With ``accept_partial``, the pages a scan fetched before an HTTP error are also published.

    The source pages are stored in ``published_pages``, so later calls only need to pass new runs.
    A shop with no newer scan to publish keeps its rows, and each schema is still inferred from all
    records in the snapshot. The accepted pages of failed scans accumulate in ``held_pages`` with
    their stop reason; reprocessing a scan replaces its previously quarantined pages.
    """
    publishable_stop_reasons = REPLACING_STOPS if accept_partial else (EMPTY,)
    spark = responses.sparkSession
    ledger = page_ledger(responses)
    scans = materialize(summarize_scans(ledger))

    def quarantine_failed_scans() -> DataFrame:
        failed_scans = scans.filter(
            ~col("stop_reason").isin(*publishable_stop_reasons)
        ).select(*SCAN_KEY, "stop_reason")
        pages = accepted_pages(responses, ledger, failed_scans).drop("records_before")
        return merge_snapshot(
            pages, output_dir, "held_pages", replaced=scans, keys=SCAN_KEY
        )

    latest_scans = get_latest_scans(scans, publishable_stop_reasons)
    publish = partial(_publish, responses, ledger, latest_scans, output_dir, endpoints)
    snapshots, quarantine = run_concurrently(spark, publish, quarantine_failed_scans)
    published_scans = _get_published_scans(
        read_table(spark, output_dir, _PUBLISHED_PAGES)
    )
    return PublishResult(snapshots, published_scans, scans, quarantine)


def apply_reload(
    responses: DataFrame, output_dir: str, endpoints: Sequence[str] = ENDPOINTS
) -> dict[str, DataFrame]:
    """Replace the rows of shops whose scan completed or stopped on an HTTP error.

    Rows of all other shops are preserved. The operation is idempotent.
    """
    ledger = page_ledger(responses)
    latest_scans = get_latest_scans(
        summarize_scans(ledger.filter("is_stop")), REPLACING_STOPS
    )
    # Later reloads materialize their scans after comparing them with the published ones.
    if not has_snapshot(responses.sparkSession, output_dir, _PUBLISHED_PAGES):
        latest_scans = materialize(latest_scans)
    return _publish(responses, ledger, latest_scans, output_dir, endpoints)


def snapshot_pages(responses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Materialize the pages whose records ``ingest_all`` stores, partitioned by endpoint."""
    latest_scans = get_latest_scans(summarize_scans(ledger), REPLACING_STOPS)
    pages = accepted_pages(responses, ledger, latest_scans).select(*PAGE_KEY, "body")
    return materialize(pages, partition_by=["endpoint"])


def get_latest_scans(scans: DataFrame, stop_reasons: Collection[str]) -> DataFrame:
    """Return the latest run per shop and endpoint among scans with the given stop reasons."""
    eligible_scans = scans.filter(col("stop_reason").isin(*stop_reasons))
    return eligible_scans.groupBy(*SHOP_ENDPOINT_KEY).agg(
        F.max("run_no").alias("run_no")
    )


def snapshot_contents(
    snapshots: dict[str, DataFrame], aggregations: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count the pages, records and columns with any non-null value per shop and endpoint.

    For pre-aggregated snapshots, ``aggregations`` maps each subtotal column to its aggregate
    expression. These replace the default page and record counts.
    """
    excluded_columns = [*ORIGIN, *(aggregations or {})]
    aggregations = aggregations or {
        "pages": count_if(col("pos") == 0),
        "records": count("*"),
    }

    def summarize_snapshot(endpoint: str, snapshot: DataFrame) -> DataFrame:
        non_null_counts = [
            count(named(name))
            for name in snapshot.columns
            if name not in excluded_columns
        ]
        return snapshot.groupBy("shop_id").agg(
            lit(endpoint).alias("endpoint"),
            *(expr.alias(name) for name, expr in aggregations.items()),
            size(array_remove(array(lit(0), *non_null_counts), 0)).alias(
                "filled_columns"
            ),
        )

    return reduce(
        DataFrame.unionByName, (summarize_snapshot(*item) for item in snapshots.items())
    )


def _publish(
    responses: DataFrame,
    ledger: DataFrame,
    newest: DataFrame,
    output_dir: str,
    endpoints: Sequence[str],
) -> dict[str, DataFrame]:
    """Write snapshots from the latest eligible scan (new or published) per shop and endpoint."""
    spark = responses.sparkSession
    if has_snapshot(spark, output_dir, _PUBLISHED_PAGES):
        existing_pages = read_table(spark, output_dir, _PUBLISHED_PAGES)
        existing_runs = (
            _get_published_scans(existing_pages)
            .dropna()
            .withColumnRenamed("run_no", "earlier_run_no")
        )
        scans_to_publish = materialize(
            newest.unionByName(existing_runs, allowMissingColumns=True)
            .groupBy(*SHOP_ENDPOINT_KEY)
            .agg(
                F.max("run_no").alias("run_no"),
                F.max("earlier_run_no").alias("earlier_run_no"),
            )
            .filter("earlier_run_no IS NULL OR run_no >= earlier_run_no")
            .select(*SCAN_KEY)
        )
        unchanged_pages = lookup_join(
            existing_pages, scans_to_publish, SHOP_ENDPOINT_KEY, "left_anti"
        )
        pages = _get_scan_pages(responses, ledger, scans_to_publish).unionByName(
            unchanged_pages
        )
    else:
        pages = _get_scan_pages(responses, ledger, newest)
    sorted_pages = pages.sortWithinPartitions("endpoint")
    published_pages = parquet_snapshot(
        sorted_pages, output_dir, _PUBLISHED_PAGES, _SMALL_BLOCKS
    )
    return _write_snapshots(published_pages, endpoints, output_dir)


def _get_scan_pages(
    responses: DataFrame, ledger: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return each scan's accepted pages plus a page 0 marker, so empty scans are also recorded."""
    pages = accepted_pages(responses, ledger, scans).select(*PAGE_KEY, "body")
    return pages.unionByName(scans.withColumn("page", lit(0)), allowMissingColumns=True)


def _get_published_scans(published_pages: DataFrame) -> DataFrame:
    return published_pages.filter(col("page") == 0).select(*SCAN_KEY)


def _write_snapshots(
    pages: DataFrame, endpoints: Sequence[str], output_dir: str
) -> dict[str, DataFrame]:
    def write_snapshot(endpoint: str) -> DataFrame:
        is_endpoint_page = (col("endpoint") == endpoint) & (col("page") > 0)
        endpoint_pages = pages.filter(is_endpoint_page).select(
            "shop_id", "run_no", "page", "body"
        )
        records = parse_records(
            endpoint_pages, derive_layout(endpoint_pages, TEXT_PATHS)
        )
        return parquet_snapshot(records, output_dir, f"{endpoint}_raw")

    snapshots = run_concurrently(
        pages.sparkSession, *(partial(write_snapshot, name) for name in endpoints)
    )
    return dict(zip(endpoints, snapshots, strict=True))
