"""Extraction jobs that read the ``api_pages`` response log from a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, octet_length

from shopmill.functions.columns import join_values, make_names_unique
from shopmill.operators import json_records
from shopmill.plans.catalog import cleaning
from shopmill.plans.extraction import (
    audits,
    entities,
    resume,
    retention,
    scans,
    snapshots,
)
from shopmill.sources.snapshot import parquet_snapshot
from shopmill.sources.tables import read_table
from shopmill.sources.workspace import materialize, output_folder, scratch_scope


def extract_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product, customer and order snapshots and summarize each by shop."""
    responses = read_table(spark, data_dir, "api_pages")
    return snapshots.ingest_all(responses, output_folder(spark, output_dir)).report()


def extract_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw product snapshot and return its records."""
    return cleaning.with_category_count(
        _extract(spark, data_dir, output_dir, "products")
    )


def extract_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw customer snapshot, with flattened addresses, and return its records."""
    return _extract(spark, data_dir, output_dir, "customers")


def extract_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw order snapshot, keeping line items nested, and return its records."""
    line_cols = {
        "line_count": array_size("products"),
        "product_ids": join_values(col("products.id"), ","),
    }
    return (
        _extract(spark, data_dir, output_dir, "orders")
        .withColumns(line_cols)
        .drop("products")
    )


def ingest_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all three snapshots and report their inferred columns with non-null counts."""
    responses = read_table(spark, data_dir, "api_pages")
    return snapshots.ingest_all(
        responses, output_folder(spark, output_dir)
    ).column_report()


def ingest_endpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw customer snapshot and return it with all inferred columns."""
    responses = read_table(spark, data_dir, "api_pages")
    folder = output_folder(spark, output_dir)
    return _replace_dots_in_column_names(
        snapshots.ingest_endpoint(responses, folder, "customers")
    )


def extract_keep_last_good(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only complete scans, quarantine the rest, and report both per shop and endpoint."""
    responses = read_table(spark, data_dir, "api_pages")
    return snapshots.publish_scans(responses, output_folder(spark, output_dir)).report()


def reload_raw_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the logged runs in order and summarize the raw snapshots after each run."""
    responses = read_table(spark, data_dir, "api_pages")
    folder = output_folder(spark, output_dir)
    run_numbers = sorted(
        row.run_no for row in responses.select("run_no").distinct().collect()
    )
    reports = []
    for run_no in run_numbers or [0]:
        with scratch_scope(spark):
            snapshots.apply_reload(responses.filter(col("run_no") == run_no), folder)
        tables = {
            name: read_table(spark, folder, f"{name}_raw")
            for name in snapshots.ENDPOINTS
        }
        report = entities.snapshot_inventory(tables)
        reports.append(
            materialize(report.select(lit(run_no).alias("after_run_no"), "*"))
        )
    return reduce(DataFrame.union, reports)


def prune_response_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log without expired, superseded or duplicate responses, and report the removals."""
    responses = read_table(spark, data_dir, "api_pages")
    return retention.prune_log(responses, output_folder(spark, output_dir))


def extract_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the resumable load three times: write half, resume, then check nothing is pending."""
    responses = read_table(spark, data_dir, "api_pages")
    folder = output_folder(spark, output_dir)
    resume.store_records(responses, folder, instalments=2, stop_after=1)
    resume.store_records(responses, folder, instalments=1)
    return resume.stored_page_report(resume.store_records(responses, folder))


def catalog_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw product snapshot and return the cleaned catalog with category names."""
    raw_products = _extract(spark, data_dir, output_dir, "products")
    cleaning.warn_about_null_dates(raw_products)
    catalog = cleaning.clean_products(raw_products, keep=["shop_id", "page", "pos"])
    return cleaning.with_category_names(catalog)


def order_lines_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the extracted order lines, enriched with product name and customer segment."""
    responses = read_table(spark, data_dir, "api_pages")
    pages = snapshots.snapshot_pages(responses, scans.page_ledger(responses))
    order_lines = entities.unnest_order_lines(pages)
    return parquet_snapshot(
        order_lines, output_folder(spark, output_dir), "order_lines"
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted page count and stop reason for each scan."""
    return scans.ingest_summary(read_table(spark, data_dir, "api_pages"))


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages before each scan's stop page, with record counts and body sizes."""
    pages = scans.page_cutoff(read_table(spark, data_dir, "api_pages"))
    body_bytes = octet_length("body").cast("bigint").alias("body_bytes")
    return pages.select(*scans.PAGE_KEY, "records", "records_before", body_bytes)


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all accepted pages, numbered in arrival order within each scan."""
    return scans.concat_pages(read_table(spark, data_dir, "api_pages"))


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer records from all runs into a typed table with one column per JSON key."""
    responses = read_table(spark, data_dir, "api_pages").filter(
        col("endpoint") == "customers"
    )
    pages = scans.accepted_pages(responses, scans.page_ledger(responses))
    records = json_records.parse_records(
        pages.select("shop_id", "run_no", "page", "body")
    )
    return _replace_dots_in_column_names(records)


def infer_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each endpoint's flattened JSON schema, including sparse and mixed-type columns."""
    return audits.infer_record_schema(read_table(spark, data_dir, "api_pages"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that were added, were removed or changed type between a shop's reloads."""
    return audits.schema_drift(read_table(spark, data_dir, "api_pages"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products added, removed or changed between each shop's last two complete reloads."""
    return audits.snapshot_diff(read_table(spark, data_dir, "api_pages"))


def pagination_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records fetched more than once within a scan."""
    return audits.pagination_duplicates(read_table(spark, data_dir, "api_pages"))


def snapshot_overwrite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped and added by each snapshot overwrite."""
    return audits.snapshot_overwrite_losses(read_table(spark, data_dir, "api_pages"))


def api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily requests, retries, throttling and failures per endpoint."""
    return audits.api_error_rates(read_table(spark, data_dir, "api_pages"))


def _replace_dots_in_column_names(df: DataFrame) -> DataFrame:
    """Replace dots with underscores (e.g. ``customer_address_nation``) to avoid quoting in SQL."""
    return df.toDF(*make_names_unique(name.replace(".", "_") for name in df.columns))


def _extract(
    spark: SparkSession, data_dir: str, output_dir: str | None, endpoint: str
) -> DataFrame:
    responses = read_table(spark, data_dir, "api_pages")
    snapshot = snapshots.ingest_endpoint(
        responses, output_folder(spark, output_dir), endpoint
    )
    return entities.select_known_columns(snapshot, endpoint)
