"""Entry points that backfill a streaming job from a data folder and return its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopmill.plans.extraction.scans import RESPONSE_KEY
from shopmill.sources.stored import read_stored
from shopmill.sources.workspace import output_folder
from shopmill.streaming import orders, pages, products
from shopmill.streaming.runner import backfill


def stream_page_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate API responses and parse them into a landing table of records."""
    folder = output_folder(spark, output_dir)
    backfill(
        spark, pages.start_page_landing, data_dir, ["api_pages"], "fetched_at", folder
    )
    landed = read_stored(spark, folder, "landed_records")
    return landed.select(*RESPONSE_KEY, "pos", "record_id", "fetched_at")


def stream_scan_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track which scans are ready to publish and which page each incomplete scan is blocked on."""
    folder = output_folder(spark, output_dir)
    backfill(
        spark, pages.start_scan_progress, data_dir, ["api_pages"], "fetched_at", folder
    )
    return read_stored(spark, folder, "scan_progress")


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming product updates and upsert the latest version of each product."""
    folder = output_folder(spark, output_dir)
    job = products.start_catalog_upsert
    backfill(spark, job, data_dir, ["product_updates"], "received_at", folder)
    latest = read_stored(spark, folder, "newest_products")
    return latest.select("id", *latest.drop("id", "categories").columns)


def stream_cleaning_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily counts of incoming product values that cleaning fills or sets to null."""
    folder = output_folder(spark, output_dir)
    job = products.start_cleaning_monitor
    backfill(spark, job, data_dir, ["product_updates"], "received_at", folder)
    return read_stored(spark, folder, "cleaning_counts")


def stream_stockouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise stockout alerts for products with notifications enabled, and close them on restock."""
    folder = output_folder(spark, output_dir)
    job = products.start_stockout_alerts
    backfill(spark, job, data_dir, ["product_updates"], "received_at", folder)
    return read_stored(spark, folder, "stockout_alerts")


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update hourly sales totals as orders arrive late, are paid or are canceled."""
    folder = output_folder(spark, output_dir)
    backfill(
        spark,
        orders.start_hourly_sales,
        data_dir,
        ["order_records"],
        "received_at",
        folder,
    )
    totals = read_stored(spark, folder, "hourly_sales")
    return totals.withColumn("revenue", col("revenue").cast("double"))


def stream_order_line_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join order lines to their order's records received within an hour, keeping unmatched ones."""
    folder = output_folder(spark, output_dir)
    job = orders.start_order_line_match
    backfill(
        spark, job, data_dir, ["order_lines", "order_records"], "received_at", folder
    )
    return read_stored(spark, folder, "line_matches")
