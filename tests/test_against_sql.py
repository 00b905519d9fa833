"""Compare every job that has a SQL equivalent with DuckDB on sample, edge-case and empty data."""

import pytest

from shopmill.plans.catalog import expected_sql as catalog_sql
from shopmill.plans.catalog import queries as catalog
from shopmill.plans.extraction import expected_sql as extraction_sql
from shopmill.plans.extraction import queries as extraction
from shopmill.plans.quality import expected_sql as quality_sql
from shopmill.plans.quality import queries as quality
from shopmill.plans.sales import expected_sql as sales_sql
from shopmill.plans.sales import queries as sales
from shopmill.streaming import expected_sql as streaming_sql
from shopmill.streaming import queries as streaming
from tests.support import assert_matches_sql, settings

EXPECTED = {
    extraction.extract_all: extraction_sql.EXTRACT_ALL,
    extraction.extract_products: extraction_sql.EXTRACT_PRODUCTS,
    extraction.extract_customers: extraction_sql.EXTRACT_CUSTOMERS,
    extraction.extract_orders: extraction_sql.EXTRACT_ORDERS,
    extraction.ingest_all: extraction_sql.SNAPSHOT_COLUMNS,
    extraction.extract_keep_last_good: extraction_sql.EXTRACT_KEEP_LAST_GOOD,
    extraction.reload_raw_snapshots: extraction_sql.RELOAD_RAW_SNAPSHOTS,
    extraction.prune_response_log: extraction_sql.PRUNE_RESPONSE_LOG,
    extraction.catalog_from_pages: extraction_sql.CATALOG_FROM_PAGES,
    extraction.order_lines_from_pages: extraction_sql.ORDER_LINES_FROM_PAGES,
    extraction.ingest_summary: extraction_sql.INGEST_SUMMARY,
    extraction.page_cutoff: extraction_sql.PAGE_CUTOFF,
    extraction.infer_record_schema: extraction_sql.INFER_RECORD_SCHEMA,
    extraction.schema_drift: extraction_sql.SCHEMA_DRIFT,
    extraction.snapshot_diff: extraction_sql.SNAPSHOT_DIFF,
    extraction.pagination_duplicates: extraction_sql.PAGINATION_DUPLICATES,
    extraction.snapshot_overwrite_losses: extraction_sql.SNAPSHOT_OVERWRITE_LOSSES,
    extraction.api_error_rates: extraction_sql.API_ERROR_RATES,
    catalog.clean_products: catalog_sql.CLEAN_PRODUCTS,
    catalog.select_required: catalog_sql.SELECT_REQUIRED,
    catalog.select_available: catalog_sql.SELECT_AVAILABLE,
    catalog.coerce_timestamps: catalog_sql.COERCE_TIMESTAMPS,
    catalog.coerce_numeric: catalog_sql.COERCE_NUMERIC,
    catalog.fill_text: catalog_sql.FILL_TEXT,
    catalog.pluck_field: catalog_sql.PLUCK_FIELD,
    catalog.spread_array: catalog_sql.SPREAD_ARRAY,
    catalog.upsert_products: catalog_sql.UPSERT_PRODUCTS,
    catalog.price_history: catalog_sql.PRICE_HISTORY,
    catalog.price_outliers: catalog_sql.PRICE_OUTLIERS,
    catalog.category_summary: catalog_sql.CATEGORY_SUMMARY,
    catalog.stock_value_cube: catalog_sql.STOCK_VALUE_CUBE,
    catalog.brand_spellings: catalog_sql.BRAND_SPELLINGS,
    catalog.category_paths: catalog_sql.CATEGORY_PATHS,
    catalog.category_tree_stock: catalog_sql.CATEGORY_TREE_STOCK,
    quality.profile_products: quality_sql.PROFILE_PRODUCTS,
    quality.schema_profile: quality_sql.SCHEMA_PROFILE,
    quality.null_counts: quality_sql.NULL_COUNTS,
    quality.timestamp_null_audit: quality_sql.TIMESTAMP_NULL_AUDIT,
    quality.distinct_values: quality_sql.DISTINCT_VALUES,
    quality.head_rows: quality_sql.HEAD_ROWS,
    quality.row_at: quality_sql.ROW_AT,
    quality.flatten_structs: quality_sql.FLATTEN_STRUCTS,
    quality.strip_column_prefix: quality_sql.STRIP_COLUMN_PREFIX,
    quality.parquet_snapshot: quality_sql.CUSTOMER_SNAPSHOT,
    quality.validate_products: quality_sql.VALIDATE_PRODUCTS,
    quality.orphan_references: quality_sql.ORPHAN_REFERENCES,
    quality.order_total_mismatches: quality_sql.ORDER_TOTAL_MISMATCHES,
    sales.sales_fact: sales_sql.SALES_FACT,
    sales.upsert_orders: sales_sql.UPSERT_ORDERS,
    sales.list_price_at_sale: sales_sql.LIST_PRICE_AT_SALE,
    sales.daily_sales: sales_sql.DAILY_SALES,
    sales.region_sales_rollup: sales_sql.REGION_SALES_ROLLUP,
    sales.top_products_per_category: sales_sql.TOP_PRODUCTS_PER_CATEGORY,
    sales.product_abc_classes: sales_sql.PRODUCT_ABC_CLASSES,
    sales.approx_best_sellers: sales_sql.BEST_SELLERS,
    sales.restock_alerts: sales_sql.RESTOCK_ALERTS,
    sales.unsold_stock: sales_sql.UNSOLD_STOCK,
    sales.bought_together: sales_sql.BOUGHT_TOGETHER,
    sales.frequent_product_sets: sales_sql.FREQUENT_PRODUCT_SETS,
    sales.customer_rfm: sales_sql.CUSTOMER_RFM,
    sales.cohort_retention: sales_sql.COHORT_RETENTION,
    sales.customer_identities: sales_sql.CUSTOMER_IDENTITIES,
    sales.abandoned_order_recovery: sales_sql.ABANDONED_ORDER_RECOVERY,
    streaming.stream_page_records: streaming_sql.LANDED_RECORDS,
    streaming.stream_scan_progress: streaming_sql.SCAN_PROGRESS,
    streaming.stream_catalog_upsert: streaming_sql.NEWEST_PRODUCTS,
    streaming.stream_cleaning_monitor: streaming_sql.CLEANING_COUNTS,
    streaming.stream_stockouts: streaming_sql.STOCKOUT_ALERTS,
    streaming.stream_hourly_sales: streaming_sql.HOURLY_SALES,
    streaming.stream_order_line_match: streaming_sql.LINE_MATCHES,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_sample_tables(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, EXPECTED[job])


@parametrize_jobs
def test_edge_case_tables_with_salting_in_non_utc_time_zone(
    spark, odd_dir, as_if_large, job
):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(job(spark, odd_dir), odd_dir, EXPECTED[job])


@parametrize_jobs
def test_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, EXPECTED[job])
