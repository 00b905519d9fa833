"""DuckDB reference queries over the full input, used to test the streaming jobs' final tables."""

from shopmill.plans.catalog.expected_sql import (
    PRODUCT_VALUES,
    clean_products_sql,
    parse_number_sql,
    parse_timestamp_sql,
)
from shopmill.plans.extraction.expected_sql import (
    RECORD_ID,
    RESPONSES,
    SCANS,
    explode_records_sql,
)
from shopmill.plans.sales.expected_sql import SALES

LANDED_RECORDS = f"""
SELECT shop_id, run_no, endpoint, page, attempt, pos, {RECORD_ID} AS record_id, fetched_at
FROM {explode_records_sql(RESPONSES)}"""

SCAN_PROGRESS = f"""{SCANS}
SELECT shop_id, run_no, endpoint, pages + 1 AS next_page, records,
    count(*) FILTER (n > 0 AND page > pages + 1) AS waiting_pages,
    stop_reason = 'empty' AS complete
FROM scans JOIN latest USING (shop_id, run_no, endpoint) GROUP BY ALL"""

NEWEST_PRODUCTS = f"""
SELECT id, update_no, {PRODUCT_VALUES} FROM {clean_products_sql("product_updates")} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_no DESC) = 1
"""

CLEANING_COUNTS = f"""
SELECT received_at::DATE AS day, count(*) AS updates,
    count(*) - count(name) AS filled_names, count(*) - count(brand) AS filled_brands,
    count(*) - count({parse_number_sql("price")}) AS filled_prices,
    count(*) - count({parse_timestamp_sql("created_at")}) AS null_created_at,
    count(*) - count({parse_timestamp_sql("updated_at")}) AS null_updated_at
FROM (SELECT DISTINCT * FROM product_updates) GROUP BY 1"""

STOCKOUT_ALERTS = f"""
WITH versions AS (
    SELECT * FROM {clean_products_sql("product_updates")}
    WHERE id IS NOT NULL AND stock IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY update_no DESC) = 1)
SELECT id, updated_at AS out_at, update_no,
    lag(stock) OVER (PARTITION BY id ORDER BY updated_at) AS stock_before,
    min(updated_at) FILTER (stock > 0) OVER (PARTITION BY id ORDER BY updated_at DESC)
        AS restocked_at
FROM versions QUALIFY stock <= 0 AND stock_notification AND stock_before > 0"""

HOURLY_SALES = f"""
SELECT date_trunc('hour', sold_at) AS hour_start, count(*) AS orders, sum(total)::DOUBLE AS revenue
FROM {SALES} GROUP BY 1"""

LINE_MATCHES = """
SELECT line_id, record_no, order_id, product_id, status,
    trunc((epoch_us(l.received_at) - epoch_us(r.received_at)) / 1e6)::BIGINT AS gap_seconds
FROM (SELECT DISTINCT * FROM order_lines) l
LEFT JOIN order_records r ON r.id = l.order_id
    AND r.received_at BETWEEN l.received_at - INTERVAL 1 HOUR AND l.received_at + INTERVAL 1 HOUR"""
