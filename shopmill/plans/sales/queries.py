"""Sales job entry points that read the order, product and customer tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shopmill.plans.catalog.prices import price_history
from shopmill.plans.sales import baskets, buyers, facts, recovery, revenue, stock
from shopmill.plans.sales.order_table import merge_order_load
from shopmill.sources.arrivals import split_by_arrival
from shopmill.sources.snapshot import parquet_snapshot
from shopmill.sources.tables import read_table, read_tables
from shopmill.sources.workspace import materialize, output_folder

ORDERS = ("order_records", "order_lines")


def sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales fact table: sale lines with their day, product and customer."""
    tables = read_tables(
        spark, data_dir, *ORDERS, "product_records", "customer_records"
    )
    # Sorting within files enables data skipping for queries that filter by day.
    fact = facts.sales_fact(*tables).sortWithinPartitions("day")
    return parquet_snapshot(fact, output_folder(spark, output_dir), "sales_fact")


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the initial batch of orders, then upsert later records and status changes."""
    target_dir = output_folder(spark, output_dir)
    records = read_table(spark, data_dir, "order_records")
    [initial_batch], [incremental_batch] = split_by_arrival(
        [records], "received_at", periods=2
    )
    merge_order_load(initial_batch, target_dir)
    orders = merge_order_load(incremental_batch, target_dir).drop("first_record_no")
    return orders.withColumn("total", orders.total.cast("double"))


def list_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price charged on each sale line with the list price at the time of sale."""
    history = price_history(
        *read_tables(spark, data_dir, "product_records", "product_updates")
    )
    return facts.list_price_at_sale(
        *read_tables(spark, data_dir, *ORDERS), materialize(history)
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by calendar day, with rolling seven-day revenue."""
    return revenue.daily_sales(read_table(spark, data_dir, "order_records"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over a trailing 30-day window for each day."""
    return revenue.distinct_buyers_30d(read_table(spark, data_dir, "order_records"))


def region_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer nation and region, with subtotals."""
    orders, customers = read_tables(
        spark, data_dir, "order_records", "customer_records"
    )
    return revenue.region_sales_rollup(orders, customers)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    tables = read_tables(spark, data_dir, "product_records", *ORDERS)
    return revenue.top_products_per_category(*tables)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return revenue.product_abc_classes(*read_tables(spark, data_dir, *ORDERS))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear on at least 0.5% of all order lines."""
    return revenue.best_sellers(read_table(spark, data_dir, "order_lines"))


def restock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with stock notifications enabled and no stock or under 30 days of cover."""
    return stock.restock_alerts(
        *read_tables(spark, data_dir, "product_records", *ORDERS)
    )


def unsold_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-stock products with no sales in the last 180 days, and their stock value."""
    return stock.unsold_stock(*read_tables(spark, data_dir, "product_records", *ORDERS))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products bought in the same order, with confidence and lift."""
    return baskets.bought_together(*read_tables(spark, data_dir, *ORDERS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three or more products as candidates for bundles."""
    return baskets.frequent_product_sets(*read_tables(spark, data_dir, *ORDERS))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.customer_rfm(read_table(spark, data_dir, "order_records"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts grouped by month of first purchase."""
    return buyers.cohort_retention(read_table(spark, data_dir, "order_records"))


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by transitively linking accounts that share an email or phone number."""
    return buyers.customer_identities(read_table(spark, data_dir, "customer_records"))


def abandoned_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which abandoned items the customer bought within 30 days, and the lost revenue."""
    return recovery.abandoned_order_recovery(*read_tables(spark, data_dir, *ORDERS))
