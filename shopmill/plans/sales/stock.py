"""Inventory reports that compare stock on hand with sales: low stock and slow-moving stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, zeroifnull

from shopmill.plans.catalog.cleaning import current_products, valid_price
from shopmill.plans.sales.orders import (
    sales_with_age,
    is_purchase,
    purchases,
    sale_lines,
)

COVER_DAYS = 30


def restock_alerts(
    product_records: DataFrame, order_records: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return products with stock notifications enabled and no stock or under 30 days of cover."""
    recent_sales = sales_with_age(order_records).filter(col("age") < COVER_DAYS)
    units_by_product = (
        sale_lines(recent_sales, order_lines.filter(is_purchase()))
        .groupBy(col("product_id").alias("id"))
        .agg(F.sum("qty").alias("units_30d"))
    )
    stock = col("stock")
    units_sold = zeroifnull("units_30d")
    days_of_cover = when(stock <= 0, 0.0).otherwise(
        float(COVER_DAYS) * stock / units_sold
    )
    return (
        current_products(product_records)
        .filter("stock_notification")
        .join(units_by_product, "id", "left")
        .filter((stock <= 0) | (stock < units_sold))
        .withColumns({"units_30d": units_sold, "days_of_cover": days_of_cover})
        .select("id", "name", "brand", "stock", "units_30d", "days_of_cover")
    )


def unsold_stock(
    product_records: DataFrame,
    order_records: DataFrame,
    order_lines: DataFrame,
    days: int = 180,
) -> DataFrame:
    """Return in-stock products unsold in the last ``days`` days of sales data, and their value."""
    last_sales = (
        purchases(sales_with_age(order_records), order_lines)
        .groupBy(col("product_id").alias("id"))
        .agg(F.max("sold_at").alias("last_sold_at"), F.min("age").alias("age"))
    )
    stock_value = (col("stock") * valid_price()).alias("stock_value")
    return (
        current_products(product_records)
        .filter(col("stock") > 0)
        .join(last_sales, "id", "left")
        .filter(isnull("age") | (col("age") >= days))
        .select("id", "name", "stock", stock_value, "last_sold_at")
    )
