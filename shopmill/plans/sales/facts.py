"""Sales fact tables: sale lines enriched with product and customer attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopmill.operators.latest import current_records
from shopmill.operators.ordered import as_of_join
from shopmill.operators.skew import has_hot_key, lookup_join
from shopmill.plans.catalog.cleaning import current_products
from shopmill.plans.sales.orders import sale_lines, sales


def sales_fact(
    order_records: DataFrame,
    order_lines: DataFrame,
    product_records: DataFrame,
    customer_records: DataFrame,
) -> DataFrame:
    """Return exactly one row per sale line, with nulls for an unmatched product or customer."""
    customers = current_records(
        customer_records.withColumn("nation", col("address.nation"))
    )
    customers = customers.select(col("id").alias("customer_id"), "segment", "nation")
    products = current_products(product_records).select(
        col("id").alias("product_id"), col("name").alias("product_name"), "brand"
    )
    # Join customers at the order level, which has fewer rows than the line level.
    orders = sales(order_records).select("order_id", "customer_id", "day")
    orders = lookup_join(
        orders, customers, ["customer_id"], "left", probe=order_records
    )
    lines = sale_lines(orders, order_lines).drop("price")
    return lookup_join(
        lines, products, ["product_id"], "left", probe=order_lines
    ).select(
        "line_id",
        "order_id",
        "day",
        "product_id",
        "product_name",
        "brand",
        "customer_id",
        "segment",
        "nation",
        "qty",
        col("amount").cast("double"),
    )


def list_price_at_sale(
    order_records: DataFrame, order_lines: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Compare each sale line's price with the list price in effect when the order was placed.

    ``price_history`` should be materialized, since it is read twice.
    """
    lines = sale_lines(sales(order_records), order_lines)
    list_prices = price_history.select(
        col("id").alias("product_id"),
        col("valid_from").alias("sold_at"),
        col("price").alias("list_price"),
    )
    product_ids = order_lines.select("product_id").union(
        list_prices.select("product_id")
    )
    priced_lines = as_of_join(
        lines.select("line_id", "product_id", "sold_at", col("price").cast("double")),
        list_prices,
        key="product_id",
        time="sold_at",
        event_id="line_id",
        split=has_hot_key(product_ids, ["product_id"]),
    )
    return priced_lines.withColumn("price_ratio", col("price") / col("list_price"))
