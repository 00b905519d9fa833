"""Shared definitions for the sales jobs.

A *sale* is an order whose current record is paid and has a creation time. Monetary values stay
decimal until a report's last step, so sums are exact and independent of row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, when, zeroifnull

from shopmill.functions.times import truncate_to_day
from shopmill.operators.latest import current_records
from shopmill.operators.skew import has_hot_key, lookup_join
from shopmill.sources.workspace import materialize

PAID = "Paid"

_LINE_COLUMNS = ("line_id", "order_id", "product_id", "qty", "price")


def sale_time() -> Column:
    """Return the sale timestamp of an order record, or null if the record is not a sale."""
    return when(col("status") == PAID, col("created_at"))


def sales(order_records: DataFrame) -> DataFrame:
    """Return one row per sale: ``order_id``, ``customer_id``, ``sold_at``, ``day``, ``total``."""
    records = order_records.select(
        "id", "record_no", "customer_id", "total", sale_time().alias("sold_at")
    )
    return (
        current_records(records)
        .dropna(subset="sold_at")
        .select(
            col("id").alias("order_id"),
            "customer_id",
            "sold_at",
            truncate_to_day("sold_at").alias("day"),
            zeroifnull("total").alias("total"),
        )
    )


def sales_with_age(order_records: DataFrame) -> DataFrame:
    """Return sales with an ``age`` column; see ``with_age``."""
    return with_age(materialize(sales(order_records)))


def with_age(materialized_df: DataFrame) -> DataFrame:
    """Add ``age``: the number of calendar days from each row's ``day`` to the maximum ``day``."""
    latest_day = materialized_df.agg(F.max("day")).first()[0]
    return materialized_df.withColumn("age", datediff(lit(latest_day), "day"))


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Deduplicate order lines and add ``amount``: quantity times price, or 0 if either is null."""
    return _with_amount(order_lines.select(*_LINE_COLUMNS).dropDuplicates(["line_id"]))


def sale_lines(sales_df: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines of the given sales, with ``amount`` and the sale columns.

    Duplicates of a line share an order, so deduplicating after the join reuses its partitioning and
    shuffles the lines only once. If ``order_id`` is skewed, lines are deduplicated before the join.
    """
    if has_hot_key(order_lines, ["order_id"]):
        return lookup_join(
            distinct_lines(order_lines), sales_df, ["order_id"], probe=order_lines
        )
    joined_lines = order_lines.select(*_LINE_COLUMNS).join(sales_df, "order_id")
    return _with_amount(joined_lines.dropDuplicates(["order_id", "line_id"]))


def purchases(sales_df: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the ``product_id`` and sale columns for every line with a positive quantity.

    Lines are not deduplicated, which saves a shuffle when only the existence of a purchase matters.
    """
    purchase_lines = order_lines.filter(is_purchase()).select(
        "order_id", "product_id", "line_id"
    )
    return lookup_join(purchase_lines, sales_df, ["order_id"]).drop("line_id")


def is_purchase() -> Column:
    """Match lines with a product ID and a positive quantity, excluding returns and empty lines."""
    return (col("qty") > 0) & isnotnull("product_id")


def _with_amount(lines: DataFrame) -> DataFrame:
    return lines.withColumn("amount", zeroifnull(col("qty") * col("price")))
