"""Recovery analysis for products in abandoned orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_dt_interval, struct, when

from shopmill.functions.times import epoch
from shopmill.operators.latest import current_records
from shopmill.operators.ordered import as_of_join
from shopmill.operators.skew import has_hot_key
from shopmill.plans.sales.orders import PAID, is_purchase, sale_lines
from shopmill.sources.workspace import materialize

ABANDONED = "Abandoned"


def abandoned_order_recovery(
    order_records: DataFrame, order_lines: DataFrame, window_hours: int = 720
) -> DataFrame:
    """Return one row per abandoned order and product, with the sale that recovered it, if any.

    A recovery is the same customer's next purchase of the product within ``window_hours``, with
    ties broken by lowest order ID. ``lost_amount`` is the value of the unrecovered items.
    """
    orders = current_records(order_records).filter(col("status").isin(ABANDONED, PAID))
    orders = orders.dropna(subset="created_at").select(
        col("id").alias("order_id"), "customer_id", "status", "created_at"
    )
    items = materialize(
        sale_lines(orders, order_lines.filter(is_purchase()))
        .groupBy(*orders.columns, "product_id")
        .agg(F.sum("amount").cast("double").alias("amount"))
    ).withColumn("wish", struct("customer_id", "product_id"))

    paid_items = items.filter(col("status") == PAID).dropna(subset="customer_id")
    sales = paid_items.groupBy("wish", col("created_at").alias("sold_at")).agg(
        F.min("order_id").alias("sale_id")
    )
    window_start = col("created_at") + expr("INTERVAL 1 MICROSECOND")
    with_next_sale = as_of_join(
        items.filter(col("status") == ABANDONED).withColumn(
            "time", _reverse_time(window_start)
        ),
        sales.withColumn("time", _reverse_time(col("sold_at"))),
        key="wish",
        time="time",
        event_id="order_id",
        split=has_hot_key(items, ["wish"]),
    )
    delay = col("sold_at") - col("created_at")
    is_recovered = delay <= make_dt_interval(hours=lit(window_hours))
    return with_next_sale.select(
        "order_id",
        "product_id",
        "customer_id",
        col("created_at").alias("abandoned_at"),
        "amount",
        when(is_recovered, col("sale_id")).alias("recovered_order_id"),
        when(is_recovered, col("sold_at")).alias("recovered_at"),
        when(is_recovered, 0.0).otherwise(col("amount")).alias("lost_amount"),
    )


def _reverse_time(timestamp: Column) -> Column:
    """Reverse the time ordering so an as-of join matches the next sale, not the previous one."""
    return epoch() - timestamp
