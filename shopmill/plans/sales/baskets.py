"""Market basket analysis. A basket is the set of distinct products purchased in one sale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, count_distinct

from shopmill.functions.columns import join_values
from shopmill.operators.itemsets import frequent_pairs, frequent_sets
from shopmill.plans.sales.orders import purchases, sales
from shopmill.sources.workspace import materialize


def bought_together(
    order_records: DataFrame, order_lines: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items = _get_basket_items(order_records, order_lines)
    total_baskets = basket_items.select(count_distinct("basket")).scalar()
    pair_count = col("baskets")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return frequent_pairs(basket_items, min_baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_count,
        (pair_count / count_a).alias("confidence_a"),
        (pair_count / count_b).alias("confidence_b"),
        (
            pair_count.cast("double")
            * total_baskets
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def frequent_product_sets(
    order_records: DataFrame, order_lines: DataFrame, min_baskets: int = 10
) -> DataFrame:
    """Return all itemsets of three or more products found in at least ``min_baskets`` baskets."""
    itemsets = frequent_sets(_get_basket_items(order_records, order_lines), min_baskets)
    return itemsets.select(
        join_values(col("items"), ",").alias("product_ids"),
        array_size("items").alias("size"),
        "baskets",
    ).filter(col("size") >= 3)


def _get_basket_items(order_records: DataFrame, order_lines: DataFrame) -> DataFrame:
    purchased_items = purchases(sales(order_records), order_lines).select(
        "order_id", "product_id"
    )
    return materialize(purchased_items.toDF("basket", "item").distinct())
