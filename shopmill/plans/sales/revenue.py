"""Sales aggregations by day, region and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from shopmill.operators.latest import current_records
from shopmill.operators.ordered import ordered_window, preceding_count, preceding_sum
from shopmill.operators.profile import SKETCH_BITS
from shopmill.operators.totals import subtotals, expand_trailing_windows
from shopmill.plans.catalog.categories import listed_categories
from shopmill.plans.catalog.cleaning import current_products, fill_unspecified
from shopmill.plans.sales.orders import distinct_lines, sale_lines, sales
from shopmill.sources.workspace import materialize

# A product is in class A, or else B, if higher-ranked products account for less than this
# percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def daily_sales(order_records: DataFrame) -> DataFrame:
    """Return daily orders, buyers, revenue and rolling 7-day revenue from first to last sale."""
    daily = (
        sales(order_records)
        .groupBy("day")
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("buyers"),
            F.sum("total").alias("revenue"),
        )
    )
    orders, buyers, revenue = (
        zeroifnull(F.sum(when(col("age") == 0, col(metric))))
        for metric in ("orders", "buyers", "revenue")
    )
    return (
        expand_trailing_windows(daily, 7)
        .groupBy("day")
        .agg(
            orders.alias("orders"),
            buyers.alias("buyers"),
            revenue.cast("double").alias("revenue"),
            try_divide(revenue.cast("double"), orders).alias("mean_order"),
            zeroifnull(F.sum("revenue")).cast("double").alias("revenue_7d"),
        )
    )


def distinct_buyers_30d(order_records: DataFrame) -> DataFrame:
    """Return the trailing 30-day order count and approximate distinct buyers for each day.

    Builds one HyperLogLog sketch of buyers per day, so each window only has to merge sketches.
    """
    daily = (
        sales(order_records)
        .groupBy("day")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    return (
        expand_trailing_windows(daily, 30)
        .groupBy("day")
        .agg(
            zeroifnull(F.sum("orders")).alias("orders_30d"),
            hll_sketch_estimate(hll_union_agg("buyers", True)).alias("buyers_30d"),
        )
    )


def region_sales_rollup(
    order_records: DataFrame, customer_records: DataFrame
) -> DataFrame:
    """Roll up orders, buyers and revenue by customer region and nation, with a grand total.

    Each customer belongs to one region, so pre-aggregating by customer removes skew from the join
    and turns the distinct count of buyers into a plain sum.
    """
    per_customer = (
        sales(order_records)
        .groupBy(col("customer_id").alias("id"))
        .agg(count("*").alias("orders"), F.sum("total").alias("revenue"))
    )
    with_region = per_customer.join(
        current_records(customer_records), "id", "left"
    ).select(
        fill_unspecified("address.nation").alias("nation"),
        fill_unspecified("address.region.name").alias("region"),
        "orders",
        isnotnull("id").cast("int").alias("buyers"),
        "revenue",
    )
    levels = {"region": ["nation", "region"], "nation": ["nation"]}
    totals = subtotals(with_region, levels, ["orders", "buyers", "revenue"])
    return totals.withColumn("revenue", col("revenue").cast("double"))


def product_revenue(order_records: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return exact ``revenue`` net of returns per ``product_id``, keeping only positive totals."""
    lines = sale_lines(sales(order_records), order_lines.dropna(subset="product_id"))
    revenue = lines.groupBy("product_id").agg(F.sum("amount").alias("revenue"))
    return revenue.filter(col("revenue") > 0)


def top_products_per_category(
    product_records: DataFrame,
    order_records: DataFrame,
    order_lines: DataFrame,
    top_n: int = 5,
) -> DataFrame:
    """Return each category's ``top_n`` products by revenue, with their share of its revenue."""
    products = current_products(
        product_records.withColumn("categories", listed_categories("id"))
    )
    products = products.select(col("id").alias("product_id"), "name", "categories")
    joined = materialize(
        products.join(product_revenue(order_records, order_lines), "product_id")
    )
    exploded = joined.withColumn("category_id", explode("categories"))

    # Spark applies a rank limit within each task before the shuffle, so a large category is cheap.
    window = Window.partitionBy("category_id").orderBy(desc("revenue"), "product_id")
    top = exploded.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= top_n
    )
    totals = exploded.groupBy("category_id").agg(
        F.sum("revenue").cast("double").alias("total")
    )
    revenue = col("revenue").cast("double")
    share = (revenue / col("total")).alias("share")
    return top.join(totals, "category_id").select(
        "category_id", "rank", "product_id", "name", revenue, share
    )


def product_abc_classes(order_records: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the share of higher-ranked products."""
    revenue_by_product = materialize(product_revenue(order_records, order_lines))
    total = revenue_by_product.select(F.sum("revenue")).scalar()
    ranked = ordered_window(
        revenue_by_product.withColumn("descending", -col("revenue")),
        keys=[],
        order=["descending", "product_id"],
        outputs={
            "position": preceding_count(),
            "before": preceding_sum(col("revenue")),
        },
    )
    preceding_revenue = col("before")
    abc_class = (
        when(preceding_revenue * 100 < total * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        col("revenue").cast("double"),
        (col("position") + 1).alias("rank"),
        ((preceding_revenue + col("revenue")).cast("double") / total).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def best_sellers(order_lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products that appear on at least ``min_share`` of all order lines.

    Redelivered lines require exact deduplication anyway. After that, an exact count costs little
    more than a sketch, so ``lines_estimate`` is exact.
    """
    lines = distinct_lines(order_lines.dropna(subset="product_id"))
    counts = lines.groupBy("product_id").agg(count("*").alias("lines_estimate"))
    with_total = counts.withColumn(
        "total_lines", counts.select(F.sum("lines_estimate")).scalar()
    )
    return with_total.filter(col("lines_estimate") / col("total_lines") >= min_share)
