"""Aggregations of the current catalogue by category name, brand and product type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from shopmill.operators.latest import current_records
from shopmill.operators.totals import subtotals
from shopmill.plans.catalog.categories import listed_categories
from shopmill.plans.catalog.cleaning import (
    current_products,
    fill_unspecified,
    valid_price,
)


def category_summary(product_records: DataFrame) -> DataFrame:
    """Summarize product counts, availability and valid prices by category name.

    A product is counted once per distinct category name, or under ``UNSPECIFIED`` if it has none.
    """
    products = current_products(
        product_records.withColumn("categories", listed_categories("name"))
    )
    exploded = products.select(
        explode_outer("categories").alias("category"),
        "stock",
        valid_price().alias("price"),
    )
    return exploded.groupBy(fill_unspecified("category").alias("category")).agg(
        count("*").alias("products"),
        count_if(col("stock") > 0).alias("in_stock"),
        F.min("price").alias("min_price"),
        avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )


def stock_value_cube(product_records: DataFrame) -> DataFrame:
    """Aggregate product counts, units and stock value by brand and type, with all subtotals."""
    units = when(col("stock") > 0, col("stock"))
    stock = current_products(product_records).select(
        "brand",
        fill_unspecified("type").alias("type"),
        lit(1).alias("products"),
        units.alias("units"),
        (units * valid_price()).alias("stock_value"),
    )
    levels = {"brand_type": ["brand", "type"], "brand": ["brand"], "type": ["type"]}
    return subtotals(stock, levels, ["products", "units", "stock_value"])


def brand_spellings(product_records: DataFrame) -> DataFrame:
    """Map each raw brand to its most frequent spelling, ignoring case and surrounding spaces.

    Ties go to the first spelling in code point order.
    """
    spellings = (
        current_records(product_records)
        .groupBy("brand")
        .agg(count("*").alias("products"))
        .withColumn("brand_key", lower(trim("brand")))
        .filter(col("brand_key") != "")
    )
    most_frequent = min_by("brand", struct(-col("products"), "brand"))
    preferred = spellings.groupBy("brand_key").agg(most_frequent.alias("preferred"))
    return spellings.join(preferred, "brand_key").select(
        "brand", "brand_key", "products", "preferred"
    )
