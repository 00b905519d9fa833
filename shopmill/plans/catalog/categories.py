"""Build the category hierarchy from each product's ``categories`` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    element_at,
    explode,
    greatest,
    lit,
    posexplode,
    reverse,
    when,
)

from shopmill.functions.columns import join_values
from shopmill.operators.hierarchy import distinct_rollup, resolve_lineages
from shopmill.operators.latest import current_records, latest_per_key
from shopmill.sources.workspace import materialize


def listed_categories(field: str) -> Column:
    """Return the distinct, non-null values of ``field`` in a product's ``categories``.

    Apply this before deduplicating records to avoid reading and shuffling the other nested fields.
    """
    return array_distinct(array_compact(f"categories.{field}"))


def category_paths(product_records: DataFrame) -> DataFrame:
    """Return each category's root, depth and path; all are null if its ancestry has a cycle."""
    parents = _category_parents(product_records)
    path_to_root = when(col("rooted"), col("lineage"))
    return parents.join(resolve_lineages(parents), "node").select(
        col("node").alias("category_id"),
        col("parent").alias("parent_id"),
        element_at(path_to_root, -1).alias("root_id"),
        (array_size(path_to_root) - 1).alias("depth"),
        join_values(reverse(path_to_root), "/").alias("path"),
    )


def category_tree_stock(product_records: DataFrame) -> DataFrame:
    """Count each category's direct products, and the distinct products and units in its subtree."""
    parents = _category_parents(product_records)
    products = current_records(
        product_records.withColumn("nodes", listed_categories("id"))
    )
    exploded = products.select(
        col("id").alias("member"),
        explode("nodes").alias("node"),
        lit(1).alias("products"),
        greatest("stock", lit(0)).alias("units"),
    )
    memberships = materialize(exploded)
    direct_counts = memberships.groupBy("node").agg(count("*").alias("direct_products"))
    rollup = distinct_rollup(
        memberships, resolve_lineages(parents), ["products", "units"]
    )
    counts = (
        parents.select("node")
        .join(direct_counts, "node", "left")
        .join(rollup, "node", "left")
    )
    return counts.fillna(0).withColumnRenamed("node", "category_id")


def _category_parents(product_records: DataFrame) -> DataFrame:
    """Return one ``(node, parent)`` edge per category, taken from its latest occurrence."""
    edges = product_records.select("record_no", posexplode("categories")).select(
        col("col.id").alias("node"),
        col("col.parent_id").alias("parent"),
        "record_no",
        "pos",
    )
    latest = latest_per_key(edges.dropna(subset="node"), ["node"], ["record_no", "pos"])
    return materialize(latest.select("node", "parent"))
