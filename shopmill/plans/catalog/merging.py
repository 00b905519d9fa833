"""Incrementally upsert product updates into the stored catalogue, avoiding a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from shopmill.operators.latest import current_records, latest_per_key
from shopmill.plans.catalog.cleaning import clean_products
from shopmill.sources.stored import StoredTable

# Product versions are ordered by these columns, nulls first.
VERSION_ORDER = ["updated_at", "update_no"]


def get_latest_updates(product_updates: DataFrame) -> DataFrame:
    """Return the latest cleaned update for each product. Supports batch and streaming input."""
    updates = clean_products(product_updates.dropna(subset="id"), keep=["update_no"])
    return latest_per_key(updates, ["id"], VERSION_ORDER)


def store_catalog(product_records: DataFrame, output_dir: str) -> StoredTable:
    """Write the current, cleaned products to the ``catalog`` table, ready for upserts."""
    products = clean_products(current_records(product_records))
    initial_metadata = {"action": lit("kept"), "update_no": lit(None).cast("bigint")}
    catalog = StoredTable(product_records.sparkSession, f"{output_dir}/catalog")
    catalog.replace(products.withColumns(initial_metadata))
    return catalog


def merge_updates(catalog: StoredTable, product_updates: DataFrame) -> None:
    """Upsert each product's latest update as a full row if it is newer than any stored version.

    ``action`` records a row's status relative to the initial snapshot: kept, updated or inserted.
    The merge is idempotent and does not depend on how the updates are batched or ordered.
    """
    existing = catalog.read(matching=product_updates.select("id")).select(
        "id",
        struct(*VERSION_ORDER).alias("stored"),
        col("action").alias("stored_action"),
    )
    was_in_snapshot = col("stored_action").isin("kept", "updated")
    changes = (
        get_latest_updates(product_updates)
        .join(existing, "id", "left")
        .filter(isnull("stored") | (struct(*VERSION_ORDER) > col("stored")))
        .withColumn("action", when(was_in_snapshot, "updated").otherwise("inserted"))
    )
    catalog.upsert(changes.drop("stored", "stored_action"), key=["id"])
