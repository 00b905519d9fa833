"""Incrementally upsert batches of order records into the orders table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from shopmill.functions.times import truncate_to_month
from shopmill.sources.stored import StoredTable

_RECORD_VALUE_COLUMNS = ("record_no", "customer_id", "status", "created_at", "total")


def merge_order_load(batch_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a batch of order records into the ``orders`` table and return the table.

    Each order takes its values from the record with the highest ``record_no`` and ``first_status``
    from the lowest, regardless of batch order. ``versions`` is counted from ``order_versions``,
    which tracks every ingested record. No stored counter is incremented, so the merge is
    idempotent: batches can be replayed, overlap, or be retried after a failure.
    """
    spark = batch_df.sparkSession
    orders_table = StoredTable(spark, f"{output_dir}/orders")
    versions_table = StoredTable(spark, f"{output_dir}/order_versions")

    batch_df = batch_df.dropna(subset="id")
    batch_ids = batch_df.select("id")
    batch_versions = batch_df.select("id", "record_no")
    existing_versions = versions_table.read_or_empty(batch_versions, matching=batch_ids)
    new_versions = versions_table.append(
        batch_versions.join(existing_versions, batch_versions.columns, "left_anti")
    )
    version_counts = (
        existing_versions.union(new_versions)
        .groupBy("id")
        .agg(count("*").alias("versions"))
    )

    incoming_orders = batch_df.select(
        "id",
        *_RECORD_VALUE_COLUMNS,
        col("record_no").alias("first_record_no"),
        col("status").alias("first_status"),
    )
    existing_orders = orders_table.read_or_empty(
        incoming_orders, matching=batch_ids
    ).select(*incoming_orders.columns)
    merged_orders = (
        incoming_orders.unionByName(existing_orders)
        .groupBy("id")
        .agg(
            *(max_by(name, "record_no").alias(name) for name in _RECORD_VALUE_COLUMNS),
            F.min("first_record_no").alias("first_record_no"),
            min_by("first_status", "first_record_no").alias("first_status"),
        )
    )
    changes = merged_orders.join(version_counts, "id").select(
        "id",
        *_RECORD_VALUE_COLUMNS,
        "versions",
        "first_status",
        truncate_to_month("created_at").alias("order_month"),
        "first_record_no",
    )
    orders_table.upsert(changes, key=["id"])
    return orders_table.read()
