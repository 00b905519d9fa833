"""Streaming jobs on product updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from shopmill.functions.parsing import parse_number, parse_timestamp
from shopmill.functions.times import truncate_to_day
from shopmill.operators.latest import latest_per_key
from shopmill.operators.ordered import preceding_non_null, next_value, ordered_window
from shopmill.operators.ranges import covering_ranges
from shopmill.operators.skew import has_hot_key, lookup_join
from shopmill.plans.catalog.cleaning import clean_products
from shopmill.plans.catalog.merging import VERSION_ORDER, get_latest_updates
from shopmill.sources.stored import StoredTable
from shopmill.sources.workspace import materialize
from shopmill.streaming.runner import start_batches, start_upserts, without_copies


def start_catalog_upsert(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``newest_products``: the latest cleaned version of each product.

    The state store holds the latest version so far, so each batch writes only the affected products
    and never reads the table.
    """
    products = StoredTable(updates.sparkSession, f"{output_dir}/newest_products")
    return start_upserts(get_latest_updates(updates), products, ["id"], interval)


def start_cleaning_monitor(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``cleaning_counts``: how many values cleaning fills or nulls per arrival date."""
    counts = StoredTable(updates.sparkSession, f"{output_dir}/cleaning_counts")
    checks = {
        "filled_names": isnull("name"),
        "filled_brands": isnull("brand"),
        "filled_prices": parse_number(col("price")).isNull(),
        "null_created_at": parse_timestamp(col("created_at")).isNull(),
        "null_updated_at": parse_timestamp(col("updated_at")).isNull(),
    }
    daily_counts = (
        updates.withColumns(checks)
        .select("update_no", truncate_to_day("received_at").alias("day"), *checks)
        .transform(without_copies, ["update_no"])
        .groupBy("day")
        .agg(
            count("*").alias("updates"),
            *(count_if(name).alias(name) for name in checks),
        )
    )
    return start_upserts(daily_counts, counts, ["day"], interval)


def start_stockout_alerts(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``stockout_alerts`` (see ``find_stockouts``) as stock readings arrive.

    A late reading can fall anywhere in a product's history and add, update or retract alerts.
    Readings are therefore stored in a table, and each affected product is recomputed from its
    earliest new reading. Per-key streaming state would have to hold a hot product's entire history
    in one task.
    """
    spark = updates.sparkSession
    readings = StoredTable(spark, f"{output_dir}/stock_readings", sorted_by="id")
    alerts = StoredTable(spark, f"{output_dir}/stockout_alerts", sorted_by="id")
    key = ["id", "out_at"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_df = readings.append(
            batch.withColumn("day", truncate_to_day("updated_at")), batch_id
        )
        if not alerts.exists():
            versions = materialize(
                latest_per_key(new_df, ["id", "updated_at"], VERSION_ORDER)
            )
            alerts.upsert(find_stockouts(versions), key, batch_id=batch_id)
            return

        changes = materialize(
            new_df.groupBy("id").agg(F.min("updated_at").alias("since"))
        )
        versions = materialize(_versions_since(readings.read(), changes))
        recomputed = materialize(find_stockouts(versions))

        stored = alerts.read_or_empty(recomputed, matching=changes.select("id"))
        stored = lookup_join(stored, changes, ["id"])
        retractions = stored.filter("out_at >= since").join(
            recomputed, key, "left_anti"
        )
        open_alerts = stored.filter(
            "out_at < since AND coalesce(restocked_at >= since, true)"
        )
        restocks = versions.filter("updated_at >= since AND stock > 0").groupBy("id")
        updated_alerts = open_alerts.drop("since", "restocked_at").join(
            restocks.agg(F.min("updated_at").alias("restocked_at")), "id", "left"
        )
        alerts.upsert(
            recomputed.unionByName(updated_alerts), key, retractions, batch_id
        )

    return start_batches(stock_readings(updates), write_batch, alerts.path, interval)


def stock_readings(updates: DataFrame) -> DataFrame:
    """Extract stock readings from updates with a product id, stock level and valid timestamp."""
    cleaned = clean_products(updates, keep=["update_no"])
    readings = cleaned.select(
        "id", "updated_at", "update_no", "stock", "stock_notification"
    )
    return readings.dropna(subset=["id", "updated_at", "stock"])


def find_stockouts(versions: DataFrame) -> DataFrame:
    """Return one row each time a product with stock notifications enabled goes out of stock.

    ``restocked_at`` is when it was next in stock, or null while the alert is open. ``versions``
    must have one reading per product and timestamp.
    """
    is_skewed = has_hot_key(versions, ["id"])
    lag_columns = {"stock_before": preceding_non_null(col("stock"))}
    with_previous = ordered_window(
        versions, ["id"], ["updated_at"], lag_columns, is_skewed
    )

    # Stockouts and restocks alternate, so the transition after a stockout is its restock.
    transitions = with_previous.filter((col("stock") > 0) != (col("stock_before") > 0))
    lead_columns = {"restocked_at": next_value(col("updated_at"))}
    return (
        ordered_window(transitions, ["id"], ["updated_at"], lead_columns, is_skewed)
        .filter((col("stock") <= 0) & col("stock_notification"))
        .withColumnRenamed("updated_at", "out_at")
        .select("id", "out_at", "update_no", "stock_before", "restocked_at")
    )


def _versions_since(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each changed product's readings from ``since`` on, plus the preceding reading.

    Readings with the same timestamp are deduplicated to the latest update. Older days are read only
    for idle products, those with no recent reading before ``since``, so the full history of a hot
    product is never read.
    """
    cutoff = (
        lit(
            changes.agg(F.min(truncate_to_day("since")).cast("string")).first()[0]
        ).cast("date")
        - 1
    )
    recent = _join_readings_to_products(readings.filter(col("day") >= cutoff), changes)
    active_ids = recent.filter("updated_at < since").select("id").distinct()
    idle = materialize(changes.join(active_ids, "id", "left_anti"))

    history = recent.unionByName(
        _join_readings_to_products(readings.filter(col("day") < cutoff), idle)
    )
    time_key = when(col("updated_at") >= col("since"), col("updated_at"))
    return latest_per_key(
        history.withColumn("moment", time_key), ["id", "moment"], VERSION_ORDER
    )


def _join_readings_to_products(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Join stored readings to ``products``, using id ranges to skip most other Parquet pages."""
    return lookup_join(
        readings.filter(covering_ranges(products, "id")), products, ["id"]
    )
