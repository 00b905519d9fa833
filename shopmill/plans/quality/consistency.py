"""Referential integrity and reconciliation checks for orders, lines, customers and products."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, zeroifnull

from shopmill.operators.latest import current_records
from shopmill.plans.sales.orders import distinct_lines


def orphan_references(
    order_records: DataFrame,
    order_lines: DataFrame,
    customer_records: DataFrame,
    product_records: DataFrame,
) -> DataFrame:
    """Return orphaned foreign keys in current orders and lines, with referencing row counts."""
    parent_tables = {
        "order_customer": customer_records,
        "line_order": order_records,
        "line_product": product_records,
    }
    parent_ids = reduce(
        DataFrame.union,
        (_unpivot_ids(table, {name: "id"}) for name, table in parent_tables.items()),
    )
    order_refs = _unpivot_ids(
        current_records(order_records), {"order_customer": "customer_id"}
    )
    line_refs = _unpivot_ids(
        distinct_lines(order_lines),
        {"line_order": "order_id", "line_product": "product_id"},
    )
    # Reduce both sides to one row per join key first, so a hot key cannot skew the join.
    ref_counts = order_refs.union(line_refs).dropna().groupBy("relation", "id").count()
    orphans = ref_counts.join(parent_ids.distinct(), ["relation", "id"], "left_anti")
    return orphans.toDF("relation", "missing_id", "referrers")


def order_total_mismatches(
    order_records: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return orders whose total is null or not exactly their line amounts plus shipping."""
    line_totals = (
        distinct_lines(order_lines)
        .groupBy("order_id")
        .agg(count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    orders = current_records(order_records).withColumnRenamed("id", "order_id")
    total = col("total")
    expected = zeroifnull("amount") + zeroifnull("shipping")
    return (
        orders.join(line_totals, "order_id", "left")
        .filter(~total.eqNullSafe(expected))
        .select(
            "order_id",
            zeroifnull("lines").alias("lines"),
            total.cast("double"),
            expected.cast("double").alias("expected"),
            (total - expected).cast("double").alias("difference"),
        )
    )


def _unpivot_ids(df: DataFrame, id_columns: Mapping[str, str]) -> DataFrame:
    """Unpivot ``id_columns``, a relation-to-column mapping, into ``(relation, id)`` rows."""
    pairs = [
        struct(lit(r).alias("relation"), col(c).alias("id"))
        for r, c in id_columns.items()
    ]
    return df.select(inline(array(*pairs)))
