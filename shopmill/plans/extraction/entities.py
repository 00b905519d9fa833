"""Fixed schemas for products, customers and orders, ignoring any extra fields the shops send."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, posexplode, when

from shopmill.functions.columns import named
from shopmill.operators.json_records import declared_layout, parse_records
from shopmill.operators.latest import latest_per_key
from shopmill.operators.reshape import conform
from shopmill.operators.skew import lookup_join
from shopmill.plans.catalog.cleaning import fill_unspecified
from shopmill.plans.extraction.scans import ENVELOPES
from shopmill.plans.extraction.snapshots import ORIGIN, snapshot_contents
from shopmill.sources.tables import CATEGORIES_TYPE
from shopmill.sources.workspace import materialize

# For each endpoint: column name -> (path inside the record's envelope, type).
KNOWN_COLUMNS = {
    "products": {
        "id": ("id", "bigint"),
        "name": ("name", "string"),
        "brand": ("brand", "string"),
        "type": ("type", "string"),
        "price": ("price", "string"),
        "created_at": ("created_at", "string"),
        "updated_at": ("updated_at", "string"),
        "stock": ("stock", "bigint"),
        "stock_notification": ("stock_notification", "boolean"),
        "categories": ("categories", CATEGORIES_TYPE),
    },
    "customers": {
        "id": ("id", "bigint"),
        "name": ("name", "string"),
        "email": ("email", "string"),
        "phone": ("phone", "string"),
        "segment": ("segment", "string"),
        "nation": ("address.nation", "string"),
        "region_id": ("address.region.id", "bigint"),
        "region_name": ("address.region.name", "string"),
    },
    "orders": {
        "id": ("id", "bigint"),
        "status": ("status", "string"),
        "created_at": ("created_at", "string"),
        "total": ("total", "double"),
        "customer_id": ("customer.id", "bigint"),
        "products": (
            "products",
            "array<struct<id: bigint, price: double, qty: bigint>>",
        ),
    },
}


def select_known_columns(
    snapshot: DataFrame, endpoint: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the lineage, ``keep`` and known columns, uncleaned. Missing known columns are null."""
    conformed = conform(snapshot, _known_types(endpoint), keep=[*ORIGIN, *keep])
    return conformed.toDF(*ORIGIN, *keep, *KNOWN_COLUMNS[endpoint])


def parse_known_columns(pages: DataFrame, endpoint: str) -> DataFrame:
    """Parse the known columns directly from an endpoint's pages, skipping schema inference."""
    types = _known_types(endpoint)
    records = parse_records(
        pages.filter(col("endpoint") == endpoint), declared_layout(types)
    )
    return records.withColumnsRenamed(
        dict(zip(types, KNOWN_COLUMNS[endpoint], strict=True))
    )


def snapshot_inventory(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Summarize the snapshots for each endpoint and shop that has rows.

    Reports the stored run and the number of records, distinct ids and populated columns.
    """
    summaries = {name: _summarize_snapshot(df, name) for name, df in snapshots.items()}
    aggs = {
        "stored_run_no": F.max("run_no"),
        "records": F.sum("records"),
        "ids": F.sum("ids"),
    }
    inventory = snapshot_contents(summaries, aggs)
    return inventory.select("endpoint", "shop_id", *aggs, "filled_columns")


def unnest_order_lines(pages: DataFrame) -> DataFrame:
    """Explode orders into one row per line item, enriched with product name and customer segment.

    ``pages`` must contain one scan per shop and endpoint. Ids are scoped to a shop. Records are
    deduplicated by shop and id, keeping the latest; records with a null id are dropped.
    """
    products, customers, orders = (
        parse_known_columns(pages, endpoint)
        for endpoint in ("products", "customers", "orders")
    )
    orders = materialize(orders.drop("created_at", "total"))

    def deduplicate(records: DataFrame, id_alias: str) -> DataFrame:
        latest = latest_per_key(
            records.dropna(subset="id"), ["shop_id", "id"], ["page", "pos"]
        )
        return latest.withColumnRenamed("id", id_alias)

    segments = deduplicate(customers, "customer_id").select(
        "shop_id", "customer_id", "segment"
    )
    product_names = deduplicate(products, "product_id").select(
        "shop_id", "product_id", fill_unspecified("name").alias("product_name")
    )
    customer_key = ["shop_id", "customer_id"]
    product_key = ["shop_id", "product_id"]
    order_lines = (
        lookup_join(
            deduplicate(orders, "order_id"),
            segments,
            customer_key,
            "left",
            probe=orders,
        )
        .select(*customer_key, "order_id", "status", "segment", posexplode("products"))
        .withColumn("product_id", col("col.id"))
    )
    ordered_items = orders.select("shop_id", explode("products.id").alias("product_id"))
    return lookup_join(
        order_lines, product_names, product_key, "left", probe=ordered_items
    ).select(
        "shop_id",
        "order_id",
        col("pos").alias("line_no"),
        "status",
        "customer_id",
        "segment",
        "product_id",
        "product_name",
        "col.qty",
        "col.price",
    )


def _summarize_snapshot(snapshot: DataFrame, endpoint: str) -> DataFrame:
    """Aggregate each shop's records by id and by set of non-null columns in a single pass.

    Uses grouping sets because combining a distinct count with the other counts would keep a
    counter per id and column.
    """
    not_null_flags = [
        named(name).isNotNull() for name in snapshot.columns if name not in ORIGIN
    ]
    flagged = snapshot.withColumn(
        "filled", array(*not_null_flags).cast("array<boolean>")
    )
    filled = col("filled")
    return (
        select_known_columns(flagged, endpoint, keep=["filled"])
        .groupingSets(
            [["shop_id", "id"], ["shop_id", "filled"]], "shop_id", "id", "filled"
        )
        .agg(F.max("run_no").alias("run_no"), count("*").alias("records"))
        .select(
            "shop_id",
            "run_no",
            when(filled.isNotNull(), col("records")).alias("records"),
            col("id").isNotNull().cast("int").alias("ids"),
            *(
                when(filled[i], True).alias(f"column_{i}")
                for i in range(len(not_null_flags))
            ),
        )
    )


def _known_types(endpoint: str) -> dict[str, str]:
    """Map each known column's dotted name in the raw snapshot to its DDL type."""
    return {
        f"{ENVELOPES[endpoint]}.{path}": ddl
        for path, ddl in KNOWN_COLUMNS[endpoint].values()
    }
