"""Input table schemas and readers. Each table is one Parquet file or folder in a data folder."""

from pyspark.sql import DataFrame, SparkSession

CATEGORIES_TYPE = "array<struct<id: bigint, name: string, parent_id: bigint>>"

_PRODUCT_FIELDS = (
    "id bigint, name string, brand string, type string, price string, created_at string, "
    f"updated_at string, stock bigint, stock_notification boolean, categories {CATEGORIES_TYPE}"
)

# Streams are read with these schemas. Batch jobs infer the schema from the files, so that a
# missing column is detected instead of being read as null.
SCHEMAS = {
    "api_pages": (
        "shop_id bigint, run_no int, endpoint string, page bigint, attempt int, status int, "
        "body string, fetched_at timestamp_ntz"
    ),
    "product_records": f"record_no bigint, {_PRODUCT_FIELDS}, description string",
    "product_updates": f"update_no bigint, {_PRODUCT_FIELDS}, received_at timestamp_ntz",
    "customer_records": (
        "record_no bigint, id bigint, name string, email string, phone string, segment string, "
        "address struct<nation: string, region: struct<id: int, name: string>>"
    ),
    "order_records": (
        "record_no bigint, id bigint, customer_id bigint, status string, created_at timestamp_ntz, "
        "shipping decimal(14,2), total decimal(14,2), received_at timestamp_ntz"
    ),
    "order_lines": (
        "line_id bigint, order_id bigint, product_id bigint, qty int, price decimal(14,2), "
        "received_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]
