"""Profiling and data quality queries over the raw record tables in a data directory."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopmill.concurrency import run_concurrently
from shopmill.operators import profile, reshape
from shopmill.operators.latest import current_records
from shopmill.plans.catalog.cleaning import DATE_COLUMNS, with_category_names
from shopmill.plans.quality import consistency, validation
from shopmill.sources import snapshot
from shopmill.sources.tables import read_table, read_tables
from shopmill.sources.workspace import output_folder

RAW_SNAPSHOTS = ("product_records", "customer_records", "order_records")
PREVIEW_ROWS = 5


def profile_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw products' column profile, preview and product types; return the profile."""
    raw_df = read_table(spark, data_dir, "product_records")
    report_dir = output_folder(spark, output_dir)
    reports = {
        "product_columns": profile.schema_profile(raw_df.drop("record_no")),
        "product_first_rows": profile.head_rows(raw_df, PREVIEW_ROWS, ["record_no"]),
        "product_types": profile.distinct_values(raw_df, "type", "record_no"),
    }
    write_tasks = [
        partial(snapshot.parquet_snapshot, df, report_dir, name)
        for name, df in reports.items()
    ]
    return run_concurrently(spark, *write_tasks)[0]


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type and completeness of every flattened column in the three raw snapshots."""
    return _report_per_snapshot(
        spark, data_dir, lambda df: profile.schema_profile(reshape.flatten_structs(df))
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every flattened column of the three raw snapshots."""
    return _report_per_snapshot(
        spark, data_dir, lambda df: profile.null_counts(reshape.flatten_structs(df))
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw snapshot column's cardinality, to tell keys from categorical columns."""
    return _report_per_snapshot(spark, data_dir, profile.column_cardinality)


def timestamp_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product date columns that contain nulls after parsing."""
    raw_df = read_table(spark, data_dir, "product_records")
    return profile.timestamp_null_audit(raw_df, DATE_COLUMNS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product types in order of first occurrence."""
    raw_df = read_table(spark, data_dir, "product_records")
    return profile.distinct_values(raw_df, "type", "record_no")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw products in ingestion order."""
    raw_df = read_table(spark, data_dir, "product_records").drop(
        "categories", "description"
    )
    return profile.head_rows(raw_df, PREVIEW_ROWS, ["record_no"])


def row_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, middle and last raw product in ingestion order.

    The out-of-range position that is also requested yields no row.
    """
    raw_df = read_table(spark, data_dir, "product_records")
    row_count = raw_df.count()
    selected_df = profile.rows_at_positions(
        raw_df, [0, row_count // 2, row_count - 1, row_count], ["record_no"]
    )
    return with_category_names(
        selected_df.select("position", "record_no", "id", "name", "categories")
    )


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw customers' nested address struct into top-level columns."""
    return reshape.flatten_structs(
        read_table(spark, data_dir, "customer_records"), separator="_"
    )


def strip_column_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each customer record's address and strip the ``address_`` column prefix."""
    addresses = read_table(spark, data_dir, "customer_records").select(
        "record_no", "id", "address"
    )
    return reshape.strip_column_prefix(
        reshape.flatten_structs(addresses, "_"), "address_"
    )


def parquet_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's current record to a flat snapshot, overwriting any existing one."""
    customers = current_records(flatten_structs(spark, data_dir))
    return snapshot.parquet_snapshot(
        customers, output_folder(spark, output_dir), "customers"
    )


def validate_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine product records with errors that cleaning would mask, and return the errors."""
    raw_df = read_table(spark, data_dir, "product_records")
    _, quarantine_df = validation.quarantine_products(
        raw_df, output_folder(spark, output_dir)
    )
    return validation.explode_validation_errors(quarantine_df)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in orders and lines with no matching customer, order or product."""
    table_names = (
        "order_records",
        "order_lines",
        "customer_records",
        "product_records",
    )
    return consistency.orphan_references(*read_tables(spark, data_dir, *table_names))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total does not match their line amounts plus shipping."""
    orders, lines = read_tables(spark, data_dir, "order_records", "order_lines")
    return consistency.order_total_mismatches(orders, lines)


def _report_per_snapshot(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = [
        report(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in RAW_SNAPSHOTS
    ]
    return reduce(DataFrame.unionByName, reports)
