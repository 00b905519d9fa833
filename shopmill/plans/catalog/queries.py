"""Catalogue jobs that read ``product_records`` and ``product_updates`` from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, array_size, lit

from shopmill.functions.columns import join_values
from shopmill.operators import coerce, reshape
from shopmill.plans.catalog import categories, cleaning, merging, prices, summaries
from shopmill.sources.snapshot import parquet_snapshot
from shopmill.sources.tables import read_table, read_tables
from shopmill.sources.workspace import output_folder


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed catalogue, with dates and prices parsed and null strings filled."""
    raw = read_table(spark, data_dir, "product_records")
    cleaning.warn_about_null_dates(raw)
    return cleaning.with_category_count(
        cleaning.clean_products(raw, keep=["record_no"])
    )


def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw catalogue columns from the snapshot, failing if any are missing."""
    raw = read_table(spark, data_dir, "product_records")
    selected = reshape.select_required(raw, ["record_no", *cleaning.CATALOG_COLUMNS])
    return cleaning.with_category_count(selected)


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project product updates onto ``update_no`` and the columns shared with the snapshot."""
    records, updates = read_tables(
        spark, data_dir, "product_records", "product_updates"
    )
    selected = reshape.select_available(updates, ["update_no", *records.columns])
    return cleaning.with_category_count(selected)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's raw date strings alongside the parsed UTC timestamps."""
    raw = _read_with_raw_columns(spark, data_dir, *cleaning.DATE_COLUMNS)
    return coerce.coerce_timestamps(raw, cleaning.DATE_COLUMNS)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's raw price string alongside the cleaned numeric value."""
    return coerce.coerce_numeric(
        _read_with_raw_columns(spark, data_dir, "price"), ["price"]
    )


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name and brand before and after filling nulls."""
    raw = _read_with_raw_columns(spark, data_dir, *cleaning.TEXT_COLUMNS)
    return coerce.fill_text(raw, cleaning.TEXT_COLUMNS, cleaning.UNSPECIFIED)


def pluck_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's category names, preserving array order."""
    products = read_table(spark, data_dir, "product_records").select(
        "record_no",
        "id",
        array_size("categories.name").alias("name_count"),
        "categories",
    )
    return cleaning.with_category_names(products)


def spread_array(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write categories with one column per array position and summarize them for each product."""
    products = read_table(spark, data_dir, "product_records").select(
        "record_no", "id", "categories"
    )
    expanded = reshape.spread_array(products, "categories")
    wide = parquet_snapshot(
        expanded, output_folder(spark, output_dir), "categories_wide"
    )
    category_cols = [
        F.col(name) for name in wide.columns if name.startswith("categories_")
    ]
    return wide.select(
        "record_no",
        "id",
        lit(len(category_cols)).alias("width"),
        array_size(array_compact(array(*category_cols))).alias("filled"),
        join_values(array(*(col["id"] for col in category_cols)), "|").alias(
            "cell_ids"
        ),
    )


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned catalogue and upsert newer product versions into it."""
    records, updates = read_tables(
        spark, data_dir, "product_records", "product_updates"
    )
    catalog = merging.store_catalog(records, output_folder(spark, output_dir))
    merging.merge_updates(catalog, updates)
    value_cols = [
        name for name in cleaning.CATALOG_COLUMNS if name not in ("id", "categories")
    ]
    return catalog.read().select("id", "action", "update_no", *value_cols)


def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each product's price history with validity intervals."""
    records, updates = read_tables(
        spark, data_dir, "product_records", "product_updates"
    )
    history = prices.price_history(records, updates)
    return parquet_snapshot(history, output_folder(spark, output_dir), "price_history")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles for each product type."""
    return prices.price_quantiles(read_table(spark, data_dir, "product_records"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each product type, such as prices missing a decimal point."""
    return prices.price_outliers(read_table(spark, data_dir, "product_records"))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize product counts, availability and prices by category name."""
    return summaries.category_summary(read_table(spark, data_dir, "product_records"))


def stock_value_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the value of stock on hand by brand and product type, with all subtotals."""
    return summaries.stock_value_cube(read_table(spark, data_dir, "product_records"))


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a canonical spelling for brands that differ only in case or surrounding spaces."""
    return summaries.brand_spellings(read_table(spark, data_dir, "product_records"))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and path."""
    return categories.category_paths(read_table(spark, data_dir, "product_records"))


def category_tree_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts and stock through the category tree without double counting."""
    return categories.category_tree_stock(
        read_table(spark, data_dir, "product_records")
    )


def _read_with_raw_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    raw_cols = [F.col(name).alias(f"raw_{name}") for name in columns]
    return read_table(spark, data_dir, "product_records").select(
        "record_no", *raw_cols, *columns
    )
