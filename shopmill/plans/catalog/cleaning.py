"""Clean raw product records into the typed catalogue."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from shopmill.functions.columns import join_values
from shopmill.operators.coerce import coerce_numeric, coerce_timestamps, fill_text
from shopmill.operators.latest import current_records
from shopmill.operators.profile import timestamp_null_audit
from shopmill.operators.reshape import (
    pluck_field,
    select_available,
    strip_column_prefix,
)

log = logging.getLogger(__name__)

PRODUCT_PREFIX = "product."

# Columns of the cleaned catalogue, in output order.
CATALOG_COLUMNS = (
    "id",
    "name",
    "brand",
    "price",
    "created_at",
    "updated_at",
    "stock",
    "stock_notification",
    "categories",
)
DATE_COLUMNS = ("created_at", "updated_at")
TEXT_COLUMNS = ("name", "brand")

# Placeholder for missing values in the shops' reports ("not specified").
UNSPECIFIED = "No especificado"


def clean_products(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the catalogue columns, parse dates and prices, and fill null names and brands.

    Any ``product.`` prefix is stripped, and missing columns are skipped. The ``keep`` columns pass
    through as the leading columns. Unparseable dates become null and unparseable prices become 0.
    The transformation is idempotent and does not drop or shuffle rows.
    """
    return (
        raw.transform(strip_column_prefix, PRODUCT_PREFIX)
        .transform(select_available, [*keep, *CATALOG_COLUMNS])
        .transform(coerce_timestamps, DATE_COLUMNS)
        .transform(fill_text, TEXT_COLUMNS, UNSPECIFIED)
        .transform(coerce_numeric, ["price"])
    )


def warn_about_null_dates(products: DataFrame) -> dict[str, int]:
    """Log and return the null count for each date column that contains nulls after parsing."""
    audit = timestamp_null_audit(
        strip_column_prefix(products, PRODUCT_PREFIX), DATE_COLUMNS
    )
    null_counts = dict(audit.collect())
    for column, count in null_counts.items():
        log.warning("%s is missing or unreadable for %d products", column, count)
    return null_counts


def current_products(product_records: DataFrame) -> DataFrame:
    """Return each product's latest cleaned record, with its record number, type and description."""
    return clean_products(
        current_records(product_records), ["record_no", "type", "description"]
    )


def valid_price() -> Column:
    """Return the cleaned price if finite and positive, or null if defaulted or invalid."""
    price = col("price")
    return when((price > 0) & (price < float("inf")), price)


def fill_unspecified(column: str) -> Column:
    """Replace nulls in ``column`` with the ``UNSPECIFIED`` placeholder."""
    return coalesce(column, lit(UNSPECIFIED))


def with_category_count(products: DataFrame) -> DataFrame:
    """Replace ``categories`` with its length, ``category_count``."""
    return products.withColumn("category_count", array_size("categories")).drop(
        "categories"
    )


def with_category_names(products: DataFrame) -> DataFrame:
    """Replace ``categories`` with pipe-delimited ``category_names``, preserving array order."""
    with_names = pluck_field(products, "categories", "name", "category_names").drop(
        "categories"
    )
    return with_names.withColumn(
        "category_names", join_values(col("category_names"), "|")
    )
