"""Validate product records and quarantine those with errors that cleaning would mask."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    explode,
    isnull,
    when,
)

from shopmill.concurrency import run_concurrently
from shopmill.functions.parsing import parse_number, parse_timestamp
from shopmill.operators.skew import lookup_join
from shopmill.plans.catalog.cleaning import clean_products
from shopmill.sources.snapshot import parquet_snapshot
from shopmill.sources.workspace import materialize

# String columns that must parse successfully, mapped to their parsers.
PARSED_COLUMNS = {
    "price": parse_number,
    "created_at": parse_timestamp,
    "updated_at": parse_timestamp,
}


def with_validation_errors(product_records: DataFrame) -> DataFrame:
    """Add ``faults``, an array of the checks each record failed; empty for a valid record."""
    duplicate_ids = (
        product_records.groupBy("id")
        .agg(
            F.max("record_no").alias("current_record_no"), count("id").alias("records")
        )
        .filter(col("records") > 1)
        .drop("records")
    )
    checks = {
        "superseded": col("record_no") < col("current_record_no"),
        **{f"missing_{name}": isnull(name) for name in ("id", "name", "brand")},
        **{
            f"bad_{name}": parse(col(name)).isNull()
            for name, parse in PARSED_COLUMNS.items()
        },
    }
    errors = array_remove(
        array(*(when(failed, name).otherwise("") for name, failed in checks.items())),
        "",
    )
    joined_df = lookup_join(product_records, materialize(duplicate_ids), ["id"], "left")
    return joined_df.select(*product_records.columns, errors.alias("faults"))


def quarantine_products(product_records: DataFrame, output_dir: str) -> list[DataFrame]:
    """Write and return the cleaned valid records and the unmodified invalid records.

    Every record goes to either ``products_sound`` or ``products_quarantine``.
    """
    checked_df = with_validation_errors(product_records)
    is_valid = array_size("faults") == 0
    valid_df = clean_products(checked_df.filter(is_valid), keep=["record_no"])
    return run_concurrently(
        product_records.sparkSession,
        lambda: parquet_snapshot(valid_df, output_dir, "products_sound"),
        lambda: parquet_snapshot(
            checked_df.filter(~is_valid), output_dir, "products_quarantine"
        ),
    )


def explode_validation_errors(quarantine_df: DataFrame) -> DataFrame:
    """Return one row per quarantined record and error, with the unparseable value, if any."""
    unparseable_values = [
        when(col("fault") == f"bad_{name}", col(name)) for name in PARSED_COLUMNS
    ]
    return quarantine_df.withColumn("fault", explode("faults")).select(
        "record_no", "fault", "id", coalesce(*unparseable_values).alias("raw_value")
    )
