"""Tests that merges into stored tables are idempotent and independent of batching and order."""

import pytest

from shopmill.plans.catalog import expected_sql as catalog_sql
from shopmill.plans.catalog.merging import merge_updates, store_catalog
from shopmill.plans.sales import expected_sql as sales_sql
from shopmill.plans.sales.order_table import merge_order_load
from shopmill.sources.stored import StoredTable
from shopmill.sources.tables import read_table
from tests.support import assert_matches_sql, run_sql


def test_product_upsert_handles_overlapping_batches(spark, odd_dir, tmp_path):
    catalog = store_catalog(
        read_table(spark, odd_dir, "product_records"), str(tmp_path)
    )
    updates = read_table(spark, odd_dir, "product_updates")
    for batch_filter in ("update_no >= 200", "update_no < 220", "update_no >= 0"):
        merge_updates(catalog, updates.filter(batch_filter))
    columns = run_sql(odd_dir, catalog_sql.UPSERT_PRODUCTS).column_names
    assert_matches_sql(
        catalog.read().select(columns), odd_dir, catalog_sql.UPSERT_PRODUCTS
    )


def test_order_upsert_handles_overlapping_replayed_and_failed_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    records = read_table(spark, odd_dir, "order_records")
    output_dir = str(tmp_path)
    merge_order_load(records.filter("record_no > 500"), output_dir)

    def raise_connection_error(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "upsert", raise_connection_error)
        merge_order_load(records.filter("record_no < 600"), output_dir)

    for _ in range(2):
        orders = merge_order_load(records.filter("record_no < 600"), output_dir)
        actual = orders.withColumn("total", orders.total.cast("double")).drop(
            "first_record_no"
        )
        assert_matches_sql(actual, odd_dir, sales_sql.UPSERT_ORDERS)
