"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from shopmill.plans.catalog import queries as catalog
from shopmill.plans.extraction.scans import accepted_pages, concat_pages, page_ledger
from shopmill.plans.extraction.snapshots import snapshot_pages
from shopmill.plans.sales import queries as sales_queries
from shopmill.plans.sales.orders import sale_lines, sales
from shopmill.sources.stored import StoredTable
from shopmill.sources.tables import read_table, read_tables
from tests.support import make_df, physical_plan, settings, collect_stage_metrics


@pytest.fixture
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffles(df) -> int:
    return physical_plan(df).count("Exchange hashpartitioning")


def test_bodies_are_shuffled_once_for_deduplication_and_join(spark, data_dir):
    responses = read_table(spark, data_dir, "api_pages")
    assert count_shuffles(accepted_pages(responses, page_ledger(responses))) == 2


def test_bodies_from_superseded_runs_are_not_shuffled(
    spark, data_dir, without_broadcasts
):
    def measure_shuffle_bytes(log) -> int:
        ledger = page_ledger(log)
        return collect_stage_metrics(spark, lambda: snapshot_pages(log, ledger))[
            "shuffled_bytes"
        ]

    responses = with_old_runs = read_table(spark, data_dir, "api_pages")
    for offset in (100, 200, 300):
        with_old_runs = with_old_runs.union(
            responses.withColumn("run_no", responses.run_no - offset)
        )
    assert measure_shuffle_bytes(with_old_runs) < 1.1 * measure_shuffle_bytes(responses)


def test_concat_pages_uses_no_python_udf(spark, data_dir):
    assert "Arrow" not in physical_plan(
        concat_pages(read_table(spark, data_dir, "api_pages"))
    )


def test_lines_and_orders_are_shuffled_once_each(spark, data_dir, without_broadcasts):
    records, lines = read_tables(spark, data_dir, "order_records", "order_lines")
    assert count_shuffles(sale_lines(sales(records), lines)) == 2


def test_category_ranking_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = physical_plan(sales_queries.top_products_per_category(spark, data_dir))
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


@pytest.mark.parametrize("job", [catalog.pluck_field, catalog.category_summary])
def test_nested_schema_pruning_reads_only_category_name(spark, data_dir, job):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "categories:array<struct<name:string>>" in physical_plan(
            job(spark, data_dir)
        )


def test_stored_table_key_lookup_uses_broadcast_semi_join(spark, data_dir, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(read_table(spark, data_dir, "product_records"))
    plan = physical_plan(table.read(matching=make_df(spark, "id bigint", [(1,)])))
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)
