"""Tests for the column reshaping and data profiling operators."""

import math

import pytest

from shopmill.operators import profile, reshape
from shopmill.plans.quality import queries
from shopmill.sources.stored import read_stored
from shopmill.sources.tables import read_table
from tests.support import make_df, physical_plan, collect_sorted_rows

ENTRIES_TYPE = "array<struct<id: bigint, name: string>>"


def test_flatten_structs_handles_nesting_and_preserves_arrays(spark):
    ddl = "a struct<b: struct<c: int>, `x.y`: int>, d array<struct<e: int>>"
    df = make_df(spark, ddl, [({"b": {"c": 1}, "x.y": 5}, [{"e": 2}]), (None, None)])
    flattened_df = reshape.flatten_structs(df)
    assert flattened_df.columns == ["a.b.c", "a.x.y", "d"]
    assert collect_sorted_rows(flattened_df) == [(None, None, None), (1, 5, [{"e": 2}])]


def test_strip_column_prefix_removes_leading_prefix_once(spark):
    df = make_df(
        spark, "`product.product.id` int, `x.product.id` int, productXid int", []
    )
    stripped_df = reshape.strip_column_prefix(df, "product.")
    assert stripped_df.columns == ["product.id", "x.product.id", "productXid"]


def test_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="clash: id"):
        reshape.strip_column_prefix(
            make_df(spark, "id int, `product.id` int", []), "product."
        )
    with pytest.raises(ValueError, match="clash: a.b"):
        reshape.flatten_structs(make_df(spark, "`a.b` int, a struct<b: int>", []))


def test_selects_required_and_available_columns(spark):
    df = make_df(spark, "`a.b` int, c int, d int", [])
    assert reshape.select_required(df, ["c", "a.b"]).columns == ["c", "a.b"]
    assert reshape.select_available(df, ["x", "c", "a.b"]).columns == ["c", "a.b"]
    with pytest.raises(reshape.MissingColumnsError, match="x, y"):
        reshape.select_required(df, ["x", "c", "y"])


def test_conform_adds_missing_columns_casts_and_matches_struct_fields_by_name(spark):
    df = make_df(
        spark,
        "n string, other array<struct<extra: int, name: string>>, text string, bare array<string>",
        [
            ("12", [{"extra": 1, "name": "A"}, None], '[{"id": 3}]', []),
            ("x", None, "junk", None),
        ],
    )
    target_types = {
        "n": "bigint",
        "absent": "boolean",
        "other": ENTRIES_TYPE,
        "text": ENTRIES_TYPE,
        "bare": ENTRIES_TYPE,
    }
    assert collect_sorted_rows(reshape.conform(df, target_types)) == [
        (None, None, None, None, None),
        (12, None, [{"id": None, "name": "A"}, None], [{"id": 3, "name": None}], []),
    ]


@pytest.fixture
def lists(spark):
    entries = [[{"id": 1, "name": "A"}, {"id": 2}], [], None]
    return make_df(spark, f"n int, entries {ENTRIES_TYPE}", enumerate(entries))


def test_pluck_field_returns_null_element_for_missing_field(lists):
    names_df = reshape.pluck_field(lists, "entries", "name", "names").drop("entries")
    assert collect_sorted_rows(names_df) == [(0, ["A", None]), (1, []), (2, None)]


def test_spread_array_pads_to_longest_array(lists):
    wide_df = reshape.spread_array(lists, "entries")
    assert wide_df.columns == ["n", "entries_0", "entries_1"]
    assert collect_sorted_rows(wide_df.select("n", "entries_1.id")) == [
        (0, 2),
        (1, None),
        (2, None),
    ]
    assert reshape.spread_array(lists.filter("n > 0"), "entries").columns == ["n"]


def test_null_counts_include_float_nan_but_not_nan_string(spark):
    df = make_df(
        spark, "`a.b` double, c string", [(math.nan, "NaN"), (None, ""), (1.0, "x")]
    )
    assert collect_sorted_rows(profile.null_counts(df)) == [("a.b", 2), ("c", 0)]


def test_cardinality_counts_empty_strings_and_skips_nulls_and_arrays(spark):
    df = make_df(
        spark, "a string, b date, c array<int>", [("", None, []), ("x", None, [1])] * 2
    )
    assert collect_sorted_rows(profile.column_cardinality(df)) == [
        ("a", 4, 2),
        ("b", 0, 0),
    ]


def test_selects_rows_by_position_across_range_partitions(spark, as_if_large):
    df = make_df(spark, "n int, square int", [(n, n * n) for n in range(200, 0, -2)])
    selected_df = profile.rows_at_positions(df, [-1, 0, 57, 57, 99, 100], ["n"])
    assert collect_sorted_rows(selected_df) == [
        (0, 2, 4),
        (57, 116, 13456),
        (99, 200, 40000),
    ]


def test_head_rows_avoids_global_sort(spark, data_dir):
    plan = physical_plan(queries.head_rows(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_product_profile_also_stores_first_rows_and_types(spark, odd_dir, tmp_path):
    queries.profile_products(spark, odd_dir, str(tmp_path))
    first_rows_df = read_stored(spark, str(tmp_path), "product_first_rows")
    types_df = read_stored(spark, str(tmp_path), "product_types")
    assert collect_sorted_rows(first_rows_df.select("record_no")) == [
        (0,),
        (3,),
        (6,),
        (9,),
        (12,),
    ]
    assert collect_sorted_rows(types_df) == collect_sorted_rows(
        queries.distinct_values(spark, odd_dir)
    )


def test_every_product_is_either_valid_or_quarantined_unchanged(
    spark, odd_dir, tmp_path
):
    queries.validate_products(spark, odd_dir, str(tmp_path))
    raw_df = read_table(spark, odd_dir, "product_records")
    valid_df = read_stored(spark, str(tmp_path), "products_sound")
    quarantine_df = read_stored(spark, str(tmp_path), "products_quarantine")
    assert collect_sorted_rows(quarantine_df.drop("faults")) == collect_sorted_rows(
        raw_df.join(valid_df, "record_no", "left_anti")
    )
    assert (
        0
        < valid_df.count()
        == valid_df.dropna(subset=["id", "created_at", "updated_at"]).count()
    )
