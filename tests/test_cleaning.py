"""Tests for type coercion of dirty values and the product cleaning built on it."""

import logging
import math
from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shopmill.operators.coerce import coerce_numeric, coerce_timestamps, fill_text
from shopmill.plans.catalog.cleaning import (
    CATALOG_COLUMNS,
    clean_products,
    warn_about_null_dates,
)
from shopmill.sources.tables import read_table
from tests.support import make_df, physical_plan, collect_sorted_rows, settings

NOON = datetime(2024, 3, 1, 12, 30, 45)


def apply_conversion(spark, operator, values, data_type="string", **options) -> list:
    df = make_df(spark, f"n int, value {data_type}", enumerate(values))
    return [
        value
        for _, value in collect_sorted_rows(
            operator(df, ["value", "absent"], **options)
        )
    ]


def test_parses_valid_numbers(spark):
    expected = {
        " 12.5 ": 12.5,
        "1e3": 1000,
        "-5": -5,
        "+.5": 0.5,
        "7.": 7,
        "inf": math.inf,
    }
    expected |= {"+Infinity": math.inf, "-INF": -math.inf, "infinit": 0}
    assert apply_conversion(spark, coerce_numeric, expected) == list(expected.values())


def test_invalid_numbers_fall_back_to_default(spark):
    values = [
        "1,5",
        "$10",
        "12d",
        "12f",
        "0x1p3",
        "NaN",
        "1 2",
        ".",
        "1e",
        "5\n",
        "١٢",
        "",
        None,
    ]
    assert apply_conversion(spark, coerce_numeric, values, default=-1) == [-1] * len(
        values
    )


def test_fills_only_null_and_nan_in_numeric_columns(spark):
    values = [1.5, math.nan, None, -math.inf]
    assert apply_conversion(spark, coerce_numeric, values, "double") == [
        1.5,
        0,
        0,
        -math.inf,
    ]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_valid_timestamps_are_normalized_to_utc(spark, zone):
    expected = {
        "2024-03-01 12:30:45 UTC": NOON,
        " 2024-03-01T12:30:45Z ": NOON,
        "2024-03-01 12:30:45": NOON,
        "2024-03-01T09:30:45-03:00": NOON,
        "2024-03-01T12:00:45-00:30": NOON,
        "2024-03-01T18:00:45.123456789+05:30": NOON.replace(microsecond=123456),
        "2024-02-29": datetime(2024, 2, 29),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply_conversion(spark, coerce_timestamps, expected) == list(
            expected.values()
        )
        utc_timestamp = NOON.replace(tzinfo=UTC)
        assert apply_conversion(
            spark, coerce_timestamps, [utc_timestamp], "timestamp"
        ) == [NOON]


def test_invalid_timestamps_become_null(spark):
    values = [
        *("2023-02-29", "2024-13-02T10:00:00Z", "0000-01-01", "2024-03-01 24:00:00"),
        *(
            "01/03/2024",
            "12:30:45",
            "2024",
            "2024-3-1",
            "2024-03-01 12:30",
            "2024-03-01Z",
        ),
        *("2024-03-01 12:30:45 CET", "2024-03-01T12:30:45+25:00", "now", "", None),
    ]
    assert apply_conversion(spark, coerce_timestamps, values) == [None] * len(values)


def test_parses_timestamps_with_explicit_format(spark):
    values = [
        "01/03/2024",
        "31/02/2024",
        "2024-03-01",
        "1/3/2024",
        "01/03/2024 and more",
    ]
    parsed = apply_conversion(spark, coerce_timestamps, values, fmt="dd/MM/yyyy")
    assert parsed == [datetime(2024, 3, 1), None, None, None, None]


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(
            datetime(1700, 1, 1),
            datetime(2200, 1, 1),
            timezones=st.integers(-840, 840).map(
                lambda n: timezone(timedelta(minutes=n))
            ),
        ),
        min_size=30,
    )
)
def test_iso_timestamps_round_trip(spark, timestamps):
    parsed = apply_conversion(
        spark, coerce_timestamps, [ts.isoformat() for ts in timestamps]
    )
    assert [value.replace(tzinfo=UTC) for value in parsed] == timestamps


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=30))
def test_numbers_round_trip(spark, numbers):
    assert apply_conversion(spark, coerce_numeric, map(repr, numbers)) == numbers


def test_fill_text_replaces_only_nulls_regardless_of_column_type(spark):
    assert apply_conversion(spark, fill_text, [None, "", " "], default="?") == [
        "?",
        "",
        " ",
    ]
    assert apply_conversion(spark, fill_text, [None, 3], "int", default="?") == [
        "?",
        "3",
    ]


@pytest.fixture
def raw(spark, odd_dir):
    return read_table(spark, odd_dir, "product_records")


def test_cleaning_preserves_rows_and_selects_catalog_columns(raw):
    cleaned_df = clean_products(raw)
    assert cleaned_df.columns == list(CATALOG_COLUMNS)
    assert collect_sorted_rows(
        cleaned_df.select("id", "categories")
    ) == collect_sorted_rows(raw.select("id", "categories"))


def test_cleaning_is_idempotent(raw):
    assert collect_sorted_rows(
        clean_products(clean_products(raw))
    ) == collect_sorted_rows(clean_products(raw))


def test_cleaning_handles_prefixed_and_missing_columns(raw):
    partial_df = raw.drop("brand", "updated_at", "price")
    prefixed_df = partial_df.toDF(*(f"product.{name}" for name in partial_df.columns))
    expected_df = clean_products(raw).drop("brand", "updated_at", "price")
    assert clean_products(prefixed_df).columns == expected_df.columns
    assert collect_sorted_rows(clean_products(prefixed_df)) == collect_sorted_rows(
        expected_df
    )


def test_cleaning_prunes_columns_and_avoids_shuffles_and_python_udfs(raw):
    plan = physical_plan(clean_products(raw))
    assert not any(
        token in plan for token in ("Exchange", "Python", "Arrow", "description")
    )


def test_only_date_columns_with_nulls_are_reported(spark, caplog):
    ddl = "`product.created_at` string, `product.updated_at` string"
    df = make_df(spark, ddl, [(None, "2024-01-01"), ("junk", "2024-01-01")])
    with caplog.at_level(logging.WARNING):
        assert warn_about_null_dates(df) == {"created_at": 2}
    assert caplog.messages == ["created_at is missing or unreadable for 2 products"]
    assert warn_about_null_dates(make_df(spark, "id int", [(1,)])) == {}
