"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from shopmill.plans.catalog.expected_sql import PRICED_PRODUCTS
from shopmill.plans.catalog.prices import PERCENTILES
from shopmill.plans.catalog.queries import approx_price_quantiles
from shopmill.plans.quality.queries import approx_column_cardinality
from shopmill.plans.sales.expected_sql import EXACT_DISTINCT_BUYERS
from shopmill.plans.sales.queries import approx_distinct_buyers
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_column_cardinality(spark, folder):
    estimates = collect_sorted_rows(approx_column_cardinality(spark, folder))
    assert len(estimates) == 25
    for table, column, non_null, estimate in estimates:
        sql = f"SELECT count({column}) AS a, count(DISTINCT {column}) AS b FROM {table}"
        [(exact_non_null, exact_distinct)] = collect_sorted_rows(run_sql(folder, sql))
        assert (non_null, estimate) == (
            exact_non_null,
            pytest.approx(exact_distinct, rel=0.05, abs=2),
        )


def test_distinct_buyers(spark, folder):
    exact_rows = collect_sorted_rows(run_sql(folder, EXACT_DISTINCT_BUYERS))
    assert collect_sorted_rows(approx_distinct_buyers(spark, folder)) == [
        (day, orders, pytest.approx(buyers, rel=0.05, abs=2))
        for day, orders, buyers in exact_rows
    ]


def test_price_quantiles(spark, folder):
    sql = (
        f"SELECT type, list(price ORDER BY price) FROM {PRICED_PRODUCTS} GROUP BY type"
    )
    prices = dict(collect_sorted_rows(run_sql(folder, sql)))
    quantiles = collect_sorted_rows(approx_price_quantiles(spark, folder))
    assert [row[:3] for row in quantiles] == [
        (product_type, pct, len(prices[product_type]))
        for product_type in prices
        for pct in PERCENTILES
    ]
    for product_type, pct, count, price in quantiles:
        ranks = range(
            bisect_left(prices[product_type], price) + 1,
            bisect_right(prices[product_type], price) + 1,
        )
        assert any(abs(rank - count * pct / 100) <= 0.005 * count + 1 for rank in ranks)
