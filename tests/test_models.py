"""Tests for model quality against naive baselines on held-out data, and for tiny or empty input."""

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from shopmill.models import buyers, catalog_gaps, demand, queries, recommendations
from shopmill.models.results import load_model
from shopmill.plans.catalog.cleaning import current_products
from shopmill.plans.catalog.expected_sql import PRODUCTS, IS_VALID_PRICE
from shopmill.plans.sales.expected_sql import CUSTOMER_RFM, SALE_LINES, SALES
from shopmill.plans.sales.orders import sales_with_age
from shopmill.sources.stored import read_stored
from shopmill.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    make_df,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    make_table,
    write_data_dir,
)

PURCHASES = f"""SELECT customer_id, product_id, max(age) >= 90 AS past FROM {SALE_LINES}
    WHERE qty > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"""


def roles_sql(has_label_sql: str, unlabelled_role: str) -> str:
    return f"""SELECT id, CASE WHEN NOT known THEN '{unlabelled_role}'
        WHEN row_number() OVER (PARTITION BY known ORDER BY record_no DESC)
            <= count(*) OVER (PARTITION BY known) // 5 THEN 'test' ELSE 'train' END AS role
        FROM (SELECT *, {has_label_sql} AS known FROM {PRODUCTS})"""


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_report(spark, output_dir, model_name: str):
    return read_stored(spark, str(output_dir), f"{model_name}_report").first()


def test_type_model_halves_error_rate_of_majority_class_baseline(
    spark, data_dir, tmp_path
):
    result = queries.predict_product_type(spark, data_dir, str(tmp_path))
    split_sql = roles_sql("type IS NOT NULL", "unlabelled")
    assert_matches_sql(result.select("id", "role"), data_dir, split_sql)

    pdf = to_pandas(result)
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    error_rate = (test.type != test.predicted_type).mean()
    assert pdf.predicted_type.isin(train.type).all()
    assert error_rate <= 0.5 * (test.type != train.type.mode()[0]).mean()
    assert read_report(spark, tmp_path, "product_type").accuracy == pytest.approx(
        1 - error_rate
    )

    products = current_products(read_table(spark, data_dir, "product_records"))
    rescored = load_model(spark, str(tmp_path), "product_type").transform(
        products.drop("type")
    )
    columns = ["id", "predicted_type"]
    assert collect_sorted_rows(rescored.select(columns)) == collect_sorted_rows(
        result.select(columns)
    )


@pytest.mark.parametrize(("categories_each", "fits"), [(1, 1), (100, 3)])
def test_type_model_limits_coefficients_per_fit(
    spark, tmp_path, monkeypatch, categories_each, fits
):
    monkeypatch.setattr(catalog_gaps, "MOST_WEIGHTS", catalog_gaps.FEWEST_WEIGHTS)
    examples = [("mug", "physical"), ("ebook", "digital"), ("kit", "bundle")] * 30
    records = [
        {
            "record_no": n,
            "id": n,
            "name": name,
            "type": label,
            "categories": [
                {"id": 100 * n + offset} for offset in range(categories_each)
            ],
        }
        for n, (name, label) in enumerate(examples)
    ]
    records = make_table(spark, "product_records", records)
    trained = catalog_gaps.train_type_model(records).save(str(tmp_path), "product_type")

    classifier = trained.model.stages[-2]
    sizes = [
        submodel.coefficientMatrix.toArray().size
        for submodel in getattr(classifier, "models", [classifier])
    ]
    assert max(sizes) <= catalog_gaps.MOST_WEIGHTS
    assert len(sizes) == fits
    assert sum(sizes) >= 3 * (3 + 72 * categories_each)

    model = load_model(spark, str(tmp_path), "product_type")
    for scored in (
        trained.predictions,
        model.transform(current_products(records).drop("type")),
    ):
        assert [
            row[1] for row in collect_sorted_rows(scored.select("id", "predicted_type"))
        ] == [label for _, label in examples]


def test_price_model_beats_median_baseline(spark, data_dir, tmp_path):
    result = queries.predict_missing_price(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        result.select("id", "role"), data_dir, roles_sql(IS_VALID_PRICE, "unpriced")
    )

    pdf = to_pandas(result)
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    error = np.log(test.predicted_price / test.price).abs().mean()
    assert np.isfinite(np.log(pdf.predicted_price)).all()
    assert error <= 0.75 * np.log(train.price.median() / test.price).abs().mean()
    assert read_report(spark, tmp_path, "price").mean_log_error == pytest.approx(error)

    products = current_products(read_table(spark, data_dir, "product_records"))
    rescored = load_model(spark, str(tmp_path), "price").transform(
        products.drop("price")
    )
    columns = ["id", "predicted_price"]
    assert collect_sorted_rows(rescored.select(columns)) == collect_sorted_rows(
        result.select(columns)
    )


@pytest.mark.parametrize(
    ("train", "target"),
    [
        (catalog_gaps.train_type_model, "type"),
        (catalog_gaps.train_price_model, "price"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(spark, odd_dir, train, target):
    records = read_table(spark, odd_dir, "product_records")
    before = to_pandas(train(records).predictions).set_index("id").sort_index()
    is_test = col("id").isin(before.index[before.role == "test"].tolist())
    altered = records.withColumn(target, when(is_test, "999").otherwise(col(target)))
    after = to_pandas(train(altered).predictions).set_index("id").sort_index()
    assert not before[target].equals(after[target])
    pd.testing.assert_series_equal(
        before[f"predicted_{target}"], after[f"predicted_{target}"]
    )


def test_customer_segments_have_low_within_cluster_variance(spark, data_dir, tmp_path):
    result = queries.customer_segments(spark, data_dir, str(tmp_path))
    rfm_sql = f"SELECT customer_id, recency_days, orders, spend FROM ({CUSTOMER_RFM})"
    assert_matches_sql(result.drop("segment"), data_dir, rfm_sql)

    pdf = to_pandas(result)
    features = np.log1p(pdf[list(buyers.SEGMENT_MEASURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert sorted(set(pdf.segment)) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.9
    assert (
        distances[pdf.index, pdf.segment].sum() <= 0.4 * (features**2).to_numpy().sum()
    )

    report = read_stored(spark, str(tmp_path), "segments_report")
    assert (
        dict(collect_sorted_rows(report.select("segment", "size")))
        == pdf.segment.value_counts().to_dict()
    )
    rescored = load_model(spark, str(tmp_path), "segments").transform(
        result.drop("segment")
    )
    assert collect_sorted_rows(rescored.select(result.columns)) == collect_sorted_rows(
        result
    )


def test_repeat_purchase_model_ranks_returning_customers_higher(
    spark, data_dir, tmp_path
):
    result = queries.predict_repeat_purchase(spark, data_dir, str(tmp_path))
    outcomes_sql = f"""SELECT customer_id, count(*) FILTER (age >= 90) AS past_orders,
        min(age) < 90 AS returned FROM {SALES} WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING past_orders > 0"""
    assert_matches_sql(result.drop("probability"), data_dir, outcomes_sql)

    pdf = to_pandas(result)
    pos_scores = pdf.probability[pdf.returned]
    neg_scores = pdf.probability[~pdf.returned]
    auc = (
        np.sign(np.subtract.outer(pos_scores.to_numpy(), neg_scores.to_numpy())).mean()
        + 1
    ) / 2
    assert auc >= 0.75
    assert abs(pdf.probability.mean() - pdf.returned.mean()) <= 0.15
    assert read_report(
        spark, tmp_path, "repeat_purchase"
    ).area_under_roc == pytest.approx(auc)


def test_recent_sales_do_not_leak_into_repeat_purchase_probabilities(spark, odd_dir):
    records = read_table(spark, odd_dir, "order_records")
    recent_order_ids = [
        row.order_id for row in sales_with_age(records).where("age < 90").collect()
    ]
    masked_customer_id = when(~col("id").isin(recent_order_ids), col("customer_id"))
    before, after = (
        dict(
            collect_sorted_rows(
                buyers.train_return_model(df).predictions.select(
                    "customer_id", "probability"
                )
            )
        )
        for df in (records, records.withColumn("customer_id", masked_customer_id))
    )
    assert after == pytest.approx(before)


def assert_valid_recommendations(recs: pd.DataFrame, history: pd.DataFrame) -> None:
    purchased = history.groupby("customer_id").product_id.agg(set)
    catalog = set(history.product_id)
    recs_by_customer = dict(list(recs.sort_values("rank").groupby("customer_id")))
    assert set(recs_by_customer) == {
        customer for customer, items in purchased.items() if items != catalog
    }
    for customer, customer_recs in recs_by_customer.items():
        expected_count = min(10, len(catalog) - len(purchased[customer]))
        assert customer_recs["rank"].tolist() == list(range(1, expected_count + 1))
        assert (
            len((set(customer_recs.product_id) - purchased[customer]) & catalog)
            == expected_count
        )
        assert customer_recs.score.is_monotonic_decreasing
        assert np.isfinite(customer_recs.score).all()


def test_recommendations_beat_popularity_baseline(spark, large_dir, tmp_path):
    recs = to_pandas(queries.recommend_products(spark, large_dir, str(tmp_path)))
    purchases = run_sql(large_dir, PURCHASES).to_pandas()
    history = purchases[purchases.past]
    held_out = purchases[~purchases.past]
    assert_valid_recommendations(recs, history)

    popularity = (
        history.product_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    best_sellers = [
        (customer, product)
        for customer, purchased in history.groupby("customer_id")
        .product_id.agg(set)
        .items()
        for product in [
            p for p in popularity.index[: len(purchased) + 10] if p not in purchased
        ][:10]
    ]
    baseline = pd.DataFrame(best_sellers, columns=["customer_id", "product_id"])
    hits = len(recs.merge(held_out))
    assert hits > 1.5 * len(baseline.merge(held_out))
    assert read_report(spark, tmp_path, "recommendations").hits == hits


def test_recommendations_on_edge_case_data_ignore_held_out_lines(
    spark, odd_dir, as_if_large, tmp_path
):
    records, lines = read_tables(spark, odd_dir, "order_records", "order_lines")
    recent_sales = sales_with_age(records).where("age < 90")
    with_recent, without_recent = (
        recommendations.recommend_products(
            records, input_lines, f"{tmp_path}/{run}"
        ).predictions
        for run, input_lines in enumerate(
            [lines, lines.join(recent_sales, "order_id", "left_anti")]
        )
    )
    purchases = run_sql(odd_dir, PURCHASES).to_pandas()
    assert_valid_recommendations(to_pandas(with_recent), purchases[purchases.past])
    assert collect_sorted_rows(with_recent) == collect_sorted_rows(without_recent)


def test_recommendations_salt_hot_keys(spark, as_if_large):
    pairs = [(customer, customer % 12) for customer in range(48)]
    purchases = make_df(spark, "customer_id bigint, product_id bigint", pairs)
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        recs = recommendations.recommend(purchases)
        assert "_salt" in physical_plan(recs)
        assert_valid_recommendations(to_pandas(recs), to_pandas(purchases))


def test_forecasts_beat_previous_period_and_mean_baselines(spark, data_dir, tmp_path):
    result = queries.forecast_demand(spark, data_dir, str(tmp_path))
    units_sql = f"""SELECT product_id,
        coalesce(sum(qty) FILTER (age BETWEEN 28 AND 55), 0)::BIGINT AS previous_units,
        coalesce(sum(qty) FILTER (age < 28), 0)::BIGINT AS actual_units
        FROM {SALE_LINES} WHERE qty > 0 AND product_id IS NOT NULL
        GROUP BY product_id HAVING max(age) >= 28"""
    assert_matches_sql(result.drop("forecast_units"), data_dir, units_sql)

    pdf = to_pandas(result)
    actual = pdf.actual_units
    errors = pdf.forecast_units - pdf.actual_units
    assert (pdf.forecast_units >= 0).all()
    assert abs(errors.sum()) <= 0.3 * actual.sum()
    assert errors.abs().sum() < (pdf.previous_units - actual).abs().sum()
    assert (errors**2).mean() <= 0.5 * actual.var(ddof=0)
    reported_mae = read_report(spark, tmp_path, "demand").mean_absolute_error
    assert reported_mae == pytest.approx(errors.abs().mean())


def test_held_out_period_does_not_leak_into_forecasts(spark, odd_dir):
    records, lines = read_tables(spark, odd_dir, "order_records", "order_lines")
    recent_sales = sales_with_age(records).where("age < 28")
    before, after = (
        {
            row[0]: row[-1]
            for row in collect_sorted_rows(
                demand.forecast_demand(records, input_lines).predictions
            )
        }
        for input_lines in (lines, lines.join(recent_sales, "order_id", "left_anti"))
    )
    assert after == pytest.approx(before)


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory) -> str:
    """Write two products (only one with a type and price) and two orders from one customer."""
    order = {"customer_id": 1, "status": "Paid", "total": Decimal(5)}
    return write_data_dir(
        tmp_path_factory.mktemp("tiny"),
        product_records=[
            {"record_no": 1, "id": 1, "type": "physical", "price": "5"},
            {"record_no": 2, "id": 2},
        ],
        order_records=[
            {
                "record_no": n,
                "id": n,
                "created_at": datetime(2024, 1, 1) + timedelta(n),
                **order,
            }
            for n in (0, 100)
        ],
        order_lines=[{"line_id": 1, "order_id": 0, "product_id": 1, "qty": 1}],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (queries.predict_product_type, ["physical", "physical"]),
        (queries.predict_missing_price, [5, 5]),
        (queries.customer_segments, [0]),
        (queries.predict_repeat_purchase, [0.5]),
        (queries.recommend_products, []),
        (queries.forecast_demand, [0]),
    ],
)
def test_models_handle_tiny_and_empty_datasets(
    spark, tiny_dir, empty_dir, job, expected
):
    assert [
        row[-1] for row in collect_sorted_rows(job(spark, tiny_dir))
    ] == pytest.approx(expected)
    assert job(spark, empty_dir).count() == 0
