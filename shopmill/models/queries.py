"""Model training jobs. Each reads from a data folder, saves a report and returns predictions."""

from pyspark.sql import DataFrame, SparkSession

from shopmill.models import buyers, catalog_gaps, demand, recommendations
from shopmill.sources.tables import read_table, read_tables
from shopmill.sources.workspace import output_folder


def predict_product_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict product types from the other attributes, to impute the missing ones."""
    trained = catalog_gaps.train_type_model(
        read_table(spark, data_dir, "product_records")
    )
    return trained.save(output_folder(spark, output_dir), "product_type").predictions


def predict_missing_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict product prices, to impute those that cleaning would default to 0."""
    trained = catalog_gaps.train_price_model(
        read_table(spark, data_dir, "product_records")
    )
    return trained.save(output_folder(spark, output_dir), "price").predictions


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    trained = buyers.train_segments(read_table(spark, data_dir, "order_records"))
    return trained.save(output_folder(spark, output_dir), "segments").predictions


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which buyers will order again within 90 days."""
    trained = buyers.train_return_model(read_table(spark, data_dir, "order_records"))
    return trained.save(output_folder(spark, output_dir), "repeat_purchase").predictions


def recommend_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend to each buyer ten products that they have not bought yet."""
    folder = output_folder(spark, output_dir)
    orders, lines = read_tables(spark, data_dir, "order_records", "order_lines")
    trained = recommendations.recommend_products(orders, lines, folder)
    return trained.save(folder, "recommendations").predictions


def forecast_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast 28-day unit sales per product, backtested on the last 28 days of sales."""
    trained = demand.forecast_demand(
        *read_tables(spark, data_dir, "order_records", "order_lines")
    )
    return trained.save(output_folder(spark, output_dir), "demand").predictions
