"""Catalogue price analysis: distributions by product type, outliers and price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    struct,
    when,
)

from shopmill.operators.ordered import (
    preceding_non_null,
    next_value,
    ordered_window,
    preceding_count,
    preceding_sum,
)
from shopmill.operators.skew import has_hot_key, lookup_join
from shopmill.plans.catalog.cleaning import (
    clean_products,
    current_products,
    fill_unspecified,
    valid_price,
)
from shopmill.sources.workspace import materialize

PERCENTILES = (5, 25, 50, 75, 95, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def price_quantiles(product_records: DataFrame) -> DataFrame:
    """Compute approximate percentiles of valid prices per product type using mergeable sketches."""
    fractions = [pct / 100 for pct in PERCENTILES]
    by_type = _priced_products(product_records).groupBy("type")
    quantiles = by_type.agg(
        count("*").alias("products"),
        percentile_approx("price", fractions, PERCENTILE_ACCURACY).alias("prices"),
    )
    price_by_pct = map_from_arrays(lit(list(PERCENTILES)), "prices")
    exploded = quantiles.select(
        "type", "products", explode(price_by_pct).alias("pct", "price")
    )
    return exploded.select("type", "pct", "products", "price")


def price_outliers(product_records: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return products priced more than ``factor`` times above or below their type's median."""
    products = materialize(_priced_products(product_records))
    with_ratio = lookup_join(products, _median_prices(products), ["type"]).select(
        "id",
        "type",
        "price",
        "median_price",
        expr("price / median_price").alias("ratio"),
    )
    # Round so that floating-point error does not flag a price exactly at the threshold.
    return with_ratio.filter(~F.round("ratio", 6).between(1 / factor, factor))


def price_history(product_records: DataFrame, product_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history: one row per product price, valid until the next change.

    Versions without a valid price or a parseable ``updated_at`` are ignored. For equal timestamps,
    updates take precedence over the snapshot, then the highest sequence number wins.
    """

    def extract_prices(
        records: DataFrame, sequence_col: str, is_update: bool
    ) -> DataFrame:
        precedence = struct(
            lit(is_update).alias("is_update"), col(sequence_col).alias("number")
        )
        return clean_products(records, keep=[sequence_col]).select(
            "id",
            col("updated_at").alias("valid_from"),
            valid_price().alias("price"),
            precedence.alias("precedence"),
        )

    price_events = extract_prices(
        product_records, "record_no", is_update=False
    ).unionByName(extract_prices(product_updates, "update_no", is_update=True))
    # Exclude invalid versions inside the aggregate; a filter would parse the strings twice.
    is_valid = isnotnull("id") & isnotnull("valid_from") & isnotnull("price")
    latest_price = max_by("price", when(is_valid, col("precedence"))).alias("price")
    versions = (
        price_events.groupBy("id", "valid_from")
        .agg(latest_price)
        .dropna(subset="price")
    )

    is_skewed = has_hot_key(price_events, ["id"])
    lag_exprs = {"previous_price": preceding_non_null(col("price"))}
    with_previous = ordered_window(
        versions, ["id"], ["valid_from"], lag_exprs, is_skewed
    )
    changes = with_previous.filter("price IS DISTINCT FROM previous_price").drop(
        "previous_price"
    )

    period_exprs = {
        "earlier": preceding_count(),
        "valid_to": next_value(col("valid_from")),
    }
    periods = ordered_window(changes, ["id"], ["valid_from"], period_exprs, is_skewed)
    version_no = (col("earlier") + 1).cast("int").alias("version_no")
    return periods.select("id", version_no, "price", "valid_from", "valid_to")


def _priced_products(product_records: DataFrame) -> DataFrame:
    products = current_products(product_records).filter(valid_price().isNotNull())
    return products.select("id", fill_unspecified("type").alias("type"), "price")


def _median_prices(products: DataFrame) -> DataFrame:
    """Compute each type's exact median price from a histogram (lower median for even counts)."""
    histogram = products.groupBy("type", "price").count()
    exprs = {"below": preceding_sum(col("count"))}
    cumulative = ordered_window(
        histogram, ["type"], ["price"], exprs, has_hot_key(products, ["type"])
    )
    counts = products.groupBy("type").agg(count("*").alias("size"))
    lower_half = lookup_join(cumulative, counts, ["type"], probe=products).filter(
        "2 * below < size"
    )
    return lower_half.groupBy("type").agg(F.max("price").alias("median_price"))
