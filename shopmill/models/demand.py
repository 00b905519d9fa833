"""Forecast each product's unit sales for the next four weeks.

Most products sell too rarely to model as individual time series, so the forecast is top-down: the
shop's recent volume is allocated in proportion to each product's exponentially weighted past sales.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shopmill.models.results import Trained
from shopmill.plans.sales.orders import sales_with_age, is_purchase, sale_lines
from shopmill.sources.workspace import materialize

HORIZON_DAYS = 28

# Candidate half-lives, in days, for the exponential decay of past sales.
HALF_LIVES = (28, 112, 448)


def forecast_demand(order_records: DataFrame, order_lines: DataFrame) -> Trained:
    """Backtest a forecast on the last 28 days of sales, for each product sold before that period.

    The half-life is tuned on the previous period. The report compares the errors with those of a
    naive baseline that repeats the previous period.
    """
    lines = sale_lines(sales_with_age(order_records), order_lines.filter(is_purchase()))
    period = floor(col("age") / HORIZON_DAYS)
    product_totals = lines.groupBy("product_id").agg(
        F.max(period).alias("first_period"),
        F.sum(when(period == 1, col("qty")).otherwise(0)).alias("previous_units"),
        F.sum(when(period == 0, col("qty")).otherwise(0)).alias("actual_units"),
        *(_weighted_units(1, days).alias(f"weight_{days}") for days in HALF_LIVES),
        *(
            _weighted_units(2, days).alias(f"earlier_weight_{days}")
            for days in HALF_LIVES
        ),
    )
    products = materialize(product_totals.filter(col("first_period") >= 1))

    half_life, units_per_weight = _fit_half_life_and_scale(
        products.drop("actual_units")
    )
    forecast = (col(f"weight_{half_life}") * units_per_weight).alias("forecast_units")
    forecasts = products.select(
        "product_id", "previous_units", "actual_units", forecast
    )

    error = col("forecast_units") - col("actual_units")
    report = forecasts.agg(
        lit(half_life).alias("half_life_days"),
        F.sum("actual_units").alias("actual_units"),
        F.sum("forecast_units").alias("forecast_units"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        sqrt(avg(error * error)).alias("root_mean_squared_error"),
        avg(F.abs(expr("previous_units - actual_units"))).alias(
            "naive_mean_absolute_error"
        ),
    )
    return Trained(forecasts, report)


def _weighted_units(periods_back: int, half_life: int) -> Column:
    """Sum the units sold before the last ``periods_back`` periods, with exponential decay."""
    days_before = col("age") - periods_back * HORIZON_DAYS
    return F.sum(
        when(days_before >= 0, col("qty") * F.pow(0.5, days_before / half_life))
    )


def _fit_half_life_and_scale(products: DataFrame) -> tuple[int, float]:
    """Return the half-life with the lowest squared error and its weight-to-units scale factor."""
    # Exclude new products from the volume, since next period's new products get no forecast either.
    units = col("previous_units")
    volume = coalesce(F.sum(when(col("first_period") >= 2, units)), F.sum(units))

    def evaluate_half_life(days: int) -> Column:
        weight = col(f"earlier_weight_{days}")
        scale = try_divide(volume, F.sum(weight))
        # Sum of (scale * weight - units)^2, omitting the term that is constant across half-lives.
        error = scale * scale * F.sum(weight * weight) - 2 * scale * F.sum(
            weight * units
        )
        rate = zeroifnull(try_divide(volume, F.sum(f"weight_{days}")))
        return struct(error.alias("error"), lit(days).alias("days"), rate.alias("rate"))

    best = products.agg(least(*map(evaluate_half_life, HALF_LIVES))).first()[0]
    return best.days, best.rate
