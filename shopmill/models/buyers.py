"""Buyer models: behavioural segmentation and repeat-purchase prediction."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    log1p,
    try_divide,
    when,
)

from shopmill.concurrency import run_concurrently
from shopmill.models.results import Trained
from shopmill.operators.ordered import ordered_window, preceding_sum
from shopmill.plans.sales.buyers import buyer_totals
from shopmill.plans.sales.orders import sales_with_age
from shopmill.sources.workspace import materialize

SEGMENT_MEASURES = ("recency_days", "orders", "spend")
RETURN_DAYS = 90


def train_segments(
    order_records: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> Trained:
    """Cluster buyers on log-transformed, standardised recency, frequency and spend (RFM).

    K-means can converge to a poor local optimum, so the best of several seeded runs is kept. The
    report gives each segment's size and centroid, both standardised and as unscaled means.
    """
    buyers = buyer_totals(order_records).withColumn(
        "spend", col("spend").cast("double")
    )
    if buyers.isEmpty():
        return _single_segment_result(buyers)

    scaling_model = _build_log_scaling_pipeline(SEGMENT_MEASURES).fit(buyers)
    if not any(scaling_model.stages[-1].std):
        return _single_segment_result(buyers)

    scaled = materialize(scaling_model.transform(buyers))
    k_means = partial(KMeans, k=num_segments, predictionCol="segment", tol=0.01)
    fit_tasks = [
        partial(k_means(seed=seed).fit, scaled) for seed in range(num_restarts)
    ]
    best_model = min(
        run_concurrently(scaled.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )

    segmented = best_model.transform(scaled)
    features = vector_to_array(col("features"))
    report = segmented.groupBy("segment").agg(
        count("*").alias("size"),
        array(*(avg(features[axis]) for axis in range(len(SEGMENT_MEASURES)))).alias(
            "centre"
        ),
        *(avg(name).alias(f"mean_{name}") for name in SEGMENT_MEASURES),
    )
    model = PipelineModel([*scaling_model.stages, best_model])
    return Trained(segmented.select(*buyers.columns, "segment"), report, model)


def train_return_model(order_records: DataFrame) -> Trained:
    """Predict repeat purchases within 90 days, as of 90 days before the latest sale.

    Training uses a cutoff another 90 days earlier, so its labels are known at prediction time. The
    last 90 days are held out and used only for ``returned`` and the report's ROC AUC.
    """
    history = sales_with_age(order_records).dropna(subset="customer_id")
    train_history = history.filter(col("age") >= RETURN_DAYS)
    model = _fit_return_classifier(
        _buyer_features_as_of(train_history, 2 * RETURN_DAYS).drop(
            "customer_id", "past_orders"
        )
    )

    scored = model.transform(_buyer_features_as_of(history, RETURN_DAYS))
    predictions = materialize(
        scored.select("customer_id", "past_orders", "returned", "probability")
    )
    return Trained(
        predictions, area_under_roc(predictions, "probability", "returned"), model
    )


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the exact ``area_under_roc``, or null if either class is missing.

    Tied scores count as half a concordant pair.
    """
    positives = col("positives")
    negatives = col("negatives")
    histogram = df.groupBy(score_col).agg(
        count_if(label_col).cast("double").alias("positives"),
        count_if(~col(label_col)).cast("double").alias("negatives"),
    )
    ranked = ordered_window(
        histogram, [], [score_col], {"negatives_below": preceding_sum(negatives)}
    )
    concordant_pairs = F.sum(positives * (col("negatives_below") + negatives / 2))
    total_pairs = F.sum(positives) * F.sum(negatives)
    return ranked.agg(try_divide(concordant_pairs, total_pairs).alias("area_under_roc"))


def _build_log_scaling_pipeline(input_cols: Sequence[str]) -> Pipeline:
    """Build a pipeline that log-transforms and standardises ``input_cols`` into ``features``."""
    log_exprs = ", ".join(
        f"log1p(greatest({name}, 0)) AS log_{name}" for name in input_cols
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"log_{name}" for name in input_cols], outputCol="logs"
            ),
            StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        ]
    )


def _single_segment_result(buyers: DataFrame) -> Trained:
    """Assign all buyers to segment 0, as a fallback for empty input or zero-variance features."""
    segmented = buyers.withColumn("segment", lit(0))
    return Trained(
        segmented, segmented.groupBy("segment").agg(count("*").alias("size"))
    )


def _fit_return_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``returned`` on all other columns."""
    # Add one all-zero example per class so the fit is well defined for a shop with little history.
    pseudo_examples = examples.sparkSession.range(0, 2, 1, 1).select(
        (col("id") == 1).alias("returned")
    )
    train_df = examples.unionByName(pseudo_examples, allowMissingColumns=True).fillna(
        0.0
    )
    stages = [
        VectorAssembler(
            inputCols=examples.drop("returned").columns, outputCol="features"
        ),
        GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3, predictionCol="probability"
        ),
    ]
    labelled = train_df.withColumn("label", col("returned").cast("double"))
    return Pipeline(stages=stages).fit(materialize(labelled))


def _buyer_features_as_of(history: DataFrame, cutoff_age: int) -> DataFrame:
    """Compute each buyer's features as of the cutoff day, and whether they ``returned`` later."""
    days_before = when(col("age") >= cutoff_age, col("age") - cutoff_age)
    buyers = history.groupBy("customer_id").agg(
        count(days_before).alias("past_orders"),
        bool_or(days_before.isNull()).alias("returned"),
        log1p(F.min(days_before)).alias("log_recency"),
        log1p(F.max(days_before)).alias("log_tenure"),
        log1p(count(days_before)).alias("log_orders"),
        *(
            log1p(count_if(days_before < n)).alias(f"log_orders_{n}d")
            for n in (90, 270)
        ),
    )
    return buyers.filter(col("past_orders") > 0)
