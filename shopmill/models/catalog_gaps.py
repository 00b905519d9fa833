"""Impute missing product types and prices from the other product attributes.

Both models are linear over token features. Feature hashing bounds the model size as the catalogue
grows, without discarding any tokens. The newest 20% of the labelled products are held out as the
test set.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, OneVsRest, OneVsRestModel
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from shopmill.models.results import Trained
from shopmill.operators.profile import rows_at_positions
from shopmill.operators.skew import coalesce_if_small
from shopmill.plans.catalog.cleaning import current_products, valid_price
from shopmill.sources.workspace import materialize

log = logging.getLogger(__name__)

# SQL expressions that tokenize each input column. Prefixes prevent collisions between columns.
TOKENS = {
    "name": r"regexp_extract_all(lower(name), '\\p{L}+', 0)",
    "brand": "array('brand:' || lower(trim(brand)))",
    "categories": "transform(coalesce(categories.id, array()), id -> 'category:' || id)",
    "type": "array('type:' || type)",
    "price": "array('price:' || round(2 * log2(price)))",
}

# The number of hashed features roughly matches the training row count, within these bounds.
FEWEST_WEIGHTS, MOST_WEIGHTS = 2**14, 2**20

# L2 penalties. They are divided by the training row count, so more data means less regularisation.
TYPE_PENALTY = 0.3
PRICE_PENALTY = 1.5

# Without standardisation, the penalty shrinks the weights of rare tokens more than common ones.
_SOLVER = {"standardization": False, "tol": 1e-3, "maxIter": 1000}


def train_type_model(product_records: DataFrame) -> Trained:
    """Predict each product's type from its name, brand, price and categories."""
    products, train_count = _assign_split_roles(
        product_records, isnotnull("type"), "unlabelled"
    )
    if train_count:
        model = _fit_type_classifier(
            products.filter(col("role") == "train"), train_count
        )
        scored = model.transform(products)
    else:
        model = None
        scored = products.withColumn("predicted_type", lit(None).cast("string"))
    predictions = scored.select("id", "role", "type", "predicted_type")
    is_correct = (col("type") == col("predicted_type")).cast("double")
    return Trained(
        predictions, _evaluate_test_split(predictions, accuracy=is_correct), model
    )


def train_price_model(product_records: DataFrame) -> Trained:
    """Predict each product's price from its name, brand, type and categories."""
    products, train_count = _assign_split_roles(
        product_records, valid_price().isNotNull(), "unpriced"
    )
    if train_count:
        model = _fit_price_regressor(
            products.filter(col("role") == "train"), train_count
        )
        scored = model.transform(products)
    else:
        model = None
        scored = products.withColumn("predicted_price", lit(None).cast("double"))
    predictions = scored.select("id", "role", "price", "predicted_price")
    log_error = F.abs(F.log("predicted_price") - F.log("price"))
    return Trained(
        predictions, _evaluate_test_split(predictions, mean_log_error=log_error), model
    )


def _fit_type_classifier(train_df: DataFrame, train_count: int) -> PipelineModel:
    indexer = StringIndexer(inputCol="type", outputCol="label").fit(train_df)
    stages = [
        *_build_type_stages(train_df, train_count, len(indexer.labels)),
        IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
        ),
    ]
    return _fit_until_converged(stages, indexer.transform(train_df))


def _build_type_stages(train_df: DataFrame, train_count: int, num_classes: int) -> list:
    """Build stages that use all rows and tokens but fit at most ``MOST_WEIGHTS`` weights at once.

    Each class has its own weights, and the solver keeps dozens of copies of them in one process.
    If hashing needs too many weights, use a vocabulary of the observed tokens. If that is also too
    large, fall back to hashing and fit the classes sequentially with one-vs-rest.
    """
    tokenizer, hashing_tf = _build_featurizers(
        ["name", "brand", "price", "categories"], train_count
    )
    classifier = LogisticRegression(
        family="multinomial", regParam=TYPE_PENALTY / train_count, **_SOLVER
    )
    if num_classes * hashing_tf.getNumFeatures() <= MOST_WEIGHTS:
        return [tokenizer, hashing_tf, classifier]

    vocab_size = (
        tokenizer.transform(train_df).select(explode("tokens")).distinct().count()
    )
    if 0 < num_classes * vocab_size <= MOST_WEIGHTS:
        vectorizer = CountVectorizer(
            inputCol="tokens", outputCol="features", binary=True
        )
        return [tokenizer, vectorizer.setVocabSize(vocab_size), classifier]
    return [
        tokenizer,
        hashing_tf,
        OneVsRest(classifier=classifier.setFamily("binomial")),
    ]


def _fit_price_regressor(train_df: DataFrame, train_count: int) -> PipelineModel:
    """Fit a regression on log price, so that errors are relative and predictions positive.

    Prices are clipped to the 1st and 99th percentiles so outliers, mostly typos, do not skew the fit.
    """
    low, high = train_df.agg(percentile_approx(F.log("price"), [0.01, 0.99])).first()[0]

    def clip_sql(log_price: str) -> str:
        return f"least(greatest({log_price}, {low}D), {high}D)"

    price_sql = (
        f"SELECT *, exp({clip_sql('prediction')}) AS predicted_price FROM __THIS__"
    )
    stages = [
        *_build_featurizers(["name", "brand", "type", "categories"], train_count),
        LinearRegression(
            solver="l-bfgs", regParam=PRICE_PENALTY / train_count, **_SOLVER
        ),
        SQLTransformer(statement=price_sql),
    ]
    return _fit_until_converged(
        stages, train_df.withColumn("label", expr(clip_sql("ln(price)")))
    )


def _fit_until_converged(stages: list, train_df: DataFrame) -> PipelineModel:
    """Fit the pipeline and warn if the predictor, its second-to-last stage, reaches ``maxIter``."""
    model = Pipeline(stages=stages).fit(train_df)
    predictor = model.stages[-2]
    for submodel in (
        predictor.models if isinstance(predictor, OneVsRestModel) else [predictor]
    ):
        if submodel.summary.totalIterations >= _SOLVER["maxIter"]:
            log.warning("%s has not converged", submodel.uid)
    return model


def _assign_split_roles(
    product_records: DataFrame, is_labelled: Column, unlabelled_role: str
) -> tuple[DataFrame, int]:
    """Return the current products with their split in ``role``, and the training row count."""
    products = current_products(product_records).select("record_no", "id", *TOKENS)
    products = coalesce_if_small(materialize(products))
    labelled = products.filter(is_labelled).select("record_no")
    labelled_count = labelled.count()
    train_count = labelled_count - labelled_count // 5
    first_test_row = rows_at_positions(labelled, [train_count], ["record_no"]).first()
    is_test = (
        col("record_no") >= first_test_row.record_no if first_test_row else lit(False)
    )
    role = when(~is_labelled, unlabelled_role).when(is_test, "test").otherwise("train")
    return products.withColumn("role", role), train_count


def _build_featurizers(
    input_cols: Sequence[str], train_count: int
) -> list[Transformer]:
    tokens_sql = (
        f"array_compact(concat({', '.join(TOKENS[name] for name in input_cols)}))"
    )
    num_features = min(max(2 ** train_count.bit_length(), FEWEST_WEIGHTS), MOST_WEIGHTS)
    return [
        SQLTransformer(statement=f"SELECT *, {tokens_sql} AS tokens FROM __THIS__"),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
    ]


def _evaluate_test_split(predictions: DataFrame, **metrics: Column) -> DataFrame:
    means = [avg(metric).alias(name) for name, metric in metrics.items()]
    return predictions.filter(col("role") == "test").agg(
        count("*").alias("test_rows"), *means
    )
