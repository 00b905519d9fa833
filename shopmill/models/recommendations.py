"""Product recommendations based on communities of buyers with similar purchases.

Communities are detected by label propagation on the purchase graph. Each buyer's initial label is
their most popular niche product. Each iteration assigns a product to the community that buys it
most, and a buyer to the community with the most support among their products. Each buyer is then
recommended the community's top products that they have not bought yet.

There are no pairwise buyer or product comparisons, and no buyer is scored against the whole
catalogue, so the cost scales linearly with the number of purchases.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from shopmill.models.results import Trained
from shopmill.operators.ordered import ordered_window, preceding_count
from shopmill.operators.skew import is_small, lookup_join, repartition_by_keys
from shopmill.plans.sales.orders import sales_with_age, purchases
from shopmill.sources.snapshot import parquet_snapshot
from shopmill.sources.workspace import materialize

HELD_OUT_DAYS = 90

# Vote weight of one purchase. Integer sums are order-independent, which keeps results deterministic.
FULL_VOTE_WEIGHT = 1000
# Accounts with more products than this, such as point-of-sale accounts, are down-weighted.
FULL_VOTE_PRODUCTS = 20
# Smoothing prior added to each product's vote total, to limit the effect of rarely bought products.
PRIOR_VOTES = 3 * FULL_VOTE_WEIGHT

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_POSITIONS_PER_TASK = 1024


def recommend_products(
    order_records: DataFrame, order_lines: DataFrame, output_dir: str, top_k: int = 10
) -> Trained:
    """Train with the last 90 days held out, save ``recommendations`` and count the holdout hits."""
    all_purchases = purchases(
        sales_with_age(order_records).dropna(subset="customer_id"), order_lines
    )
    first_purchases = materialize(
        all_purchases.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(F.max("age").alias("age"))
    )
    is_train = col("age") >= HELD_OUT_DAYS

    recommendations = recommend(
        first_purchases.filter(is_train).select(*_CUSTOMER_PRODUCT_KEY), top_k
    )
    snapshot = parquet_snapshot(recommendations, output_dir, "recommendations")
    hits = snapshot.join(
        first_purchases.filter(~is_train), _CUSTOMER_PRODUCT_KEY, "left_semi"
    )
    return Trained(snapshot, hits.agg(count("*").alias("hits")))


def recommend(
    interactions: DataFrame, top_k: int = 10, num_iterations: int = 2
) -> DataFrame:
    """Return the ``top_k`` products that each customer has not bought.

    ``interactions`` must hold materialized, distinct (customer id, product id) pairs. ``score`` is
    the product's votes in the buyer's community plus its mean votes per community.
    """
    buyers = materialize(
        interactions.groupBy("customer_id").agg(count("*").alias("products"))
    )
    members = _initialize_communities(interactions, buyers)
    for _ in range(num_iterations):
        members = _reassign_communities(
            materialize(_weight_purchases(interactions, members)), interactions
        )
    members = materialize(members)

    candidates = _generate_candidates(
        members,
        materialize(_sum_votes(_weight_purchases(interactions, members))),
        top_k,
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        candidates.join(interactions, _CUSTOMER_PRODUCT_KEY, "left_anti")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("rank"),
            "product_id",
            "score",
        )
        .filter(col("rank") <= top_k)
    )


def _initialize_communities(interactions: DataFrame, buyers: DataFrame) -> DataFrame:
    """Label each buyer with their most popular niche product, or else their least popular one."""
    popularity = interactions.groupBy("product_id").agg(count("*").alias("buyers"))
    is_niche = col("buyers") <= math.sqrt(buyers.count())
    priority = struct(
        when(is_niche, col("buyers")).otherwise(-col("buyers")), "product_id"
    )
    by_customer = lookup_join(interactions, popularity, ["product_id"]).groupBy(
        "customer_id"
    )
    return by_customer.agg(max_by("product_id", priority).alias("community")).join(
        buyers, "customer_id"
    )


def _weight_purchases(interactions: DataFrame, members: DataFrame) -> DataFrame:
    """Add the buyer's community and the vote ``weight`` to each purchase."""
    weight = ceil(
        FULL_VOTE_WEIGHT * least(lit(1.0), FULL_VOTE_PRODUCTS / col("products"))
    )
    return lookup_join(interactions, members, ["customer_id"]).withColumn(
        "weight", weight
    )


def _sum_votes(weighted_purchases: DataFrame) -> DataFrame:
    return weighted_purchases.groupBy("product_id", "community").agg(
        F.sum("weight").alias("votes")
    )


def _reassign_communities(
    weighted_purchases: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Move each buyer to the community best supported by other buyers' votes on their products."""
    top_communities = (
        _sum_votes(weighted_purchases)
        .groupBy("product_id")
        .agg(
            F.max(struct("votes", "community")).alias("leader"),
            F.sum("votes").alias("all_votes"),
        )
    )
    own_vote = when(
        col("community") == col("leader.community"), col("weight")
    ).otherwise(0)
    vote_share = (col("leader.votes") - own_vote) / (col("all_votes") + PRIOR_VOTES)
    community_support = (
        lookup_join(
            weighted_purchases, top_communities, ["product_id"], probe=interactions
        )
        .groupBy("customer_id", "products", "leader.community")
        .agg(F.sum(floor(FULL_VOTE_WEIGHT * vote_share)).alias("support"))
    )
    return community_support.groupBy("customer_id", "products").agg(
        F.max(struct("support", "community"))["community"].alias("community")
    )


def _generate_candidates(members: DataFrame, votes: DataFrame, top_k: int) -> DataFrame:
    """Return scored candidates guaranteed to include each buyer's ``top_k`` unpurchased products.

    For a buyer with n products, it is enough to take the first n + ``top_k`` of the community
    ranking and, to cover products that the community never bought, of the global ranking.
    """
    community_key = struct(lit(False).alias("overall"), "community")
    global_key = struct(lit(True).alias("overall"), lit(0).alias("community"))

    num_communities = max(members.select("community").distinct().count(), 1)
    mean_votes = votes.groupBy("product_id").agg(
        (F.sum("votes") / num_communities).alias("usual_votes")
    )
    scores = (
        lookup_join(votes, mean_votes, ["product_id"])
        .select(
            community_key.alias("chart"),
            "product_id",
            expr("votes + usual_votes AS points"),
        )
        .union(mean_votes.select(global_key, "product_id", "usual_votes"))
        .withColumn("descending", -col("points"))
    )
    order_cols = ["descending", "product_id"]
    position = {"position": preceding_count()}
    rankings = ordered_window(
        scores, ["chart"], order_cols, position, split=not is_small(votes)
    )

    # Explode the positions in two steps to spread large accounts across tasks and avoid skew.
    chunks = members.withColumn("last", col("products") + top_k - 1).withColumn(
        "start", explode(sequence(lit(0), "last", lit(_POSITIONS_PER_TASK)))
    )
    positions = sequence("start", least("last", col("start") + _POSITIONS_PER_TASK - 1))
    lookup_keys = (
        repartition_by_keys(chunks, ["customer_id", "start"])
        .withColumn("chart", explode(array(community_key, global_key)))
        .select("customer_id", "chart", explode(positions).alias("position"))
    )
    # Hint a sort-merge join: Spark underestimates the exploded rows and would broadcast them.
    candidates = lookup_join(lookup_keys, rankings.hint("merge"), ["chart", "position"])
    return candidates.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        (F.max("points") / FULL_VOTE_WEIGHT).alias("score")
    )
