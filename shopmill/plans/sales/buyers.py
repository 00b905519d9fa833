"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    months_between,
    regexp_replace,
    trim,
    when,
)

from shopmill.functions.times import truncate_to_month
from shopmill.operators.components import connected_components
from shopmill.operators.latest import current_records
from shopmill.operators.ordered import ordered_window, preceding_sum
from shopmill.operators.skew import has_hot_key, lookup_join
from shopmill.plans.sales.orders import sales, with_age
from shopmill.sources.workspace import materialize

SCORE_LEVELS = 5


def buyer_totals(order_records: DataFrame) -> DataFrame:
    """Return the recency, order count and exact spend per customer.

    Recency is the number of days from the customer's last sale to the latest sale overall.
    """
    totals = materialize(
        sales(order_records)
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("day"),
            count("*").alias("orders"),
            F.sum("total").alias("spend"),
        )
    )
    known_buyers = with_age(totals).dropna(subset="customer_id")
    return known_buyers.select(
        "customer_id", col("age").alias("recency_days"), "orders", "spend"
    )


def customer_rfm(order_records: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5, based on the fraction of buyers who rank strictly lower.

    Scores are monotonic in each metric, so only the lower threshold of each score is needed. The
    thresholds (at most fifteen) are collected and compared as literals, which avoids a skewed join
    on a metric value that many buyers may share.
    """
    buyers = buyer_totals(order_records)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("spend"),
    }

    metric_values = buyers.unpivot(
        [], [metric.alias(name) for name, metric in metrics.items()], "score", "merit"
    )
    histogram = metric_values.groupBy("score", "merit").count()
    window_aggs = {"worse": preceding_sum(col("count"))}
    ranked = ordered_window(
        histogram,
        ["score"],
        ["merit"],
        window_aggs,
        has_hot_key(metric_values, ["score"]),
    )
    level = expr(
        f"int(1 + {SCORE_LEVELS} * worse DIV {max(buyers.count(), 1)}) AS level"
    )
    thresholds = (
        ranked.groupBy("score", level).agg(F.min("merit").alias("merit")).collect()
    )

    def build_score(name: str) -> Column:
        levels_met = [
            when(metrics[name] >= row.merit, row.level)
            for row in thresholds
            if row.score == name
        ]
        return array_max(array(lit(1), *levels_met)).alias(name)

    spend = col("spend").cast("double")
    return buyers.select(
        "customer_id", "recency_days", "orders", spend, *map(build_score, metrics)
    )


def cohort_retention(order_records: DataFrame) -> DataFrame:
    """Compute monthly active buyers, retention and revenue for each first-purchase month cohort.

    Both windows run over monthly aggregates, so each partition has at most one row per month.
    """
    monthly_revenue = (
        sales(order_records)
        .dropna(subset="customer_id")
        .groupBy("customer_id", truncate_to_month("sold_at").alias("month"))
        .agg(F.sum("total").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    cohort_totals = monthly_revenue.groupBy("cohort", months_since).agg(
        count("*").alias("buyers"), F.sum("revenue").cast("double").alias("revenue")
    )
    # Every buyer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort"))
    return cohort_totals.select(
        "cohort",
        "months_since",
        "buyers",
        cohort_size.alias("cohort_size"),
        (col("buyers") / cohort_size).alias("retention"),
        "revenue",
    )


def customer_identities(
    customer_records: DataFrame, max_accounts: int = 20
) -> DataFrame:
    """Group accounts that are transitively linked by shared emails or phone numbers.

    Emails are trimmed and lowercased, and phone numbers are reduced to digits. A value shared by
    more than ``max_accounts`` accounts is treated as a checkout placeholder and ignored.
    ``identity_id`` is the group's lowest account id and ``accounts`` is its size.
    """
    accounts = materialize(
        current_records(customer_records).select(
            "id",
            lower(trim("email")).alias("email"),
            regexp_replace("phone", "[^0-9]+", "").alias("phone"),
        )
    )
    contacts = accounts.unpivot("id", ["email", "phone"], "kind", "value").filter(
        "value != ''"
    )
    shared_contacts = (
        contacts.groupBy("kind", "value")
        .agg(count("*").alias("holders"), F.min("id").alias("first_holder"))
        .filter(col("holders").between(2, max_accounts))
    )
    edges = lookup_join(contacts, shared_contacts, ["kind", "value"]).filter(
        "id != first_holder"
    )
    components = connected_components(edges.select("first_holder", "id").toDF("a", "b"))

    identities = components.groupBy("component").agg(
        F.min("node").alias("identity_id"), count("*").alias("accounts")
    )
    linked_accounts = lookup_join(
        components, identities, ["component"]
    ).withColumnRenamed("node", "id")
    return accounts.join(linked_accounts, "id", "left").select(
        "id",
        coalesce("identity_id", "id").alias("identity_id"),
        coalesce("accounts", lit(1)).alias("accounts"),
    )
