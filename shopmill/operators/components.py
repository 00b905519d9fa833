"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the lowest hash. The graph shrinks by a constant
factor regardless of topology, so even a long chain takes O(log n) progressively cheaper iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shopmill.operators.skew import lookup_join
from shopmill.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` of the undirected edges ``(a, b)``.

    A component is labelled with one of its nodes; the choice is arbitrary but deterministic.
    """
    edges = materialize(edges.select("a", "b"))
    contractions = []
    while not contractions or not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        edges = materialize(_contract_edges(edges, representatives))
        contractions.append(representatives)

    labels = contractions.pop().withColumnRenamed("leader", "component")
    for representatives in reversed(contractions):
        representative_labels = labels.withColumnRenamed("node", "leader")
        labels = lookup_join(
            representatives, representative_labels, ["leader"], "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("leader"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "hash").alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("a", "b"):
        relabelled = lookup_join(
            relabelled,
            representatives.toDF(endpoint, f"leader_{endpoint}"),
            [endpoint],
            probe=edges,
        )
    endpoints = ("leader_a", "leader_b")
    cross_edges = relabelled.filter(col("leader_a") != col("leader_b"))
    return cross_edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()
