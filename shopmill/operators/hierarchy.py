"""Traverse parent-child hierarchies of any depth in O(log depth) iterations.

``nodes`` has one row per ``node`` with its ``parent``. A node whose parent is null or unknown is a
root. Parent links may contain cycles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_min,
    array_union,
    col,
    element_at,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    posexplode,
    reverse,
    struct,
    when,
)

from shopmill.operators.ordered import ordered_window, preceding_count
from shopmill.operators.skew import lookup_join
from shopmill.sources.workspace import materialize


def resolve_lineages(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``lineage``: itself and its distinct ancestors, nearest first.

    ``rooted`` is true if the lineage ends at a root, and false if it reaches a cycle. Uses pointer
    jumping: each iteration appends the lineage of the next ancestor, doubling the length. Finished
    lineages are used only for lookups in later iterations.
    """
    parent_lookup = nodes.select(col("node").alias("parent"), col("node").alias("next"))
    state = materialize(
        lookup_join(nodes, parent_lookup, ["parent"], "left").select(
            "node",
            array("node").alias("lineage"),
            "next",
            isnull("next").alias("rooted"),
        )
    )
    finished = state.filter(isnull("next"))
    unfinished = state.filter(isnotnull("next"))
    while not unfinished.isEmpty():
        extended = materialize(
            _extend_lineages(unfinished, finished.unionByName(unfinished))
        )
        finished = finished.unionByName(extended.filter(isnull("next")))
        unfinished = extended.filter(isnotnull("next"))
    return finished.drop("next")


def distinct_rollup(
    memberships: DataFrame, tree: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """For each ``node``, sum the ``measures`` of the distinct members in its subtree.

    ``memberships`` has one row per ``member`` and ``node``, with the member's measures; ``tree`` is
    the result of ``resolve_lineages``. Nodes with no members in their subtree are omitted.

    Members are not exploded to their ancestors. In depth-first order, each of a member's nodes
    overlaps the earlier ones exactly from its lowest common ancestor (LCA) with the previous node
    upwards. The member is therefore added at its nodes and subtracted at those LCAs, and only the
    per-node sums are propagated. Member rows carry a depth-first index instead of a lineage, and
    the LCA is computed once per distinct pair of nodes.
    """
    # A lineage ends at a root or in a cycle; the lowest id reachable from there is the tree id.
    tree_ids = tree.select(
        col("node").alias("top"), array_min("lineage").alias("tree_id")
    )
    with_tree_id = lookup_join(
        tree.withColumn("top", element_at("lineage", -1)), tree_ids, ["top"]
    )
    paths = with_tree_id.select("node", "tree_id", reverse("lineage").alias("path"))
    dfs_order = ordered_window(paths, [], ["path"], {"number": preceding_count()}).drop(
        "path"
    )
    indexed_members = lookup_join(memberships, materialize(dfs_order), ["node"])

    previous_node = lag("node").over(
        Window.partitionBy("member", "tree_id").orderBy("number")
    )
    pairs = indexed_members.withColumn("previous", previous_node).groupBy(
        "node", "previous"
    )
    pairs = distinct_pairs = materialize(
        pairs.agg(*(F.sum(name).alias(name) for name in measures))
    )
    for node_col in ("node", "previous"):
        ancestors = tree.select("node", "lineage").toDF(node_col, f"above_{node_col}")
        pairs = lookup_join(pairs, ancestors, [node_col], "left", probe=distinct_pairs)
    lca = get(array_intersect("above_node", "above_previous"), 0)
    deltas = pairs.select(
        posexplode(array("node", lca)).alias("side", "node"), *measures
    )
    sign = when(col("side") == 0, 1).otherwise(-1)
    node_sums = deltas.groupBy("node").agg(
        *(F.sum(sign * col(m)).alias(m) for m in measures)
    )

    propagated = node_sums.join(tree, "node").select(
        explode("lineage").alias("node"), *measures
    )
    return propagated.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def _extend_lineages(unfinished: DataFrame, all_lineages: DataFrame) -> DataFrame:
    ancestors = all_lineages.select(
        col("node").alias("next"), struct("lineage", "next", "rooted").alias("above")
    )
    lineage = array_union("lineage", "above.lineage")
    has_cycle = array_contains(lineage, col("above.next"))
    return lookup_join(unfinished, ancestors, ["next"]).select(
        "node",
        lineage.alias("lineage"),
        when(~has_cycle, col("above.next")).alias("next"),
        "above.rooted",
    )
