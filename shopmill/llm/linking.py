"""Connected components of linked documents, each labelled with its minimum id."""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from shopmill.llm.tasks import map_rows
from shopmill.operators.skew import lookup_join
from shopmill.sources.workspace import materialize

_EDGES_PER_BATCH = 200_000


def propagate_min_ids(links: DataFrame) -> DataFrame:
    """Rewrite edges (``high`` > ``low``) until each id points to the minimum id of its component.

    In each iteration, every task first applies path compression to its own edges. Then each id's
    lowest edge is redirected to its grandparent, and its other edges move to the parents of their
    endpoints (Liu and Tarjan, SOSA 2019). The edge count never grows, and path lengths at least halve.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    while True:
        distinct_links = links.select(high, low).filter(high != low).distinct()
        links = materialize(
            map_rows(distinct_links, _compress_paths, "high long, low long", 8192)
        )
        parents = links.groupBy("high").agg(
            F.min("low").alias("parent"), count("*").alias("n")
        )
        grandparents = parents.drop("n").toDF("low", "above")
        with_parents = lookup_join(links, parents, ["high"])
        with_parents = lookup_join(
            with_parents, grandparents, ["low"], "left", probe=links
        )
        if not with_parents.filter("n > 1 OR above IS NOT NULL").count():
            return links
        low_parent = coalesce("above", low)
        links = with_parents.select(
            when(low == parent, high)
            .otherwise(greatest(parent, low_parent))
            .alias("high"),
            least(parent, low_parent).alias("low"),
        )


def _compress_paths(links: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Run union-find on bounded batches of edges and yield (node, root) pairs."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node)) is not None:
            parents[node] = node = parents.get(parent, parent)
        return node

    for batch in batched(links, _EDGES_PER_BATCH):
        parents.clear()
        for edge in batch:
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
        yield from [(node, find_root(node)) for node in parents]
