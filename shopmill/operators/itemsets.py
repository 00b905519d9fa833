"""Exact frequent itemset mining over baskets.

``basket_items`` has one row per distinct ``basket`` and ``item`` and should be materialized, since
it is read several times. Every basket is counted in full, but a large one is never collected into
a single row or task.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_size,
    array_union,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from shopmill.operators.skew import lookup_join, repartition_by_keys
from shopmill.sources.workspace import materialize

# Baskets up to this size generate pairs without a join, at fewer than 16 pairs per item.
SMALL_BASKET = 32

# Target items per block. One task compares a large basket's items against one block.
_BLOCK_SIZE = 256

# Columns for the 64-bit words of the bitmap that an item's baskets are hashed into.
_BITMAP_WORDS = [f"bits{word}" for word in range(8)]


def frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the item pairs ``a < b`` that occur in at least ``min_support`` baskets.

    ``baskets`` is the pair's support count; ``baskets_a`` and ``baskets_b`` are those of each item.

    Large baskets go through a prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item's
    ``min_support - 1`` largest baskets are excluded from candidate generation. The smallest basket
    that a frequent pair shares is excluded for neither item, so the pair is still found, and the
    excluded baskets are only checked against candidates generated elsewhere. In a large basket,
    only items that are frequent among the large baskets alone are therefore compared, and they are
    only paired if their basket bitmaps overlap enough to reach the minimum support.
    """
    support = basket_items.groupBy("item").agg(
        count("*").alias("support"), *_basket_bitmap()
    )
    support = materialize(support.filter(col("support") >= min_support))
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_sizes = materialize(sizes.filter(col("size") > SMALL_BASKET))

    frequent = lookup_join(basket_items, support.select("item"), ["item"], "left_semi")
    small = lookup_join(
        frequent, large_sizes, ["basket"], "left_anti", probe=basket_items
    )
    small_pairs = _small_basket_pairs(small)
    if large_sizes.isEmpty():
        counts = _count_pairs(small_pairs)
    else:
        large = materialize(
            lookup_join(frequent, large_sizes, ["basket"], probe=basket_items)
        )
        counts = _count_pairs_with_large_baskets(
            small_pairs, large, support, basket_items, min_support
        )

    pairs = base_pairs = materialize(counts.filter(col("baskets") >= min_support))
    for side in ("a", "b"):
        item_support = support.select("item", "support").toDF(side, f"baskets_{side}")
        pairs = lookup_join(pairs, item_support, [side], probe=base_pairs)
    return pairs.select("a", "b", "baskets", "baskets_a", "baskets_b")


def frequent_sets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return itemsets of two or more sorted ``items`` in at least ``min_support`` ``baskets``.

    Itemsets grow by one item per pass, and only by items that form a frequent pair with their last
    one. Items are ordered by ascending support, so the most frequent have the fewest candidate
    extensions. For a small basket, only the items it contains are considered.
    """
    a_is_rarer = col("baskets_a") <= col("baskets_b")
    rare_first = when(a_is_rarer, array("a", "b")).otherwise(array("b", "a"))
    pairs = frequent_pairs(basket_items, min_support).select(
        rare_first.alias("items"), "baskets"
    )
    itemsets = level = pairs = materialize(pairs)
    edges = pairs.select(col("items")[0].alias("last"), col("items")[1].alias("item"))

    paired_items = pairs.select(explode("items").alias("item")).distinct()
    basket_items = materialize(
        lookup_join(basket_items, paired_items, ["item"], "left_semi")
    )
    sizes = basket_items.groupBy("basket").count()
    large_sizes = materialize(sizes.filter(col("count") > SMALL_BASKET))
    large = lookup_join(basket_items, large_sizes, ["basket"], "left_semi")
    small = lookup_join(basket_items, large_sizes, ["basket"], "left_anti").groupBy(
        "basket"
    )
    singletons = (
        small.agg(collect_list("item").alias("contents"))
        .withColumn("item", explode("contents"))
        .unionByName(large, allowMissingColumns=True)
        .select("basket", array("item").alias("items"), _contents_without_item())
    )
    extend = partial(_extend_itemsets, large=None if large_sizes.isEmpty() else large)

    occurrences = extend(
        materialize(singletons), edges.select(array("last").alias("items"), "item")
    )
    while not level.isEmpty():
        occurrences = extend(occurrences, _candidate_extensions(level, edges))
        counts = occurrences.groupBy("items").agg(count("*").alias("baskets"))
        level = materialize(counts.filter(col("baskets") >= min_support))
        itemsets = itemsets.unionByName(level)
    return itemsets.withColumn("items", sort_array("items"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("baskets"))


def _small_basket_pairs(small: DataFrame) -> DataFrame:
    baskets = small.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", posexplode("items").alias("index", "a"))
    later_items = F.slice("items", col("index") + 2, SMALL_BASKET)
    return exploded.select("a", explode(later_items).alias("b"))


def _basket_bitmap() -> list[Column]:
    """Build the aggregate expressions that set one bitmap bit per basket."""
    bit_index = pmod(F.hash("basket"), lit(64 * len(_BITMAP_WORDS)))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    return [
        bit_or(when(shiftright(bit_index, 6) == word, bit_mask).otherwise(0)).alias(
            name
        )
        for word, name in enumerate(_BITMAP_WORDS)
    ]


def _bitmaps(support: DataFrame, side: str) -> DataFrame:
    """Return each item's bitmap and hash collision count (support minus the bits set)."""
    collisions = col("support") - sum(map(bit_count, _BITMAP_WORDS))
    names = (f"{name}_{side}" for name in ("hidden", *_BITMAP_WORDS))
    return support.select("item", collisions, *_BITMAP_WORDS).toDF(side, *names)


def _shared_baskets_upper_bound() -> Column:
    """Compute an upper bound on the support of the pair ``a``, ``b`` from their bitmaps."""
    shared_bits = sum(expr(f"bit_count({name}_a & {name}_b)") for name in _BITMAP_WORDS)
    return shared_bits + least("hidden_a", "hidden_b")


def _count_pairs_with_large_baskets(
    small_pairs: DataFrame,
    large: DataFrame,
    support: DataFrame,
    basket_items: DataFrame,
    min_support: int,
) -> DataFrame:
    """Count every potentially frequent pair across ``small_pairs`` and the large baskets."""
    # Spark applies a rank limit within each task before the shuffle, so common items cause no skew.
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked = large.withColumn("rank", row_number().over(largest_first))
    excluded = ranked.filter(col("rank") < min_support).select("basket", "item")

    remaining = materialize(large.join(excluded, ["basket", "item"], "left_anti"))
    counts = _count_pairs(
        small_pairs.union(_blockwise_pairs(remaining, support, min_support))
    )

    excluded_by_item = excluded.groupBy("item").agg(
        collect_list("basket").alias("aside")
    )
    for side in ("a", "b"):
        lookup = _bitmaps(support, side).join(
            excluded_by_item.toDF(side, f"aside_{side}"), side
        )
        counts = lookup_join(
            counts, lookup, [side], "left", probe=basket_items.select("item").toDF(side)
        )
    unchecked = array_union("aside_a", "aside_b")
    partial_count = col("baskets")
    upper_bound = least(
        partial_count + zeroifnull(array_size(unchecked)), _shared_baskets_upper_bound()
    )
    counts = counts.filter(upper_bound >= min_support).select(
        "a", "b", partial_count, unchecked.alias("unasked")
    )
    counts = materialize(counts)

    matched = candidates = counts.select("a", "b", explode("unasked").alias("basket"))
    for side in ("a", "b"):
        item_baskets = large.select("basket", col("item").alias(side))
        matched = lookup_join(
            matched, item_baskets, ["basket", side], "left_semi", probe=candidates
        )
    combined_counts = counts.drop("unasked").union(matched.select("a", "b", lit(1)))
    return combined_counts.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))


def _blockwise_pairs(
    remaining: DataFrame, support: DataFrame, min_support: int
) -> DataFrame:
    """Generate candidate pairs from prefix-filtered large baskets, one block of items per task."""
    num_blocks = ceil(col("size") / _BLOCK_SIZE)
    join_keys = ["basket", "block"]

    def partition_by_block(side: str, block_id: Column) -> DataFrame:
        items = remaining.withColumnRenamed("item", side)
        with_bitmaps = lookup_join(items, _bitmaps(support, side), [side])
        return repartition_by_keys(
            with_bitmaps.withColumn("block", block_id).drop("size"), join_keys
        )

    left = partition_by_block("a", explode(sequence(lit(0), num_blocks - 1)))
    right = partition_by_block("b", pmod(xxhash64("b"), num_blocks))
    is_candidate = (col("a") < col("b")) & (
        _shared_baskets_upper_bound() >= min_support
    )
    return left.join(right, join_keys).filter(is_candidate).select("a", "b")


def _candidate_extensions(level: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each itemset's candidate items: those that keep it frequent in place of its last."""
    itemsets = level.select("items", element_at("items", -1).alias("last"))
    extensions = lookup_join(itemsets, edges, ["last"])
    sibling = array_append(array_remove("items", col("last")), col("item"))
    siblings = level.select(col("items").alias("sibling"))
    candidates = extensions.withColumn("sibling", sibling).join(
        siblings, "sibling", "left_semi"
    )
    return candidates.select("items", "item")


def _extend_itemsets(
    occurrences: DataFrame, steps: DataFrame, large: DataFrame | None
) -> DataFrame:
    """Extend each itemset occurrence by each candidate item in ``steps`` that its basket contains.

    An occurrence in a small basket lists the basket's other items in ``contents``. The items of
    large baskets are looked up in ``large``.
    """
    small_candidates = occurrences.withColumn("item", explode("contents"))
    matched = lookup_join(small_candidates, steps, ["items", "item"], "left_semi")
    if large is not None:
        large_candidates = lookup_join(
            occurrences.filter("contents IS NULL"), steps, ["items"]
        )
        matched = matched.unionByName(
            large_candidates.join(large, ["basket", "item"], "left_semi")
        )
    extended_items = array_append("items", col("item")).alias("items")
    return materialize(
        matched.select("basket", extended_items, _contents_without_item())
    )


def _contents_without_item() -> Column:
    return array_remove("contents", col("item")).alias("contents")
