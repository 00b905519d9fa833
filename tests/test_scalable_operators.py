"""Compare the operators for skewed keys and deep graphs with naive reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shopmill.operators import itemsets, ordered
from shopmill.operators.components import connected_components
from shopmill.operators.hierarchy import distinct_rollup, resolve_lineages
from shopmill.operators.latest import latest_per_key
from shopmill.operators.skew import (
    find_hot_keys,
    lookup_join,
    bloom_prefilter,
    coalesce_if_small,
)
from shopmill.sources.workspace import materialize
from tests.support import (
    make_df,
    physical_plan,
    collect_sorted_rows,
    settings,
    collect_stage_metrics,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 7 and a sixth have a null key."""
    rng = Random(0)
    keys = [7] * 300 + [None] * 100 + [rng.randrange(8, 68) for _ in range(200)]
    rows = [(key, n, rng.choice([None, None, n])) for n, key in enumerate(keys)]
    return make_df(spark, "key bigint, n int, value int", rows)


def test_latest_per_key_keeps_entire_row_and_orders_nulls_first(spark):
    rows = [
        (1, 5, 1, "old"),
        (1, 5, 2, None),
        (1, None, 9, "undated"),
        (None, None, 1, "only"),
    ]
    versions_df = make_df(spark, "id int, time int, number int, name string", rows)
    latest_df = latest_per_key(versions_df, ["id"], ["time", "number"])
    assert collect_sorted_rows(latest_df) == [(None, None, 1, "only"), (1, 5, 2, None)]


def test_find_hot_keys_returns_only_skewed_keys(skewed, as_if_large):
    assert sorted(find_hot_keys(skewed, ["key"]).values()) == [3, 8]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = make_df(
        spark, "key int, label string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_with_condition_matches_unsalted_join(
    spark, skewed, as_if_large, how
):
    lookup_df = make_df(
        spark, "key int, below int", [(7, 50), (7, 90), (8, 0), (None, 600)]
    )
    condition = col("n") < col("below")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, condition=condition)
    expected_df = skewed.join(
        lookup_df, [skewed.key == lookup_df.key, condition], how
    ).drop(lookup_df.key)
    assert "_salt" in physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)


@pytest.fixture
def keyed_by_struct(spark, skewed):
    """Return fact and lookup DataFrames whose struct key has a field nullable only in the lookup."""
    facts_df = skewed.withColumn(
        "key", struct(lit(True).alias("flag"), col("key").alias("id"))
    )
    keys = [(True, 7), (True, None), (True, 8), (None, 7), None]
    ddl = "key struct<flag: boolean, id: bigint>, label int"
    return facts_df, make_df(
        spark, ddl, [(key, label) for label, key in enumerate(keys)]
    )


def test_salted_join_supports_struct_keys_with_different_nullability(
    keyed_by_struct, as_if_large
):
    facts_df, lookup_df = keyed_by_struct
    joined_df = lookup_join(facts_df, lookup_df, ["key"])
    assert "_salt" in physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key")
    )


def test_bloom_prefilter_supports_struct_keys_with_different_nullability(
    keyed_by_struct,
):
    facts_df, lookup_df = keyed_by_struct
    assert collect_sorted_rows(
        bloom_prefilter(facts_df, lookup_df, ["key"])
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", "semi"))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(
            skewed, make_df(spark, "key bigint", [(7,)]), ["key"], "left"
        )
        partition_sizes = Counter(
            collect_sorted_rows(joined_df.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 600 / 5


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    plan = physical_plan(
        lookup_join(skewed, make_df(spark, "key bigint", [(7,)]), ["key"])
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ordered_window_matches_builtin_window(spark, skewed, as_if_large, keys):
    outputs = {
        "position": ordered.preceding_count(),
        "total": ordered.preceding_sum(col("value")),
        "last": ordered.preceding_non_null(when(col("n") % 250 == 1, col("n"))),
        "next": ordered.next_value(col("n")),
    }
    window = Window.partitionBy(*keys).orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        row_number().over(window) - 1,
        zeroifnull(F.sum("value").over(preceding_window)),
        last(outputs["last"].value, ignorenulls=True).over(preceding_window),
        lead("n").over(window),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert collect_sorted_rows(
            ordered.ordered_window(skewed, keys, ["n"], outputs)
        ) == collect_sorted_rows(expected_df)


def test_as_of_join_returns_latest_state_at_or_before_event(spark, as_if_large):
    events = [(1, 1, 9), (2, 1, 10), (3, 1, 19), (4, 1, 20), (5, 2, 30), (6, None, 30)]
    states = [(1, 10, "first"), (1, 20, None), (None, 0, "of nobody")]
    joined_df = ordered.as_of_join(
        make_df(spark, "event int, key int, time int", events),
        make_df(spark, "key int, time int, state string", states),
        key="key",
        time="time",
        event_id="event",
    )
    assert [row[-1] for row in collect_sorted_rows(joined_df)] == [
        None,
        "first",
        "first",
        None,
        None,
        None,
    ]


def trace_lineage(parents: dict, node: int) -> tuple[list[int], bool]:
    lineage = []
    while node in parents and node not in lineage:
        lineage.append(node)
        node = parents[node]
    return lineage, node not in parents


def test_resolve_lineages_handles_deep_chains_and_cycles(spark):
    parents = {n: n - 1 for n in range(70)}
    parents |= {
        100: 100,
        101: 100,
        200: None,
        300: 301,
        301: 302,
        302: 300,
        303: 302,
        304: 303,
    }
    lineages_df = resolve_lineages(
        make_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert collect_sorted_rows(lineages_df) == [
        (node, *trace_lineage(parents, node)) for node in parents
    ]


def test_rollup_counts_each_member_once_in_trees_and_interleaved_cycles(spark):
    rng = Random(0)
    parents = {n: (n + 3) % 12 for n in range(12)} | {12: None, 13: 999}
    parents |= {n: rng.randrange(n) for n in range(14, 80)}
    nodes_by_member = {
        member: rng.sample(range(80), rng.randint(1, 9)) for member in range(150)
    }
    expected = Counter()
    for member, nodes in nodes_by_member.items():
        expected.update(
            {
                ancestor: member
                for node in nodes
                for ancestor in trace_lineage(parents, node)[0]
            }
        )

    rows = [
        (member, node, member)
        for member, nodes in nodes_by_member.items()
        for node in nodes
    ]
    memberships_df = make_df(spark, "member int, node bigint, weight bigint", rows)
    lineages_df = resolve_lineages(
        make_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert (
        dict(
            collect_sorted_rows(
                distinct_rollup(memberships_df, lineages_df, ["weight"])
            )
        )
        == expected
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [*pairwise(chain), *((1000, n) for n in range(1001, 1100)), (-1, -1)]
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert collect_sorted_rows(summary_df.drop("component")) == [
        (-1, -1, 1),
        (0, 299, 300),
        (1000, 1099, 100),
    ]


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return materialize(make_df(spark, "basket bigint, item bigint", rows))


def count_subsets(baskets, size: int, min_baskets: int) -> dict[tuple, int]:
    counts = Counter(
        subset for items in baskets for subset in combinations(sorted(items), size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_does_not_truncate_large_baskets(spark, min_baskets):
    rng = Random(0)
    sizes = [300, 280, 90, 40, 40, 33, 32] + [rng.randint(1, 12) for _ in range(300)]
    baskets = [rng.sample(range(400), size) for size in sizes]
    pairs_df = itemsets.frequent_pairs(make_basket_items(spark, baskets), min_baskets)
    pair_counts = {(a, b): count for a, b, count, _, _ in collect_sorted_rows(pairs_df)}
    assert pair_counts == count_subsets(baskets, 2, min_baskets)


def test_frequent_pairs_avoids_pair_explosion_for_very_large_baskets(spark):
    """Enumerating every pair in the two large baskets would produce ten billion rows."""
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    basket_col = explode(array(lit(-1), lit(-2), floor(col("item") / 2)))
    pairs_df = itemsets.frequent_pairs(
        materialize(items_df.withColumn("basket", basket_col)), 3
    )
    assert collect_sorted_rows(pairs_df.groupBy(expr("b - a"), "baskets").count()) == [
        (1, 3, 50_000)
    ]


@pytest.mark.parametrize("small_basket", [32, 4])
def test_frequent_sets_finds_itemsets_of_every_size(spark, monkeypatch, small_basket):
    monkeypatch.setattr(itemsets, "SMALL_BASKET", small_basket)
    rng = Random(0)
    baskets = [rng.sample(range(14), rng.randint(1, 7)) for _ in range(150)]
    baskets += [[1, 3, 5, 7, 9, 11]] * 4
    itemsets_df = itemsets.frequent_sets(make_basket_items(spark, baskets), 4)
    expected = {
        k: n for size in range(2, 8) for k, n in count_subsets(baskets, size, 4).items()
    }
    assert sorted(
        (tuple(items), n) for items, n in collect_sorted_rows(itemsets_df)
    ) == sorted(expected.items())


def test_infrequent_pairs_in_large_baskets_are_pruned_before_shuffle_or_write(spark):
    rng = Random(0)
    baskets = [rng.sample(range(5000), 400) for _ in range(40)]
    basket_items_df = make_basket_items(spark, baskets)
    pair_rows = []
    metrics = collect_stage_metrics(
        spark,
        lambda: pair_rows.extend(
            collect_sorted_rows(itemsets.frequent_pairs(basket_items_df, 3))
        ),
    )
    assert {(a, b): count for a, b, count, _, _ in pair_rows} == count_subsets(
        baskets, 2, 3
    )
    assert max(metrics["shuffled"], metrics["written"]) < 4 * (
        len(pair_rows) + basket_items_df.count()
    )


def test_frequent_sets_limits_shuffle_by_generating_candidates_per_basket(spark):
    rng = Random(0)
    basket_items_df = make_basket_items(
        spark, [rng.sample(range(80), 3) for _ in range(6000)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        metrics = collect_stage_metrics(
            spark, lambda: itemsets.frequent_sets(basket_items_df, 3).count()
        )
    assert metrics["shuffled"] < 25 * basket_items_df.count()


def test_find_hot_keys_caches_result_per_table(spark, skewed, as_if_large):
    materialized_df = materialize(skewed)
    assert collect_stage_metrics(
        spark, lambda: find_hot_keys(materialized_df, ["key"])
    )["read"]
    assert not collect_stage_metrics(
        spark, lambda: find_hot_keys(materialized_df.drop("n"), ["key"])
    )["read"]


def test_coalesce_if_small_avoids_shuffle_when_grouping_small_table(spark):
    counts_df = (
        coalesce_if_small(spark.range(1000, numPartitions=4))
        .groupBy(col("id") % 7)
        .count()
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_coalesce_if_small_preserves_partitions_of_large_table(spark):
    assert (
        coalesce_if_small(spark.range(10**9, numPartitions=4)).rdd.getNumPartitions()
        == 4
    )
