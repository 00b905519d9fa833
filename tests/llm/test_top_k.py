import random

import pytest

from shopmill.llm.queries import nearest_embeddings
from shopmill.llm.top_k import top_k_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    make_df,
    physical_plan,
    collect_sorted_rows,
    settings,
)


def make_vectors(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_top_k(queries, rows, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in rows if i != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, i, -score) for rank, (score, i) in top_k]
    return sorted(results)


@pytest.mark.parametrize("lists", [1, 2, 5])
def test_matches_brute_force_across_blocks_with_ties_and_skew(spark, lists):
    rng = random.Random(lists)
    rows = [
        (i, [rng.randint(-3, 3) for _ in range(7)] if i % 3 else [2] * 7)
        for i in range(300)
    ]
    result = top_k_inner_products(
        make_vectors(spark, rows[:90]),
        make_vectors(spark, rows),
        k=6,
        lists=lists,
        block_rows=40,
    )
    assert collect_sorted_rows(result) == brute_force_top_k(rows[:90], rows, 6)
    assert "Cartesian" not in physical_plan(
        result
    ) and "NestedLoop" not in physical_plan(result)


def test_cutoff_preserves_top_k_when_all_scores_are_negative(spark):
    rng = random.Random(0)
    rows = [(i, [rng.randint(1, 9) for _ in range(5)]) for i in range(80)]
    queries = [(-1, [-1, -2, -3, -1, -1])]
    result = top_k_inner_products(
        make_vectors(spark, queries), make_vectors(spark, rows), k=4, lists=3
    )
    assert collect_sorted_rows(result) == brute_force_top_k(queries, rows, 4)


@pytest.mark.parametrize("few", [True, False])
def test_cutoffs_are_broadcast_only_below_size_threshold(spark, few):
    rows = [(i, [i % 5 - 2, i % 7 - 3]) for i in range(40)]
    with settings(spark, {} if few else LARGE_DATA_SETTINGS):
        result = top_k_inner_products(
            make_vectors(spark, rows[:8]), make_vectors(spark, rows), k=3
        )
        assert ("BroadcastHashJoin" in physical_plan(result)) == few
        assert collect_sorted_rows(result) == brute_force_top_k(rows[:8], rows, 3)


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [2**30 + 1, 3]), (2, [2**30 + 3]), (3, []), (4, [1, -1, 5])]
    df = make_vectors(
        spark, [*valid_rows, valid_rows[0], (None, [9, 9]), (5, None), (6, [1, None])]
    )
    result = top_k_inner_products(df, df, block_rows=2)
    assert collect_sorted_rows(result) == brute_force_top_k(valid_rows, valid_rows, 20)


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = make_vectors(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors(spark, [])
    assert top_k_inner_products(vectors_df, empty_df).isEmpty()
    assert top_k_inner_products(empty_df, vectors_df).isEmpty()


def test_query_rounds_down_and_skips_non_finite_vectors(spark, tmp_path):
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.5]), (20, [float("nan"), 1.0]), (4, None)]
    rows += [(2, [float("-inf"), 1.0]), (3, [None, 1.0])]
    embeddings_df = make_df(spark, "vec_id long, embedding array<float>", rows)
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_rows(nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 64 * 32 - 32)
    ]
