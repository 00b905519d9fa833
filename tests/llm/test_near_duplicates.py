import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopmill.llm import near_duplicates
from shopmill.llm.linking import propagate_min_ids
from shopmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from shopmill.llm.shingles import Shingling
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_from_rows,
    make_documents,
    apply_random_edits,
    random_words,
)
from tests.support import make_df, collect_sorted_rows


def brute_force_duplicate_groups(texts, shingle_size):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    groups = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if groups[i] != groups[j] and a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, group == i) for i, group in enumerate(groups)
    ]


@pytest.mark.parametrize("size", [2, 5])
def test_matches_brute_force_on_clusters_chains_and_edge_cases(spark, size):
    rng, texts = random.Random(size), []
    for length in (12, 60, 127, 130, 400):
        base = random_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(length // 12 + 1))
            for _ in range(15)
        ]
        texts += [base[: length * 8 // 10], base[: length * 9 // 10]]
    chain = random_words(rng, 500)
    long_doc = random_words(rng, 40_000)
    texts += [chain[start : start + 100] for start in range(0, 400, 8)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
        long_doc[:20_000] + random_words(rng, 20_000),
    ]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "É", "é", "a b", "b a"]
    )
    rng.shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicates(make_documents(spark, texts), size)
    ) == brute_force_duplicate_groups(texts, size)


def test_oversized_nodes_are_split_without_losing_matches(spark, monkeypatch):
    trees_for_recall_spy = Mock(wraps=near_duplicates.trees_for_recall)
    monkeypatch.setattr(near_duplicates, "trees_for_recall", trees_for_recall_spy)
    rng = random.Random(0)
    base = random_words(rng, 100)
    texts = [
        " ".join(apply_random_edits(rng, base, rng.choice([3, 3, 4, 5, 6])))
        for _ in range(160)
    ]
    result = find_near_duplicates(make_documents(spark, texts), 2, leaf_size=24)
    assert collect_sorted_rows(result) == brute_force_duplicate_groups(texts, 2)
    assert trees_for_recall_spy.call_count > 1


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    rng, texts = random.Random(1), []
    for prefix_length in [81, 80] * 250:
        words = random_words(rng, 101)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    duplicates_df = find_near_duplicates(make_documents(spark, texts), 2).filter(
        "NOT kept"
    )
    assert sorted(row.doc_id for row in duplicates_df.collect()) == list(
        range(1, 1000, 4)
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, as_if_large, monkeypatch):
    pair_counts = []
    original_pairs_passing = near_duplicates._pairs_passing

    def pairs_passing_spy(pairs, *args, **kwargs):
        pair_counts.append(pairs.count())
        return original_pairs_passing(pairs, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_pairs_passing", pairs_passing_spy)
    rng = random.Random(2)
    base = random_words(rng, 150)
    texts = [" ".join(apply_random_edits(rng, base, i % 3)) for i in range(1500)]
    assert (
        find_near_duplicates(make_documents(spark, texts), 2).filter("kept").count()
        == 1
    )
    assert sum(pair_counts) < 5 * len(texts)


@given(*[st.lists(st.integers(0, 25), min_size=1, max_size=80)] * 2)
def test_bitmap_filter_has_no_false_negatives(first, second):
    shingling = Shingling(1, Fraction(1, 2))
    texts = [" ".join(map(str, words)).encode() for words in (first, second)]
    sketches = [part for text in texts for part in shingling.sketch(text)[::3]]
    assert near_duplicates._passes_bitmap_filter(
        *sketches, shingling
    ) or not shingling.are_alike(*texts)


def test_min_id_propagates_through_long_chains(spark, as_if_large):
    shuffled_ids = random.Random(3).sample(range(1000, 1200), 200)
    edges = [
        (max(p), min(p)) for ids in (range(200), shuffled_ids) for p in pairwise(ids)
    ]
    expected = [(i, i - i % 1000) for i in [*range(1, 200), *range(1001, 1200)]]
    assert (
        collect_sorted_rows(
            propagate_min_ids(make_df(spark, "high long, low long", edges))
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_all_null_id_rows(spark):
    expected_rows = [
        (1, "a b c", "en"),
        (3, None),
        (4, None),
        (None, "a b c"),
        (None, "a b c"),
    ]
    docs_df = make_documents_from_rows(
        spark, [*expected_rows, (1, "a b c", "en"), (2, "A  b c")]
    )
    expected_df = make_documents_from_rows(spark, expected_rows)
    result = drop_near_duplicates(docs_df)
    assert result.columns == docs_df.columns
    assert Counter(result.collect()) == Counter(expected_df.collect())


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
