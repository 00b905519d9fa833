import random
from collections import Counter

import pytest

from shopmill.llm.substrings import _ReferenceBlock, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_rows,
    make_documents,
    apply_random_edits,
    random_words,
)


def brute_force_substrings(rows, size):
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    counts = Counter(
        tuple(w[i : i + size]) for _, w in texts for i in range(len(w) - size + 1)
    )
    results = []
    for doc_id, words in texts:
        starts = [
            i for i in range(len(words)) if counts[tuple(words[i : i + size])] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + size)}
        deduplicated_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), deduplicated_text.decode()))
    return Counter(results)


def assert_matches_brute_force(spark, rows, size, **kwargs):
    result = remove_repeated_passages(
        make_documents_from_rows(spark, rows), size, **kwargs
    )
    assert Counter(
        map(tuple, result.drop("spans").collect())
    ) == brute_force_substrings(rows, size)


@pytest.mark.parametrize(
    ("size", "words", "block"), [(1, 3000, 1000), (7, 3, 1000), (12, 2, 5)]
)
def test_matches_brute_force_with_frequent_random_repeats(spark, size, words, block):
    rng = random.Random(size)
    rows = [
        (i, " ".join(random_words(rng, rng.randrange(80), words))) for i in range(60)
    ]
    assert_matches_brute_force(spark, rows, size, block_segments=block)


def test_handles_skewed_passages_duplicates_and_edge_cases(spark, as_if_large):
    rng = random.Random(0)
    passage = random_words(rng, 50)
    line = random_words(rng, 30)
    base = random_words(rng, 200)
    texts = [
        random_words(rng, 9, 2) + repeated + random_words(rng, 9, 2)
        for repeated in [passage, line] * 40
    ]
    texts += [base] * 20 + [apply_random_edits(rng, base, 4) for _ in range(20)]
    texts += [
        ["a"] * 35,
        ["b"] * 36,
        ["c", "d"] * 3000,
        random_words(rng, 30_000) + base[:35],
    ]
    duplicate = " ".join(random_words(rng, 40))
    rows = list(enumerate([" ".join(words) for words in texts] + EDGE_CASE_TEXTS))
    rows += [
        (None, "\t".join(base)),
        (None, " ".join(random_words(rng, 60))),
        (0, duplicate),
        (0, duplicate),
    ]
    assert_matches_brute_force(spark, rows, 35, block_segments=7)


def test_spans_cover_only_passages_meeting_min_length(spark):
    rng = random.Random(1)
    long = random_words(rng, 35)
    short = random_words(rng, 34)
    texts = [
        random_words(rng, 5) + long + random_words(rng, 5) + short,
        short + random_words(rng, 1) + long,
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_documents(spark, map(" ".join, texts)))
    )
    assert actual[0]["spans"] == [{"start": 5, "end": 40}]
    assert actual[1]["spans"] == [{"start": 35, "end": 70}]


def test_finds_repeat_across_factor_boundary():
    segment = b"a b c d e f "
    block = _ReferenceBlock([segment, b"a b c d ex ", b"c d e x "], min_words=3)
    assert list(block.long_factors(segment)) == [(0, 4), (2, 5)]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
