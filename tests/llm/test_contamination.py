import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmill.llm.contamination import (
    TilingConfig,
    drop_contaminated,
    find_benchmark_leaks,
    find_greedy_tiles,
)
from shopmill.llm.hashing import mix_bits
from shopmill.llm.queries import benchmark_leaks
from shopmill.sources.tables import read_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_rows,
    make_documents,
    random_words,
)
from tests.support import make_df

BENCHMARK_SCHEMA = "item_id long, text string"

parametrize_join_strategies = pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(max_broadcast_bytes=-1)],
    ids=["broadcast", "join"],
)


def brute_force_tiles(document, item, min_tile):
    document = list(document)
    item = list(item)
    tiles = []
    for length in range(len(item), min_tile - 1, -1):
        for i in range(len(item) - length + 1):
            for d in range(len(document) - length + 1):
                if item[i : i + length] == document[d : d + length]:
                    item[i : i + length], document[d : d + length] = [-1] * length, [
                        -2
                    ] * length
                    tiles.append((d, i, length))
    return tiles


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_tiles_match_brute_force(document, item, min_tile):
    hashed = (mix_bits(np.array(words, np.uint64)) for words in (document, item))
    assert find_greedy_tiles(*hashed, min_tile) == brute_force_tiles(
        document, item, min_tile
    )


@parametrize_join_strategies
def test_finds_reordered_and_reformatted_items_but_not_fragments(spark, tiling):
    rng = random.Random(0)
    item = random_words(rng, 40)
    null_id_item = random_words(rng, 10)
    texts = [
        random_words(rng, 20_000) + item + null_id_item,
        item[30:]
        + random_words(rng, 9)
        + item[:12]
        + random_words(rng, 3)
        + item[12:30],
        [f"“{word.upper()}”,\n" for word in item],
        item[:20],
        item[:19] * 5,
        item[::-1],
    ]
    items = [(7, " ".join(item))] * 2 + [
        (None, " ".join(null_id_item)),
        (8, None),
        (9, ""),
        (10, "one"),
    ]
    docs_df = make_documents(spark, [*map(" ".join, texts), *EDGE_CASE_TEXTS])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)

    actual = collect_by_id(find_benchmark_leaks(docs_df, benchmark_df, tiling))
    leaks = {
        i: [(x["item_id"], x["coverage"]) for x in row["leaks"]]
        for i, row in actual.items()
    }
    expected = {0: [(None, 1.0), (7, 1.0)], 1: [(7, 1.0)], 2: [(7, 1.0)], 3: [(7, 0.5)]}
    assert leaks == {i: expected.get(i, []) for i in collect_by_id(docs_df)}
    tiles = [tuple(tile.values()) for tile in actual[1]["leaks"][0]["tiles"]]
    assert tiles == [(34, 12, 18), (19, 0, 12), (0, 30, 10)]
    clean_rows = {
        i: row for i, row in collect_by_id(docs_df).items() if i not in expected
    }
    assert collect_by_id(drop_contaminated(docs_df, benchmark_df, tiling)) == clean_rows


@parametrize_join_strategies
def test_handles_null_ids_duplicate_rows_and_empty_input(spark, tiling):
    docs_df = make_documents_from_rows(
        spark, [(i, text) for i in (None, 1, 1) for text in ("a b c d", "clean")]
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "a b c d")])
    clean_df = drop_contaminated(docs_df, benchmark_df, tiling)
    assert [row.text for row in clean_df.collect()] == ["clean"] * 3
    assert drop_contaminated(docs_df, benchmark_df.limit(0), tiling).count() == 6
    assert find_benchmark_leaks(docs_df.limit(0), benchmark_df, tiling).isEmpty()


def test_query_flags_only_documents_containing_benchmark_items(spark, data_dir):
    docs_df, benchmark_df = read_tables(spark, data_dir, "documents", "benchmark")
    items = [" ".join(row.text.split()) for row in benchmark_df.collect()]
    normalized_texts = {
        doc.doc_id: " ".join(doc.text.split()) for doc in docs_df.collect()
    }
    expected = {
        i for i, text in normalized_texts.items() if any(item in text for item in items)
    }
    actual = collect_by_id(benchmark_leaks(spark, data_dir))
    assert (
        expected and {i for i, row in actual.items() if row["contaminated"]} == expected
    )
