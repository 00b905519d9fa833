"""Detect benchmark contamination with greedy string tiling, which tolerates reordered passages.

Based on Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
Documents and benchmark items are joined on *seeds*, n-grams of ``min_tile`` words. Pairs that share
enough seeds are tiled by repeatedly marking their longest common run of uncovered words.
"""

import re
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from shopmill.llm.hashing import RollingHash, hash_words
from shopmill.llm.tasks import (
    ROW_KEY,
    repartition_if_small,
    per_row,
    sanitize_text,
    row_key,
)
from shopmill.operators.skew import lookup_join
from shopmill.sources.workspace import materialize

_ASCII_SEPARATOR_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = re.compile(r"[^\x00-\x7f\w]")
_TILING_SCHEMA = "coverage: double, tiles: array<struct<doc_start: int, item_start: int, length: int>>"


@dataclass(frozen=True)
class TilingConfig:
    """An item counts as leaked if tiles of ``min_tile`` or more words cover ``min_coverage`` of it.

    Benchmarks of up to ``max_broadcast_bytes`` are broadcast to avoid shuffling the documents.
    Larger ones are joined to the documents, with the same result.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    max_broadcast_bytes: int = 16 * 2**20

    def seeds(self, word_hashes: np.ndarray) -> np.ndarray:
        return RollingHash(word_hashes).runs(self.min_tile).view(np.int64)

    def may_leak(self, n_shared_seeds, n_item_seeds):
        """Return whether the shared seeds could reach ``min_coverage``. Accepts arrays or columns."""
        return (
            n_shared_seeds * self.min_tile / (n_item_seeds + self.min_tile - 1)
            >= self.min_coverage
        )

    def leak(self, document: np.ndarray, item: np.ndarray) -> tuple[float, list] | None:
        """Return the coverage and tiles if the item has leaked into the document, otherwise None."""
        tiles = find_greedy_tiles(document, item, self.min_tile)
        coverage = sum(length for *_, length in tiles) / len(item)
        return (coverage, tiles) if coverage >= self.min_coverage else None


def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for every row, including those with null or duplicate ids.

    Each leak holds the benchmark's ``item_id``, the ``coverage`` of its words, and the ``tiles``,
    with zero-based word offsets. Words are case-insensitive runs of letters and digits. Null text is
    treated as empty. Items are deduplicated, and those shorter than ``min_tile`` words never match.
    """
    items = _prepare_benchmark_items(benchmark)
    documents = repartition_if_small(documents)
    if (leaks := _find_leaks_by_broadcast(items, config)) is not None:
        return documents.select("doc_id", leaks.alias("leaks"))
    contaminated = _find_leaks_by_join(documents, items, config)
    joined = documents.select("doc_id", *row_key()).join(contaminated, ROW_KEY, "left")
    return joined.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop rows in which ``find_benchmark_leaks`` finds a leak, leaving the rest unchanged."""
    items = _prepare_benchmark_items(benchmark)
    if (leaks := _find_leaks_by_broadcast(items, config)) is not None:
        return documents.filter(size(leaks) == 0)
    keyed = documents.select(struct("*").alias("row"), *row_key())
    return keyed.join(
        _find_leaks_by_join(documents, items, config), ROW_KEY, "anti"
    ).select("row.*")


def find_greedy_tiles(
    document: np.ndarray, item: np.ndarray, min_tile: int
) -> list[tuple[int, ...]]:
    """Return non-overlapping matches as (document start, item start, length), longest first.

    Ties are broken by the earliest start in the item, then in the document.
    """
    doc_uncovered = _UncoveredWords(document)
    item_uncovered = _UncoveredWords(item)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            item_uncovered.runs(length)[1], doc_uncovered.runs(length)[1]
        ).any()

    tiles = []
    max_length = min(len(document), len(item))
    while n_matching_lengths := bisect_left(
        range(min_tile, max_length + 1), True, key=has_no_match
    ):
        length = min_tile + n_matching_lengths - 1
        doc_starts, doc_hashes = doc_uncovered.runs(length)
        item_starts, item_hashes = item_uncovered.runs(length)
        for match_index in np.flatnonzero(np.isin(item_hashes, doc_hashes)):
            item_start = int(item_starts[match_index])
            ngram = item[item_start : item_start + length]
            if not item_uncovered.has(item_start, ngram):
                continue
            for doc_start in doc_starts[
                doc_hashes == item_hashes[match_index]
            ].tolist():
                if doc_uncovered.has(doc_start, ngram):
                    doc_uncovered.use(doc_start, length)
                    item_uncovered.use(item_start, length)
                    tiles.append((doc_start, item_start, length))
                    break
        max_length = length - 1
    return tiles


class _UncoveredWords:
    """Tracks which words of a text are not yet covered by a tile."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._hash = RollingHash(words)
        self._used = np.zeros(len(words), bool)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the uncovered n-grams of ``length`` words."""
        covered_before = np.concatenate(([0], self._used.cumsum()))
        starts = np.flatnonzero(covered_before[length:] == covered_before[:-length])
        return starts, self._hash.runs(length)[starts]

    def has(self, start: int, ngram: np.ndarray) -> bool:
        span = slice(start, start + len(ngram))
        return not self._used[span].any() and np.array_equal(self._words[span], ngram)

    def use(self, start: int, length: int) -> None:
        self._used[start : start + length] = True


def _words(text: str) -> np.ndarray:
    folded = (
        text.casefold()
        if text.isascii()
        else _NON_ASCII_SEPARATOR_PATTERN.sub(" ", text.casefold())
    )
    return hash_words(folded.encode().translate(_ASCII_SEPARATOR_TABLE).split())


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("item")
    )
    return items.distinct()


def _find_leaks_by_broadcast(items: DataFrame, config: TilingConfig) -> Column | None:
    """Return a column of the leaks in ``text``, or None if the items are too large to broadcast."""
    row_bytes = octet_length("item") + 16
    if (items.agg(F.sum(row_bytes)).first()[0] or 0) > config.max_broadcast_bytes:
        return None
    rows = sorted(
        items.collect(),
        key=lambda row: (row.item_id is not None, row.item_id, row.item),
    )
    item_words = [_words(row.item) for row in rows]
    item_seeds = [config.seeds(words) for words in item_words]
    seed_counts = np.array([len(seeds) for seeds in item_seeds], int)
    all_seeds = np.concatenate([np.empty(0, np.int64), *item_seeds])
    order = all_seeds.argsort()
    item_indices = np.arange(len(rows), dtype=np.int32).repeat(seed_counts)[order]
    seed_index = items.sparkSession.sparkContext.broadcast(
        (
            all_seeds[order],
            item_indices,
            seed_counts,
            [row.item_id for row in rows],
            item_words,
        )
    )
    leaks_udf = per_row(
        lambda text: _probe_seed_index(_words(text), config, *seed_index.value),
        f"array<struct<item_id: long, {_TILING_SCHEMA}>>",
    )
    return leaks_udf(sanitize_text("text"))


def _probe_seed_index(
    document: np.ndarray,
    config: TilingConfig,
    seeds: np.ndarray,
    item_indices: np.ndarray,
    seed_counts: np.ndarray,
    item_ids: list[int],
    items: list[np.ndarray],
) -> list[tuple]:
    """Look up a document's seeds in the sorted ``seeds`` of all items and tile the candidates."""
    doc_seeds = config.seeds(document)
    if (
        not len(seeds)
        or not (
            is_hit := seeds.take(seeds.searchsorted(doc_seeds), mode="clip")
            == doc_seeds
        ).any()
    ):
        return []
    shared_seeds = np.unique(doc_seeds[is_hit])
    ranges = zip(
        seeds.searchsorted(shared_seeds),
        seeds.searchsorted(shared_seeds, "right"),
        strict=True,
    )
    hits = np.concatenate([item_indices[start:end] for start, end in ranges])
    matched_items, hit_counts = np.unique(hits, return_counts=True)
    candidates = matched_items[config.may_leak(hit_counts, seed_counts[matched_items])]
    return [
        (item_ids[i], *leak)
        for i in candidates
        if (leak := config.leak(document, items[i]))
    ]


def _find_leaks_by_join(
    documents: DataFrame, items: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return the row key and ``leaks`` of each contaminated document."""
    make_seed_udf = partial(per_row, return_type="array<long>")
    seeds_udf = make_seed_udf(lambda text: config.seeds(_words(text)))
    distinct_seeds_udf = make_seed_udf(
        lambda text: np.unique(config.seeds(_words(text)))
    )
    texts = documents.select(*row_key(), sanitize_text("text").alias("text"))
    items = materialize(
        items.withColumns(
            {"item_no": monotonically_increasing_id(), "seeds": seeds_udf("item")}
        )
    )

    # Both sides come directly from a shuffle, so Spark can split partitions skewed by frequent seeds.
    seed_matches = texts.select(
        *ROW_KEY, explode(distinct_seeds_udf("text")).alias("seed")
    ).join(
        items.select(
            "item_no", size("seeds").alias("size"), explode("seeds").alias("seed")
        ),
        "seed",
    )
    match_counts = seed_matches.groupBy(*ROW_KEY, "item_no", "size").count()
    candidates = materialize(
        match_counts.filter(config.may_leak(col("count"), col("size")))
    )

    leak_udf = per_row(
        lambda text, item: config.leak(_words(text), _words(item)),
        f"struct<{_TILING_SCHEMA}>",
    )
    with_texts = lookup_join(candidates, items.drop("seeds"), ["item_no"]).join(
        texts, ROW_KEY
    )
    tiled = materialize(
        with_texts.select(*ROW_KEY, "item_id", leak_udf("text", "item").alias("leak"))
    )
    leaks = array_sort(collect_set(struct("item_id", "leak.coverage", "leak.tiles")))
    return tiled.filter("leak IS NOT NULL").groupBy(*ROW_KEY).agg(leaks.alias("leaks"))
