"""Remove repeated passages using relative Lempel-Ziv parsing.

The corpus serves as its own reference (Kuruppu, Puglisi and Zobel, SPIRE 2010). To avoid parsing
every document against the whole corpus, the reference is partitioned into blocks by content:

* A *window* is ``min_words`` consecutive words. Its *anchor* is its minimizer: the short word
  n-gram with the lowest hash. Consecutive windows with the same anchor form a *segment*.
* A *reference block* holds all segments with the same anchor. Identical windows have identical
  anchors, so a segment's long factors (matches of at least ``min_words`` words) can only come from
  its own block, and a single-segment block has none.

Each block is indexed by a suffix array and its segments are factorized greedily against it.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    inline_outer,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shopmill.llm.hashing import RollingHash, hash_words
from shopmill.llm.spans import merge_spans, split_around_spans
from shopmill.llm.tasks import (
    ROW_KEY,
    repartition_if_small,
    map_groups,
    per_row,
    row_key,
    to_utf8_bytes,
)
from shopmill.operators.skew import lookup_join
from shopmill.sources.workspace import materialize

_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 35, block_segments: int = 1000
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs at more than one position.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within a document. For each input row, returns ``doc_id``,
    ``n_words``, ``n_removed``, the removed ``spans`` (zero-based word offsets, end exclusive) and
    ``text`` (the remaining words joined by spaces).

    Null text is treated as empty. Rows with null or duplicate ids are processed normally, so a
    repeated row counts as a duplicate document. Large blocks are split into parts of at most
    roughly ``block_segments`` segments.
    """
    texts = repartition_if_small(documents).select(
        "doc_id", *row_key(), to_utf8_bytes("text").alias("text")
    )
    fingerprint_udf = per_row(
        partial(_fingerprint_text, min_words=min_words),
        "n_words int, digest binary, anchor array<long>, start array<int>, end array<int>",
    )
    fingerprints = materialize(
        texts.select(*ROW_KEY, fingerprint_udf("text").alias("outline")).select(
            *ROW_KEY, "outline.*"
        )
    ).filter(col("n_words") >= min_words)

    # An exact duplicate is a single full-length factor. Keep one per group in the reference.
    duplicates = materialize(_find_exact_duplicate_spans(fingerprints))
    redundant_keys = duplicates.filter(col("row_id") != col("first_id")).select(
        *ROW_KEY
    )
    segments = _find_shared_segments(
        texts, fingerprints.join(redundant_keys, ROW_KEY, "left_anti"), block_segments
    )
    spans = _find_long_factors(segments, min_words).unionByName(
        duplicates.select(*_SPAN_COLUMNS)
    )

    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    remove_spans_udf = per_row(
        _remove_spans,
        "n_words long, n_removed long, spans array<struct<start: int, end: int>>, text binary",
    )
    cleaned = texts.join(spans_by_row, ROW_KEY, "left").select(
        "doc_id", remove_spans_udf("text", "spans.start", "spans.end").alias("cleaned")
    )
    return cleaned.select("doc_id", "cleaned.*").withColumn(
        "text", col("text").cast("string")
    )


def _find_exact_duplicate_spans(fingerprints: DataFrame) -> DataFrame:
    """Return a full-document span and the group's lowest id for each word-for-word duplicate."""
    full_spans = fingerprints.withColumns({"start": lit(0), "end": col("n_words")})
    full_spans = full_spans.select(*_SPAN_COLUMNS, "digest")
    groups = full_spans.groupBy("digest").agg(
        F.min("row_id").alias("first_id"), count("*").alias("n")
    )
    duplicates = lookup_join(full_spans, groups.filter("n > 1"), ["digest"])
    return duplicates.select(*_SPAN_COLUMNS, "first_id").distinct()


def _find_shared_segments(
    texts: DataFrame, fingerprints: DataFrame, block_segments: int
) -> DataFrame:
    """Return segments that share an anchor, with their ``words`` and their block's part count."""
    segments = fingerprints.select(
        *ROW_KEY, inline(arrays_zip("anchor", "start", "end"))
    )
    anchor_counts = (
        fingerprints.select(explode("anchor").alias("anchor")).groupBy("anchor").count()
    )
    blocks = anchor_counts.filter("count > 1").select(
        "anchor", ceil(col("count") / block_segments).alias("parts")
    )
    segments_by_row = materialize(
        lookup_join(segments, blocks, ["anchor"])
        .groupBy(*ROW_KEY)
        .agg(collect_list(struct("anchor", "parts", "start", "end")).alias("at"))
    )
    extracted = texts.join(segments_by_row, ROW_KEY).withColumn(
        "words",
        per_row(_extract_segments, "array<binary>")("text", "at.start", "at.end"),
    )
    exploded = extracted.select(*ROW_KEY, inline_outer(arrays_zip("at", "words")))
    return exploded.select("at.anchor", "at.parts", *ROW_KEY, "at.start", "words")


def _find_long_factors(segments: DataFrame, min_words: int) -> DataFrame:
    """Return the spans of long factors and of windows repeated across parts of a split block."""
    parsed = materialize(
        map_groups(
            segments.withColumn("part", pmod(xxhash64(*ROW_KEY, "start"), "parts")),
            ["anchor", "parts", "part"],
            partial(_parse_block, min_words=min_words),
            "row_id long, row_check int, start int, end int, window binary",
        )
    )
    # Each part emits a window only once, which limits a hot key to one row per part.
    window_counts = parsed.filter("window IS NOT NULL").withColumn(
        "reports", count("*").over(Window.partitionBy("window"))
    )
    factors = parsed.filter("window IS NULL").select(*_SPAN_COLUMNS)
    return factors.unionByName(
        window_counts.filter("reports > 1").select(*_SPAN_COLUMNS)
    )


def _parse_block(
    block: tuple, segments: list[tuple], min_words: int
) -> Iterator[tuple]:
    """Yield a block's long factors, plus a digest per distinct window if the block was split."""
    _, n_parts, _ = block
    occurrences = Counter(words for *_, words in segments)
    if n_parts > 1 or 1 in occurrences.values():
        reference = _ReferenceBlock(occurrences, min_words)
    for *key, offset, words in segments:
        is_duplicate = occurrences[words] > 1
        for start, end in (
            [(0, words.count(b" "))] if is_duplicate else reference.long_factors(words)
        ):
            yield *key, offset + start, offset + end, None

    if n_parts > 1:
        segment_locations = {words: location for *location, words in segments}
        windows = {
            xxhash.xxh3_128_digest(window): (
                *key,
                offset + start,
                offset + start + min_words,
            )
            for words, (*key, offset) in segment_locations.items()
            for start, window in enumerate(reference.windows(words))
        }
        yield from ((*span, digest) for digest, span in windows.items())


class _ReferenceBlock:
    """A suffix array over distinct segments. Each word must be followed by exactly one space."""

    def __init__(self, segments: Iterable[bytes], min_words: int):
        self._min_words = min_words
        self._offsets = {
            segment: list(
                accumulate((len(word) + 1 for word in segment.split()), initial=0)
            )
            for segment in segments
        }
        self._suffixes = sorted(
            segment[offset:]
            for segment, offsets in self._offsets.items()
            for offset in offsets[:-min_words]
        )

    def windows(self, segment: bytes) -> list[bytes]:
        offsets = self._offsets[segment]
        return [
            segment[a:b]
            for a, b in zip(offsets, offsets[self._min_words :], strict=False)
        ]

    def long_factors(self, segment: bytes) -> Iterator[tuple[int, int]]:
        """Greedily parse an indexed segment against the rest of the block, yielding match spans."""
        offsets, start = self._offsets[segment], 0
        while start + self._min_words < len(offsets):
            window_bytes = offsets[start + self._min_words] - offsets[start]
            if length := self._longest_match(segment[offsets[start] :], window_bytes):
                yield start, start + length
                # A repeat may cross the factor's end, so resume at the first window that does.
                start += length - self._min_words
            start += 1

    def _longest_match(self, suffix: bytes, min_bytes: int) -> int:
        """Return the longest prefix match with another suffix in words, or 0 if under a window."""
        index = bisect_left(self._suffixes, suffix)
        window = suffix[:min_bytes]
        max_length = 0
        for neighbor in (index - 1, index + 1):
            if 0 <= neighbor < len(self._suffixes) and self._suffixes[
                neighbor
            ].startswith(window):
                max_length = max(
                    max_length, _common_prefix_length(suffix, self._suffixes[neighbor])
                )
        return suffix.count(b" ", 0, max_length)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8


def _fingerprint_text(text: bytes, min_words: int) -> tuple:
    """Return the word count, a digest of the words, and the segment anchors, starts and ends."""
    words = text.split()
    if len(words) < min_words:
        return len(words), None, None, None, None
    word_hashes = hash_words(words)
    anchor_words = max(1, 2 * min_words // 5)
    ngram_hashes = RollingHash(word_hashes).runs(anchor_words)

    # Pack the position into the low 32 bits so the sliding minimum picks the leftmost tied n-gram.
    minima = (ngram_hashes >> 32 << 32) | np.arange(len(ngram_hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while step := min(width, ngrams_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    anchor_positions = minima.astype(np.uint32)

    change_points = np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1
    bounds = np.concatenate(([0], change_points, [len(anchor_positions)])).astype(
        np.int32
    )
    anchors = ngram_hashes[anchor_positions[bounds[:-1]]].view(np.int64)
    digest = xxhash.xxh3_128_digest(word_hashes.tobytes())
    return len(words), digest, anchors, bounds[:-1], bounds[1:] + (min_words - 1)


def _extract_segments(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    words = text.split()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return [b" ".join(words[start:end]) + b" " for start, end in spans]


def _remove_spans(
    text: bytes, starts: np.ndarray | None, ends: np.ndarray | None
) -> tuple:
    words = text.split()
    spans = (
        []
        if starts is None
        else merge_spans(zip(starts.tolist(), ends.tolist(), strict=True))
    )
    remaining = (
        [word for chunk in split_around_spans(words, spans) for word in chunk]
        if spans
        else words
    )
    return len(words), len(words) - len(remaining), spans, b" ".join(remaining)
