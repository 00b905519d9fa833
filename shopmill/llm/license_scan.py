"""Detect short license notices with fuzzy matching that tolerates typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. One
Aho-Corasick pass finds all seeds, and the expensive fuzzy match runs only on the text around them.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import regex
from pyspark.sql import DataFrame

from shopmill.llm.tasks import repartition_if_small, per_row, sanitize_text


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Phrases commonly used to declare a license.
NOTICES = (
    Notice("mit", "under the mit license", 1),
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "licensed under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("apache-2", "apache license version 2", 2),
    Notice("gpl-2", "gnu general public license version 2", 3),
    Notice("gpl-3", "gnu general public license version 3", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "under the bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("isc", "under the isc license", 1),
    Notice("gpl", "under the gpl license", 1),
    Notice("mpl", "under the mpl license", 1),
    Notice("cc-by", "cc by 4 0", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "licensed under cc by nc", 1),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("all-rights-reserved", "all rights reserved", 2),
)

_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_NUMBER_PATTERN = re.compile(r"\b\d+\b")


def find_license_notices(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``notices`` for every row.

    Texts are compared as words of ASCII letters, digits and non-ASCII characters, ignoring ASCII
    case. Null text is treated as empty. Each match holds the notice's ``label`` and ``phrase``, the
    number of ``edits``, the zero-based index of its first ``word``, and its ``start`` and exclusive
    ``end`` as code point offsets in the original text.

    Every exact match is reported. A fuzzy match must preserve the notice's numbers, so that versions
    are not confused. It is dropped if it overlaps a match with fewer edits, with ties broken by the
    order of ``notices``.
    """
    scan_udf = per_row(
        _NoticeScanner(notices).scan,
        "n_words long, notices array<struct<label: string, phrase: string, edits: int, "
        "word: long, start: int, end: int>>",
    )
    scanned = repartition_if_small(documents).select(
        "doc_id", scan_udf(sanitize_text("text")).alias("scan")
    )
    return scanned.select("doc_id", "scan.*")


class _NoticeScanner:
    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._phrases = [_normalize(notice.phrase).strip() for notice in notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for notice_index, (notice, phrase) in enumerate(
            zip(notices, self._phrases, strict=True)
        ):
            n_seeds = notice.max_edits + 1
            if n_seeds > len(phrase):
                raise ValueError(
                    f"{notice.phrase!r} is too short for {notice.max_edits} edits"
                )
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds.setdefault(phrase[start:end], []).append((notice_index, end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = _normalize(text)
        n_words = normalized.count(" ") - 1
        if not (matches := sorted(set(self._matches(normalized)))):
            return n_words, []

        original_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        word_starts = list(
            accumulate((end - start + 1 for start, end in original_spans), initial=1)
        )
        covered, results = bytearray(len(normalized)), []
        for edits, notice_index, start, end in matches:
            if edits and any(covered[start:end]):
                continue
            covered[start:end] = b"\1" * (end - start)
            first_word = bisect_left(word_starts, start)
            last_word = bisect_left(word_starts, end) - 1
            notice = self._notices[notice_index]
            span = original_spans[first_word][0], original_spans[last_word][1]
            results.append((notice.label, notice.phrase, edits, first_word, *span))
        return n_words, sorted(results, key=lambda result: result[3:])

    def _matches(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (edits, notice index, start, end) for the best match around each seed hit."""
        hits = self._seeds.iter(normalized) if self._notices else ()
        for notice_index, start in {
            (n, last + 1 - end) for last, postings in hits for n, end in postings
        }:
            phrase = self._phrases[notice_index]
            max_edits = self._notices[notice_index].max_edits
            if start > 0 and normalized.startswith(f" {phrase} ", start - 1):
                yield 0, notice_index, start, start + len(phrase)
            elif max_edits:
                offset = max(start - max_edits - 1, 0)
                window = normalized[offset : start + len(phrase) + max_edits + 1]
                match = regex.search(
                    f"(?b)(?<= )(?:{phrase}){{e<={max_edits}}}(?= )", window
                )
                if match and _NUMBER_PATTERN.findall(
                    match[0]
                ) == _NUMBER_PATTERN.findall(phrase):
                    yield sum(match.fuzzy_counts), notice_index, *(
                        offset + i for i in match.span()
                    )


def _normalize(text: str) -> str:
    """Return the ASCII-lowercased words, separated and surrounded by single spaces."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()
