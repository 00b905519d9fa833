"""Detect credentials in text using regex patterns and sliding-window Shannon entropy."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from shopmill.llm.spans import Span, merge_spans, split_around_spans
from shopmill.llm.tasks import repartition_if_small, per_row, sanitize_text


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. ``group`` must capture at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold at which a window of its characters is flagged."""

    kind: str
    alphabet: str
    min_bits: float
    window: int = 20


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Smaller alphabets come first. Each threshold is about 1.5 standard deviations below the mean
# entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 3.0),
    CharacterClass("entropy_upper", "A-Z0-9", 3.55),
    CharacterClass("entropy_mixed", "A-Za-z0-9+/_-", 3.8),
)

# High-entropy false positives: words and the identifiers or paths built from them, uppercase
# words, numbers, UUIDs, placeholders and alphabet sequences.
ALLOW_LIST = (
    r"(?:[A-Z]?[a-z]{2,}+|[+/_-]++v?\d{0,4}+)++\d{0,4}",
    r"[A-Z+/_-]+",
    r"[\d+/_-]+",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(?:example|placeholder|changeme|redacted).*",
    r"(?i).*(?:abcdefgh|01234567).*",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. Entropy findings that fully match ``allow_list`` are suppressed."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each finding, sorted by start and then by rule order."""
        pattern_findings = [
            (rule.kind, *match.span())
            for rule in self.shapes
            for match in re.finditer(rule.pattern, text)
            if len(match[rule.group]) >= rule.min_length
        ]
        entropy_findings: dict[Span, str] = {}
        for char_class in self.classes:
            for start, end in _find_high_entropy_spans(text, char_class):
                if not any(
                    re.fullmatch(pattern, text[start:end])
                    for pattern in self.allow_list
                ):
                    entropy_findings.setdefault((start, end), char_class.kind)
        findings = pattern_findings + [
            (kind, *span) for span, kind in entropy_findings.items()
        ]
        return sorted(findings, key=lambda finding: finding[1])


def find_secrets(documents: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row, including those with null or duplicate ids.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Findings of different kinds may overlap. Null text produces no findings.
    """
    find_udf = per_row(rules.find, "array<struct<kind: string, start: int, end: int>>")
    return repartition_if_small(documents).select(
        "doc_id", find_udf(sanitize_text("text")).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, rules: SecretRules = SecretRules(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret with ``mask`` and update ``n_chars`` if that column exists.

    Rows without secrets (including those with null text) and all other columns are unchanged.
    """

    def redact(text: str) -> str | None:
        spans = merge_spans((start, end) for _, start, end in rules.find(text))
        return mask.join(split_around_spans(text, spans)) if spans else None

    redacted = per_row(redact, "string")(sanitize_text("text"))
    updates = {"text": redacted, "n_chars": length(redacted)}
    return repartition_if_small(documents).withColumns(
        {
            name: coalesce(col, name)
            for name, col in updates.items()
            if name in documents.columns
        }
    )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the entropy in bits of each sliding window over ``text``, in O(1) per step."""
    weights = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts = Counter(text[: window_size - 1])
    total = sum(weights[count] for count in counts.values())
    for outgoing, incoming in zip(text, text[window_size - 1 :], strict=False):
        counts[incoming] += 1
        total += weights[counts[incoming]] - weights[counts[incoming] - 1]
        yield math.log2(window_size) - total / window_size
        total -= weights[counts[outgoing]] - weights[counts[outgoing] - 1]
        counts[outgoing] -= 1


def _find_high_entropy_spans(text: str, char_class: CharacterClass) -> Iterator[Span]:
    """Yield the spans covered by high-entropy windows.

    A span is extended to the start or end of its candidate string if less than one window remains.
    """
    window_size = char_class.window
    for candidate in re.finditer(f"[{char_class.alphabet}]{{{window_size},}}", text):
        match_start, match_end = candidate.span()
        start = end = None
        for offset, entropy in enumerate(
            window_entropies(candidate[0], window_size), match_start
        ):
            if entropy < char_class.min_bits:
                continue
            if start is None:
                start = match_start if offset - match_start < window_size else offset
            elif offset > end:
                yield start, end
                start = offset
            end = offset + window_size
        if start is not None:
            yield start, match_end if match_end - end < window_size else end
