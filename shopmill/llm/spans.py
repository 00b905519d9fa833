"""Utilities for (start, end) spans over a sequence, where the end is exclusive."""

from collections.abc import Iterable, Sequence

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def split_around_spans[S: Sequence](
    sequence: S, merged_spans: Sequence[Span]
) -> list[S]:
    """Return the slices before, between and after the merged spans, including empty slices."""
    bounds = [0, *(bound for span in merged_spans for bound in span), len(sequence)]
    return [
        sequence[start:end]
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]
