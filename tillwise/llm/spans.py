"""Half-open ranges of bytes or words within a document."""

from collections.abc import Iterable, Sequence

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Iterable[Sequence[int]]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def complement_spans(merged: Sequence[Span], length: int) -> list[Span]:
    """Return the spans of ``range(length)`` not covered by ``merged``, which must be sorted and non-overlapping."""
    bounds = [0, *(bound for span in merged for bound in span), length]
    return [
        (start, end)
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        if start < end
    ]
