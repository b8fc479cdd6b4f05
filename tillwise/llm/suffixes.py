"""A sparse suffix array that finds every repeated window of a given length.

Each window selects an *anchor* among its first few bytes based only on its content (a minimizer), so equal windows
select the same anchor. Adjacent windows usually share an anchor, and the text they span forms one *fragment*. A
fragment's sort key is its suffix starting at the anchor, followed by its prefix (the bytes before the anchor).
Fragments containing an equal window therefore fall in the same *group*: a contiguous range of the suffix array whose
suffixes share at least their first ``core`` bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillwise.llm.string_runs import RunEntry, common_prefix

# Separates a fragment's suffix from its prefix in the sort key. This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"

_NGRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Sampling:
    """Minimizer sampling for windows of ``length`` bytes, each anchored at one of its first ``spread`` bytes."""

    length: int
    spread: int

    @classmethod
    def sparsest(cls, length: int) -> "Sampling":
        """Return the sampling with the fewest anchors whose core is still long enough to rarely repeat by chance."""
        return cls(length, max(1, length + 1 - max(_NGRAM_BYTES, length // 6)))

    def denser(self) -> "Sampling":
        """Return a sampling with more anchors and a longer core, which splits large groups.

        Repeated calls eventually give every window its own suffix.
        """
        return Sampling(self.length, max(1, self.spread // 8))

    @property
    def core(self) -> int:
        """The minimum number of bytes from a window's anchor to its end."""
        return self.length - self.spread + 1

    @property
    def windows_per_fragment(self) -> float:
        """The expected distance between anchors."""
        return (self.spread + 1) / 2

    def fragments(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield the offset and sort key of each fragment. ``text`` must contain at least one full window."""
        anchors = self._anchors(text)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        bounds = pairwise([*starts.tolist(), len(anchors)])
        for anchor, (start, next_start) in zip(
            anchors[starts].tolist(), bounds, strict=True
        ):
            yield start, text[anchor : next_start + self.length - 1] + SEPARATOR + text[
                start:anchor
            ]

    def _anchors(self, text: bytes) -> np.ndarray:
        positions = np.arange(len(text) - self.core + 1, dtype=np.uint64)
        if self.spread == 1:
            return positions.view(np.int64)
        ngrams = np.ndarray(len(positions), "<u8", text, strides=(1,))
        minimizers = (ngrams * _HASH_MULTIPLIER) & ~_POSITION_MASK | positions
        covered = 1
        while covered < self.spread:
            step = min(covered, self.spread - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        return (minimizers & _POSITION_MASK).view(np.int64)

    def repeats(self, entries: Sequence[RunEntry]) -> Iterator[tuple[int, int, int]]:
        """Yield the (row, start, end) span covered by repeated windows in each fragment that has any.

        ``entries`` must consist of complete, sorted groups.

        A window with ``n`` bytes before the anchor is a repeat if another fragment matches both those bytes and the
        rest of the window. Matching fragments are contiguous in suffix order and in reversed-prefix order, so the two
        longest common prefix (LCP) intervals identify the window without pairwise comparisons.
        """
        key_parts = [key.partition(SEPARATOR) for _, key, _, _ in entries]
        rev_prefixes = [prefix[::-1] for _, _, prefix in key_parts]
        forward_lcp = np.array([entry[0] for entry in entries], np.int64)
        group_ids = np.cumsum(forward_lcp < self.core).tolist()
        order = sorted(
            range(len(entries)), key=lambda i: (group_ids[i], rev_prefixes[i])
        )
        rank = np.argsort(order)
        lcps = (
            (
                common_prefix(rev_prefixes[a], rev_prefixes[b])
                if group_ids[a] == group_ids[b]
                else -1
            )
            for a, b in pairwise(order)
        )
        backward_lcp = np.array([-1, *lcps])
        max_after = np.minimum(
            _max_adjacent_lcp(forward_lcp), [len(suffix) for suffix, _, _ in key_parts]
        )
        max_before = _max_adjacent_lcp(backward_lcp)[rank]

        bytes_before, bytes_after = np.zeros((2, len(entries)), np.int64)
        for n in range(self.spread):
            candidates = np.flatnonzero(
                (max_before >= n) & (max_after >= self.length - n)
            )
            if len(candidates) > 1:
                window_ids = (
                    np.cumsum(forward_lcp < self.length - n)[candidates] << 32
                    | np.cumsum(backward_lcp < n)[rank[candidates]]
                )
                _, inverse, counts = np.unique(
                    window_ids, return_inverse=True, return_counts=True
                )
                repeated = candidates[counts[inverse] > 1]
                bytes_before[repeated] = n
                bytes_after[repeated] = np.maximum(
                    bytes_after[repeated], self.length - n
                )
        for i in np.flatnonzero(bytes_after).tolist():
            _, _, row, offset = entries[i]
            anchor = offset + len(rev_prefixes[i])
            yield row, anchor - int(bytes_before[i]), anchor + int(bytes_after[i])


def fragment_text(key: bytes) -> bytes:
    """Reconstruct a fragment's text from its sort key."""
    suffix, _, prefix = key.partition(SEPARATOR)
    return prefix + suffix


def _max_adjacent_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.append(lcp[1:], -1))
