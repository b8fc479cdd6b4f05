"""Sorted runs of byte strings, each stored with the length of its longest common prefix (LCP) with the previous one.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import zstandard

# (LCP length with the previous string, string, document row key, offset in the document)
RunEntry = tuple[int, bytes, int, int]

FRAME_ENTRIES = 512
_COUNT_BYTES = 8


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming that the first ``known`` bytes match."""
    limit, step = min(len(a), len(b)), 16
    while known < limit:
        end = min(known + step, limit)
        if difference := int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end]):
            return end - (difference.bit_length() + 7) // 8
        known, step = end, step * 8
    return limit


def build_sorted_run(locations: dict[bytes, tuple[int, int]]) -> list[RunEntry]:
    """Build a sorted run from a mapping of each string to its row key and offset."""
    strings = sorted(locations)
    return [
        (common_prefix(a, b), b, *locations[b])
        for a, b in zip([b"", *strings], strings, strict=False)
    ]


def encode_front_coded(run: Sequence[RunEntry]) -> list[bytes]:
    """Front-code a slice of a run as compressed frames, omitting the prefix each string shares with the previous."""
    compressor = zstandard.ZstdCompressor()
    frames = []
    for entries in batched([(0, *run[0][1:]), *run[1:]], FRAME_ENTRIES):
        metadata = np.array(
            [(lcp, len(string) - lcp, *location) for lcp, string, *location in entries],
            "<i8",
        )
        suffixes = (string[lcp:] for lcp, string, _, _ in entries)
        count = len(entries).to_bytes(_COUNT_BYTES)
        frames.append(
            compressor.compress(b"".join([count, metadata.T.tobytes(), *suffixes]))
        )
    return frames


def decode_front_coded(frames: Iterable[bytes]) -> Iterator[RunEntry]:
    """Decode the output of ``encode_front_coded``, one frame at a time."""
    string = b""
    for frame in frames:
        data = zstandard.decompress(frame)
        metadata = np.frombuffer(
            data, "<i8", 4 * int.from_bytes(data[:_COUNT_BYTES]), _COUNT_BYTES
        )
        cursor = _COUNT_BYTES + metadata.nbytes
        for lcp, suffix_length, row_key, offset in metadata.reshape(4, -1).T.tolist():
            string = string[:lcp] + data[cursor : cursor + suffix_length]
            cursor += suffix_length
            yield lcp, string, row_key, offset


def merge_runs(runs: Sequence[Iterator[RunEntry]]) -> Iterator[RunEntry]:
    """Merge sorted runs with an LCP-aware loser tree, which never compares a known common prefix again.

    Each node stores the loser of its last comparison and that string's LCP with the winner. Along the path of the last
    emitted string, all LCPs are therefore relative to that string. Of two candidates, the one with the longer LCP sorts
    first; bytes are compared only when the LCPs are equal, starting at that offset.
    """
    n_runs = len(runs)
    heads = [next(run, None) for run in runs]
    # An exhausted run has a sentinel LCP of -1, so it loses to any string.
    lcps = [0 if head else -1 for head in heads]

    def compare_heads(a: int, b: int) -> tuple[int, int]:
        lcp = lcps[a]
        if lcp != lcps[b] or lcp < 0:
            return (a, b) if lcp > lcps[b] else (b, a)
        first, second = heads[a][1], heads[b][1]
        lcp = common_prefix(first, second, lcp)
        if first[lcp : lcp + 1] > second[lcp : lcp + 1]:
            a, b = b, a
        lcps[b] = lcp
        return a, b

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner]:
        yield lcps[winner], *heads[winner][1:]
        head = heads[winner] = next(runs[winner], None)
        lcps[winner] = head[0] if head else -1
        node = n_runs + winner
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])
