"""Sorted runs of byte strings with their longest common prefix (LCP) lengths.

Runs are front-coded for transfer: each string omits the prefix it shares with its predecessor.
They are merged by an LCP loser tree (Bingmann, Eberle and Sanders, "Engineering Parallel String
Sorting", 2017), which also produces the LCPs of the merged output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_EXHAUSTED = -1


class SortedRun(NamedTuple):
    """Sorted strings and each string's LCP length with its predecessor (0 for the first)."""

    strings: Sequence[bytes]
    lcps: Sequence[int]

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> SortedRun:
        """Build a run from a non-empty sequence of already sorted strings."""
        lengths = np.fromiter(map(len, strings), np.int64)
        padded = (
            np.array(strings, f"S{lengths.max() + 1}")
            .view(np.uint8)
            .reshape(len(strings), -1)
        )
        mismatches = padded[1:] != padded[:-1]
        mismatches[
            np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])
        ] = True
        return cls(strings, [0, *mismatches.argmax(axis=1).tolist()])

    @classmethod
    def from_tails(cls, tails: Sequence[bytes], lcps: Sequence[int]) -> SortedRun:
        """Decode a front-coded run. This is the inverse of ``tails``."""
        strings, previous = [], b""
        for lcp, tail in zip(lcps, tails):
            strings.append(previous := previous[:lcp] + tail)
        return cls(strings, lcps)

    def tails(self) -> list[bytes]:
        """Front-code the run by stripping the prefix each string shares with its predecessor."""
        return [string[lcp:] for string, lcp in zip(self.strings, self.lcps)]


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first ``known`` bytes match."""
    end = min(len(first), len(second))
    if known == end or first[known] != second[known]:
        return known
    difference = int.from_bytes(first[known:end], "big") ^ int.from_bytes(
        second[known:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def merge(runs: Sequence[SortedRun]) -> Iterator[tuple[int, int]]:
    """Yield each string's index across all ``runs`` and LCP with its predecessor, in sorted order.

    Each tree node stores the loser of its last comparison and the loser's LCP with the winner.
    Along the path of the last emitted string, all stored LCPs are relative to that string, as is
    the LCP of its successor in the run. The string with the longer LCP therefore sorts first.
    Bytes are compared only when the LCPs are equal, starting after the known prefix.
    """
    strings = [string for run in runs for string in run.strings]
    lcps = [lcp for run in runs for lcp in run.lcps]
    ends = list(accumulate(len(run.strings) for run in runs))
    heads = [0, *ends[:-1]]
    losers: list[tuple[int, int] | None] = [None] * len(runs)

    def sift_up(run: int) -> tuple[int, int] | None:
        """Sift a run's head up to the root. During initialisation, stop at the first empty node."""
        node = (len(runs) + run) >> 1
        lcp = lcps[heads[run]] if heads[run] < ends[run] else _EXHAUSTED
        while node:
            if losers[node] is None:
                losers[node] = run, lcp
                return None
            other_run, other_lcp = losers[node]
            if other_lcp > lcp:
                losers[node], run, lcp = (run, lcp), other_run, other_lcp
            elif other_lcp == lcp != _EXHAUSTED:
                current = strings[heads[run]]
                other = strings[heads[other_run]]
                prefix_len = common_prefix(current, other, lcp)
                if (
                    other[prefix_len : prefix_len + 1]
                    < current[prefix_len : prefix_len + 1]
                ):
                    run, other_run = other_run, run
                losers[node] = other_run, prefix_len
            node >>= 1
        return run, lcp

    for run in range(len(runs)):
        winner = sift_up(run)
    for _ in strings:
        run, lcp = winner
        yield heads[run], lcp
        heads[run] += 1
        winner = sift_up(run)
