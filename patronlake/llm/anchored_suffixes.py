"""Minimizer-based suffix sampling and partitioning for repeated substring detection.

A *window* is a substring of the minimum repeat length. Its *seed* is its minimizer, the byte
n-gram with the lowest hash, and its *anchor* is the seed's position. Both depend only on the
window's content, so identical windows have the same anchor offset and only suffixes that start
at an anchor need sorting: about two per window length of text. Windows that share an anchor form
a *piece*, made up of a *left context* (the bytes before the anchor) and a *suffix* (the rest).
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

import numpy as np

from patronlake.llm.periodic_texts import PeriodicSpan, iter_search_ranges
from patronlake.llm.sorted_runs import SortedRun, common_prefix
from patronlake.llm.text_arrays import duplicate_masks, mix64

_MAX_SEED_BYTES = 32
_WINDOWS_PER_BLOCK = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64))
_HASH_MULTIPLIERS = _BYTE_HASHES | np.uint64(1)
# Number of sampled windows per splitter for each seed.
_OVERSAMPLING = 8

# Byte offsets of a piece: (start, anchor, end).
Piece = tuple[int, int, int]


def seed_length(window_size: int) -> int:
    """Return the seed size in bytes: a power of two, at most half a window but at least 1."""
    return min(_MAX_SEED_BYTES, 1 << max(window_size.bit_length() - 2, 0))


def pieces(
    text: bytes, window_size: int, periodic_spans: Iterable[PeriodicSpan] = ()
) -> Iterator[Piece]:
    """Yield pieces covering each window once, skipping redundant windows in ``periodic_spans``."""
    seed_size = seed_length(window_size)
    seeds_per_window = window_size - seed_size + 1
    for offset, block in _iter_search_blocks(text, window_size, periodic_spans):
        # Compute the rolling hash and the sliding minimum by doubling the span at each step.
        hashes = _BYTE_HASHES.take(np.frombuffer(block, np.uint8))
        span = 1
        while span < seed_size:
            hashes = hashes[:-span] * _HASH_MULTIPLIERS[span] + hashes[span:]
            span = 2 * span
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, seeds_per_window - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()]
        anchors = (minimizers[starts] & _POSITION_MASK).tolist()
        for start, anchor, next_start in zip(
            starts, anchors, [*starts[1:], len(minimizers)]
        ):
            yield offset + start, offset + anchor, offset + next_start + window_size - 1


def half_window_hashes(text: bytes, piece: Piece, window_size: int) -> Iterator[int]:
    """Yield hashes of the half windows before and after the anchor, where they fit in the piece.

    Every window contains one of the two, as do all its duplicates. A piece whose hashes occur
    nowhere else therefore has no repeats and does not need sorting.
    """
    (start, anchor, end), half_size = piece, window_size // 2
    left_range = (anchor - half_size, anchor + 1)
    right_range = (anchor, anchor + window_size - half_size + 1)
    for range_start, range_end in (left_range, right_range):
        if start <= range_start and range_end <= end:
            digest = blake2b(text[range_start:range_end], digest_size=8).digest()
            yield int.from_bytes(digest, "big", signed=True)


class PiecePartitioner(NamedTuple):
    """Assigns pieces to ``cells`` partitions so that identical windows are always co-located.

    Pieces are hash-partitioned by seed. To limit skew, seeds that are hot in a sample of windows
    are range-partitioned instead, using splitters evenly spaced over their sampled suffixes and
    left contexts. A window is routed by its suffix rank if the suffix diverges from every
    splitter, or else by its left context rank if that diverges. The remaining windows match
    splitters on both sides, so they have low cardinality and can share a partition.
    """

    window: int
    cells: int
    splitters: dict[bytes, list[list[bytes]]]

    @classmethod
    def of(
        cls, window_size: int, num_partitions: int, sample: Iterable[bytes]
    ) -> PiecePartitioner:
        """Build a partitioner from a sample of the corpus's windows."""
        seed_size = seed_length(window_size)
        samples_by_seed = defaultdict(list)
        for text in sample:
            for _, anchor, _ in pieces(text, window_size):
                samples_by_seed[text[anchor : anchor + seed_size]].append(
                    (text[anchor:], text[:anchor][::-1])
                )
        splitters = {
            seed: [
                sorted(side)[_OVERSAMPLING // 2 :: _OVERSAMPLING]
                for side in zip(*seed_samples)
            ]
            for seed, seed_samples in samples_by_seed.items()
            if len(seed_samples) >= _OVERSAMPLING
        }
        return cls(window_size, num_partitions, splitters)

    def route(
        self, text: bytes, text_pieces: Iterable[Piece]
    ) -> Iterator[tuple[int, Piece]]:
        """Yield ``(partition_id, piece)`` pairs, splitting pieces that have a hot seed."""
        window_size = self.window
        seed_size = seed_length(self.window)
        for start, anchor, end in text_pieces:
            seed = text[anchor : anchor + seed_size]
            seed_hash = crc32(seed)
            if seed not in self.splitters:
                yield seed_hash % self.cells, (start, anchor, end)
                continue
            suffix_splitters, context_splitters = self.splitters[seed]
            suffix_rank, suffix_lcp = _rank_among_splitters(
                suffix_splitters, text[anchor:end]
            )
            context_rank, context_lcp = _rank_among_splitters(
                context_splitters, text[start:anchor][::-1]
            )
            # Split windows by start offset: left context diverges, both sides match, suffix diverges.
            divergent_suffix_start = max(start, anchor + suffix_lcp - window_size + 1)
            matched_start = min(anchor - context_lcp, divergent_suffix_start)
            for partition_offset, range_start, range_end in (
                (-1 - context_rank, start, matched_start),
                (0, matched_start, divergent_suffix_start),
                (1 + suffix_rank, divergent_suffix_start, end - window_size + 1),
            ):
                if range_start < range_end:
                    yield (seed_hash + partition_offset) % self.cells, (
                        range_start,
                        anchor,
                        range_end + window_size - 1,
                    )


def repeat_extents(
    lcps: np.ndarray, left_contexts: Sequence[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far each piece's repeated windows extend to the left and right of its anchor.

    The right extent is 0 if the piece has no repeats. Pieces must be sorted by suffix, with
    ``lcps`` as their longest common prefix (LCP) array. A window starting d bytes before its
    anchor repeats if another piece shares both the next ``window_size - d`` bytes (an interval in
    suffix order) and the preceding d bytes (an interval in the order of reversed left contexts).
    """
    reversed_contexts = [context[::-1] for context in left_contexts]
    order = sorted(range(len(left_contexts)), key=reversed_contexts.__getitem__)
    context_lcps = np.array(SortedRun.of([reversed_contexts[i] for i in order]).lcps)
    context_ranks = np.argsort(order)
    max_right = max_neighbour_lcps(lcps)
    max_left = max_neighbour_lcps(context_lcps)[context_ranks]
    left_extents, right_extents = np.zeros((2, len(left_contexts)), np.int64)
    for depth in range(window_size - max_right.max(), max_left.max() + 1):
        candidates = np.flatnonzero(
            (max_right >= window_size - depth) & (max_left >= depth)
        )
        suffix_groups = np.cumsum(lcps < window_size - depth)[candidates]
        context_groups = np.cumsum(context_lcps < depth)[context_ranks[candidates]]
        matches = candidates[
            duplicate_masks(suffix_groups * (len(left_contexts) + 1) + context_groups)[
                0
            ]
        ]
        left_extents[matches] = depth
        right_extents[matches] = np.maximum(right_extents[matches], window_size - depth)
    return left_extents, right_extents


def max_neighbour_lcps(lcps: np.ndarray) -> np.ndarray:
    """Return each sorted string's maximum LCP with any other, which is always with a neighbour."""
    return np.maximum(lcps, np.append(lcps[1:], 0))


def _iter_search_blocks(
    text: bytes, window_size: int, periodic_spans: Iterable[PeriodicSpan]
) -> Iterator[tuple[int, bytes]]:
    """Split the search ranges into ``(offset, block)`` pairs with a bounded number of windows."""
    for start, end in iter_search_ranges(len(text), periodic_spans, window_size):
        for offset in range(start, end - window_size + 1, _WINDOWS_PER_BLOCK):
            yield offset, text[
                offset : min(offset + _WINDOWS_PER_BLOCK + window_size - 1, end)
            ]


def _rank_among_splitters(splitters: Sequence[bytes], key: bytes) -> tuple[int, int]:
    """Return the rank of ``key`` among sorted splitters and its maximum LCP with any of them."""
    rank = bisect_left(splitters, key)
    neighbours = splitters[max(rank - 1, 0) : rank + 1]
    return rank, max(common_prefix(key, splitter) for splitter in neighbours)
