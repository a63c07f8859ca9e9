"""Weighted word shingles, their ProbMinHash signatures and their exact similarity.

The similarity is the probability Jaccard index (Moulton and Jiang, 2018). For texts with no
repeated shingles, it equals the standard Jaccard index of their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patronlake.llm.text_arrays import SLAB_TEXTS, TextSlab, mix64, iter_slabs

# Keeps rounding error from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9

_TEXT_INDEX_BITS = np.uint64((SLAB_TEXTS - 1).bit_length())
_HASH_BITS = np.uint64(64) - _TEXT_INDEX_BITS
_ARRIVALS_PER_PASS = 1 << 14
_MAX_DRAWS = 128
_FREQUENT_ONE_IN = 8
_PROBES_PER_BATCH = 32


class Shingles(NamedTuple):
    """The distinct shingles of ``count`` texts, grouped by text.

    ``owners`` holds each shingle's text index. ``shares`` holds weights that sum to 1 per text.
    """

    count: int
    owners: np.ndarray
    hashes: np.ndarray
    shares: np.ndarray

    def totals(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` over each text's shingles, or count the shingles if ``values`` is None."""
        return np.bincount(self.owners, values, self.count)


def slab_shingles(texts: TextSlab, ngram_size: int) -> Shingles:
    """Extract shingles of ``ngram_size`` words. A shorter text yields one, unless it has no words.

    A shingle that occurs n times has weight 1 + ln n, so that a heavily repeated line cannot
    dominate the rest of a text.
    """
    words = texts.words(fold_case=True)
    _, ngrams = words.ngrams(ngram_size)
    lengths = texts.count_items(words.owners)
    short_texts = np.flatnonzero((lengths > 0) & (lengths < ngram_size))
    starts = (np.cumsum(lengths) - lengths)[short_texts]
    short_hashes = lengths[short_texts].astype(np.uint64)
    for offset in range(ngram_size - 1):
        short_hashes = (
            mix64(short_hashes) + words.hashes[starts + offset % lengths[short_texts]]
        )
    text_ids = np.append(ngrams.owners, short_texts).astype(np.uint64)
    keys = (
        text_ids << _HASH_BITS
        | np.append(ngrams.hashes, short_hashes) >> _TEXT_INDEX_BITS
    )
    keys, occurrences = np.unique(keys, return_counts=True)
    text_ids = (keys >> _HASH_BITS).view(np.int64)
    weights = 1 + np.log(occurrences)
    normalised_weights = weights / np.bincount(text_ids, weights, texts.count)[text_ids]
    return Shingles(
        texts.count, text_ids, mix64(keys << _TEXT_INDEX_BITS), normalised_weights
    )


def batch_shingles(texts: pa.Array, ngram_size: int) -> Shingles:
    """Apply ``slab_shingles`` to one or more texts of any total size and combine the results."""
    count, chunks = 0, []
    for slab in iter_slabs(texts):
        shingles = slab_shingles(slab, ngram_size)
        chunks.append((shingles.owners + count, shingles.hashes, shingles.shares))
        count += shingles.count
    return Shingles(count, *map(np.concatenate, zip(*chunks)))


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute ProbMinHash signatures (Ertl, 2020): ``size`` consistent weighted samples per text.

    Each shingle generates arrivals from a Poisson process, with its weight as the rate and its hash
    as the seed. An arrival goes to a random register, which keeps the earliest. A shingle stops
    once its arrival time exceeds all of its text's registers, usually after the first arrival. The
    probability that two texts agree in a register equals their similarity.
    """
    min_times = np.full((shingles.count, size), np.inf)
    signatures = np.zeros((shingles.count, size), np.uint64)
    _, text_ids, hashes, rates = shingles
    last_times, total_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        # When few shingles remain, draw several arrivals each to amortise NumPy's call overhead.
        draws = min(max(_ARRIVALS_PER_PASS // len(hashes), 1), _MAX_DRAWS)
        random_bits = mix64(
            hashes
            + np.arange(total_draws, total_draws + draws, dtype=np.uint64)[:, None]
        )
        high = random_bits >> np.uint64(24)
        low = random_bits & np.uint64(0xFFFFFF)
        intervals = -np.log((high.view(np.int64) + 0.5) / 2**40) / rates
        times = last_times + (np.cumsum(intervals, axis=0) if draws > 1 else intervals)
        registers = text_ids * size + (low.view(np.int64) * size >> 24)
        np.minimum.at(min_times.ravel(), registers.ravel(), times.ravel())
        draw_idx, shingle_idx = np.nonzero(min_times.ravel()[registers] == times)
        signatures.ravel()[registers[draw_idx, shingle_idx]] = hashes[shingle_idx]
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_ids])
        text_ids, hashes, rates, last_times = (
            x[active] for x in (text_ids, hashes, rates, times[-1])
        )
        total_draws += draws
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per text and band by hashing the band's index and registers."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for registers in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix64(keys) + registers
    return keys.view(np.int64)


def probability_jaccard(left_weights: np.ndarray, right_weights: np.ndarray) -> float:
    """Compute the similarity of two texts from the normalised weights of their common shingles.

    It is the sum over these shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).
    After sorting by x / y, the maximum is the y term for j < i and the x term for j >= i.
    """
    order = np.argsort(left_weights / right_weights)
    x, y = left_weights[order], right_weights[order]
    x_suffix_sum = 1 - np.cumsum(x) + x
    y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def merge_similar_classes(
    shingles: Shingles, classes: np.ndarray, is_probe: np.ndarray, threshold: float
) -> np.ndarray:
    """Return ``classes`` after merging each probe text's class with those of all similar texts.

    Merged classes take the smaller id. Texts already in the same class are not compared.
    """
    classes = classes.copy()
    min_similarity = threshold - TOLERANCE
    candidates, candidate_shingles = _find_cross_class_candidates(
        shingles, classes, min_similarity
    )
    offsets = np.searchsorted(
        candidate_shingles.owners, np.arange(candidate_shingles.count + 1)
    )

    def compute_similarity(*pair: int) -> float:
        spans = [slice(offsets[text_id], offsets[text_id + 1]) for text_id in pair]
        _, *common_indices = np.intersect1d(
            *(candidate_shingles.hashes[span] for span in spans), True, True
        )
        return probability_jaccard(
            *(
                candidate_shingles.shares[span][idx]
                for span, idx in zip(spans, common_indices)
            )
        )

    for probe, probe_overlap, other_overlap in _iter_weighted_overlaps(
        candidate_shingles, np.flatnonzero(is_probe[candidates])
    ):
        pending = np.flatnonzero(
            _may_reach_threshold(probe_overlap, other_overlap, min_similarity)
        )
        while len(
            pending := pending[
                classes[candidates[pending]] != classes[candidates[probe]]
            ]
        ):
            if compute_similarity(probe, pending[0]) >= min_similarity:
                low, high = sorted(classes[candidates[[probe, pending[0]]]])
                classes[classes == high] = low
            pending = pending[1:]
    return classes


def _may_reach_threshold(
    x: np.ndarray, y: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Check the similarity upper bound 1 / (1 / x + 1 / y - 1) for weighted overlaps x and y."""
    return (x > 0) & (x * y >= min_similarity * (x + y - x * y))


def _find_cross_class_candidates(
    shingles: Shingles, classes: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, Shingles]:
    """Return the texts that may match a text in another class, and their cross-class shingles.

    The returned ``Shingles`` uses zero-based ids for both texts and shingles.
    """
    unique_hashes, shingle_ids = np.unique(shingles.hashes, return_inverse=True)
    entry_classes = classes[shingles.owners]
    reference_class = np.empty(len(unique_hashes), np.int64)
    reference_class[shingle_ids] = entry_classes
    is_cross_class = (
        np.bincount(shingle_ids, reference_class[shingle_ids] != entry_classes)[
            shingle_ids
        ]
        > 0
    )
    max_weights = np.zeros(len(unique_hashes))
    np.maximum.at(max_weights, shingle_ids, shingles.shares)
    text_bound, other_bound = (
        shingles.totals(weights * is_cross_class)
        for weights in (shingles.shares, max_weights[shingle_ids])
    )
    is_candidate = _may_reach_threshold(
        text_bound, np.minimum(other_bound, 1), min_similarity
    )
    keep_mask = is_cross_class & is_candidate[shingles.owners]
    text_ids = (np.cumsum(is_candidate) - 1)[shingles.owners[keep_mask]]
    candidates = np.flatnonzero(is_candidate)
    return candidates, Shingles(
        len(candidates), text_ids, shingle_ids[keep_mask], shingles.shares[keep_mask]
    )


def _iter_weighted_overlaps(
    indexed_shingles: Shingles, probes: np.ndarray
) -> Iterator[tuple]:
    """Yield each probe and its overlap with every text, weighted by the probe and by that text.

    Frequent shingles use dense matrix products; the rest use an inverted index.
    """
    count, text_ids, shingle_ids, weights = indexed_shingles
    doc_freqs = np.bincount(shingle_ids)
    is_frequent = doc_freqs * _FREQUENT_ONE_IN >= count
    is_dense = is_frequent[shingle_ids]
    matrix = np.zeros((count, is_frequent.sum()))
    matrix[text_ids[is_dense], (np.cumsum(is_frequent) - 1)[shingle_ids[is_dense]]] = (
        weights[is_dense]
    )
    indicator = np.sign(matrix)
    sparse_entries = np.flatnonzero(~is_dense)
    postings = np.argsort(shingle_ids)
    posting_ends = np.cumsum(doc_freqs)
    offsets = np.searchsorted(text_ids[sparse_entries], np.arange(count + 1))
    for start in range(0, len(probes), _PROBES_PER_BATCH):
        batch = probes[start : start + _PROBES_PER_BATCH]
        for probe, probe_overlap, other_overlap in zip(
            batch, matrix[batch] @ indicator.T, indicator[batch] @ matrix.T
        ):
            probe_entries = sparse_entries[offsets[probe] : offsets[probe + 1]]
            lengths = doc_freqs[shingle_ids[probe_entries]]
            shifts = np.repeat(
                posting_ends[shingle_ids[probe_entries]] - np.cumsum(lengths), lengths
            )
            matches = postings[shifts + np.arange(len(shifts))]
            np.add.at(
                probe_overlap,
                text_ids[matches],
                np.repeat(weights[probe_entries], lengths),
            )
            np.add.at(other_overlap, text_ids[matches], weights[matches])
            yield probe, probe_overlap, other_overlap
