"""Text padding that lets a single byte-based search also find repeats of many short words.

A *gap* of padding bytes is inserted between each word and the whitespace after it. The gaps within
a string depend only on that string, so equal strings stay equal. The padding byte never occurs in
UTF-8, so distinct strings stay distinct.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

_PADDING_BYTE = 0xFF
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))


def min_gap_size(min_bytes: int, min_words: int) -> int:
    """Return the smallest gap that pads ``min_words`` one-letter words to ``min_bytes``."""
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    return max(math.ceil((min_bytes - 1) / (min_words - 1)) - 2, 0)


def pad_text(text: bytes, gap: int) -> bytes:
    """Insert ``gap`` padding bytes between each word and the whitespace after it."""
    if not gap:
        return text
    gap_starts = _find_gap_starts(text, gap)
    is_text = np.ones(len(text) + gap * len(gap_starts), bool)
    for offset in range(gap):
        is_text[offset:][gap_starts] = False
    padded = np.full(len(is_text), _PADDING_BYTE, np.uint8)
    padded[is_text] = np.frombuffer(text, np.uint8)
    return padded.tobytes()


def long_spans(
    text: bytes, spans: Sequence[Sequence[int]], min_bytes: int, min_words: int
) -> list[tuple[int, int]]:
    """Map sorted spans from padded to original offsets, keeping those with enough bytes or words.

    Spans separated only by padding are merged.
    """
    gap = min_gap_size(min_bytes, min_words)
    padded_offsets = np.array(spans, np.int64)
    gap_starts = _find_gap_starts(text, gap)
    gap_counts = np.searchsorted(gap_starts, padded_offsets, "right")
    offsets_after_gap = np.maximum(
        padded_offsets, np.append(0, gap_starts + gap)[gap_counts]
    )
    result = []
    for start, end in (offsets_after_gap - gap * gap_counts).tolist():
        if end - start >= min_bytes or len(text[start:end].split()) >= min_words:
            result.append(
                (result.pop()[0] if result and result[-1][1] == start else start, end)
            )
    return result


def _find_gap_starts(text: bytes, gap: int) -> np.ndarray:
    """Return the start offset of each gap in the padded text."""
    is_space = np.frombuffer(text.translate(_IS_SPACE), bool)
    word_ends = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
    return word_ends + gap * np.arange(len(word_ends))
