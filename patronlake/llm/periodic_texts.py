"""Detect spans of text that repeat with a short period, such as a run of one character.

A periodic span has an anchor in every period, up to hundreds of times as many as ordinary prose.
It is already known to repeat without a search, and only windows starting in its first period are
distinct.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class PeriodicSpan(NamedTuple):
    """A byte range from ``start`` to ``end`` (exclusive) that repeats every ``period`` bytes."""

    start: int
    end: int
    period: int


def find_periodic_spans(text: bytes, window_size: int) -> list[PeriodicSpan]:
    """Return, in order, the spans in which every byte lies in a window repeated within the span.

    The text is probed every ``window_size`` bytes, for periods up to that size. This can miss the
    start of a span or an entire short span; the regular search covers those cases.
    """
    spans, start = [], 0
    while start + window_size < len(text):
        match_pos = text.find(
            text[start : start + window_size], start + 1, start + 2 * window_size
        )
        if match_pos < 0:
            start += window_size
        else:
            spans.append(
                PeriodicSpan(
                    start,
                    _find_period_end(text, match_pos + window_size, match_pos - start),
                    match_pos - start,
                )
            )
            start = spans[-1].end - window_size + 1
    return spans


def iter_search_ranges(
    length: int, spans: Iterable[PeriodicSpan], window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield overlapping (start, end) ranges that cover every distinct window of a text."""
    range_start = 0
    for start, end, period in spans:
        yield range_start, start + period + window_size - 1
        range_start = end - window_size + 1
    yield range_start, length


def _find_period_end(text: bytes, end: int, period: int) -> int:
    """Find the end of a span known to be periodic up to ``end``, using exponential search."""
    step = 1
    while step:
        if text.startswith(text[end - period : end - period + step], end):
            end, step = end + step, 2 * step
        else:
            step //= 2
    return end
