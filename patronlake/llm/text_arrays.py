"""Texts as flat NumPy arrays, for vectorised processing of thousands of texts per task.

Words, lines and n-grams are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Keep slabs small enough for their arrays to fit in the CPU cache.
SLAB_BYTES = 1 << 19
SLAB_TEXTS = 1 << 12
_SPANS_PER_BATCH = 1 << 14

# UTF-8 byte classes. A non-ASCII character is a WIDE lead byte plus FOLLOWING continuation bytes.
SPACE, LOWER, UPPER, DIGIT, WIDE, FOLLOWING, SYMBOL, PAUSE, MARK = range(9)
_BYTES_BY_CHAR_CLASS = {
    SPACE: b" \t\n\v\f\r",
    LOWER: string.ascii_lowercase.encode(),
    UPPER: string.ascii_uppercase.encode(),
    DIGIT: string.digits.encode(),
    WIDE: range(0xC0, 0x100),
    FOLLOWING: range(0x80, 0xC0),
    SYMBOL: b"#*$%&|<>",
    PAUSE: b".,;:",
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, members in _BYTES_BY_CHAR_CLASS.items()
            if byte in members
        ),
        MARK,
    )
    for byte in range(256)
)


class HashedItems(NamedTuple):
    """Ordered items, such as words or lines, each stored as a hash and the index of its text."""

    hashes: np.ndarray
    owners: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, HashedItems]:
        """Return the start indices and hashed items of the n-grams within each text."""
        count = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:count]
        for shift in range(1, n):
            hashes = mix64(hashes) + self.hashes[shift : shift + count]
        starts = np.flatnonzero(self.owners[:count] == self.owners[n - 1 :])
        return starts, HashedItems(hashes[starts], self.owners[starts])

    def keys(self) -> np.ndarray:
        """Return keys that match for identical items within the same text."""
        return self.hashes + mix64(self.owners.astype(np.uint64))


class TextSlab:
    """A batch of concatenated texts, each followed by a line feed. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.count = len(encoded)
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self.data = b"\n".join([*encoded, b""])
        self.kinds = np.frombuffer(self.data.translate(_CHAR_CLASS_TABLE), np.uint8)

    def count_bytes(self, char_class: int) -> np.ndarray:
        """Count the bytes of ``char_class`` in each text."""
        counts = np.add.reduceat(
            self.kinds == char_class, self.offsets[:-1], dtype=np.int64
        )
        return counts - (char_class == SPACE)

    def count_items(self, text_indices: np.ndarray) -> np.ndarray:
        """Count the items in each text, given the text index of every item."""
        return np.bincount(text_indices, minlength=self.count)

    def words(self, *, fold_case: bool = False) -> HashedItems:
        """Hash the whitespace-delimited words, lowercasing ASCII letters if ``fold_case``."""
        boundaries = np.flatnonzero(np.diff(self.kinds != SPACE, prepend=False))
        return self._items(
            self.data.lower() if fold_case else self.data,
            boundaries[::2],
            boundaries[1::2],
        )

    def tokens(self) -> HashedItems:
        """Split words at boundaries between alphanumerics and punctuation, and hash the tokens."""
        token_types = (self.kinds != SPACE).view(np.int8) + (self.kinds >= SYMBOL)
        boundaries = np.flatnonzero(np.diff(token_types, prepend=np.int8(0)) != 0)
        token_indices = np.flatnonzero(token_types[boundaries])
        return self._items(
            self.data, boundaries[token_indices], boundaries[token_indices + 1]
        )

    def lines(self) -> HashedItems:
        """Hash the non-blank lines. Only a line feed ends a line."""
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        starts = np.append(0, ends[:-1] + 1)
        is_non_blank = np.logical_or.reduceat(self.kinds != SPACE, starts)
        return self._items(self.data, starts[is_non_blank], ends[is_non_blank])

    def _items(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> HashedItems:
        text_indices = np.repeat(
            np.arange(self.count), np.diff(np.searchsorted(starts, self.offsets))
        )
        uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
            batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
            hashes[batch] = _hash_spans(uint64_view, starts[batch], ends[batch])
        return HashedItems(hashes, text_indices)


def measure(
    kernel: Callable[[TextSlab], Mapping], schema_ddl: str, text_col: str = "text"
) -> Column:
    """Compute a ``schema_ddl`` struct for each text. ``kernel`` must return one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def measure_udf(texts: pa.Array) -> pa.Array:
        results = [kernel(slab) for slab in iter_slabs(texts)]
        columns = [
            pa.concat_arrays([pa.array(x[f.name], f.type) for x in results])
            for f in arrow_fields
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return measure_udf(text_col)


def iter_slabs(texts: pa.Array) -> Iterator[TextSlab]:
    """Split a batch at text boundaries into slabs of about ``SLAB_BYTES``."""
    for chunk_start in range(0, len(texts), SLAB_TEXTS):
        chunk = texts.slice(chunk_start, SLAB_TEXTS)
        lengths = pc.binary_length(chunk).fill_null(0).to_numpy()
        split_points = np.flatnonzero(np.diff(np.cumsum(lengths) // SLAB_BYTES)) + 1
        for start, end in pairwise([0, *split_points, len(chunk)]):
            yield TextSlab(chunk[start:end])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    match_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[match_indices + 1]] = True
    is_duplicated = is_redundant.copy()
    is_duplicated[order[match_indices]] = True
    return is_duplicated, is_redundant


def _hash_spans(
    uint64_view: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash non-empty spans. ``uint64_view[i]`` holds the eight bytes starting at offset ``i``."""
    block_counts = (ends - starts + 7) >> 3
    first_blocks = np.cumsum(block_counts) - block_counts
    span_indices = np.repeat(np.arange(len(starts)), block_counts)
    relative_offsets = (np.arange(len(span_indices)) - first_blocks[span_indices]) << 3
    offsets = starts[span_indices] + relative_offsets
    widths = np.minimum(ends[span_indices] - offsets, 8)
    blocks = uint64_view[offsets] << (64 - 8 * widths).view(np.uint64)
    prefix_sums = np.cumsum(
        mix64(blocks ^ mix64((relative_offsets + widths).view(np.uint64)))
    )
    return np.diff(prefix_sums[first_blocks + block_counts - 1], prepend=np.uint64(0))
