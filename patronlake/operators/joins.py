"""Skew-aware lookup joins for tables dominated by a hot key, such as a shared guest id.

Joins are null-safe: null keys match each other, as they do in grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from patronlake.workspace import pin

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 100_000
MIN_HOT_ROWS = 50_000


def _join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check whether a DataFrame of primitive columns is small enough to broadcast.

    String and binary values are sized by byte length, since a few very long keys can be too large.
    """
    size_exprs = [
        (
            f"nvl(octet_length(`{name}`), 0) + 8L"
            if dtype in ("string", "binary")
            else "8L"
        )
        for name, dtype in rows.dtypes
    ]
    row_count, size_bytes = rows.selectExpr(
        "count(*)", f"nvl(sum({' + '.join(size_exprs)}), 0)"
    ).first()
    return row_count <= max_rows and size_bytes <= MAX_BROADCAST_BYTES


def join_small(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join with ``lookup``. Use only when the caller can bound the lookup's size."""
    return _join(rows, broadcast(lookup), keys, how)


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str, words: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Filter ``rows``, without shuffling them, to keys in ``lookup`` plus some false positives.

    The lookup keys are broadcast as a Bloom filter of at most ``words`` 64-bit words. At ten keys
    per word, the false positive rate is about one in twelve. If the key types differ they would
    hash differently, so ``rows`` is returned unfiltered.
    """
    if rows.schema[key].dataType != lookup.schema[key].dataType:
        return rows
    word_index = pmod(xxhash64(key), lit(words))
    mask = expr(
        " | ".join(f"shiftleft(1L, hash({key}, {seed}) & 63)" for seed in (1, 2))
    )
    bloom_filter = lookup.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    might_contain = (col("sieve_word") == word_index) & (
        col("sieve_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "semi")


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Return the values of ``key`` with too many rows for a single task.

    A hot key has at least ``min_rows`` rows and at least ``1 / MAX_HOT_KEYS`` of all rows. This
    bounds the result at ``MAX_HOT_KEYS`` keys, so it is safe to broadcast.
    """
    skew_threshold = rows.select(count("*") / MAX_HOT_KEYS).scalar()
    key_counts = rows.groupBy(key).agg(count("*").alias("size"))
    return pin(
        key_counts.filter(
            col("size") >= greatest(skew_threshold, lit(min_rows))
        ).select(key)
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    is_small: bool | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Left, semi or anti join with a narrow ``lookup`` that has one row per key.

    The lookup is measured first and broadcast if it is small. Otherwise only its hot-key rows are
    broadcast, and the remaining, evenly distributed keys use a shuffle join. A semi join is
    prefiltered with ``apply_bloom_filter`` so that few unmatched rows are shuffled.

    To reuse a lookup across joins, pin it once and pass its ``fits_broadcast`` as ``is_small``.
    """
    if is_small is None:
        lookup = pin(lookup)
        is_small = fits_broadcast(lookup, max_broadcast_rows)
    if is_small:
        return join_small(rows, lookup, [key], how)
    if how == "semi":
        rows = apply_bloom_filter(rows, lookup, key)
    hot_keys = find_hot_keys(rows, key, min_hot_rows)
    hot_rows, hot_lookup = (
        join_small(side, hot_keys, [key], "semi") for side in (rows, lookup)
    )
    other_rows = join_small(rows, hot_keys, [key], "anti")
    return _join(other_rows, lookup, [key], how).unionByName(
        join_small(hot_rows, hot_lookup, [key], how)
    )
