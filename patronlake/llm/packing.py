"""Pack documents into variable-length training sequences using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length. The pieces are hash-partitioned
into bounded-size *shards*, and each shard is packed independently, longest piece first:

- Each piece goes into the open sequence, of any length, that it fits most tightly.
- If none has space, a new sequence is opened at the length with the lowest expected cost per word.
- Finally, each sequence is resized to the cheapest length that holds its contents.

Only lengths are shuffled. Shards are large enough that the few underfilled sequences at the end of
each are negligible.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

from patronlake.llm.documents import (
    COPIES_PER_BATCH,
    ROW_KEY,
    WORD_PATTERN,
    replicate_rows,
    row_key,
    word_count,
)
from patronlake.workspace import pin

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 50_000

_PIECE_COLUMNS = ("doc_id", *ROW_KEY, "copy_no", "doc_length", "start", "length")
_PLACEMENT_COLUMNS = ("sequence_id", "capacity", "offset")


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    *,
    overhead: float = 64,
    attention_parity: float = 49_152,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in units of dense-layer cost per position.

    Each sequence has a fixed ``overhead``. ``attention_parity`` is the length at which attention
    costs as much as the dense layers, about twelve times the model's hidden size.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    length: Column | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece with its placement.

    Each row places ``length`` units, from ``start`` of document ``doc_id`` (of size
    ``doc_length``), at ``offset`` in sequence ``sequence_id`` (of size ``capacity``). ``costs``
    maps each allowed capacity to its cost. Units are words unless the ``length`` argument supplies
    another measure, such as a token count.

    Documents with null or zero length are skipped, and empty input returns no rows. Rows with a
    null id are packed. Duplicate rows are all packed and distinguished by ``copy_no``. Other
    columns are ignored. Ties on length are broken by a hash, so the result is deterministic.
    """
    costs = training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("give at least one length, and only positive ones")
    max_length = max(costs)
    doc_length = (
        (word_count() if length is None else length).cast("bigint").alias("doc_length")
    )
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    doc_counts = pin(docs.groupBy(doc_id, *row_key(), doc_length).count())
    pieces = (
        replicate_rows(doc_counts.filter("doc_length > 0"), "count", *ROW_KEY)
        .withColumn(
            "start", explode(expr(f"sequence(0L, doc_length - 1, {max_length})"))
        )
        .withColumn("length", expr(f"least(doc_length - start, {max_length})"))
        .select(*_PIECE_COLUMNS, xxhash64(*_PIECE_COLUMNS).alias("lot"))
    )
    num_shards = max(math.ceil(pieces.count() / shard_pieces), 1)
    schema = ", ".join(
        f"{name} bigint" for name in (*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS)
    )
    return (
        pieces.withColumn("shard", pmod("lot", lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(costs, shard), schema)
    )


def pack_texts(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Run ``pack_documents`` by word count and add the ``text`` of each piece.

    Concatenating a document's pieces in ``start`` order reproduces its text, including whitespace.
    """
    placements = pin(pack_documents(docs, costs, shard_pieces=shard_pieces))
    max_length = max(costs or SEQUENCE_LENGTHS)

    def split_into_pieces(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words), lit(1)), lit(max_length))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, max_length), "")
        )

    # Transforming a single-element array evaluates the regex once instead of once per piece.
    words = array(regexp_extract_all("text", lit(rf"(?:\A\s+)?{WORD_PATTERN}\s*"), 0))
    is_short = octet_length("text") <= 2 * max_length
    pieces = when(is_short, array("text")).otherwise(
        transform(words, split_into_pieces)[0]
    )
    texts = (
        docs.select(*row_key(), pieces.alias("parts"))
        .select(*ROW_KEY, posexplode("parts").alias("start", "text"))
        .withColumn("start", col("start").cast("bigint") * max_length)
    )
    return _with_texts(placements, texts).select(
        *placements.drop(*ROW_KEY).columns, "text"
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items into bins, returning each item's bin and offset and each bin's capacity.

    ``sizes`` must be sorted in descending order.
    """
    ascending_sizes = sizes[::-1]
    prefix_sums = [0, *accumulate(ascending_sizes)]

    def estimate_unit_cost(capacity: int, num_remaining: int) -> float:
        """Estimate a new bin's cost per unit packed.

        Assumes it is filled with items the size of the next one, then any that fit the gap.
        """
        size = ascending_sizes[num_remaining - 1]
        gap = capacity % size
        filler_total = prefix_sums[bisect_right(ascending_sizes, gap)]
        return costs[capacity] / min(
            prefix_sums[num_remaining], capacity - gap + min(gap, filler_total)
        )

    bins, offsets, loads = [], [], []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for i, size in enumerate(sizes):
        best_fit_idx = bisect_left(free_spaces, size)
        if best_fit_idx < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        else:
            candidates = (capacity for capacity in sorted(costs) if capacity >= size)
            free_space = min(
                candidates,
                key=lambda capacity: estimate_unit_cost(capacity, len(sizes) - i),
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    capacities_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    return (
        bins,
        offsets,
        [next(c for c in capacities_by_cost if c >= load) for load in loads],
    )


def _with_texts(placements: DataFrame, texts: DataFrame) -> DataFrame:
    """Join pieces to their texts, salting the key for copies past the first batch to avoid skew."""
    join_keys = [*ROW_KEY, "start"]
    texts = texts.dropDuplicates(join_keys)
    placements = placements.withColumn("batch", expr(f"copy_no div {COPIES_PER_BATCH}"))
    first_batch = placements.filter("batch = 0")
    later_batches = placements.filter("batch > 0")
    salted = texts.join(later_batches.select(*join_keys, "batch").distinct(), join_keys)
    return first_batch.join(texts, join_keys).unionByName(
        later_batches.join(salted, [*join_keys, "batch"])
    )


def _pack_shard(costs: Mapping[int, float], shard: pa.Table) -> pa.Table:
    pieces = shard.sort_by([("length", "descending"), ("lot", "ascending")])
    bins, offsets, capacities = map(
        np.array, best_fit_decreasing(pieces["length"].to_pylist(), costs)
    )
    sequence_ids = (shard["shard"][0].as_py() << 32) + bins
    columns = [*pieces.select(_PIECE_COLUMNS), sequence_ids, capacities[bins], offsets]
    return pa.table(columns, [*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS])
