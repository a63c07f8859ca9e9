"""Mix data sources to target weights using a low-discrepancy schedule.

The schedule is a sequence of *slots*, each holding one fixed-size *block* of words. Slot i maps to
the point i times the golden ratio, modulo 1, and is assigned to the source whose cumulative weight
interval contains that point. The points cover every interval evenly, so any range of slots, and
thus any training batch, closely matches the target proportions. Each source's documents are
shuffled, concatenated and split into blocks; its n-th slot receives its n-th block.

The points are quantized to one step per slot, using a stride that visits every step exactly once.
Each source therefore gets exactly the number of blocks its target requires, even in a small corpus.

Neither a large source nor the list of sources has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from patronlake.llm.documents import replicate_rows, word_count
from patronlake.operators.joins import join_lookup
from patronlake.operators.ordering import add_row_numbers
from patronlake.workspace import pin

BLOCK_WORDS = 2048
MAX_EPOCHS = 3

_STRIPE_BITS = 12
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def document_sizes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``row_no`` and ``extra_cols``.

    Null text has size 0, and a null source is treated as a regular source. Duplicate rows and rows
    with a null id count as separate documents. Other columns are ignored. This is the only scan of
    the text column.
    """
    row_no = monotonically_increasing_id().alias("row_no")
    return pin(
        docs.select("doc_id", "source", word_count().alias("size"), row_no, *extra_cols)
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, nulls last.
    """
    ranked = add_row_numbers(
        sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(w) for w in pattern])[(col("position") - 1) % len(pattern)]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Return each source's ``source_size`` and ``target`` in words, keyed by ``source_no``.

    A ``share`` of the total word count is allocated in proportion to ``weight``. Targets are capped
    at ``max_epochs`` times the source size, and the excess is redistributed to the other sources by
    weight. A source without a positive weight has a target of 0. A source listed more than once
    uses its maximum weight.
    """
    max_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = pin(
        sizes.select("source", "size")
        .unionByName(max_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.max("weight"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
        .withColumn("most", col("source_size") * float(max_epochs))
        .withColumn("source_no", monotonically_increasing_id())
    )
    target = least("most", col("weight") * _solve_words_per_weight(sources, share))
    target = when(col("weight") > 0, target).otherwise(0.0)
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def build_mix_schedule(
    sizes: DataFrame,
    targets: DataFrame,
    *,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix schedule, with one row per document segment per slot.

    Each row places ``words`` words, starting at ``first_word`` of document ``doc_id`` (``row_no``)
    from ``source``, at ``offset`` in ``slot``. ``epoch`` is the number of times those words were
    scheduled earlier. All indices are zero-based.

    Each source contributes its target, rounded down, so only its last block can be partial. Long
    documents span several blocks and empty ones are skipped. The result is deterministic for the
    same rows and ``seed``, regardless of partitioning. Empty input returns no rows. See
    ``document_sizes`` for the handling of nulls, duplicate rows and other columns.
    """
    quota = floor("target")
    sources = targets.withColumns(
        {"quota": quota, "blocks": _ceil_div(quota, block_words)}
    )
    sources = sources.filter("blocks > 0")
    segments = _split_into_blocks(
        join_lookup(sizes, sources, "source"), block_words, seed
    )
    return segments.join(_rank_slots(sources), ["source_no", "block"]).select(
        "slot", "offset", "source", "doc_id", "row_no", "epoch", "first_word", "words"
    )


def count_sampled_words(
    sizes: DataFrame, targets: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words scheduled) to every row of ``sizes``."""
    sampled_words = schedule.groupBy("row_no").agg(F.sum("words").alias("taken"))
    with_targets = join_lookup(sizes, targets.drop("source_no"), "source")
    return with_targets.join(sampled_words, "row_no", "left").fillna(0, "taken")


def mix_documents(
    docs: DataFrame, pattern: Sequence[float], *, seed: int = 0
) -> DataFrame:
    """Resample rows to match the source weights from ``assign_cyclic_weights``.

    Texts are never split: the document that straddles a source's target is rounded to the nearest
    whole copy. Rows without words are dropped. Rows with the same id, source and text all count
    and are treated as interchangeable. All columns are preserved, regardless of name. Empty input
    returns no rows.
    """
    row_hash = xxhash64("doc_id", "source", "text").alias("identity")
    sizes = document_sizes(docs, row_hash)
    targets = compute_source_targets(sizes, assign_cyclic_weights(sizes, pattern))
    sampled = count_sampled_words(
        sizes, targets, build_mix_schedule(sizes, targets, seed=seed)
    ).filter("taken > 0")
    keys = [nvl("doc_id", lit(0)).alias("doc_key"), "identity"]
    copy_counts = sampled.groupBy(*keys).agg(
        expr("sum(bigint(round(taken / size)))").alias("copies")
    )
    rows = docs.select("doc_id", row_hash, struct("*").alias("row"))
    deduplicated = rows.groupBy(*keys).agg(F.first("row").alias("row"))
    with_counts = deduplicated.join(pin(copy_counts), ["doc_key", "identity"])
    return replicate_rows(with_counts, "copies", "identity").select("row.*")


def golden_stride(steps: int) -> int:
    """Return a stride coprime to ``steps`` and close to ``steps`` divided by the golden ratio.

    The discrepancy of the points is bounded by the sum of the continued fraction terms of
    stride / steps (all 1 for the golden ratio), so the stride with the smallest sum is chosen.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend, divisor = 0, steps, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    ideal = round(steps * _GOLDEN_SECTION)
    candidates = sorted(
        range(max(ideal - 200, 1), ideal + 201), key=lambda s: abs(s - ideal)
    )
    return min(
        (s for s in candidates if math.gcd(s, steps) == 1), key=sum_partial_quotients
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for words per unit weight by water-filling, until no more sources reach their cap."""
    level = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("most") <= col("weight") * level)
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, col("most")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_level = (share * total_words - capped_words) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level


def _rank_slots(sources: DataFrame) -> DataFrame:
    """Return each ``slot`` with its ``source_no`` and its rank within that source, ``block``."""
    source_hash = xxhash64("source")
    intervals = pin(
        _with_prefix_sum(
            sources, [], _hash_to_stripe(source_hash), [source_hash, "source"], "blocks"
        )
    )
    num_slots, num_sources = intervals.select(
        zeroifnull(F.sum("blocks")), count("*")
    ).first()
    steps = max(num_slots, 1)
    point = col("slot").cast("decimal(19, 0)") * golden_stride(steps) % steps
    points = (
        sources.sparkSession.range(num_slots)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
    )
    # Range-join points to intervals using equal-width bins, with more bins than sources.
    bin_width = max(num_slots // max(num_sources, 1 << _STRIPE_BITS), 1)
    first = col("before")
    last = col("before") + col("blocks") - 1
    overlapping_bins = sequence(_div(first, bin_width), _div(last, bin_width))
    binned_intervals = intervals.withColumn("cell", explode(overlapping_bins))
    assigned_slots = (
        points.withColumn("cell", _div(col("point"), bin_width))
        .join(binned_intervals, "cell")
        .filter(col("point").between(first, last))
        .select("source_no", "slot", lit(1).alias("one"))
    )
    stripe = _div(col("slot"), (num_slots >> _STRIPE_BITS) + 1)
    ranked = _with_prefix_sum(assigned_slots, ["source_no"], stripe, ["slot"], "one")
    return ranked.select("source_no", col("before").alias("block"), "slot")


def _split_into_blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's documents, repeating to fill its quota, and split into blocks."""
    shuffle_key = xxhash64("doc_id", "size", lit(seed))
    order = [shuffle_key, "doc_id", "row_no"]
    eligible = docs.filter("size > 0 AND blocks > 0")
    with_offsets = _with_prefix_sum(
        eligible, ["source_no"], _hash_to_stripe(shuffle_key), order, "size"
    )
    starts = expr("sequence(before, quota - 1, source_size)")
    copies = with_offsets.filter("before < quota").select(
        "*", posexplode(starts).alias("epoch", "start")
    )
    start = col("start")
    end = least(col("start") + col("size"), "quota")
    blocks = sequence(_div(start, block_words), _div(end - 1, block_words))
    block_start = col("block") * block_words
    segment_start = greatest(start, block_start)
    return copies.withColumn("block", explode(blocks)).withColumns(
        {
            "offset": segment_start - block_start,
            "first_word": segment_start - start,
            "words": least(end, block_start + block_words) - segment_start,
        }
    )


def _with_prefix_sum(
    df: DataFrame,
    group_cols: list[str],
    stripe: Column,
    order: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` within each group.

    ``stripe`` splits a group into contiguous ranges, so a task sums one range rather than the
    whole group. It must be non-decreasing in ``order``.
    """

    def sum_preceding(partition_cols: list[str], *order_cols: Column | str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return zeroifnull(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    striped = df.withColumn("stripe", stripe)
    keys = [*group_cols, "stripe"]
    stripe_totals = striped.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    stripe_offsets = stripe_totals.select(
        *keys, sum_preceding(group_cols, "stripe").alias("before")
    )
    prefix_sum = col("before") + sum_preceding(keys, *order)
    return (
        striped.join(stripe_offsets, keys)
        .withColumn("before", prefix_sum)
        .drop("stripe")
    )


def _hash_to_stripe(hash_col: Column) -> Column:
    return shiftright(hash_col, 64 - _STRIPE_BITS)


def _div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _ceil_div(value: Column, divisor: int) -> Column:
    return _div(value + divisor - 1, divisor)
