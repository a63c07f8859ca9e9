"""Exact substring deduplication using a distributed merge sort of suffixes.

Only anchored suffixes are needed, and a hash-count prefilter drops those that cannot start a
repeat. Each task sorts its remaining suffixes and splits them into one front-coded run per *cell*
(logical partition). A single shuffle groups the runs by cell, and a loser tree merges them into a
segment of the sparse suffix array with its longest common prefixes (LCPs). Repeats are derived
from that array, so string equality is always decided by comparing bytes, never hashes.

Even a passage shared by a third of the corpus does not skew the cells: each task deduplicates
identical pieces before the shuffle, and the distinct pieces at the passage's boundaries are
range-partitioned by sampled splitters. For a periodic span, such as a long run of one character,
only the first period is sorted.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    length,
    lit,
    nvl,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from patronlake.llm.anchored_suffixes import (
    PiecePartitioner,
    max_neighbour_lcps,
    half_window_hashes,
    pieces,
    repeat_extents,
    seed_length,
)
from patronlake.llm.documents import ROW_KEY, join_on_row_key, row_key
from patronlake.llm.periodic_texts import find_periodic_spans
from patronlake.llm.sorted_runs import SortedRun, merge
from patronlake.llm.stretched_texts import min_gap_size, long_spans, pad_text
from patronlake.workspace import pin

MIN_BYTES = 400
# Number of pieces a task merges at once, and the amount of text whose pieces it sorts at once.
PIECES_PER_CELL = 50_000
SORT_BUFFER_BYTES = 16 << 20
# The sample grows with the cell count up to this cap, which can still balance about 10 TB of text.
SAMPLE_BYTES = 512 << 20

_MAX_MIN_BYTES = 10_000
_MAX_TASKS = 200_000
_SAMPLES_PER_CELL = 64

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SCAN_TYPE = pa.struct([("hashes", pa.list_(pa.int64())), ("periodic", _SPANS_TYPE)])
_SPAN_SCHEMA = pa.schema([(name, pa.int64()) for name in (*ROW_KEY, "start", "end")])
_MESSAGE_SCHEMA = pa.schema([("cell", pa.int32()), ("run", pa.binary()), *_SPAN_SCHEMA])
_RUN_SCHEMA = pa.schema(
    [("lcp", pa.int16()), ("tail", pa.binary()), ("lead", pa.binary())]
    + [(name, pa.int64()) for name in (*ROW_KEY, "anchor")]
)


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    min_words: int | None = None,
    cell_pieces: int = PIECES_PER_CELL,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Add a ``spans`` column with the maximal ``[start, end)`` ranges of repeated UTF-8 bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in the
    same document or another. Occurrences may overlap, and all are marked, including the first.

    If ``min_words`` is set, repeats of that many words are marked regardless of byte length. The
    search then runs on padded texts, at about twice the cost, and also finds somewhat shorter
    repeats. Those are marked only within a contiguous span of ``min_bytes`` or ``min_words``.

    Null, empty and short texts have no spans; long texts are not truncated. All rows are preserved,
    even with a null ID, and duplicate rows count as repeats of each other. Other columns are
    preserved, except for an existing ``spans``. Empty input returns no rows. ``cell_pieces`` and
    ``sample_bytes`` are tuning parameters and do not affect the result.
    """
    if not 1 <= min_bytes <= _MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {_MAX_MIN_BYTES}")
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    gap = 0 if min_words is None else min_gap_size(min_bytes, min_words)
    size = octet_length("text").alias("size")
    scanned = pin(
        texts.select(*row_key(), size, _scan_text(min_bytes, gap).alias("scan"))
    )
    candidates = pin(_with_shared_hashes(scanned))
    min_cells = math.ceil(_total(candidates, F.size("shared")) / cell_pieces)
    n_cells = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_cells)
    n_samples = min(
        _SAMPLES_PER_CELL * n_cells, math.ceil(sample_bytes / min_bytes / 2)
    )
    windows = _sample_windows(texts, min_bytes, _total(scanned, "size"), n_samples)
    sample = (pad_text(window, gap)[:min_bytes] for window in windows)
    # Broadcast a plain tuple so that executors without this package can deserialise it.
    routing = spark.sparkContext.broadcast(
        tuple(PiecePartitioner.of(min_bytes, n_cells, sample))
    )
    other_columns = struct("*").dropFields("text", "shared").alias("others")
    repeat_spans = (
        join_on_row_key(docs, candidates, "inner")
        .select(*row_key(), col("text").cast("binary"), "shared", other_columns)
        # A retried task must produce the same runs. Breaking ties on the remaining columns makes
        # this join need the same columns as the final join, so both reuse one shuffle.
        .sortWithinPartitions(*ROW_KEY, col("others").cast("string"))
        .drop("others")
        .mapInArrow(
            partial(_build_sorted_runs, routing, gap),
            from_arrow_schema(_MESSAGE_SCHEMA),
        )
        .repartitionById(min(n_cells, _MAX_TASKS), "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda messages: _merge_cell(min_bytes, messages),
            from_arrow_schema(_SPAN_SCHEMA),
        )
        .unionByName(scanned.select(*ROW_KEY, inline("scan.periodic")))
    )
    spans = (
        _restore_original_spans(min_bytes, min_words) if gap else nvl("spans", array())
    )
    return join_on_row_key(docs, _merge_spans(repeat_spans)).withColumn("spans", spans)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **options: int
) -> DataFrame:
    """Remove repeated passages from ``text``, forwarding ``options`` to ``mark_repeats``.

    A character is removed entirely if any of its bytes is marked, so the result is valid UTF-8. All
    rows and other columns are preserved, and a null text stays null.
    """
    rows = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    marked = mark_repeats(rows, min_bytes, **options)
    remaining = _apply_to_text_bytes(
        lambda data: _bytes_outside_spans(
            data, _expand_to_char_boundaries(data, col("spans"))
        )
    )
    deduped_text = when(F.size("spans") > 0, remaining.cast("string")).otherwise(
        col("text")
    )
    return marked.select(
        col("row").withField("text", deduped_text).alias("row")
    ).select("row.*")


def remaining_bytes() -> Column:
    """Concatenate the bytes of ``text`` outside ``spans``. Multi-byte characters may be split."""
    return _apply_to_text_bytes(lambda data: _bytes_outside_spans(data, col("spans")))


def _apply_to_text_bytes(function: Callable[[Column], Column]) -> Column:
    """Apply ``function`` to the bytes of ``text``, copying them once rather than once per span."""
    return transform(array(nvl("text", lit("")).cast("binary")), function)[0]


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    parts = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(data)),
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    # The casts preserve the bytes; joining as strings takes one copy instead of one per part.
    return array_join(parts, "").cast("binary")


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    return transform(
        spans,
        lambda span: struct(
            _find_char_boundary(data, span["start"], -1).alias("start"),
            _find_char_boundary(data, span["end"], 1).alias("end"),
        ),
    )


def _find_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the UTF-8 character boundary nearest to ``offset`` in the direction of ``step``."""
    boundary = offset + 3 * step
    for distance in (2, 1, 0):
        candidate = offset + distance * step
        is_continuation = substring(data, candidate + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(candidate)
    return boundary


def _total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _scan_text(window: int, gap: int) -> Column:
    """Compute the ``periodic`` spans of ``text`` and the half-window ``hashes`` of its pieces.

    A hash that occurs more than once in the text is listed exactly twice.
    """

    def scan(text: bytes) -> dict[str, list]:
        periodic_spans = find_periodic_spans(text, window)
        text_pieces = pieces(text, window, periodic_spans)
        hash_counts = Counter(
            h for piece in text_pieces for h in half_window_hashes(text, piece, window)
        )
        return {
            "hashes": [
                *hash_counts,
                *(h for h, count in hash_counts.items() if count > 1),
            ],
            "periodic": [(start, end) for start, end, _ in periodic_spans],
        }

    @arrow_udf(from_arrow_type(_SCAN_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (scan(pad_text(text.as_py() or b"", gap)) for text in texts), _SCAN_TYPE
        )

    return scan_udf(col("text").cast("binary"))


def _with_shared_hashes(scanned: DataFrame) -> DataFrame:
    """Return the documents that have non-unique hashes, with those hashes in ``shared``."""
    hashes = scanned.select(*ROW_KEY, explode("scan.hashes").alias("hash"))
    shared_hashes = pin(hashes.groupBy("hash").count().where("count > 1").drop("count"))
    candidates = hashes.join(shared_hashes, "hash", "semi")
    return candidates.groupBy(*ROW_KEY).agg(collect_set("hash").alias("shared"))


def _sample_windows(
    texts: DataFrame, window: int, total_bytes: int, n_samples: int
) -> list[bytes]:
    """Uniformly sample about ``n_samples`` windows (at most twice that) to balance the cells."""
    stride = lit(max(total_bytes // n_samples, window))
    first_start = pmod(xxhash64("doc_id", "text"), stride)
    max_start = octet_length("text") - window
    offsets = texts.where(first_start <= max_start).select(
        col("text").cast("binary"),
        explode(sequence(first_start, max_start, stride)).alias("start"),
    )
    windows = offsets.select(substring("text", col("start") + 1, window))
    return [bytes(row[0]) for row in windows.limit(2 * n_samples).collect()]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into sorted ``spans`` for each document with a repeat."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    max_prev_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", col("start") > max_prev_end)
        .withColumn("span_no", count_if("is_apart").over(doc_window))
        .groupBy(*ROW_KEY, "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _restore_original_spans(min_bytes: int, min_words: int) -> Column:
    """Apply ``long_spans`` to each row. Only texts with ``spans`` are sent to Python workers."""

    def restore_spans(text: pa.Scalar, spans: pa.Scalar) -> list[tuple[int, int]]:
        bounds = [(span["start"], span["end"]) for span in spans.as_py() or ()]
        return long_spans(text.as_py(), bounds, min_bytes, min_words) if bounds else []

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def restore_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(restore_spans, texts, spans), _SPANS_TYPE)

    return restore_spans_udf(
        when(col("spans").isNotNull(), col("text").cast("binary")), "spans"
    )


def _build_sorted_runs(
    routing: Broadcast, gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert texts into messages keyed by cell: sorted runs and spans already known to repeat."""
    partitioner = PiecePartitioner(*routing.value)
    routed_pieces = _partition_pieces(partitioner, gap, batches)
    chunk_size = 2 * SORT_BUFFER_BYTES // max(partitioner.window, MIN_BYTES)
    for first in routed_pieces:
        by_cell, spans = _deduplicate_pieces(
            chain([first], islice(routed_pieces, chunk_size))
        )
        for cell, locations in by_cell.items():
            yield pa.RecordBatch.from_pylist(
                [{"cell": cell, "run": _serialise_run(locations)}], _MESSAGE_SCHEMA
            )
        # These spans pass through the merge unchanged, so they can go to any cell.
        passthrough = [
            dict(zip(_SPAN_SCHEMA.names, s), cell=hash(tuple(s)) % partitioner.cells)
            for s in spans
        ]
        yield pa.RecordBatch.from_pylist(passthrough, _MESSAGE_SCHEMA)


def _partition_pieces(
    partitioner: PiecePartitioner, gap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each candidate piece's cell, content (suffix, lead) and location (row key, anchor)."""
    for batch in batches:
        for row in zip(*batch.columns):
            doc_key, text_key, text, shared_hashes = (value.as_py() for value in row)
            text, is_unique, window = (
                pad_text(text, gap),
                set(shared_hashes).isdisjoint,
                partitioner.window,
            )
            text_pieces = pieces(text, window, find_periodic_spans(text, window))
            candidates = (
                piece
                for piece in text_pieces
                if not is_unique(half_window_hashes(text, piece, window))
            )
            for cell, (start, anchor, end) in partitioner.route(text, candidates):
                yield cell, (text[anchor:end], text[start:anchor]), (
                    doc_key,
                    text_key,
                    anchor,
                )


def _deduplicate_pieces(
    routed_pieces: Iterable[tuple],
) -> tuple[dict[int, dict], list[list[int]]]:
    """Return one location per distinct piece, grouped by cell, and the spans of all duplicates."""
    by_cell = defaultdict(dict)
    spans = []
    first_locations = {}
    for cell, content, location in routed_pieces:
        first_location = by_cell[cell].setdefault(content, location)
        if first_location is not location:
            first_locations[content] = first_location
            _add_span(spans, content, location)
    for content, location in first_locations.items():
        _add_span(spans, content, location)
    return by_cell, spans


def _add_span(
    spans: list[list[int]], content: Sequence[bytes], location: Sequence[int]
) -> None:
    """Append the piece's full span, or extend the last span if the piece starts within it."""
    (suffix, lead), (*key, anchor) = content, location
    start = anchor - len(lead)
    end = anchor + len(suffix)
    if spans and spans[-1][:2] == key and spans[-1][2] <= start <= spans[-1][3]:
        spans[-1][3] = max(spans[-1][3], end)
    else:
        spans.append([*key, start, end])


def _serialise_run(locations: dict) -> bytes:
    """Serialise pieces as a sorted, front-coded run in a compressed Arrow IPC stream."""
    contents = sorted(locations)
    suffixes, leads = zip(*contents)
    run = SortedRun.of(suffixes)
    columns = [run.lcps, run.tails(), leads, *zip(*map(locations.get, contents))]
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, _RUN_SCHEMA, options=options) as writer:
        writer.write_batch(pa.record_batch(columns, schema=_RUN_SCHEMA))
    return sink.getvalue().to_pybytes()


def _merge_cell(window: int, messages: pa.Table) -> pa.Table:
    """Merge a cell's runs and return their repeated spans along with the pass-through spans."""
    passthrough = messages.select(_SPAN_SCHEMA.names).drop_null()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    runs = [
        pa.ipc.open_stream(run.as_buffer(), options=options).read_next_batch()
        for run in messages["run"].drop_null()
    ]
    merged = merge(
        [
            SortedRun.from_tails(r["tail"].to_pylist(), r["lcp"].to_pylist())
            for r in runs
        ]
    )
    order, lcps = np.fromiter(merged, (np.int64, 2)).T
    seed_matches = np.flatnonzero(max_neighbour_lcps(lcps) >= seed_length(window))
    if not len(seed_matches):
        return passthrough
    matched_pieces = (
        pa.Table.from_batches(runs).drop_columns("tail").take(order[seed_matches])
    )
    left_extents, right_extents = repeat_extents(
        lcps[seed_matches], matched_pieces["lead"].to_pylist(), window
    )
    anchors = matched_pieces["anchor"].to_numpy()
    spans = pa.table(
        [
            *matched_pieces.select(ROW_KEY),
            anchors - left_extents,
            anchors + right_extents,
        ],
        schema=_SPAN_SCHEMA,
    )
    return pa.concat_tables([passthrough, spans.filter(right_extents > 0)])
