"""Test best-fit bin packing on hand-computed cases and the text-to-sequence round trip."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from patronlake.llm import queries
from patronlake.llm.documents import COPIES_PER_BATCH
from patronlake.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    pack_texts,
    training_costs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_text,
    split_words,
)


def validate_and_get_fill_ratio(chunks):
    """Assert that each sequence's chunks are contiguous and fit, then return the overall fill ratio."""
    loads, capacities = Counter(), {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == loads[chunk.sequence_id]
        loads[chunk.sequence_id] += chunk.length
        assert (
            capacities.setdefault(chunk.sequence_id, chunk.capacity)
            >= loads[chunk.sequence_id]
        )
    return loads.total() / sum(capacities.values())


def test_uses_best_fit_rather_than_first_fit():
    assert best_fit_decreasing([12, 9, 9, 2], {20: 1}) == (
        [0, 1, 1, 1],
        [0, 0, 9, 18],
        [20, 20],
    )


def test_new_bin_uses_cheapest_capacity_for_expected_load():
    assert best_fit_decreasing([5] * 6, {8: 8, 16: 17})[2] == [16, 16]
    assert best_fit_decreasing([4] * 8, {8: 8, 16: 17})[2] == [8] * 4


def test_downsizes_underfilled_bins():
    assert best_fit_decreasing([5, 5, 4, 4], {4: 9, 14: 10}) == (
        [0, 0, 0, 1],
        [0, 5, 10, 0],
        [14, 4],
    )
    assert best_fit_decreasing([9, 8, 3], {8: 10, 12: 11}) == (
        [0, 1, 0],
        [0, 0, 9],
        [12, 8],
    )


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None, database=None)
def test_single_capacity_matches_standard_best_fit_decreasing(sizes):
    sizes = sorted(sizes, reverse=True)
    expected_loads = []
    for size in sizes:
        best_load = max(
            (load for load in expected_loads if load + size <= 30), default=0
        )
        if best_load:
            expected_loads.remove(best_load)
        expected_loads.append(best_load + size)
    actual_loads = Counter()
    for bin_id, size in zip(best_fit_decreasing(sizes, {30: 1})[0], sizes):
        actual_loads[bin_id] += size
    assert sorted(actual_loads.values()) == sorted(expected_loads)


def test_edge_case_rows_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, n) for n in range(1, 70)),
        f"\n {random_text(1, 5000)}\t",
    ]
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    rows += [rows[-1], rows[20], (None, "no id", None)]
    docs = create_df(spark, rows, "doc_id bigint, text string, length string")
    costs = training_costs([8, 16, 32], overhead=1)
    packed = pack_documents(docs, costs, shard_pieces=100)
    chunks = pack_texts(docs, costs, shard_pieces=100).collect()
    reconstructed = defaultdict(str)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert len(split_words(chunk.text)) == chunk.length and chunk.start % 32 == 0
        reconstructed[chunk.doc_id, chunk.copy_no] += chunk.text
    expected = Counter((doc_id, text) for doc_id, text, _ in rows if split_words(text))
    assert (
        Counter((doc_id, text) for (doc_id, _), text in reconstructed.items())
        == expected
    )
    assert validate_and_get_fill_ratio(chunks) > 0.95
    repacked = pack_documents(docs.repartition(7), costs, shard_pieces=100)
    assert Counter(repacked.collect()) == Counter(packed.collect())


def test_preserves_text_for_every_copy_of_heavily_duplicated_row(spark):
    num_copies = 3 * COPIES_PER_BATCH + 1
    docs = create_df(spark, [(1, "a b c")] * num_copies + [(2, "d")])
    chunks = pack_texts(docs, {2: 1}).select("doc_id", "copy_no", "text").collect()
    expected = [
        (1, copy_no, text) for copy_no in range(num_copies) for text in ("a b ", "c")
    ]
    assert sorted(map(tuple, chunks)) == [*expected, (2, 0, "d")]


def test_custom_length_empty_input_and_empty_costs(spark):
    docs = documents(spark, ["abcde", None])
    chunks = (
        pack_documents(docs, {4: 1}, length=length("text"))
        .select("start", "length")
        .collect()
    )
    assert sorted(chunks) == [(0, 4), (4, 1)]
    assert pack_documents(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        pack_documents(docs, {})


def test_sample_data_packs_with_high_fill_ratio(spark, sample_dir):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    total_words = sum(
        len(split_words(text))
        for _, text in queries.read_texts(spark, sample_dir).collect()
    )
    assert sum(chunk.length for chunk in chunks) == total_words
    assert (
        validate_and_get_fill_ratio(chunks) > 0.99
        and len({chunk.capacity for chunk in chunks}) > 1
    )
