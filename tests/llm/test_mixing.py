"""Test source targets against an exact-arithmetic reference and check mix schedule invariants."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from patronlake.llm import mixing, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, random_text, split_words

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * words_per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: float(weight * words_per_weight)
                for source, weight in uncapped.items()
            }
        capped |= newly_capped


def make_edge_case_rows():
    rows = [
        (n, random_text(n, 20 + n % 50), ["big", "big", "Z", "é", None][n % 5])
        for n in range(150)
    ]
    rows += [(200 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (300, random_text(1, 3000), "big"),
        (301, None, "blank"),
        (302, "a b c", ""),
    ]
    return [*rows, rows[0], rows[0], (None, random_text(2, 30), "Z")]


def plan_mix(docs, **options):
    sizes = mixing.document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1))
    )
    return sizes, targets, mixing.build_mix_schedule(sizes, targets, **options)


def assert_mix_matches_targets(sampled_rows, input_rows):
    sizes, totals = Counter(), Counter()
    for _, text, source in input_rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    expected = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in input_rows
    )
    assert Counter((row.doc_id, row.size) for row in sampled_rows) == expected
    for row in sampled_rows:
        totals[row.source] += row.taken
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= min(math.ceil(epochs), 3) * row.size
        )
    assert dict(totals) == pytest.approx(targets, abs=1)


def test_edge_case_mix_meets_targets_with_full_evenly_interleaved_blocks(spark):
    sizes, targets, schedule = plan_mix(
        create_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA), block_words=16
    )
    assert_mix_matches_targets(
        mixing.count_sampled_words(sizes, targets, schedule).collect(),
        make_edge_case_rows(),
    )
    words_by_slot = Counter()
    source_by_slot = {}
    words_consumed = defaultdict(int)
    for segment in sorted(schedule.collect()):
        assert (segment.offset, segment.first_word) == (
            words_by_slot[segment.slot],
            words_consumed[segment.row_no, segment.epoch],
        )
        assert source_by_slot.setdefault(segment.slot, segment.source) == segment.source
        words_by_slot[segment.slot] += segment.words
        words_consumed[segment.row_no, segment.epoch] += segment.words
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    last_slots = {source: slot for slot, source in source_by_slot.items()}.values()
    assert all(
        words == 16 or words < 16 and slot in last_slots
        for slot, words in words_by_slot.items()
    )
    slot_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - (slot + 1) * n / len(source_by_slot)) < 4
            for s, n in slot_counts.items()
        )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = create_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    baseline, repartitioned, reseeded = (
        Counter(
            plan_mix(docs.repartition(partitions), seed=seed)[2]
            .drop("row_no")
            .collect()
        )
        for partitions, seed in ((2, 0), (5, 0), (2, 1))
    )
    assert baseline == repartitioned != reseeded


def test_explicit_weights_with_missing_sources(spark):
    sizes = mixing.document_sizes(
        create_df(
            spark, [(n, "a b", s) for n, s in enumerate("abcd")], DOCUMENTS_SCHEMA
        )
    )
    rows = [("a", 1.0), ("a", 3.0), ("b", 1.0), ("c", None), ("absent", 9.0)]
    weights = create_df(spark, rows, "source string, weight double")
    for share, expected in ((0.5, [3, 1, 0, 0]), (10, [6, 6, 0, 0])):
        targets = mixing.compute_source_targets(sizes, weights, share=share)
        assert [row.target for row in sorted(targets.collect())] == expected


def test_mix_replicates_whole_documents_and_preserves_columns(spark):
    rows = [(n, "a b c d", "a" if n < 2 else "b", "mine", 1) for n in range(14)]
    rows[1] = rows[0]
    docs = create_df(
        spark,
        [*rows, (None, None, None, None, None)],
        f"{DOCUMENTS_SCHEMA}, size string, copies int",
    )
    mixed = mixing.mix_documents(docs, (5, 2, 1)).collect()
    assert Counter(row.source for row in mixed) == {"a": 6, "b": 8}
    assert set(map(tuple, mixed)) <= set(rows) and len(set(mixed)) == 9
    assert mixing.mix_documents(docs.limit(0), (5, 2, 1)).collect() == []


def test_source_mix_query_meets_targets_on_sample_data(spark, sample_dir):
    rows = (
        queries.read(spark, sample_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_mix_matches_targets(queries.source_mix(spark, sample_dir).collect(), rows)
