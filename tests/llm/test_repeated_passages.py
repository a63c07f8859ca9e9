"""Test the loser tree merge against ``sorted`` and repeat detection against brute-force window counts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlake.llm import queries, sorted_runs
from patronlake.llm.anchored_suffixes import PiecePartitioner, pieces
from patronlake.llm.periodic_texts import find_periodic_spans
from patronlake.llm.repeated_passages import mark_repeats, remove_repeats
from patronlake.llm.sorted_runs import SortedRun, merge
from patronlake.llm.stretched_texts import min_gap_size, long_spans, pad_text
from patronlake.workspace import default_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edited, create_df, random_text

SHORT_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=8).map(bytes)
PERIODIC_TEXTS = st.lists(
    st.builds(bytes.__mul__, SHORT_STRINGS, st.integers(1, 12))
).map(b"".join)


def reference_spans(texts, window):
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    for data in encoded:
        spans = []
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + window))
        yield spans


def reference_word_spans(texts, min_words):
    pattern = re.compile(rb"(?<!\S)(?=((?:\S+\s+){%d}\S+))" % (min_words - 1))
    matches_by_text = [list(pattern.finditer((text or "").encode())) for text in texts]
    ngram_counts = Counter(match[1] for matches in matches_by_text for match in matches)
    return [
        [match.span(1) for match in matches if ngram_counts[match[1]] > 1]
        for matches in matches_by_text
    ]


def reference_passage_bytes(texts, window, min_words):
    padding = "\x01" * min_gap_size(window, min_words)
    padded_texts = [re.sub(r"(?a)(?<=\S)(?=\s)", padding, text) for text in texts]
    for text, spans in zip(padded_texts, reference_spans(padded_texts, window)):
        passages = [
            text.encode()[start:end].replace(b"\x01", b"") for start, end in spans
        ]
        yield sum(
            len(passage)
            for passage in passages
            if len(passage) >= window or len(passage.split()) >= min_words
        )


def get_covered_positions(spans_by_text):
    return {
        (n, i)
        for n, spans in enumerate(spans_by_text)
        for span in spans
        for i in range(*span)
    }


def collect_repeated_spans(spark, texts, window, **options):
    marked_df = mark_repeats(documents(spark, texts), window, **options)
    return [
        list(map(tuple, row.spans)) for row in sorted(marked_df.drop("text").collect())
    ]


@given(
    st.lists(st.lists(SHORT_STRINGS, min_size=1, max_size=8).map(sorted), max_size=9)
)
@settings(deadline=None, database=None)
def test_merging_front_coded_runs_returns_sorted_order_and_lcps(sorted_lists):
    runs = [
        SortedRun.from_tails(run.tails(), run.lcps)
        for run in map(SortedRun.of, sorted_lists)
    ]
    strings = [string for sorted_list in sorted_lists for string in sorted_list]
    merged = list(merge(runs))
    sorted_strings = sorted(strings)
    assert sorted(index for index, _ in merged) == list(range(len(strings)))
    assert [strings[index] for index, _ in merged] == sorted_strings
    expected_lcps = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert [lcp for _, lcp in merged] == expected_lcps


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    compared_lengths = []
    common_prefix = sorted_runs.common_prefix

    def common_prefix_spy(first, second, known_lcp):
        compared_lengths.append(common_prefix(first, second, known_lcp) - known_lcp)
        return known_lcp + compared_lengths[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    runs = [
        SortedRun.of([b"x" * 300 + b"%04d" % n for n in range(first, 800, 8)])
        for first in range(8)
    ]
    lcp_increase = sum(lcp for _, lcp in merge(runs)) - sum(
        sum(run.lcps) for run in runs
    )
    assert sum(compared_lengths) == lcp_increase


def test_sampled_partitioner_reduces_skew_and_colocates_equal_windows():
    texts = [
        f"{random_text(n, 15)} {random_text(0, 12)} {random_text(n + 999, 15)}".encode()
        for n in range(1, 400)
    ]
    windows = [text[i : i + 60] for text in texts for i in range(len(text) - 59)]
    sample = random.Random(0).sample(windows, 3000)
    unsampled = PiecePartitioner.of(60, 5000, [])
    sampled = PiecePartitioner.of(60, 5000, sample)
    max_cell_sizes = []
    for partitioner in (unsampled, sampled):
        locations_by_window, pieces_by_cell, routed_counts = (
            defaultdict(set),
            defaultdict(set),
            Counter(),
        )
        for text in texts:
            for cell, (start, anchor, end) in partitioner.route(text, pieces(text, 60)):
                pieces_by_cell[cell].add((text[start:anchor], text[anchor:end]))
                for i in range(start, end - 59):
                    locations_by_window[text[i : i + 60]].add((cell, anchor - i))
                    routed_counts[text[i : i + 60]] += 1
        assert routed_counts == Counter(windows) and all(
            len(locations) == 1 for locations in locations_by_window.values()
        )
        max_cell_sizes.append(max(map(len, pieces_by_cell.values())))
    assert max_cell_sizes[1] < max_cell_sizes[0] / 2


@pytest.mark.parametrize("window", [1, 7, 13, 20])
def test_spans_match_reference_for_random_two_letter_texts(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(60)]
    assert collect_repeated_spans(spark, texts, window, cell_pieces=100) == list(
        reference_spans(texts, window)
    )


def test_spans_match_reference_for_duplicates_overlaps_and_edge_cases(spark):
    passage = random_text(1, 150)
    boundary_text = "".join(random.Random(1).choices("abcdefgh", k=1200))
    texts = [
        f"{random_text(10 + n, n)} {passage} {random_text(99 + n, 80 - n)}"
        for n in range(80)
    ]
    texts += [edited(random_text(2, 400), seed, 3) for seed in range(30)]
    texts += [
        f"<{boundary_text[:400]}>",
        f"({boundary_text[:400]})",
        f"<{boundary_text[400:799]}>",
        f"({boundary_text[400:799]})",
    ]
    texts += [
        boundary_text[800:1000],
        boundary_text[1000:],
        boundary_text[800:],
        "z" * 400,
        "y" * 401,
        "abc" * 500,
    ]
    texts += [
        f"{random_text(3, 30_000)} {passage} {random_text(3, 100)}",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_repeated_spans(spark, texts, 400) == list(
        reference_spans(texts, 400)
    )


@given(PERIODIC_TEXTS, st.integers(1, 12))
@settings(deadline=None, database=None)
def test_skipping_periodic_spans_preserves_distinct_windows_and_marks_only_repeats(
    text, window
):
    periodic_spans = find_periodic_spans(text, window)
    starts = range(len(text) - window + 1)
    text_pieces = pieces(text, window, periodic_spans)
    searched_starts = {
        i for start, _, end in text_pieces for i in range(start, end - window + 1)
    }
    all_counts, searched_counts = (
        Counter(text[i : i + window] for i in offsets)
        for offsets in (starts, searched_starts)
    )
    all_repeats = [
        (i, i + window) for i in starts if all_counts[text[i : i + window]] > 1
    ]
    searched_repeats = [
        (i, i + window)
        for i in searched_starts
        if searched_counts[text[i : i + window]] > 1
    ]
    assert set(searched_counts) == set(all_counts)
    assert get_covered_positions(
        [searched_repeats + [(start, end) for start, end, _ in periodic_spans]]
    ) == get_covered_positions([all_repeats])


@pytest.mark.parametrize("unit", ["a", "spam ", "=-é"])
def test_long_periodic_text_yields_few_pieces_and_matches_other_texts(spark, unit):
    texts = [f"<{unit * 1_000_000}>", f"({(unit * 400).encode()[:400].decode()})"]
    data = texts[0].encode()
    assert len(list(pieces(data, 400, find_periodic_spans(data, 400)))) < 500
    assert collect_repeated_spans(spark, texts, 400) == [
        [(1, len(data) - 1)],
        [(1, 401)],
    ]


@given(
    st.text("a \né", max_size=30).map(str.encode), st.integers(1, 20), st.integers(2, 5)
)
@settings(deadline=None, database=None)
def test_padded_spans_map_back_to_original_offsets(text, min_bytes, min_words):
    gap = min_gap_size(min_bytes, min_words)
    padded = pad_text(text, gap)
    assert padded == re.sub(rb"(?<=\S)(?=\s)", b"\xff" * gap, text)
    assert len(pad_text(b" ".join([b"a"] * min_words), gap)) >= min_bytes
    for start in range(len(padded) + 1):
        suffix = padded[start:].replace(b"\xff", b"")
        is_long = len(suffix) >= min_bytes or len(suffix.split()) >= min_words
        expected = [(len(text) - len(suffix), len(text))] if is_long else []
        assert (
            long_spans(text, [(start, len(padded))], min_bytes, min_words) == expected
        )


def test_marks_passages_meeting_word_or_byte_threshold(spark):
    rng = random.Random(0)
    words_51, words_50 = (
        " ".join(rng.choices("abcdefgh", k=count)) for count in (51, 50)
    )
    bytes_400, bytes_399 = (
        "".join(rng.choices("abcdefgh", k=count)) for count in (400, 399)
    )
    passages = words_51, words_50, bytes_400, bytes_399
    texts = [
        f"{left}{passage}{right}"
        for passage in passages
        for left, right in ("<>", "()")
    ]
    expected = [[(1, 102)]] * 2 + [[]] * 2 + [[(1, 401)]] * 2 + [[]] * 2
    assert collect_repeated_spans(spark, texts, 400, min_words=51) == expected


def test_word_threshold_finds_all_repeats_and_marks_only_repeats(spark):
    texts = [
        f"{random_text(100 + n, n)} {random_text(n % 20, 42 + n % 20)} {random_text(-n, 9)}"
        for n in range(80)
    ]
    texts += [edited(random_text(200, 2000), seed, 20) for seed in range(2)]
    texts += [
        f"{random_text(300, 12_000)}\n{random_text(300, 51)}",
        "a " * 60,
        " " * 300,
        *EDGE_CASE_TEXTS,
    ]
    marked_positions = get_covered_positions(
        collect_repeated_spans(spark, texts, 400, min_words=51, cell_pieces=100)
    )
    assert marked_positions >= get_covered_positions(
        reference_spans(texts, 400)
    ) | get_covered_positions(reference_word_spans(texts, 51))
    assert marked_positions <= get_covered_positions(reference_spans(texts, 100))


@pytest.mark.parametrize("options", [{}, {"min_words": 51}])
def test_removal_respects_character_boundaries_and_keeps_all_rows(spark, options):
    passage = random_text(1, 100)
    duplicate_text = random_text(2, 100)
    # The characters on either side of the passage differ only in their outer bytes.
    rows = [
        (1, f"aé{passage}😀b", "x"),
        (None, f"cũ{passage}😁d", None),
        (2, None, "x"),
    ]
    rows += [
        (3, duplicate_text, "x"),
        (3, duplicate_text, "x"),
        (3, "short", "x"),
        (None, random_text(4, 100), "x"),
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, spans string")
    assert Counter(map(tuple, remove_repeats(docs_df, **options).collect())) == Counter(
        [
            (1, "ab", "x"),
            (None, "cd", None),
            (3, "", "x"),
            (3, "", "x"),
            rows[2],
            *rows[5:],
        ]
    )
    assert remove_repeats(docs_df.limit(0), **options).collect() == []


def test_repeated_bytes_matches_reference_on_sample_data(spark, sample_root):
    data_dir, expected = f"{sample_root}/sf0.001", []
    ids, texts = zip(*queries.read_texts(spark, data_dir).collect())
    passage_byte_counts = reference_passage_bytes(texts, 400, 51)
    for doc_id, text, spans, passage_bytes in zip(
        ids, texts, reference_spans(texts, 400), passage_byte_counts
    ):
        remaining = bytearray(text.encode())
        size = len(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, size, size - len(remaining), len(spans), digest, passage_bytes)
        )
    assert sorted(
        map(tuple, queries.repeated_bytes(spark, data_dir).collect())
    ) == sorted(expected)


def test_repeated_bytes_reports_51_word_passage_below_removal_threshold(
    spark, tmp_path
):
    rng = random.Random(0)
    words_51, words_50 = (
        " ".join(rng.choices("abcdefgh", k=count)) for count in (51, 50)
    )
    bytes_400, duplicate_text = (
        "".join(rng.choices("abcdefgh", k=count)) for count in (400, 450)
    )
    # Each case is (doc_id, text, remaining text, removed span count, bytes in repeated passages).
    cases = [
        (1, f"<{words_51}>", f"<{words_51}>", 0, 101),
        (1, f"({words_51})[{bytes_400}]", f"({words_51})[]", 1, 501),
        (None, f"<{bytes_400}>", "<>", 1, 400),
        (None, f"<{words_50}>", f"<{words_50}>", 0, 0),
        (2, f"({words_50})", f"({words_50})", 0, 0),
        (3, None, "", 0, 0),
        *[(4, duplicate_text, "", 1, 450)] * 2,
    ]
    create_df(spark, [case[:2] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = Counter()
    for doc_id, text, remaining, span_count, passage_bytes in cases:
        size = len(text or "")
        digest = hashlib.sha256(remaining.encode()).hexdigest()
        expected[
            doc_id, size, size - len(remaining), span_count, digest, passage_bytes
        ] += 1
    assert (
        Counter(map(tuple, queries.repeated_bytes(spark, str(tmp_path)).collect()))
        == expected
    )


def test_texts_are_shuffled_once(spark, sample_root):
    docs_df = queries.read(spark, f"{sample_root}/sf0.001", "documents")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = remove_repeats(
            docs_df.selectExpr("*", "map(lang, 1) AS tags"), min_words=51
        )
        deduplicated_df.collect()
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan
