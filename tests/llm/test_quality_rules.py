"""Test base rule counts against a pure-Python reference and the likelihood ratio against labels."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from patronlake.llm import queries
from patronlake.llm.quality_rules import COUNT_COLUMNS, PSEUDO_COUNT, apply_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    random_text,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_counts_match_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 150_000),
        "a b",
        "c a b c",
        (random_text(2, 30) + "\n") * 3,
    ]
    docs = documents(spark, texts)
    for row in apply_rules(docs, docs).collect():
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            texts[row.doc_id]
        )


def test_base_rules_at_thresholds(spark):
    repeated_words = [f"w{i}" for i in range(15)]
    unique_words = [f"v{i}" for i in range(30)]
    texts = [
        random_text(1, 49),
        random_text(2, 50),
        *(" ".join(repeated_words + unique_words[n:] + repeated_words) for n in (0, 1)),
    ]
    docs = documents(spark, texts)
    results = apply_rules(docs, docs.limit(0)).orderBy("doc_id").collect()
    assert [row.base_failed for row in results] == [True, False, False, True]
    assert [row.kept for row in results] == [False, True, True, False]
    assert {row.log_ratio for row in results} == {0.0}


def test_log_ratio_matches_multinomial_likelihood_ratio(spark):
    texts = ["the cat sat.", "the cat ran", "BUY!! NOW!! BUY!!", "the dog sat"]
    results = apply_rules(
        documents(spark, texts), documents(spark, texts[:2]), buckets=1 << 20
    )
    target_counts, raw_counts = (
        Counter(g for t in corpus for g in reference_ngrams(t))
        for corpus in (texts[:2], texts)
    )
    scale = target_counts.total() / raw_counts.total()
    for row in results.collect():
        ngrams = reference_ngrams(row.text)
        ratios = [
            (target_counts[g] + PSEUDO_COUNT) / (raw_counts[g] * scale + PSEUDO_COUNT)
            for g in ngrams
        ]
        assert row.log_ratio == pytest.approx(sum(map(math.log, ratios)) / len(ngrams))


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, random_text(1, 80), "x", 7),
        (1, random_text(1, 80), "x", 7),
        (None, None, None, None),
    ]
    docs = create_df(spark, rows, "doc_id bigint, text string, kept string, bucket int")
    results = apply_rules(docs, docs).collect()
    assert Counter((row.doc_id, row.kept, row.bucket) for row in results) == {
        (1, True, 7): 2,
        (None, False, None): 1,
    }
    assert apply_rules(docs.limit(0), docs).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_filter_agrees_with_held_out_labels(spark, sample_root, scale):
    data_dir = f"{sample_root}/{scale}"
    docs, labels = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted_docs = queries.trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    results = apply_rules(docs, trusted_docs).filter(
        "NOT base_failed AND doc_id % 2 = 1"
    )
    pass_rates_df = (
        results.join(labels, "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_query_counts_match_reference_for_every_document(spark, sample_dir):
    texts = dict(queries.read_texts(spark, sample_dir).collect())
    results = queries.quality_verdicts(spark, sample_dir).collect()
    actual = {row.doc_id: tuple(row[name] for name in COUNT_COLUMNS) for row in results}
    assert actual == {doc_id: reference_counts(text) for doc_id, text in texts.items()}
