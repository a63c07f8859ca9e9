"""End-to-end tests of the five pipeline stages on a synthetic corpus with known defects."""

from collections import Counter

import pytest

import corpus_pipeline
from patronlake import storage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    create_df,
    random_text,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, kept int"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SHARED_PASSAGE = random_text(500, 100)
CLEAN_TEXTS = {n: random_text(n, 120) for n in range(40)} | {
    40: random_text(40, 20_000),
    None: random_text(41, 120),
}
DUPLICATE_TEXTS = {100: CLEAN_TEXTS[0], 101: edited(CLEAN_TEXTS[1], 1, 1)}
SHARED_PASSAGE_TEXTS = {
    n: f"{random_text(n, 100)}{n % 2}{SHARED_PASSAGE}{n % 2}{random_text(n + 50, 100)}"
    for n in (200, 201)
}
LOW_QUALITY_TEXTS = {
    300 + n: text
    for n, text in enumerate(
        [*EDGE_CASE_TEXTS, random_text(7, 400).replace(" ", "$$$ ")]
    )
}


def write_corpus(spark, data_dir, texts):
    rows = [
        (
            doc_id,
            text,
            None,
            ["a", "b", None][(doc_id or 0) % 3],
            text and len(text) or 0,
            1,
            0,
        )
        for doc_id, text in texts
    ]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, 1, 0) for n in range(0, 40, 2)] + [(1, None, None), (308, 0, 0)]
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the stages in order and return each stage's output rows."""
    data_dir = tmp_path_factory.mktemp("corpus")
    stage_outputs = []
    write_corpus(
        spark,
        data_dir,
        [
            *(
                CLEAN_TEXTS | DUPLICATE_TEXTS | SHARED_PASSAGE_TEXTS | LOW_QUALITY_TEXTS
            ).items(),
            (2, CLEAN_TEXTS[2]),
        ],
    )
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, str(data_dir)).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(docs.collect())
    return stage_outputs


def texts_by_doc_id(rows):
    return {row.doc_id: row.text for row in rows}


def test_filters_out_only_low_quality_documents(results):
    assert (
        texts_by_doc_id(results[0])
        == CLEAN_TEXTS | DUPLICATE_TEXTS | SHARED_PASSAGE_TEXTS
    )


def test_deduplication_keeps_one_document_per_cluster(results):
    assert texts_by_doc_id(results[1]) == CLEAN_TEXTS | SHARED_PASSAGE_TEXTS and len(
        results[1]
    ) == len(CLEAN_TEXTS | SHARED_PASSAGE_TEXTS)


def test_removes_shared_passage(results):
    trimmed_texts = {
        n: text.replace(SHARED_PASSAGE, "") for n, text in SHARED_PASSAGE_TEXTS.items()
    }
    assert texts_by_doc_id(results[2]) == CLEAN_TEXTS | trimmed_texts
    assert all(
        row.n_chars == len(row.text) and (row.row, row.kept) == (1, 0)
        for row in results[2]
    )


def test_removes_repeated_passages_over_fifty_words_regardless_of_char_count(spark):
    over_limit, at_limit = (
        " ".join(map(str, numbers)) for numbers in (range(51), range(100, 150))
    )
    texts = [f"<{over_limit}>", f"({over_limit})", f"<{at_limit}>", f"({at_limit})"]
    actual = corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, texts), ""
    )
    assert texts_by_doc_id(actual.collect()) == dict(
        enumerate(["<>", "()", *texts[2:]])
    )


def test_upsamples_small_sources_up_to_three_times(results):
    copy_counts = Counter(results[3])
    assert set(copy_counts) <= set(results[2]) and max(copy_counts.values()) == 3
    assert {copy_counts[row] for row in results[2] if row.source == "a"} == {3}


def test_packing_preserves_all_mixed_words(results):
    mixed, packed = (
        Counter((row.doc_id, word) for row in rows for word in split_words(row.text))
        for rows in results[3:]
    )
    assert packed == mixed


def test_shuffle_partitions_scale_with_stage_input_size(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.shuffle.partitions"
    sizes = iter([1 << 40, 1 << 38])
    partition_counts = []

    def record_partitions(session, docs, _):
        partition_counts.append(int(session.conf.get(conf_key)))
        return docs

    write_corpus(spark, tmp_path, [(1, "one")])
    session = spark.newSession()
    session.conf.unset(conf_key)
    monkeypatch.setattr(storage, "size", lambda *_: next(sizes))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", record_partitions), ("second", record_partitions)],
    )
    assert corpus_pipeline.run(session, str(tmp_path)).count() == 1
    assert (
        partition_counts == [32_768, 8192] and session.conf.get(conf_key, None) is None
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
