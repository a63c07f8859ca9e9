"""Test discriminant scores against the textbook formula and check accuracy on held-out labels."""

import zlib

import numpy as np
import pytest

from patronlake.llm import queries
from patronlake.llm.quality_classifier import FEATURES, fit, quality_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_df, random_text

LABELS_SCHEMA = "doc_id bigint, label int"


def test_scores_match_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(0.2 * k, 1 + 0.3 * k, (60 + 40 * k, len(FEATURES))) for k in (0, 1)
    ]
    rows = [
        (point.tolist(), label) for label in (0, 1) for point in class_samples[label]
    ]
    examples = create_df(spark, rows, "features array<double>, label int")
    model = fit(examples, pooling=0.25, sphering=0.5)

    class_covs = [np.cov(points.T, bias=True) for points in class_samples]
    pooled_cov = (60 * class_covs[0] + 100 * class_covs[1]) / 160

    def density(label, point):
        blended_cov = 0.75 * class_covs[label] + 0.25 * pooled_cov
        shrinkage_target = np.diag(np.diag(pooled_cov)) * np.mean(
            np.diag(blended_cov) / np.diag(pooled_cov)
        )
        covariance = (blended_cov + shrinkage_target) / 2
        centered = point - class_samples[label].mean(axis=0)
        weight = (len(class_samples[label]) + 1) / np.sqrt(np.linalg.det(covariance))
        return weight * np.exp(-centered @ np.linalg.inv(covariance) @ centered / 2)

    for point, score in examples.select("features", model.score()).collect():
        assert score == pytest.approx(
            density(1, point) / (density(0, point) + density(1, point))
        )


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(
        queries.read(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert len(rows) == queries.read_texts(spark, sample_dir).count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_scores_all_edge_case_rows(spark):
    clean_texts = [random_text(seed, 60 + seed) for seed in range(10)]
    noisy_texts = [text.upper().replace(" ", "!! ") for text in clean_texts]
    texts = [*clean_texts, *noisy_texts, *EDGE_CASE_TEXTS, random_text(1, 200_000)]
    rows = [
        (i, text, "x", "y")
        for i, text in [*enumerate(texts), (0, clean_texts[0]), (None, clean_texts[0])]
    ]
    docs = create_df(
        spark, rows, "doc_id bigint, text string, score string, label string"
    )
    labels = [
        *((i, int(i < 10)) for i in range(20)),
        (0, 1),
        (None, 0),
        (21, None),
        (22, 7),
    ]
    scored = quality_scores(docs, create_df(spark, labels, LABELS_SCHEMA)).collect()
    scores = dict(scored)
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert (
        min(scores[i] for i in range(10))
        > 0.9
        > 0.1
        > max(scores[i] for i in range(10, 20))
    )
    assert scores[None] == pytest.approx(scores[0]) and scores[20] == pytest.approx(
        scores[21]
    )


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_class_has_no_examples(spark, labels, expected):
    scored = quality_scores(
        documents(spark, EDGE_CASE_TEXTS), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        [expected] * len(EDGE_CASE_TEXTS)
    )


def test_single_example_per_class_and_empty_input(spark):
    labels = create_df(spark, [(0, 1), (1, 0)], LABELS_SCHEMA)
    scores = dict(
        quality_scores(
            documents(spark, [random_text(1, 50), "$$$ !!!"]), labels
        ).collect()
    )
    assert scores[0] > 0.9 > 0.1 > scores[1]
    assert quality_scores(documents(spark, []), labels).collect() == []
