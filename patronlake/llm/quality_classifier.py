"""Quality classifier using regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over a few transformed statistics of the full text. Following
Friedman's "Regularized Discriminant Analysis" (1989), each class covariance is shrunk towards the
pooled covariance and then towards a scaled identity matrix. This keeps it invertible even with very
few or near-identical examples.

Texts are scanned once and never shuffled. Fitting is a single aggregation over all labelled rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr

from patronlake.llm.text_arrays import (
    DIGIT,
    MARK,
    PAUSE,
    UPPER,
    TextSlab,
    measure,
    duplicate_masks,
)
from patronlake.llm.text_counts import surface_counts
from patronlake.workspace import pin

FEATURES = (
    "length",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "symbols",
    "pauses",
    "other_marks",
    "reused_words",
    "repeated_phrases",
    "repeated_lines",
)
COVARIANCE_POOLING = 0.1
COVARIANCE_SHRINKAGE = 0.1


class ClassMoments(NamedTuple):
    """The sample count, mean and covariance of one class."""

    size: int
    mean: np.ndarray
    covariance: np.ndarray


class ClassGaussian(NamedTuple):
    """A prior-weighted class density, with the covariance stored as its inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_peak: float

    @classmethod
    def of(
        cls, weight: float, mean: np.ndarray, covariance: np.ndarray
    ) -> ClassGaussian:
        """Build the Gaussian, factorising the covariance once for reuse across all scored rows."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            np.log(weight) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return ``log_peak`` minus half the squared Mahalanobis distance of each point."""
        whitened = (points - self.mean) @ self.inverse_factor.T
        return self.log_peak - (whitened**2).sum(axis=1) / 2


class DiscriminantModel(NamedTuple):
    """A fitted model with one Gaussian each for label 0 (``poor``) and label 1 (``good``)."""

    poor: ClassGaussian
    good: ClassGaussian

    def score(self, features: Column | str = "features") -> Column:
        """Return the predicted probability of label 1."""

        @arrow_udf("double")
        def probability(batch: pa.Array) -> pa.Array:
            points = batch.flatten().to_numpy().reshape(-1, len(FEATURES))
            log_odds = self.good.log_density(points) - self.poor.log_density(points)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return probability(features)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = COVARIANCE_POOLING,
    sphering: float = COVARIANCE_SHRINKAGE,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return each row's ``doc_id`` and ``score``.

    Scores depend only on the text, so identical texts and duplicate rows get the same score. Null
    text is treated as empty, and long texts are not truncated. Other columns are ignored. Empty
    input returns no rows.

    Training excludes labels other than 0 and 1 and rows with a null id, and counts duplicate labels
    once. If either class has no examples, every score is the smoothed prior of label 1.
    """
    doc_features = pin(docs.select("doc_id", text_features().alias("features")))
    valid_labels = (
        labels.filter(col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    model = fit(
        doc_features.join(valid_labels, "doc_id"), pooling=pooling, sphering=sphering
    )
    return doc_features.select("doc_id", model.score().alias("score"))


def text_features(text_col: str = "text") -> Column:
    """Extract the ``FEATURES`` of a text column as an array."""
    return measure(_extract_features, "features array<double>", text_col)["features"]


def fit(
    examples: DataFrame,
    *,
    pooling: float = COVARIANCE_POOLING,
    sphering: float = COVARIANCE_SHRINKAGE,
) -> DiscriminantModel:
    """Fit a model on ``features`` and ``label``. ``pooling=1`` gives a linear decision boundary."""
    if not (0 <= pooling <= 1 and 0 < sphering <= 1):
        raise ValueError("pooling must be in [0, 1] and sphering in (0, 1]")
    moments = _compute_class_moments(examples)
    identity = np.eye(len(FEATURES))
    if not all(m.size for m in moments):
        zero_mean = np.zeros(len(FEATURES))
        return DiscriminantModel(
            *(ClassGaussian.of(m.size + 1, zero_mean, identity) for m in moments)
        )
    pooled_cov = np.average(
        [m.covariance for m in moments], axis=0, weights=[m.size for m in moments]
    )
    # The shrinkage target is spherical in standardised features, making it scale-invariant.
    variances = np.maximum(pooled_cov.diagonal(), 1e-6)
    gaussians = []
    for size, mean, covariance in moments:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        scale = max((blended_cov.diagonal() / variances).mean(), 1e-3)
        shrunk_cov = (
            1 - sphering
        ) * blended_cov + sphering * scale * variances * identity
        gaussians.append(ClassGaussian.of(size + 1, mean, shrunk_cov))
    return DiscriminantModel(*gaussians)


def _compute_class_moments(examples: DataFrame) -> Sequence[ClassMoments]:
    n_features = len(FEATURES)
    means_sql = ", ".join(f"avg(features[{i}])" for i in range(n_features))
    index_pairs = combinations_with_replacement(range(n_features), 2)
    # Features are of order 1, so using raw second moments loses negligible precision.
    products_sql = ", ".join(
        f"avg(features[{i}] * features[{j}])" for i, j in index_pairs
    )
    class_stats = examples.groupBy(col("label").cast("int")).agg(
        count("*"), expr(f"array({means_sql})"), expr(f"array({products_sql})")
    )
    moments = [
        ClassMoments(0, np.zeros(n_features), np.zeros((n_features, n_features)))
    ] * 2
    for label, size, mean, upper_triangle in class_stats.collect():
        second_moment = np.zeros((n_features, n_features))
        second_moment[np.triu_indices(n_features)] = upper_triangle
        second_moment += np.triu(second_moment, 1).T
        moments[label] = ClassMoments(
            size, np.array(mean), second_moment - np.outer(mean, mean)
        )
    return moments


def _extract_features(texts: TextSlab) -> dict[str, list]:
    """Compute variance-stabilised features: log for sizes, arcsine square root for proportions."""
    counts = surface_counts(texts)
    words = texts.words()
    n_words, n_lines, n_chars = (
        counts[name] + 1 for name in ("n_words", "n_lines", "word_chars")
    )
    _, is_repeat = duplicate_masks(words.keys())
    sizes = {
        "length": n_words,
        "word_length": n_chars / n_words,
        "line_length": n_words / n_lines,
    }
    proportions = {
        "capitals": texts.count_bytes(UPPER) / n_chars,
        "digits": texts.count_bytes(DIGIT) / n_chars,
        "symbols": counts["n_symbols"] / n_chars,
        "pauses": texts.count_bytes(PAUSE) / n_chars,
        "other_marks": texts.count_bytes(MARK) / n_chars,
        "reused_words": texts.count_items(words.owners[is_repeat]) / n_words,
        "repeated_phrases": counts["n_repeat_words"] / n_words,
        "repeated_lines": counts["n_dup_lines"] / n_lines,
    }
    features = {name: np.log(size) for name, size in sizes.items()}
    features |= {
        name: np.arcsin(np.sqrt(proportion)) for name, proportion in proportions.items()
    }
    return {"features": list(np.column_stack([features[name] for name in FEATURES]))}
