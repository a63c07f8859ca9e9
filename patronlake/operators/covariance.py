"""Compute the covariance matrix of a small number of columns in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from patronlake.functions.vectors import deviations

# Correlation matrix eigenvalues below this are treated as zero, to allow for rounding error.
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Covariance:
    """Column means and the sample covariance matrix, which is zero with fewer than two rows."""

    means: np.ndarray
    matrix: np.ndarray

    def whitening(self, size: int | None = None) -> np.ndarray | None:
        """Return W such that W.T @ W inverts the leading ``size`` block, or None if singular."""
        matrix = self.matrix[:size, :size]
        if not np.all(np.diag(matrix) > 0):
            return None
        stddevs = np.sqrt(np.diag(matrix))
        eigenvalues, eigenvectors = np.linalg.eigh(matrix / np.outer(stddevs, stddevs))
        if eigenvalues[0] < _SINGULARITY_TOLERANCE:
            return None
        return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs


def covariance(
    df: DataFrame, columns: Sequence[str], origin: Mapping[str, float] | None
) -> Covariance:
    """Compute the means and covariances of ``columns``, which must not contain nulls.

    Values are shifted by ``origin``, any row of ``df`` (None if it is empty), before summing. This
    avoids precision loss from large offsets and gives constant columns exactly zero variance.
    """
    size = len(columns)
    matrix = np.zeros((size, size))
    if origin is None:
        return Covariance(np.zeros(size), matrix)
    shift = [float(origin[name]) for name in columns]
    upper_indices = np.triu_indices(size)
    count, sums, products = (
        df.selectExpr(
            *(f"{term} AS d{i}" for i, term in enumerate(deviations(columns, shift)))
        )
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'sum(d{i})' for i in range(size))}) AS sums",
            f"array({', '.join(f'sum(d{i} * d{j})' for i, j in zip(*upper_indices))}) AS products",
        )
        .first()
    )
    matrix[upper_indices] = matrix.T[upper_indices] = products
    matrix = (matrix - np.outer(sums, sums) / count) / max(count - 1, 1)
    return Covariance(shift + np.array(sums) / count, matrix)
