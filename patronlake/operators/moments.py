"""Second moments for every column pair of a wide table, using pairwise-complete rows.

As SQL aggregates, a few dozen columns produce thousands of expressions, more than Spark's code
generation handles well. Instead, each task computes partial aggregates with matrix products, and
Spark merges them per column pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTIAL_STATS = (
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "low_x",
    "high_x",
    "low_y",
    "high_y",
)
_PARTIAL_SCHEMA = "x int, y int, n bigint, " + ", ".join(
    f"{f} double" for f in _PARTIAL_STATS
)


def compute_pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return moments per index pair ``x`` <= ``y`` of ``columns``, over rows with both values.

    ``n`` counts those rows, and pairs with none are omitted. ``xx``, ``yy`` and ``xy`` sum the
    products of deviations from ``mean_x`` and ``mean_y``. ``x_varies`` and ``y_varies`` are exact
    flags for non-constant columns, as rounding error makes the sums of squares unreliable for that.
    """
    # A single array column transfers to Python much faster than many scalar columns.
    packed_df = df.selectExpr(
        f"array({', '.join(f'double({c})' for c in columns)}) AS cells"
    )
    partials = packed_df.mapInArrow(_compute_partial_moments, _PARTIAL_SCHEMA)
    pair_window = "OVER (PARTITION BY x, y)"
    merge_exprs = {
        "n": "sum(n)",
        "mean_x": "max(centre_x)",
        "mean_y": "max(centre_y)",
        "xx": "sum(xx + n * (mean_x - centre_x) * (mean_x - centre_x))",
        "yy": "sum(yy + n * (mean_y - centre_y) * (mean_y - centre_y))",
        "xy": "sum(xy + n * (mean_x - centre_x) * (mean_y - centre_y))",
        "x_varies": "min(low_x) < max(high_x)",
        "y_varies": "min(low_y) < max(high_y)",
    }
    return (
        partials.selectExpr(
            "*",
            f"sum(n * mean_x) {pair_window} / sum(n) {pair_window} AS centre_x",
            f"sum(n * mean_y) {pair_window} / sum(n) {pair_window} AS centre_y",
        )
        .groupBy("x", "y")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in merge_exprs.items()))
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate one partition. Matrix entry [i, j] covers column i where column j is present."""
    shift = None
    for batch in batches:
        values = (
            batch["cells"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        present = ~np.isnan(values)
        if shift is None:
            # Shift by the first batch's means to avoid precision loss from large offsets.
            shift = np.nansum(values, axis=0) / np.maximum(present.sum(axis=0), 1)
            n, sums, squares, products = np.zeros((4, len(shift), len(shift)))
            low = np.full_like(n, np.inf)
            high = np.full_like(n, -np.inf)
        centred = np.where(present, values - shift, 0.0)
        weights = present.astype(float)
        n += weights.T @ weights
        sums += centred.T @ weights
        squares += (centred * centred).T @ weights
        products += centred.T @ centred
        # The bounds only need to detect two distinct values, so most columns are soon skipped.
        for i in np.flatnonzero(((n > 0) & (low >= high)).any(axis=1)):
            masked_values = np.where(present, values[:, [i]], np.nan)
            low[i] = np.fmin(low[i], np.fmin.reduce(masked_values, initial=np.inf))
            high[i] = np.fmax(high[i], np.fmax.reduce(masked_values, initial=-np.inf))
    if shift is None:
        return
    x, y = np.nonzero(np.triu(n))
    count = n[x, y]
    yield pa.record_batch(
        {
            "x": x.astype(np.int32),
            "y": y.astype(np.int32),
            "n": count.astype(np.int64),
            "mean_x": shift[x] + sums[x, y] / count,
            "mean_y": shift[y] + sums[y, x] / count,
            "xx": squares[x, y] - sums[x, y] ** 2 / count,
            "yy": squares[y, x] - sums[y, x] ** 2 / count,
            "xy": products[x, y] - sums[x, y] * sums[y, x] / count,
            "low_x": low[x, y],
            "high_x": high[x, y],
            "low_y": low[y, x],
            "high_y": high[y, x],
        }
    )
