"""Customer segmentation by k-means on purchase mix and ordering devices.

K-means is sensitive to its initial centres, and restarts over a large table are expensive. The
restarts therefore run on a coarse grid whose size is independent of the table, and the best run is
refined with Lloyd's algorithm on all points, using one aggregation per iteration. Spark's built-in
``KMeans`` cannot do the refinement because it does not accept initial centres.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, least, lit, width_bucket

from patronlake.functions.vectors import deviations, sum_of_squares
from patronlake.workspace import pin

SHARE_FEATURES = {
    "female_share": "try_divide(female_items, items)",
    "male_share": "try_divide(male_items, items)",
    "desktop_share": "try_divide(desktop_orders, orders)",
    "android_share": "try_divide(android_orders, orders)",
    "ios_share": "try_divide(ios_orders, orders)",
}

_MAX_GRID_CELLS = 1 << 15
_NUM_RESTARTS = 20
# The fit has converged when another iteration would reassign at most this fraction of the rows.
_CONVERGENCE_TOLERANCE = 0.002


def customer_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the five share features and a 0-based ``segment`` for rows with all shares valid."""
    shares = pin(
        customers.selectExpr(
            "customer_id", *(f"{sql} AS {name}" for name, sql in SHARE_FEATURES.items())
        ).filter(
            " AND ".join(f"{name} >= 0 AND {name} <= 1" for name in SHARE_FEATURES)
        )
    )
    centres = fit_centres(shares, list(SHARE_FEATURES), num_segments, seed)
    return shares.selectExpr(
        "*", f"{nearest_centre(list(SHARE_FEATURES), centres)}.centre AS segment"
    )


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> str:
    """Build SQL for a struct of a row's nearest ``centre`` and its squared ``distance``."""
    if not centres:
        return "cast(NULL AS struct<distance: double, centre: int>)"
    candidates = (
        f"named_struct('distance', {sum_of_squares(deviations(features, centre))}, 'centre', {i})"
        for i, centre in enumerate(centres)
    )
    return f"array_min(array({', '.join(candidates)}))"


def fit_centres(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> list[list]:
    """Fit the centres of ``k`` non-empty clusters, or fewer if there are too few distinct points.

    Every iteration that reassigns rows lowers the cost, so the loop is guaranteed to terminate.
    """
    points = pin(df.groupBy(*features).agg(count("*").alias("weight")))
    centres = _initialise_centres(points, features, k, np.random.default_rng(seed))
    previous = None
    while centres:
        centres = _add_farthest_centres(points, features, centres, k)
        assignment_sql = f"{nearest_centre(features, centres)}.centre"
        reassigned_sql = (
            f"{nearest_centre(features, previous)}.centre != centre"
            if previous
            else "true"
        )
        clusters = sorted(
            points.selectExpr("*", f"{assignment_sql} AS centre")
            .groupBy("centre")
            .agg(
                *_weighted_means(features),
                expr(f"sum(if({reassigned_sql}, weight, 0)) AS moved"),
            )
            .collect()
        )
        if sum(c.moved for c in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            c.weight for c in clusters
        ):
            return previous
        # Assignments are only comparable with the next iteration's if no cluster became empty.
        previous = centres if len(clusters) == len(centres) else None
        centres = [cluster.mean for cluster in clusters]
    return centres


def _weighted_means(features: Sequence[str]) -> list:
    means_sql = ", ".join(f"sum(weight * {name}) / sum(weight)" for name in features)
    return [expr(f"array({means_sql}) AS mean"), expr("sum(weight) AS weight")]


def _add_farthest_centres(
    points: DataFrame, features: Sequence[str], centres: list, k: int
) -> list:
    """Add the farthest point as a new centre until there are ``k`` centres or no points remain."""
    while len(centres) < k and points.limit(k).count() > len(centres):
        distance_sql = f"{nearest_centre(features, centres)}.distance"
        farthest = points.selectExpr(
            f"max_by(array({', '.join(features)}), {distance_sql})"
        ).first()
        centres = [*centres, farthest[0]]
    return centres


def _initialise_centres(
    points: DataFrame, features: Sequence[str], k: int, rng: np.random.Generator
) -> list[list]:
    """Return the best centres from k-means restarts on up to ``_MAX_GRID_CELLS`` weighted cells."""
    bounds = points.selectExpr(
        *(f"array(min({name}), max({name}))" for name in features)
    ).first()
    if bounds[0][0] is None:
        return []
    num_buckets = int(_MAX_GRID_CELLS ** (1 / len(features)))
    bucket_exprs = (
        least(width_bucket(name, lit(low), lit(high), num_buckets), lit(num_buckets))
        for name, (low, high) in zip(features, bounds)
    )
    cells = sorted(
        points.groupBy(*bucket_exprs).agg(*_weighted_means(features)).collect()
    )
    means = np.array([c.mean for c in cells])
    weights = np.array([c.weight for c in cells], float)
    runs = (
        _cluster_cells(means, weights, min(k, len(cells)), rng)
        for _ in range(_NUM_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1].tolist()


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = cells[:0], weights
    while len(centres) < k:
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    cost = np.inf
    while (new_cost := weights @ squared_distances(centres).min(axis=1)) < cost:
        membership = (
            np.eye(len(centres))[squared_distances(centres).argmin(axis=1)].T * weights
        )
        membership = membership[membership.any(axis=1)]
        centres, cost = (
            membership @ cells / membership.sum(axis=1, keepdims=True),
            new_cost,
        )
    return cost, centres
