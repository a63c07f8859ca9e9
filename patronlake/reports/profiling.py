"""Exact column statistics for an export, used to detect wrong units and redundant fields."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from patronlake.operators.distributions import cumulative_counts, with_column_names
from patronlake.operators.moments import compute_pairwise_moments
from patronlake.schema import NUMERIC_FIELDS
from patronlake.workspace import create_small_df

# Slopes and correlations this close to zero are reported as zero.
_EPSILON = 1e-9


def profile_columns(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Compute each column's count, distinct count, range, mean, median and standard deviation."""
    value = col("value")
    n = col("n")
    total = col("n_total")
    # The lower and upper medians, which are equal if the count is odd.
    lower_median, upper_median = (
        F.min(when(condition, value))
        for condition in (2 * col("n_so_far") >= total, 2 * col("n_so_far") > total)
    )
    variance = try_divide(F.sum(n * (value - col("n_mean")) ** 2), F.sum(n) - 1)
    stats = (
        cumulative_counts(df, columns)
        .groupBy("column_no")
        .agg(
            F.sum(n).alias("value_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("n_mean").alias("mean_value"),
            (lower_median / 2 + upper_median / 2).alias("median_value"),
            when(F.sum(n) > 1, sqrt(variance)).alias("stddev_value"),
        )
    )
    return with_column_names(stats, columns).fillna(
        0, ["value_count", "distinct_count"]
    )


def fit_column_pairs(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Compute the least-squares slope and Pearson correlation of each column on each prior one."""
    pairs = create_small_df(
        df.sparkSession,
        [(*x, *y) for x, y in combinations(enumerate(columns), 2)],
        "x int, x_column string, y int, y_column string",
    )

    def build_coefficient(condition: str, divisor: str) -> Column:
        ratio = try_divide("xy", expr(divisor))
        return when(
            expr(condition), when(F.abs(ratio) <= _EPSILON, 0.0).otherwise(ratio)
        )

    # Safe to broadcast: there is at most one row of moments per column pair.
    return pairs.join(
        broadcast(compute_pairwise_moments(df, columns)), ["x", "y"], "left"
    ).select(
        "x_column",
        "y_column",
        zeroifnull("n").alias("pair_count"),
        build_coefficient("x_varies", "xx").alias("slope"),
        build_coefficient("x_varies AND y_varies", "sqrt(xx * yy)").alias(
            "correlation"
        ),
    )
