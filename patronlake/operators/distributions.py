"""Compute exact distributions of many numeric columns at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from patronlake.operators.ordering import add_running_totals
from patronlake.workspace import create_small_df


def cumulative_counts(
    rows: DataFrame, columns: Sequence[str], weights: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per column and distinct ``value``; ``column_no`` is the 0-based column index.

    Each named weight (by default the row count ``n``) produces its sum for the value, the inclusive
    running total ``<name>_so_far``, and the column's ``<name>_total`` and weighted ``<name>_mean``.
    A column's nulls are grouped into one row and counted only in ``<name>_null``.

    Values are aggregated before sorting, so even a heavily skewed value is a single row.
    """
    weights = dict(weights or {"n": lit(1)})
    dtypes = dict(rows.dtypes)
    weighted_df = rows.withColumns(weights)
    counts = reduce(
        DataFrame.union,
        (
            _value_counts(
                weighted_df,
                {c: i for i, c in enumerate(columns) if dtypes[c] == t},
                weights,
            )
            for t in sorted({dtypes[name] for name in columns})
        ),
    )
    sum_columns = [*weights, *(f"{name}_mass" for name in weights)]
    return add_running_totals(
        counts, "column_no", ["value", "exact"], sum_columns
    ).selectExpr(
        "column_no",
        "value",
        *(
            f"{name}{suffix}"
            for name in weights
            for suffix in ("", "_so_far", "_total", "_null")
        ),
        *(
            f"try_divide({name}_mass_total, {name}_total) AS {name}_mean"
            for name in weights
        ),
    )


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], percent_points: Sequence[int]
) -> DataFrame:
    """Return the non-null count ``n`` and an array of ``quantiles`` for each ``column_no``.

    A quantile is the smallest value with at least the given percentage of values at or below it.
    """
    quantiles_sql = ", ".join(
        f"min(value) FILTER (WHERE 100 * n_so_far >= {percent} * n_total)"
        for percent in percent_points
    )
    return (
        cumulative_counts(rows, columns)
        .groupBy("column_no")
        .agg(F.sum("n").alias("n"), expr(f"array({quantiles_sql}) AS quantiles"))
    )


def _value_counts(
    rows: DataFrame, column_indices: Mapping[str, int], weights: Sequence[str]
) -> DataFrame:
    """Compute value counts for columns of the same data type, grouping before any cast."""
    return (
        rows.selectExpr(
            f"posexplode(array({', '.join(column_indices)})) AS (pos, cell)", *weights
        )
        .groupBy("pos", "cell")
        .agg(*(F.sum(name).alias(name) for name in weights))
        .selectExpr(
            f"array({', '.join(map(str, column_indices.values()))})[pos] AS column_no",
            "double(cell) AS value",
            # Large integers can round to the same double; this keeps them distinct and ordered.
            "try_cast(cell AS bigint) AS exact",
            *(f"nvl2(cell, {name}, 0) AS {name}" for name in weights),
            *(f"nvl2(cell, 0, {name}) AS {name}_null" for name in weights),
            *(f"nvl(double(cell), 0) * {name} AS {name}_mass" for name in weights),
        )
    )


def with_column_names(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``; a column without statistics gets a row of nulls.

    ``stats_df`` must have at most one row per column.
    """
    schema = "column_no int, column_name string"
    names_df = create_small_df(stats_df.sparkSession, enumerate(columns), schema)
    return names_df.join(broadcast(stats_df), "column_no", "left").drop("column_no")
