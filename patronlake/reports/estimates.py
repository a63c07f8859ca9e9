"""Approximate aggregations that use mergeable sketches to avoid shuffling customer rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
)

from patronlake.operators.distributions import exact_quantiles, with_column_names
from patronlake.schema import NUMERIC_FIELDS

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers: a standard error of 0.8%.
_HLL_BITS = 14
# KLL sketch size: a rank error of 0.04% at 99% confidence.
_KLL_SIZE = 8192
# Tracking 10x the maximum number of frequent IDs keeps count errors within 25% of the threshold.
_TRACKED_ITEMS_MULTIPLIER = 10
_TASKS_PER_MERGE = 256


def _get_merge_group_key() -> Column:
    """Return the group key for a two-stage merge, so no task merges every partition's sketch."""
    return expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS merge_group")


def estimate_distinct_customers_by_day(updates_df: DataFrame) -> DataFrame:
    """Count deliveries per export date and estimate daily and cumulative distinct customers."""
    daily_df = updates_df.groupBy(expr("date(exported_at) AS export_date")).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg("customer_id", _HLL_BITS).alias("ids"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    cumulative_sketch = hll_union_agg("ids").over(Window.orderBy("export_date"))
    return daily_df.select(
        "export_date",
        "deliveries",
        hll_sketch_estimate("ids").alias("daily_customers"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_customers"),
    )


def compute_column_quantiles(
    rows: DataFrame,
    columns: Sequence[str] = NUMERIC_FIELDS,
    percent_points: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute quantiles for each column, returning observed values with a rank error below 0.1%.

    Only floating-point columns use sketches. Integer columns have low cardinality, so counting
    each distinct value is both exact and much cheaper.
    """
    dtypes = dict(rows.dtypes)
    float_columns = [name for name in columns if dtypes[name] in ("float", "double")]
    integer_columns = [name for name in columns if name not in float_columns]
    quantile_dfs = (
        with_column_names(quantile_fn(rows, names, percent_points), names)
        for quantile_fn, names in (
            (_estimate_kll_quantiles, float_columns),
            (exact_quantiles, integer_columns),
        )
        if names
    )
    return (
        reduce(DataFrame.union, quantile_dfs)
        .select(
            "*", posexplode(lit(list(percent_points))).alias("place", "percent_point")
        )
        .selectExpr(
            "column_name",
            "percent_point",
            "coalesce(n, 0) AS value_count",
            "quantiles[place] AS quantile_value",
        )
    )


def _estimate_kll_quantiles(
    rows: DataFrame, columns: Sequence[str], percent_points: Sequence[int]
) -> DataFrame:
    """Approximate ``exact_quantiles`` using one KLL sketch per column."""
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double(double({c}), {_KLL_SIZE})" for c in columns
    )
    ranks_sql = ", ".join(f"{percentile / 100}D" for percentile in percent_points)
    return (
        rows.select("*", _get_merge_group_key())
        .groupBy("merge_group")
        .agg(expr(f"array({sketches_sql}) AS sketches"))
        .selectExpr("posexplode(sketches) AS (column_no, sketch)")
        .groupBy("column_no")
        .agg(expr(f"kll_merge_agg_double(sketch, {_KLL_SIZE}) AS sketch"))
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS n")
        .selectExpr(
            "column_no",
            "n",
            f"if(n > 0, kll_sketch_get_quantile_double(sketch, array({ranks_sql})), NULL) AS quantiles",
        )
    )


def find_frequent_customer_ids(updates_df: DataFrame, k: int = 1000) -> DataFrame:
    """Find heavy hitters: IDs in at least ``1 / k`` of the rows, such as a shared guest account.

    The sketch can only overestimate counts, so there are no false negatives, but IDs just below
    the threshold may be included.
    """
    max_items_tracked = _TRACKED_ITEMS_MULTIPLIER * k
    return (
        updates_df.select("customer_id", _get_merge_group_key())
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate(customer_id, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("size"),
        )
        # Without a grouping key, empty partitions would emit an empty sketch, which Spark rejects.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("size").alias("total_rows"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {2 * k}))", "total_rows")
        .filter(f"count * {k} >= total_rows")
        .toDF("customer_id", "estimated_rows", "total_rows")
    )
