"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned by the sort order and each range is processed independently. Each
range's offset is derived from per-range summary rows, so the work is distributed across the
cluster however skewed the groups are.

The ranges are pinned. Their boundaries come from a sample, so recomputing them after an executor
failure could move a row out of the range it was counted in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from patronlake.operators.joins import join_small
from patronlake.workspace import pin

RANGE_ID_COLUMN = "range_no"


def assign_range_ids(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``order`` and store the partition id in ``RANGE_ID_COLUMN``.

    Tied rows share a range, so ``order`` should be nearly unique.
    """
    return pin(
        df.repartitionByRange(*order).withColumn(RANGE_ID_COLUMN, spark_partition_id())
    )


def repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Repartition the result of ``assign_range_ids`` for windows over ``RANGE_ID_COLUMN``.

    A window's own shuffle would hash several ranges into one task and leave other tasks idle.
    """
    return ranged_df.repartitionById(
        max(ranged_df.rdd.getNumPartitions(), 1), RANGE_ID_COLUMN
    )


def lookup_by_group(by: str | None, group_values: Mapping[Hashable, float]) -> Column:
    """Look up each row's ``by`` value in ``group_values``. Without ``by``, the key is None."""
    case_expr = when(lit(False), 0)
    for group, value in group_values.items():
        case_expr = case_expr.when(get_group_key(by).eqNullSafe(group), value)
    return case_expr


def get_group_key(by: str | None) -> Column:
    """Return the column ``by``, or a null literal to treat the table as one group."""
    return col(by) if by else lit(None)


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    by: str | None = None,
    *,
    pinned: bool = False,
) -> DataFrame:
    """Add ``group_size`` and a 1-based ``position`` in ``order`` within each group of ``by``.

    ``by`` must have low cardinality, but groups can be any size. Tied rows get consecutive
    positions, and large ties are split across tasks. Output partitions are ordered, so writing them
    gives sorted files. Set ``pinned`` if ``df`` derives from a pinned DataFrame without a shuffle.
    """
    pinned_df = df if pinned else pin(df)
    sort_keys = [by, *order, "tie_no"] if by else [*order, "tie_no"]
    ranged_df = pin(
        pinned_df.selectExpr("*", "monotonically_increasing_id() AS tie_no")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie_no")
        # These ids are consecutive within a partition.
        .withColumns(
            {
                RANGE_ID_COLUMN: spark_partition_id(),
                "slot": monotonically_increasing_id(),
            }
        )
    )
    # Groups are contiguous after sorting, so at most ranges + groups rows are collected.
    range_stats = ranged_df.groupBy(RANGE_ID_COLUMN, get_group_key(by)).agg(
        F.min("slot").alias("slot"), count("*")
    )
    range_offsets = {}
    group_starts = {}
    group_sizes = Counter()
    for range_id, group, first_row_id, row_count in sorted(
        range_stats.collect(), key=lambda row: row["slot"]
    ):
        range_offsets[range_id] = group_sizes.total() - first_row_id
        group_starts.setdefault(group, group_sizes.total())
        group_sizes[group] += row_count
    offsets_sql = ", ".join(
        f"{range_offsets.get(i, 0)}L" for i in range(max(range_offsets, default=0) + 1)
    )
    global_index = expr(f"slot + array({offsets_sql})[{RANGE_ID_COLUMN}]")
    return ranged_df.select(
        *(f"`{name}`" for name in df.columns),
        (global_index - lookup_by_group(by, group_starts) + 1).alias("position"),
        lookup_by_group(by, group_sizes).cast("bigint").alias("group_size"),
    )


def add_running_totals(
    df: DataFrame, by: str, order: Sequence[Column | str], sum_columns: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and group total ``<name>_total`` per column.

    ``by`` must have low cardinality, but groups can be any size. ``order`` must be unique within
    each group, and ``sum_columns`` must not contain nulls.
    """
    ranged_df = assign_range_ids(df, [by, *order])
    preceding_window = (
        Window.partitionBy(by)
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # At most ranges + groups rows, as in add_row_numbers.
    offsets_df = (
        ranged_df.groupBy(by, RANGE_ID_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            by,
            RANGE_ID_COLUMN,
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
                for name in sum_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_columns
            ),
        )
    )
    running_window = (
        Window.partitionBy(by, RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{n}_so_far": col(f"{n}_so_far") + F.sum(n).over(running_window)
        for n in sum_columns
    }
    return (
        join_small(
            repartition_by_range_id(ranged_df), offsets_df, [by, RANGE_ID_COLUMN]
        )
        .withColumns(running_totals)
        .drop(RANGE_ID_COLUMN)
    )
