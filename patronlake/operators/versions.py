"""Select the latest record per key and build SCD Type 2 customer history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from patronlake.functions.customers import has_shared_id
from patronlake.operators.joins import MIN_HOT_ROWS, find_hot_keys, join_small
from patronlake.operators.ordering import (
    RANGE_ID_COLUMN,
    repartition_by_range_id,
    assign_range_ids,
)
from patronlake.schema import FIRST_AGE, LAST_AGE, SHARED_IDS, TOTAL_COLUMNS
from patronlake.workspace import pin

# Order updates by event time, not arrival time.
UPDATE_ORDER = ("exported_at", "update_id")
# Export rows have no timestamp, but totals never decrease and last-order age grows between orders.
_MONOTONIC_COLUMNS = ("orders", "items", "revenue", LAST_AGE)


def latest(
    rows: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    order: Sequence[str] = UPDATE_ORDER,
) -> DataFrame:
    """Return the latest row per key according to ``order``, preserving null values.

    Partial aggregation keeps one row per key in each task before the shuffle, avoiding skew.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest_row = expr(f"max(struct({', '.join([*order, *value_columns])})) AS newest")
    return (
        rows.groupBy(*keys)
        .agg(latest_row)
        .selectExpr(*keys, "newest.*")
        .selectExpr(*rows.columns)
    )


def get_latest_records(
    export_df: DataFrame, shared_ids: Sequence = SHARED_IDS
) -> DataFrame:
    """Return the latest record per customer from an export that includes stale versions.

    Rows are ordered by first-order age if it is non-null and non-negative in all rows for an ID.
    Otherwise, and to break ties, they are ordered by the totals and then last-order age, preferring
    non-null values. Rows with ``shared_ids`` belong to different people, so every distinct row is
    kept and flagged ``is_shared``. Rows with a null ID are dropped.
    """
    is_shared = has_shared_id(shared_ids)
    row = struct(*export_df.columns).alias("row")
    latest_by_age, latest_by_totals = (
        F.max(struct(*age_columns, *_MONOTONIC_COLUMNS, row))["row"]
        for age_columns in ([FIRST_AGE], [])
    )
    latest_row = when(
        expr(f"every(({FIRST_AGE} >= 0) IS TRUE)"), latest_by_age
    ).otherwise(latest_by_totals)
    return (
        export_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", when(is_shared, row).alias("guest"))
        .agg(latest_row.alias("newest"))
        .select("newest.*", col("guest").isNotNull().alias("is_shared"))
    )


def build_customer_history(
    updates_df: DataFrame, *, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Return one row per customer version, with ``version_no``, ``valid_from`` and ``valid_to``.

    A version starts at the customer's first update and at each update that changes a lifetime
    total. Age columns increase daily, so they are excluded from change detection.

    Most customers use a single window partition. Hot keys, such as a shared guest ID, are split
    into ranges that are processed in parallel and then merged.
    """
    snapshots_df = updates_df.selectExpr(
        "customer_id", *UPDATE_ORDER, f"struct({', '.join(TOTAL_COLUMNS)}) AS totals"
    )
    hot_keys_df = find_hot_keys(updates_df, "customer_id", min_hot_rows)
    if hot_keys_df.isEmpty():
        versions_df = _build_versions(snapshots_df, ["customer_id"], lit(None))
    else:
        regular_df, skewed_df = (
            join_small(snapshots_df, hot_keys_df, ["customer_id"], how)
            for how in ("anti", "semi")
        )
        versions_df = _build_versions(
            regular_df, ["customer_id"], lit(None)
        ).unionByName(_build_hot_key_versions(skewed_df))
    return versions_df.selectExpr(
        "customer_id", "version_no", "update_id", "valid_from", "valid_to", "totals.*"
    )


def _build_versions(
    snapshots_df: DataFrame, keys: list[str], previous_totals: Column
) -> DataFrame:
    """Build versions within each group of ``keys``, given the totals that precede the group.

    A redelivered update sorts next to its identical original, so it never starts a new version.
    """
    update_window = Window.partitionBy(*keys).orderBy(*UPDATE_ORDER)
    return (
        snapshots_df.withColumn(
            "previous", coalesce(lag("totals").over(update_window), previous_totals)
        )
        .filter("NOT totals <=> previous")
        .select(
            *keys,
            "update_id",
            "totals",
            row_number().over(update_window).cast("bigint").alias("version_no"),
            col("exported_at").alias("valid_from"),
            lead("exported_at").over(update_window).alias("valid_to"),
        )
    )


def _build_hot_key_versions(snapshots_df: DataFrame) -> DataFrame:
    """Build versions for hot keys. Each lookup table has at most (ranges + hot keys) rows."""
    keys = ["customer_id", RANGE_ID_COLUMN]
    range_window = Window.partitionBy("customer_id").orderBy(RANGE_ID_COLUMN)
    ranged_df = assign_range_ids(
        snapshots_df.distinct(), ["customer_id", *UPDATE_ORDER]
    )
    previous_totals_df = latest(ranged_df, keys).select(
        *keys, lag("totals").over(range_window).alias("before")
    )
    range_versions_df = pin(
        _build_versions(
            join_small(repartition_by_range_id(ranged_df), previous_totals_df, keys),
            keys,
            col("before"),
        )
    )
    range_offsets_df = (
        range_versions_df.groupBy(*keys)
        .agg(count("*").alias("versions"), F.min("valid_from").alias("first_start"))
        .select(
            *keys,
            (F.sum("versions").over(range_window) - col("versions")).alias(
                "earlier_versions"
            ),
            lead("first_start").over(range_window).alias("next_start"),
        )
    )
    return join_small(range_versions_df, range_offsets_df, keys).selectExpr(
        "customer_id",
        "update_id",
        "totals",
        "earlier_versions + version_no AS version_no",
        "valid_from",
        "coalesce(valid_to, next_start) AS valid_to",
    )
