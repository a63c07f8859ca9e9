"""Daily sales derived from records that contain only lifetime totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    row_number,
    to_date,
    when,
)

from patronlake.functions.customers import has_shared_id
from patronlake.schema import FIRST_AGE, SHARED_IDS

_SALES_TOTAL_COLUMNS = ("orders", "items", "revenue")
_DEVICE_ORDERS_SUM = (
    "double(nvl(desktop_orders, 0)) + nvl(android_orders, 0) + nvl(ios_orders, 0)"
)


def compute_daily_sales(
    export: DataFrame, updates: DataFrame, shared_ids: Sequence = SHARED_IDS
) -> DataFrame:
    """Compute the daily orders, items and revenue that ``updates`` add to the baseline ``export``.

    The ``new_`` columns cover account holders. Only increases above a customer's running maximum
    count, so an erroneous dip causes no double counting, and refunds are not subtracted.
    Non-positive totals are treated as null, as are order counts below the sum of the record's
    per-device orders. New orders per day are capped at the number of new items. A customer who
    is not in the export starts from zero if first seen within a day of their first order.
    Otherwise the first known total only sets the baseline, as it cannot be attributed to a date.

    The ``guest_`` columns cover ``shared_ids``, whose records belong to different people and are
    not cumulative. Updates are deduplicated and each counts in full on its export date.
    """
    is_guest = has_shared_id(shared_ids)
    dated_updates = updates.withColumn("sales_date", to_date("exported_at"))
    guest_sales = (
        dated_updates.filter(is_guest)
        .select(
            "update_id",
            "sales_date",
            *(_positive_or_null(name).alias(name) for name in _SALES_TOTAL_COLUMNS),
        )
        .distinct()
        .groupBy("sales_date")
        .agg(
            count("*").alias("guest_records"),
            *(F.sum(c).alias(f"guest_{c}") for c in _SALES_TOTAL_COLUMNS),
        )
    )
    account_sales = _compute_daily_increments(
        export.filter(~is_guest), dated_updates.filter(~is_guest)
    )
    return account_sales.join(guest_sales, "sales_date", "full").fillna(0)


def _positive_or_null(name: str) -> Column:
    return when(col(name) > 0, col(name))


def _compute_daily_increments(export: DataFrame, dated_updates: DataFrame) -> DataFrame:
    """Compute daily increments, pre-aggregating by customer and day to bound window sizes."""
    valid_totals = {name: _positive_or_null(name) for name in _SALES_TOTAL_COLUMNS}
    valid_totals["orders"] = when(
        expr(f"orders >= {_DEVICE_ORDERS_SUM}"), valid_totals["orders"]
    )
    daily_totals = (
        export.unionByName(dated_updates, allowMissingColumns=True)
        .groupBy("customer_id", "sales_date")
        .agg(
            F.max(FIRST_AGE).alias(FIRST_AGE),
            *(F.max(valid_totals[c]).alias(c) for c in _SALES_TOTAL_COLUMNS),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("sales_date")
    )
    prior_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_customer = (row_number().over(customer_window) == 1) & (col(FIRST_AGE) == 0)
    baselines = {
        c: coalesce(F.max(c).over(prior_window), when(is_new_customer, 0))
        for c in _SALES_TOTAL_COLUMNS
    }
    increments = {
        name: greatest(col(name) - baselines[name], lit(0))
        for name in _SALES_TOTAL_COLUMNS
    }
    increments["orders"] = least(increments["orders"], increments["items"])
    return (
        daily_totals.withColumns(increments | {"is_newcomer": is_new_customer})
        .filter("sales_date IS NOT NULL")
        .groupBy("sales_date")
        .agg(
            count("*").alias("active_customers"),
            count_if(col("orders") > 0).alias("ordering_customers"),
            count_if("is_newcomer").alias("new_customers"),
            *(F.sum(name).alias(f"new_{name}") for name in _SALES_TOTAL_COLUMNS),
        )
    )
