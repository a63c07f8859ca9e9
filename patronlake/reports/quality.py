"""Data quality checks on parsed customer rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    struct,
    when,
    zeroifnull,
)

from patronlake.functions.customers import (
    any_null,
    has_shared_id,
    has_invalid_order_age,
)
from patronlake.functions.units import is_fit_eligible, slope_status, unit_slope
from patronlake.operators.consistency import try_sum_sql
from patronlake.operators.duplicates import count_copies
from patronlake.operators.repair import repair_units
from patronlake.schema import (
    DELIVERY_COLUMNS,
    DEVICE_COLUMNS,
    FIRST_AGE,
    CORE_COLUMNS,
    LAST_AGE,
    GENDER_ITEM_COLUMNS,
    SHARED_IDS,
    TOTAL_COLUMNS,
)


def _build_sum_check_sql(columns: Sequence[str], total: str) -> str:
    """Build a SQL predicate that ``columns`` sum to ``total``; it is false on bigint overflow."""
    all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in (*columns, total))
    return f"if({all_non_null}, {try_sum_sql(columns)} <=> {total}, NULL)"


# Constraints that the metrics assume for a full record. A null result means unknown, not failed.
RULES = {
    "id_present": "customer_id IS NOT NULL",
    "card_flag_binary": "cc_payments IN (0, 1)",
    "items_positive": "items > 0",
    "items_add_up": _build_sum_check_sql(GENDER_ITEM_COLUMNS, "items"),
    "devices_add_up": _build_sum_check_sql(DEVICE_COLUMNS, "orders"),
    "deliveries_add_up": _build_sum_check_sql(DELIVERY_COLUMNS, "orders"),
    "discount_is_fraction": "average_discount_used >= 0 AND average_discount_used <= 1",
}


def build_quality_report(bronze: DataFrame) -> DataFrame:
    """Build a single-row quality report for a bronze layer, using one scan and one shuffle."""
    return count_copies(bronze).agg(*build_quality_metrics())


def build_quality_metrics() -> list[Column]:
    """Build the aggregate expressions for deduplicated rows with an ``n_copies`` column.

    ``rows_in`` and ``rows_with_nulls`` include duplicates. ``rows_out``, ``duplicate_groups``,
    ``anomalies`` and the unit fit (``fit_rows``, ``slope``, ``slope_status``) do not.
    """
    copies_with_nulls = when(any_null(CORE_COLUMNS), col("n_copies"))
    slope = unit_slope()
    return [
        zeroifnull(F.sum("n_copies")).alias("rows_in"),
        zeroifnull(F.sum(copies_with_nulls)).alias("rows_with_nulls"),
        count("*").alias("rows_out"),
        expr("count_if(n_copies > 1) AS duplicate_groups"),
        count_if(has_invalid_order_age()).alias("anomalies"),
        count_if(is_fit_eligible()).alias("fit_rows"),
        slope.alias("slope"),
        slope_status(slope).alias("slope_status"),
    ]


def find_age_anomalies(customers: DataFrame) -> DataFrame:
    """Return the id and order ages of rows whose last order appears to predate their first."""
    return customers.filter(has_invalid_order_age()).select(
        "customer_id", FIRST_AGE, LAST_AGE
    )


def find_decreasing_totals(
    history: DataFrame, shared_ids: Sequence = SHARED_IDS
) -> DataFrame:
    """Return the versions in which a count decreased, listing the columns in ``fallen_columns``.

    Revenue is excluded because refunds lower it. The card flag only counts as decreasing when it
    goes from used to not used. Records with ``shared_ids`` belong to different people and are not
    compared. A self-join on the version number, unlike a window, spreads a hot key over all tasks.
    """
    history = history.filter(~has_shared_id(shared_ids))
    history = history.withColumn("cc_payments", col("cc_payments") > 0)
    count_cols = [name for name in TOTAL_COLUMNS if name != "revenue"]
    previous = history.select(
        "customer_id",
        (col("version_no") + 1).alias("version_no"),
        struct(*count_cols).alias("earlier"),
    )
    decreased_cols = (
        when(col(name) < col(f"earlier.{name}"), name) for name in count_cols
    )
    return (
        history.join(previous, ["customer_id", "version_no"])
        .withColumn("fallen_columns", concat_ws(",", *decreased_cols))
        .filter("fallen_columns != ''")
        .select(
            "customer_id", "version_no", "update_id", "valid_from", "fallen_columns"
        )
    )


def audit_unit_repair(customers: DataFrame) -> DataFrame:
    """Count invalid ages before and after unit repair for 'single', 'repeat' and 'other' buyers.

    Rounding to tens puts the last-order age a few days above the first-order age for about half
    of the single-order customers. ``mean_excess_days`` distinguishes this harmless rounding
    artifact from real errors.
    """
    group_sql = "CASE WHEN orders = 1 THEN 'single' WHEN orders > 1 THEN 'repeat' ELSE 'other' END"
    excess_sql = f"if(repaired > {FIRST_AGE}, repaired - {FIRST_AGE}, NULL)"
    return (
        repair_units(customers, into="repaired")
        .groupBy(expr(f"{group_sql} AS order_group"))
        .agg(
            count("*").alias("row_count"),
            count_if(has_invalid_order_age()).alias("impossible_before"),
            expr(f"count({excess_sql}) AS impossible_after"),
            expr(f"avg({excess_sql}) AS mean_excess_days"),
        )
    )


def summarize_rule_results(profiles: DataFrame) -> DataFrame:
    """Count the rows that pass, fail or lack a required value for each rule in ``RULES``."""
    results = profiles.selectExpr(
        *(f"{rule} AS {name}" for name, rule in RULES.items())
    )
    counts_sql = ", ".join(
        f"'{name}', count_if({name}), count_if(NOT {name}), count_if({name} IS NULL)"
        for name in RULES
    )
    return results.selectExpr(
        f"stack({len(RULES)}, {counts_sql}) AS (rule_name, passed_rows, failed_rows, unknown_rows)"
    )


def find_rule_violations(profiles: DataFrame) -> DataFrame:
    """Return the rows that violate any of ``RULES``, with the rule names in ``failed_rules``."""
    names_sql = ", ".join(
        f"if(NOT ({rule}), '{name}', NULL)" for name, rule in RULES.items()
    )
    violations = profiles.filter(
        " OR ".join(f"NOT ({rule})" for rule in RULES.values())
    )
    return violations.selectExpr(
        "*", f"array_compact(array({names_sql})) AS failed_rules"
    )
