"""Repair full records using their redundant fields.

A record reports its orders three times (in total, by device and by delivery location) and its items
twice, so an incorrect or missing count can often be derived rather than guessed. This matters
downstream: ``items`` of 0 excludes a buyer from the campaign list, and ``orders`` of 1 includes a
repeat buyer in the unit fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    struct,
    trim,
    upper,
    when,
)

from patronlake.schema import (
    DELIVERY_COLUMNS,
    DEVICE_COLUMNS,
    FIRST_AGE,
    PAYMENT_FLAGS,
    GENDER_ITEM_COLUMNS,
    RECORD_FIELDS,
)

# Each total column, paired with the columns that break it down.
_TOTAL_BREAKDOWNS = (
    ("items", GENDER_ITEM_COLUMNS),
    ("orders", DEVICE_COLUMNS),
    ("orders", DELIVERY_COLUMNS),
)


def try_sum_sql(terms: Iterable[str]) -> str:
    """Build SQL that sums ``terms``, giving null if any is null or the sum overflows a bigint."""
    return reduce(lambda left, right: f"try_add({left}, {right})", terms)


def repair_records(profiles: DataFrame) -> DataFrame:
    """Repair derivable values in every row and list the changed columns in ``mended_fields``.

    - ``orders`` is overwritten by its two breakdowns if their sums agree, and ``items`` by its
      breakdown if that sum is larger. A null total is filled from the only complete breakdown.
    - A single null part of a breakdown is imputed as the remainder of its total, unless negative.
    - Payment flags are capped at 1, a used discount in (1, 100] is treated as a percentage, a
      negative first-order age becomes null, and consent is normalised to 'Y', 'N' or null.
    """
    repairs = _repair_totals() | _standardise_values()
    repairable_columns = set(repairs).union(*(parts for _, parts in _TOTAL_BREAKDOWNS))
    fields = [name for name in RECORD_FIELDS if name in repairable_columns]
    df = profiles.withColumn("sent", struct(*fields)).withColumns(repairs)
    for total, parts in _TOTAL_BREAKDOWNS:
        df = _impute_missing_part(df, total, parts)
    changed_fields_sql = ", ".join(
        f"if({name} <=> sent.{name}, NULL, '{name}')" for name in fields
    )
    return df.selectExpr(
        *profiles.columns, f"concat_ws(',', {changed_fields_sql}) AS mended_fields"
    )


def _repair_totals() -> dict[str, Column]:
    by_gender, by_device, by_delivery = (
        expr(try_sum_sql(parts)) for _, parts in _TOTAL_BREAKDOWNS
    )
    matching_total = when(by_device == by_delivery, by_device)
    fallback_total = when(by_device.isNull(), by_delivery).when(
        by_delivery.isNull(), by_device
    )
    return {
        "orders": coalesce(matching_total, "orders", fallback_total),
        "items": greatest("items", by_gender),
    }


def _standardise_values() -> dict[str, Column]:
    discount = col("average_discount_used")
    consent = upper(trim("is_newsletter_subscriber"))
    is_percentage = (discount > 1) & (discount <= 100)
    return {
        **{flag: expr(f"if({flag} > 1, 1, {flag})") for flag in PAYMENT_FLAGS},
        "average_discount_used": when(is_percentage, discount / 100).otherwise(
            discount
        ),
        FIRST_AGE: when(col(FIRST_AGE) >= 0, col(FIRST_AGE)),
        "is_newsletter_subscriber": when(consent.isin("Y", "N"), consent),
    }


def _impute_missing_part(df: DataFrame, total: str, parts: Sequence[str]) -> DataFrame:
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in parts)
    remainder_sql = (
        f"try_subtract({total}, {try_sum_sql(f'nvl({name}, 0)' for name in parts)})"
    )
    imputed = {name: expr(f"nvl({name}, if(rest >= 0, rest, NULL))") for name in parts}
    return df.withColumn(
        "rest", expr(f"if({null_count_sql} = 1, {remainder_sql}, NULL)")
    ).withColumns(imputed)
