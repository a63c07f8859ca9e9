"""Express the three headline answers as sums of per-customer metrics.

The metrics are additive, so the same definitions work for a single-pass aggregation, a daily
running total, and a stream that retracts a customer's old record when a new one arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from patronlake.functions.customers import (
    bought_womenswear,
    paid_by_card,
    used_app_or_desktop,
)

# Doubles leave rounding error when an amount is added and later retracted; decimals cancel exactly.
MONEY_DECIMAL_TYPE = "decimal(38, 12)"
# To fit any double into this type, amounts in magnitude bucket m use units of 2 ** (32 * m) dollars
# and each bucket is summed separately. Amounts up to 70 trillion dollars fall in bucket 0.
NUM_MAGNITUDE_BUCKETS = 32
_MAGNITUDE_BUCKET_SQL = (
    "int(ceil(least(greatest(log2(abs(revenue)) - 46, 0), 992) / 32))"
)

MONEY_METRICS = ("card_dollars", "device_dollars")
COUNT_METRICS = (
    "customers",
    "card_amounts",
    "device_amounts",
    "female_buyers",
    "card_payers",
)
METRICS = (*COUNT_METRICS, *MONEY_METRICS)
FLAG_COLUMNS = ("paid_by_card", "used_app_or_desktop", "bought_womenswear")


def answer_flag_columns() -> list[Column]:
    """Return the non-null ``FLAG_COLUMNS``. A row's metrics depend only on these and revenue."""
    return [
        condition.eqNullSafe(True).alias(name)
        for name, condition in zip(FLAG_COLUMNS, _flag_conditions())
    ]


def metric_columns() -> list[Column]:
    """Return a customer row's contribution to each of ``METRICS``; never null."""
    return _build_metric_columns(col("revenue"), lit(1), _flag_conditions())


def signed_metric_columns(*, marked: bool = False) -> list[Column]:
    """Return a row's ``magnitude`` bucket and exact metrics; a ``sign`` of -1 retracts them.

    Set ``marked`` if the row has the ``answer_flag_columns`` instead of their source fields.
    """
    conditions = [col(name) for name in FLAG_COLUMNS] if marked else _flag_conditions()
    revenue = F.expr(f"sign * revenue / pow(2, 32 * {_MAGNITUDE_BUCKET_SQL})").try_cast(
        MONEY_DECIMAL_TYPE
    )
    return [
        F.expr(f"{_MAGNITUDE_BUCKET_SQL} AS magnitude"),
        *_build_metric_columns(revenue, col("sign"), conditions),
    ]


def sum_across_magnitudes() -> list[Column]:
    """Return aggregates that sum the per-``magnitude`` ``METRICS``, with amounts in dollars."""
    counts = {name: name for name in COUNT_METRICS}
    amounts = {
        name: f"double({name}) * pow(2, 32 * magnitude)" for name in MONEY_METRICS
    }
    return [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in (counts | amounts).items()
    ]


def sum_metrics() -> list[Column]:
    """Return aggregates that sum each of ``METRICS``, defaulting to 0 for empty input."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in METRICS]


def headline_answers() -> list[Column]:
    """Compute the unrounded answers from metric totals; each is null if no rows qualify."""
    return [
        F.expr("if(card_amounts > 0, double(card_dollars), NULL) AS card_revenue"),
        F.expr("try_divide(100D * card_payers, female_buyers) AS female_card_percent"),
        F.expr(
            "try_divide(double(device_dollars), device_amounts) AS device_mean_revenue"
        ),
    ]


def _flag_conditions() -> list[Column]:
    return [paid_by_card(), used_app_or_desktop(), bought_womenswear()]


def _build_metric_columns(
    revenue: Column, row_weight: Column, conditions: Sequence[Column]
) -> list[Column]:
    is_card_payer, is_device_user, is_womenswear_buyer = conditions
    card_dollars = when(is_card_payer, revenue)
    device_dollars = when(is_device_user, revenue)
    count_conditions = {
        "customers": lit(True),
        "card_amounts": card_dollars.isNotNull(),
        "device_amounts": device_dollars.isNotNull(),
        "female_buyers": is_womenswear_buyer,
        "card_payers": is_womenswear_buyer & is_card_payer,
    }
    metrics = {
        name: condition.cast("bigint") * row_weight
        for name, condition in count_conditions.items()
    }
    metrics |= {"card_dollars": card_dollars, "device_dollars": device_dollars}
    zero = lit(0)
    return [coalesce(metrics[name], zero).alias(name) for name in METRICS]
