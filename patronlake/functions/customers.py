"""Business definitions of card payers, buyers and spend per item.

A null never qualifies a customer, and a flag other than 1 is not a card payment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

SPEND_COLUMN = "avg_cost_spent_by_customer"


def paid_by_card() -> Column:
    """Return whether the customer has paid by credit card."""
    return expr("cc_payments = 1")


def bought_womenswear() -> Column:
    """Return whether the customer has bought a womenswear item."""
    return expr("female_items > 0")


def bought_menswear() -> Column:
    """Return whether the customer has bought a menswear item."""
    return expr("male_items > 0")


def used_app_or_desktop() -> Column:
    """Return whether any desktop, Android or iOS order count is positive; the rest may be null."""
    return expr("desktop_orders > 0 OR android_orders > 0 OR ios_orders > 0")


def has_shared_id(shared_ids: Sequence) -> Column:
    """Return whether the numeric or string id is one shared by many customers. Never null."""
    is_shared = (
        col("customer_id")
        .cast("string")
        .isin([str(shared_id) for shared_id in shared_ids])
    )
    return is_shared.eqNullSafe(True)


def is_subscribed() -> Column:
    """Return true for an explicit newsletter opt-in and false for anything else, including null."""
    return expr("coalesce(trim(is_newsletter_subscriber) IN ('Y', 'y'), false)")


def has_invalid_order_age() -> Column:
    """Return whether the last order appears to be older than the first."""
    return expr("days_since_last_order > days_since_first_order")


def spend_per_item() -> Column:
    """Return revenue per item, rounded to cents; null if items is 0 or either input is null."""
    return expr(f"round(try_divide(revenue, items), 2) AS {SPEND_COLUMN}")


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of ``columns`` is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def bit_mask(conditions: Sequence[str]) -> Column:
    """Pack up to 63 SQL conditions into a bitmask: bit i is set if condition i is true."""
    return expr(
        " | ".join(
            f"if({condition}, {1 << i}L, 0L)" for i, condition in enumerate(conditions)
        )
    )
