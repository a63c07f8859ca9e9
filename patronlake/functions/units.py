"""Detect and repair the unit of the last-order age.

For a customer with a single order, the first order is the last one, so both ages must be equal.
The least-squares slope of one on the other is therefore the unit conversion factor: about
24 when the last-order age is in hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    regr_slope,
    rint,
    try_divide,
    when,
)

from patronlake.schema import FIRST_AGE, LAST_AGE

# A rise below this fraction of the largest age is rounding error, so the line is treated as flat.
_VARIANCE_TOLERANCE = 1e-12

# The last digits of a slope depend on row order. Scaling the quotient by more than that error
# makes exact halves round away from zero regardless of partitioning.
_ROUNDING_GUARD_FACTOR = 1 + 1e-13

# SQL for each eligible row's contribution to the least-squares sums, where x is the
# first-order age and y the last-order age. Decimals keep the sums exact and order-independent.
_X, _Y = (f"cast({age} AS decimal(19, 0))" for age in (FIRST_AGE, LAST_AGE))
REGRESSION_TERMS = {
    "x": _X,
    "y": _Y,
    "xx": f"{_X} * {_X}",
    "xy": f"{_X} * {_Y}",
    "yy": f"{_Y} * {_Y}",
}


def is_fit_eligible() -> Column:
    """Return whether the row is eligible for the regression: one order and both ages non-null."""
    return expr(f"orders = 1 AND {FIRST_AGE} IS NOT NULL AND {LAST_AGE} IS NOT NULL")


def unit_slope() -> Column:
    """Aggregate eligible rows into a slope; null with fewer than two distinct first-order ages."""
    x, y = (
        when(is_fit_eligible(), col(age).cast("double"))
        for age in (FIRST_AGE, LAST_AGE)
    )
    slope = regr_slope(y, x)
    x_range = F.max(x) - F.min(x)
    is_flat = F.abs(slope) * x_range <= _VARIANCE_TOLERANCE * F.max(F.abs(y))
    return when(x_range > 0, when(is_flat, 0.0).otherwise(slope))


def slope_status(slope: Column) -> Column:
    """Return 'ok' if the slope is usable for a repair, otherwise 'undefined' or 'zero'."""
    return when(slope.isNull(), "undefined").when(slope == 0, "zero").otherwise("ok")


def repaired_age(slope: Column) -> Column:
    """Divide the last-order age by ``slope`` and round to the nearest ten.

    The age is unchanged if the slope is null or 0.
    """
    age = col(LAST_AGE).cast("double")
    rounded_tens = rint(try_divide(age, slope) / 10 * _ROUNDING_GUARD_FACTOR)
    # Adding zero turns -0.0 into 0.0.
    return coalesce(rounded_tens * 10 + 0.0, age)
