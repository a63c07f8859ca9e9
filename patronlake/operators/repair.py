"""Convert the last-order age to days using a slope fitted to the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronlake.functions.units import repaired_age, is_fit_eligible, unit_slope
from patronlake.operators.joins import join_lookup
from patronlake.schema import LAST_AGE


def fit_unit_slope(customers: DataFrame) -> float | None:
    """Fit the slope on ``customers`` and collect it for use on other data; None if undefined."""
    return customers.filter(is_fit_eligible()).select(unit_slope()).first()[0]


def repair_units(customers: DataFrame, into: str = LAST_AGE) -> DataFrame:
    """Store each row's repaired age in the column ``into``.

    The slope is a scalar subquery with no filter of its own. If ``customers`` comes from a shuffle,
    for example after deduplication, the fit and the repair reuse it instead of shuffling twice.
    """
    return customers.withColumn(
        into, repaired_age(customers.select(unit_slope()).scalar())
    )


def repair_units_by_group(df: DataFrame, group_column: str) -> DataFrame:
    """Repair ages with a separate ``slope`` per group, which is added as a column."""
    slopes = (
        df.filter(is_fit_eligible())
        .groupBy(group_column)
        .agg(unit_slope().alias("slope"))
    )
    return join_lookup(df, slopes, group_column).withColumn(
        LAST_AGE, repaired_age(col("slope"))
    )
