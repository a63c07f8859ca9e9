"""Record linkage between consecutive exports to recover missing customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, struct, when

from patronlake.operators.joins import join_lookup
from patronlake.reports.comparison import union_exports
from patronlake.schema import FIRST_AGE, CORE_COLUMNS
from patronlake.workspace import pin

# Stable until a customer orders again, except for the age, which increases equally for everyone.
LINKAGE_KEYS = (FIRST_AGE, "orders", "items", "revenue")


def recover_ids(old: DataFrame, new: DataFrame) -> DataFrame:
    """Recover null ``customer_id`` values in the new export by matching on ``LINKAGE_KEYS``.

    A row with a null id counts in every metric but cannot be targeted by a campaign. It is linked
    only if it is the only null-id row with its key values, and exactly one id missing from the new
    export had matching values before. Customers who ordered between exports are not recovered.
    """
    is_new, age = col("is_new"), col(FIRST_AGE)
    id_stats = pin(
        union_exports(old, new, ["customer_id", FIRST_AGE])
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            bool_or(is_new).alias("stayed"),
            (F.max(when(is_new, age)) - F.max(when(~is_new, age))).alias("growth"),
        )
    )
    unmatched = join_lookup(
        old, id_stats.filter("NOT stayed").select("customer_id"), "customer_id", "semi"
    )
    candidates = unmatched.withColumn(
        FIRST_AGE, age + _estimate_days_between_exports(id_stats)
    )
    # Aggregate instead of joining to avoid a many-to-many fan-out on common key values.
    return (
        union_exports(candidates, new.filter("customer_id IS NULL"), CORE_COLUMNS)
        .dropna(subset=list(LINKAGE_KEYS))
        .distinct()
        .groupBy(*LINKAGE_KEYS)
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.max("customer_id").alias("last_id"),
            count_if(is_new).alias("nameless_rows"),
        )
        .filter("nameless_rows = 1 AND customer_id = last_id")
        .select("customer_id", *LINKAGE_KEYS)
    )


def _estimate_days_between_exports(id_stats: DataFrame) -> int | None:
    """Return the most common increase in first-order age, or None if the exports share no id."""
    counts = id_stats.filter("growth IS NOT NULL").groupBy("growth").count()
    return counts.select(F.max(struct("count", "growth"))["growth"]).first()[0]
