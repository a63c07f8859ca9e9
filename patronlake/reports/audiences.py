"""Customer segmentation: RFM scores, tenure cohorts and category affinity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, concat_ws, expr, lit, when

from patronlake.functions.customers import bit_mask
from patronlake.operators.distributions import exact_quantiles
from patronlake.operators.repair import repair_units
from patronlake.schema import CATEGORY_COLUMNS, FIRST_AGE, LAST_AGE
from patronlake.workspace import pin

# Percentile thresholds that a value must exceed to score 2, 3, 4 and 5.
RFM_SCORE_PERCENTILES = (20, 40, 60, 80)
COHORT_DAYS = 90
LAPSE_DAYS = 365


def compute_rfm_scores(customers_df: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary scores (1-5) for rows with all three values.

    A score increases by one for each full 20% of rows that rank strictly lower, so ties get the
    same score. Scoring therefore only compares against four exact quintile thresholds, which
    avoids both a global sort of the customers and a join on heavily skewed values.
    """
    # Until the last step, each score column holds the metric to rank (higher is better).
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders").cast("double"),
        "monetary_score": col("revenue"),
    }
    repaired_df = repair_units(customers_df, into="recency_days").withColumns(metrics)
    metrics_df = pin(
        repaired_df.select("customer_id", "recency_days", *metrics)
    ).dropna(subset=list(metrics))
    quintiles_df = exact_quantiles(metrics_df, list(metrics), RFM_SCORE_PERCENTILES)
    thresholds = dict(quintiles_df.select("column_no", "quantiles").collect())
    return metrics_df.withColumns(
        {
            name: sum(
                (
                    (col(name) > threshold).cast("int")
                    for threshold in thresholds.get(index, ())
                ),
                lit(1),
            )
            for index, name in enumerate(metrics)
        }
    )


def compute_tenure_cohorts(customers_df: DataFrame) -> DataFrame:
    """Compute repeat purchase, lapse and revenue metrics per 90-day cohort, after unit repair."""
    cohorts_df = (
        repair_units(customers_df)
        .groupBy(expr(f"floor({FIRST_AGE} / {COHORT_DAYS}) AS cohort"))
        .agg(
            expr(f"count({FIRST_AGE}) AS customers"),
            expr("count_if(orders > 1) AS repeat_customers"),
            expr(f"count_if({LAST_AGE} > {LAPSE_DAYS}) AS lapsed_customers"),
            expr(f"avg({LAST_AGE}) AS mean_recency_days"),
            expr("avg(revenue) AS mean_revenue"),
        )
    )
    # Drop the null cohort after aggregating, as a row filter could not be shared with the slope fit.
    return cohorts_df.filter("customers > 0")


def compute_category_affinity(
    profiles_df: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find frequent category itemsets with a support of at least ``min_support``, and their lift.

    Baskets are encoded as bitmasks, so one aggregation reduces a table of any size to at most
    1,024 rows. Exact support counts for every subset are then computed from those rows.
    """
    categories = sorted(CATEGORY_COLUMNS)
    baskets_df = profiles_df.groupBy(
        bit_mask([f"{name} > 0" for name in categories]).alias("basket")
    ).count()
    support_df = (
        baskets_df.selectExpr("*", "explode(sequence(0L, basket)) AS members")
        .filter("members & basket = members")
        .groupBy("members")
        .agg(F.sum("count").alias("buyers"))
    )

    def get_support_count(itemset_mask: int) -> Column:
        return F.max(expr(f"if(members = {itemset_mask}, buyers, NULL)")).over(
            Window.partitionBy()
        )

    total_count = get_support_count(0)
    membership = {
        name: expr(f"getbit(members, {bit}) = 1") for bit, name in enumerate(categories)
    }
    labels = [when(is_member, name) for name, is_member in membership.items()]
    expected_support = math.prod(
        when(is_member, get_support_count(1 << bit) / total_count).otherwise(1.0)
        for bit, is_member in enumerate(membership.values())
    )
    is_frequent = (
        col("buyers") * min_support.denominator >= total_count * min_support.numerator
    )
    return (
        support_df.select(
            concat_ws(",", *labels).alias("categories"),
            bit_count("members").alias("set_size"),
            "buyers",
            (col("buyers") / total_count / expected_support).alias("lift"),
            is_frequent.alias("is_common"),
        )
        .filter("set_size > 1 AND is_common")
        .drop("is_common")
    )
