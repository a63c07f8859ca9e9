"""Campaign lists: the top 10% of buyers by spend per item.

All lists rank by spend per item in cents, descending, and then by customer ID, so ties at the
cutoff are broken deterministically. Rows with a null spend or ID rank last but still count
towards the list size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from patronlake.functions.customers import (
    SPEND_COLUMN,
    bit_mask,
    bought_menswear,
    spend_per_item,
    is_subscribed,
)
from patronlake.operators.ordering import add_row_numbers
from patronlake.operators.top_share import select_top_fraction
from patronlake.reports.comparison import union_exports
from patronlake.schema import CATEGORY_COLUMNS
from patronlake.workspace import pin

CAMPAIGN_SHARE = Fraction(1, 10)

# The approximate cutoff has a relative rank error of at most 1 / _THRESHOLD_ACCURACY.
_THRESHOLD_ACCURACY = 1000


def select_menswear_buyers(customers_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ID, spend per item and ``extra_columns`` of rows with menswear purchases."""
    return customers_df.filter(bought_menswear()).select(
        "customer_id", spend_per_item(), *extra_columns
    )


def select_top_spenders(
    buyers_df: DataFrame,
    fraction: Fraction = CAMPAIGN_SHARE,
    by: str | None = None,
    *,
    pinned: bool = False,
) -> DataFrame:
    """Return the top ``fraction`` of buyers in ``position`` order; see ``select_top_fraction``."""
    return select_top_fraction(
        buyers_df,
        SPEND_COLUMN,
        [asc_nulls_last("customer_id")],
        fraction,
        by,
        pinned=pinned,
    )


def build_menswear_campaign_list(
    customers_df: DataFrame, fraction: Fraction = CAMPAIGN_SHARE
) -> DataFrame:
    """Select the top menswear buyers for a luxury brand campaign, highest spend per item first."""
    return select_top_spenders(select_menswear_buyers(customers_df), fraction).drop(
        "position"
    )


def build_approx_campaign_list(customers_df: DataFrame) -> DataFrame:
    """Select menswear buyers at or above ``cut_spend``, the approximate 90th percentile of spend.

    No sort is performed and ties are kept, so the list size is only approximately 10%. Buyers
    with a null spend are excluded entirely.
    """
    buyers_df = pin(select_menswear_buyers(customers_df))
    threshold_df = buyers_df.select(
        percentile_approx(SPEND_COLUMN, float(1 - CAMPAIGN_SHARE), _THRESHOLD_ACCURACY)
    )
    return buyers_df.withColumn("cut_spend", threshold_df.scalar()).filter(
        f"{SPEND_COLUMN} >= cut_spend"
    )


def get_spend_order() -> list[Column]:
    """Return the campaign list sort order: spend descending, then customer ID, with nulls last."""
    return [desc_nulls_last(SPEND_COLUMN), asc_nulls_last("customer_id")]


def _compute_decile() -> Column:
    """Return a ranked row's 1-based decile; decile 1 is the same size as a campaign list."""
    return expr("int((10 * position - 1) DIV group_size + 1) AS decile")


def rank_by_spend(customers_df: DataFrame) -> DataFrame:
    """Rank all menswear buyers, so a campaign can use any ``list_position`` as its cutoff."""
    ranked_df = add_row_numbers(select_menswear_buyers(customers_df), get_spend_order())
    return ranked_df.selectExpr(
        "position AS list_position", "customer_id", SPEND_COLUMN
    )


def compute_spend_deciles(customers_df: DataFrame) -> DataFrame:
    """Aggregate spend and revenue per decile of menswear buyers; decile 1 is the campaign list."""
    sort_order = [*get_spend_order(), desc_nulls_last("revenue")]
    return (
        add_row_numbers(select_menswear_buyers(customers_df, "revenue"), sort_order)
        .groupBy(_compute_decile())
        .agg(
            count("*").alias("customers"),
            F.min(SPEND_COLUMN).alias("min_spend"),
            F.max(SPEND_COLUMN).alias("max_spend"),
            F.sum("revenue").alias("total_revenue"),
        )
        .selectExpr(
            "*",
            "try_divide(total_revenue, sum(total_revenue) OVER ()) AS revenue_share",
        )
    )


def build_category_campaign_lists(profiles_df: DataFrame) -> DataFrame:
    """Build a campaign list for each product category, ranking all categories in one job."""
    basket_mask = bit_mask([f"{name} > 0" for name in CATEGORY_COLUMNS]).alias("basket")
    buyers_df = (
        pin(profiles_df.select("customer_id", spend_per_item(), basket_mask))
        .selectExpr(
            "*", f"explode(sequence(0, {len(CATEGORY_COLUMNS) - 1})) AS category_no"
        )
        .filter("getbit(basket, category_no) = 1")
        .drop("basket")
    )
    return select_top_spenders(buyers_df, by="category_no", pinned=True).select(
        lit(list(CATEGORY_COLUMNS))[col("category_no")].alias("category"),
        col("position").alias("list_position"),
        "customer_id",
        SPEND_COLUMN,
    )


def mailing_list(profiles_df: DataFrame) -> DataFrame:
    """Build the menswear mailing list with one row per ID, requiring consent on all its rows."""
    customers_df = (
        profiles_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max(when(bought_menswear(), spend_per_item())).alias(SPEND_COLUMN),
            (bool_or(bought_menswear()) & bool_and(is_subscribed())).alias("eligible"),
        )
    )
    return select_top_spenders(customers_df.filter("eligible").drop("eligible")).drop(
        "position"
    )


def diff_campaign_lists(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two snapshots' menswear lists, marking each ID as 'entered', 'left' or 'stayed'."""
    buyers_df = union_exports(
        select_menswear_buyers(old_df),
        select_menswear_buyers(new_df),
        ["customer_id", SPEND_COLUMN],
    )
    return (
        select_top_spenders(buyers_df, by="is_new")
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr(
                """CASE WHEN every(is_new) THEN 'entered' WHEN any(is_new) THEN 'stayed'
                        ELSE 'left' END AS movement"""
            ),
            expr(f"max({SPEND_COLUMN}) FILTER (WHERE NOT is_new) AS old_spend"),
            expr(f"max({SPEND_COLUMN}) FILTER (WHERE is_new) AS new_spend"),
        )
    )


def backtest_campaign(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Measure purchases between exports for each spend decile of the old export's menswear buyers.

    This validates spend per item as a targeting metric: decile 1, the campaign audience, should
    have the highest ``later_spend_per_item``. An ID is included only if it has items and a single
    positive revenue value in each export, so shared IDs and corrected records are not mistaken
    for purchases.
    """
    total_columns = ["male_items", "items", "revenue"]
    before_df = _aggregate_consistent_customers(
        select_menswear_buyers(old_df, *total_columns), [SPEND_COLUMN, *total_columns]
    )
    after_df = _aggregate_consistent_customers(
        new_df, total_columns
    ).withColumnsRenamed({name: f"new_{name}" for name in total_columns})
    deltas = {f"added_{name}": col(f"new_{name}") - col(name) for name in total_columns}
    outcomes_df = (
        before_df.join(after_df, "customer_id")
        .withColumns(deltas)
        .dropna(subset=list(deltas))
    )

    def sum_for_buyers(name: str) -> Column:
        return F.sum(when(col("added_items") > 0, col(name)))

    later_spend = try_divide(
        sum_for_buyers("added_revenue"), sum_for_buyers("added_items")
    )
    return (
        add_row_numbers(
            outcomes_df.select("customer_id", SPEND_COLUMN, *deltas), get_spend_order()
        )
        .groupBy(_compute_decile())
        .agg(
            count("*").alias("customers"),
            count_if(col("added_items") > 0).alias("later_buyers"),
            count_if(col("added_male_items") > 0).alias("later_menswear_buyers"),
            avg("added_revenue").alias("later_revenue_per_customer"),
            later_spend.alias("later_spend_per_item"),
        )
    )


def _aggregate_consistent_customers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the maximum of each of ``columns`` per ID, excluding IDs with conflicting revenue.

    Only rows with positive items and revenue are considered.
    """
    is_consistent = (F.min("revenue") == F.max("revenue")).alias("agrees")
    return (
        df.filter("items > 0 AND revenue > 0")
        .groupBy("customer_id")
        .agg(is_consistent, *(F.max(name).alias(name) for name in columns))
        .filter("agrees")
        .drop("agrees")
    )
