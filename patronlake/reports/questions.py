"""The three headline metrics on revenue and card use, and their breakdowns.

Each input row counts as one customer, so these functions expect silver or other deduplicated
data. The fourth business question, campaign targeting, is covered in ``campaigns``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    getbit,
    lead,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from patronlake.functions.answers import (
    NUM_MAGNITUDE_BUCKETS,
    FLAG_COLUMNS,
    METRICS,
    sum_across_magnitudes,
    answer_flag_columns,
    metric_columns,
    headline_answers,
    signed_metric_columns,
    sum_metrics,
)
from patronlake.functions.customers import (
    bit_mask,
    bought_menswear,
    bought_womenswear,
    paid_by_card,
    used_app_or_desktop,
)
from patronlake.operators.versions import UPDATE_ORDER, latest
from patronlake.schema import CATEGORY_COLUMNS, PAYMENT_FLAGS, GENDER_ITEM_COLUMNS
from patronlake.workspace import create_small_df

# The wording of the published card-share report; the percentage is appended directly.
CARD_SHARE_SENTENCE = "Q2: Percentage of customers who have purchased female items have paid by credit card="

METRIC_INPUT_COLUMNS = (
    "cc_payments",
    "female_items",
    "desktop_orders",
    "android_orders",
    "ios_orders",
    "revenue",
)


def compute_headline_metrics(customers: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the three published metrics and their counts, overall or by ``group_cols``."""
    return (
        customers.select("*", *metric_columns())
        .groupBy(*group_cols)
        .agg(
            *sum_metrics(),
            count_if(bought_womenswear() & (col("cc_payments") == 0)).alias(
                "non_card_payers"
            ),
            count_if(bought_menswear()).alias("male_buyers"),
        )
        .select("*", *headline_answers())
        .selectExpr(
            *group_cols,
            "round(card_revenue) AS creditcard_revenue",
            "format_number(round(card_revenue), 2) AS creditcard_revenue_formatted",
            "male_buyers",
            "female_buyers",
            "card_payers",
            "non_card_payers",
            "female_card_percent AS card_percent",
            f"""concat('{CARD_SHARE_SENTENCE}', cast(female_card_percent AS decimal(5, 2)), '%')
                AS report_line""",
            "round(device_mean_revenue, 2) AS avg_revenue_from_ios_android_pc",
        )
    )


def card_revenue(customers: DataFrame) -> DataFrame:
    """Return the revenue of card payers in whole dollars, as a number and as text like 1,234.00."""
    return compute_headline_metrics(customers.filter(paid_by_card())).select(
        "creditcard_revenue", "creditcard_revenue_formatted"
    )


def compute_female_buyers_card_share(customers: DataFrame) -> DataFrame:
    """Compute the percentage of womenswear buyers who paid by card, with counts and report line.

    Buyers whose flag is null or neither 0 nor 1 are in the denominator but in neither count.
    """
    return compute_headline_metrics(customers.filter(bought_womenswear())).select(
        "female_buyers", "card_payers", "non_card_payers", "card_percent", "report_line"
    )


def count_female_buyers_by_card_flag(customers: DataFrame) -> DataFrame:
    """Count womenswear buyers for each value of the card flag, including invalid values."""
    buyers = customers.filter(bought_womenswear())
    return buyers.groupBy("cc_payments").agg(count("*").alias("female_buyers"))


def compute_device_average_revenue(customers: DataFrame) -> DataFrame:
    """Compute mean revenue, to the cent, for customers who ordered on desktop, Android or iOS."""
    return compute_headline_metrics(customers.filter(used_app_or_desktop())).select(
        "avg_revenue_from_ios_android_pc"
    )


def compute_category_payment_share(profiles: DataFrame) -> DataFrame:
    """For each item column, compute the share of buyers using each payment method, and revenue.

    Rows are pre-aggregated by combination of purchases and payment methods before being exploded.
    """
    items = (*GENDER_ITEM_COLUMNS, *CATEGORY_COLUMNS)
    grouped = profiles.groupBy(
        bit_mask([f"{name} > 0" for name in items]).alias("bought"),
        bit_mask([f"{name} = 1" for name in PAYMENT_FLAGS]).alias("paid"),
    ).agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    # A zero-count placeholder row ensures that every pair appears even if the table is empty.
    placeholder = create_small_df(
        profiles.sparkSession, [(0, 0, 0, None)], grouped.schema.simpleString()
    )
    is_buyer = getbit("bought", "item_no") == 1
    is_payer = is_buyer & (getbit("paid", "payment_no") == 1)
    buyers, payers = (
        F.sum(when(condition, col("customers")).otherwise(0))
        for condition in (is_buyer, is_payer)
    )
    return (
        grouped.union(placeholder)
        .select("*", posexplode(lit(list(items))).alias("item_no", "item_column"))
        .select(
            "*",
            posexplode(lit(list(PAYMENT_FLAGS))).alias("payment_no", "payment_column"),
        )
        .groupBy("item_column", "payment_column")
        .agg(
            buyers.alias("buyers"),
            payers.alias("payers"),
            try_divide(100.0 * payers, buyers).alias("payer_percent"),
            F.sum(when(is_payer, col("revenue"))).alias("payer_revenue"),
        )
    )


def compute_device_payment_breakdown(customers: DataFrame) -> DataFrame:
    """Aggregate customer counts and revenue by device and card use; 'all' marks a subtotal.

    The cube runs on at most sixteen pre-aggregated rows, which avoids expanding customer rows.
    """
    flags = {
        "used_desktop": col("desktop_orders") > 0,
        "used_android": col("android_orders") > 0,
        "used_ios": col("ios_orders") > 0,
        "paid_by_card": paid_by_card(),
    }
    grouped = customers.groupBy(
        *(flag.eqNullSafe(True).alias(name) for name, flag in flags.items())
    ).agg(
        count("*").alias("customers"),
        count("revenue").alias("amounts"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        grouped.withColumns(
            {name: when(col(name), "yes").otherwise("no") for name in flags}
        )
        .cube(*flags)
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("revenue").alias("total_revenue"),
            try_divide(F.sum("revenue"), F.sum("amounts")).alias("mean_revenue"),
        )
        .fillna("all", list(flags))
    )


def compute_duplicate_impact(bronze: DataFrame) -> DataFrame:
    """Compute the unrounded metrics at three deduplication levels to show the impact of bad rows.

    'all_rows' uses bronze as is, 'distinct_rows' is what gets published, and
    'unambiguous_ids' also excludes null ids and ids that have multiple distinct rows.
    """
    metrics = [*metric_columns(), bought_menswear().cast("bigint").alias("male_buyers")]
    totals = [*sum_metrics(), zeroifnull(F.sum("male_buyers")).alias("male_buyers")]
    all_rows = bronze.select(*metrics).agg(lit("all_rows").alias("basis"), *totals)
    by_id = (
        bronze.distinct()
        .select("customer_id", *metrics)
        .groupBy("customer_id")
        .agg(*totals)
    )
    is_unambiguous = col("customer_id").isNotNull() & (col("customers") == 1)
    bases = array(lit("distinct_rows"), when(is_unambiguous, "unambiguous_ids"))
    # Placeholder rows ensure that an empty basis is still reported; they do not affect the totals.
    basis_names = [["distinct_rows"], ["unambiguous_ids"]]
    placeholders = create_small_df(bronze.sparkSession, basis_names, "basis string")
    deduplicated = (
        by_id.withColumn("basis", explode(bases))
        .filter("basis IS NOT NULL")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("basis")
        .agg(*totals)
    )
    return all_rows.unionByName(deduplicated).select(
        "basis",
        col("customers").alias("row_count"),
        *headline_answers(),
        expr("male_buyers DIV 10 AS campaign_size"),
    )


def compute_metrics_by_day(updates: DataFrame) -> DataFrame:
    """Compute the unrounded metrics as of the end of each day that has exported updates.

    A customer's last update of a day is added to the metrics on that day and retracted on the day
    of their next update. A running total of these deltas avoids building daily snapshots. Both
    windows have at most one row per calendar day in each partition, even for hot keys.
    """
    dated_updates = updates.selectExpr(
        "customer_id",
        "date(exported_at) AS as_of_date",
        *UPDATE_ORDER,
        *METRIC_INPUT_COLUMNS,
    )
    daily_latest = latest(dated_updates, ["customer_id", "as_of_date"])
    next_date = lead("as_of_date").over(
        Window.partitionBy("customer_id").orderBy("as_of_date")
    )
    signed_dates = expr(
        "explode(map(1, as_of_date, -1, next_date)) AS (sign, as_of_date)"
    )
    deltas = (
        daily_latest.select(
            "customer_id", "as_of_date", "revenue", *answer_flag_columns()
        )
        .withColumn("next_date", next_date)
        .select(signed_dates, "revenue", *FLAG_COLUMNS)
        .filter("sign = 1 OR as_of_date IS NOT NULL")
        .select("as_of_date", *signed_metric_columns(marked=True))
        .groupBy("as_of_date", col("magnitude").alias("changed"))
        .agg(*sum_metrics())
    )
    # Each magnitude bucket needs a row on every day to carry its total forward when unchanged.
    dense_deltas = deltas.withColumn(
        "magnitude", explode(lit(list(range(NUM_MAGNITUDE_BUCKETS))))
    ).withColumns(
        {metric: expr(f"if(magnitude = changed, {metric}, 0)") for metric in METRICS}
    )
    running_window = Window.partitionBy("magnitude").orderBy("as_of_date")
    return (
        dense_deltas.groupBy("as_of_date", "magnitude")
        .agg(*sum_metrics())
        .withColumns({metric: F.sum(metric).over(running_window) for metric in METRICS})
        .groupBy("as_of_date")
        .agg(*sum_across_magnitudes())
        .select("as_of_date", "customers", *headline_answers())
    )
