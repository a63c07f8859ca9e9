"""Logistic regression models for reorder propensity and luxury audience lookalikes."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from patronlake.functions.customers import SPEND_COLUMN, has_shared_id, spend_per_item
from patronlake.functions.vectors import linear_combination
from patronlake.operators.duplicates import differing_columns
from patronlake.operators.top_share import select_top_fraction
from patronlake.reports.campaigns import CAMPAIGN_SHARE, build_menswear_campaign_list
from patronlake.schema import (
    DEVICE_COLUMNS,
    FIELD_TYPES,
    FIRST_AGE,
    CORE_COLUMNS,
    LAST_AGE,
    PAYMENT_FLAGS,
    SHARED_IDS,
    select_required_columns,
)
from patronlake.workspace import pin

_MIN_PROBABILITY = 1e-9


def _log_scale(value: str) -> str:
    """Return SQL that log-transforms a long-tailed value, treating nulls and negatives as 0."""
    return f"log1p(greatest({value}, 0))"


def _clipped_ratio(numerator: str, denominator: str = "1") -> str:
    """Return SQL for a ratio clipped to [0, 1], treating an undefined ratio as 0."""
    return f"least(greatest(try_divide({numerator}, {denominator}), 0D), 1D)"


REORDER_FEATURES = (
    _log_scale(LAST_AGE),
    f"sqrt(greatest({LAST_AGE}, 0))",
    _log_scale(FIRST_AGE),
    f"double(({FIRST_AGE} >= 0) IS NOT TRUE)",
    _log_scale("orders"),
    "double(orders = 1)",
    _log_scale("try_divide(revenue, orders)"),
    _clipped_ratio("cc_payments"),
)

# Behavioural features that do not require any menswear purchase.
LOOKALIKE_FEATURES = {
    "price_level": _log_scale(SPEND_COLUMN),
    "order_count": _log_scale("orders"),
    "basket_size": _log_scale("try_divide(items, orders)"),
    "tenure": _log_scale(FIRST_AGE),
    "discount": _clipped_ratio(
        "average_discount_used", "if(average_discount_used > 1, 100, 1)"
    ),
    "voucher_use": _clipped_ratio("vouchers", "orders"),
    "return_rate": _clipped_ratio("returns", "items"),
    **{f"uses_{name}": _clipped_ratio(name) for name in PAYMENT_FLAGS},
    **{f"share_{name}": _clipped_ratio(name, "orders") for name in DEVICE_COLUMNS},
}


def fit_probability(
    training_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> Column:
    """Fit a logistic regression and return an expression for the probability of ``label``.

    ``features`` are non-null SQL expressions. The result is strictly between 0 and 1. If
    ``training_df`` does not contain both classes, it falls back to the smoothed positive rate.
    """
    total, positives = training_df.selectExpr("count(*)", f"count_if({label})").first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    vectors = training_df.select(
        array_to_vector(expr(f"array({', '.join(features)})")).alias("features"),
        expr(f"double({label}) AS label"),
    )
    model = LogisticRegression(regParam=penalty, tol=1e-4).fit(vectors)
    margin = linear_combination(
        [f"({sql})" for sql in features], model.coefficients, model.intercept
    )
    return expr(
        f"least(greatest(1 / (1 + exp(-{margin})), {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY})"
    )


def reorder_propensity(
    old_export: DataFrame, new_export: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Predict the ``probability`` that a customer in the old export reorders before the new one.

    Only ids with a single distinct row in the old export are included. The id is not a feature, and
    ``held_out`` rows are excluded from training, so they give an unbiased evaluation of the model.
    """
    measures = [name for name in CORE_COLUMNS if name != "customer_id"]
    baseline = (
        old_export.groupBy("customer_id")
        .agg(
            *(expr(f"max({name}) AS {name}") for name in measures),
            differing_columns(measures),
        )
        .filter(
            f"differing_columns = '' AND orders IS NOT NULL AND {LAST_AGE} IS NOT NULL"
        )
    )
    new_order_counts = (
        new_export.dropna(subset="orders")
        .groupBy("customer_id")
        .agg(F.max("orders").alias("later"))
    )
    customers = pin(
        baseline.join(new_order_counts, "customer_id").selectExpr(
            "customer_id",
            f"pmod(customer_id, {holdout_modulus}) = 0 AS held_out",
            "later > orders AS reordered",
            *measures,
        )
    )
    training_df = customers.filter("NOT held_out")
    probability = fit_probability(
        training_df, REORDER_FEATURES, "reordered", penalty=1e-3
    )
    return customers.withColumn("probability", probability).drop(*measures)


def lookalike_scores(
    profiles: DataFrame, shared_ids: Sequence = SHARED_IDS
) -> DataFrame:
    """Compute ``lookalike_score``, each customer's similarity to the menswear campaign list.

    The model is trained on menswear buyers, with ``on_list`` as the label. Spend per item both
    defines that label and is a feature (target leakage), so accuracy on it is uninformative; see
    ``lookalike_backtest``. Features are averaged over an id's rows, and shared ids are excluded.
    ``bought_menswear`` is null if ``male_items`` is null in all of the id's rows.
    """
    campaign_list = build_menswear_campaign_list(
        select_required_columns(profiles).distinct()
    )
    features_df = (
        profiles.filter(col("customer_id").isNotNull() & ~has_shared_id(shared_ids))
        .select("*", spend_per_item())
        .groupBy("customer_id")
        .agg(
            expr("any(male_items > 0) AS bought_menswear"),
            F.max(SPEND_COLUMN).alias(SPEND_COLUMN),
            *(
                expr(f"avg({sql}) AS {name}")
                for name, sql in LOOKALIKE_FEATURES.items()
            ),
        )
    )
    customers = pin(
        features_df.join(
            campaign_list.groupBy("customer_id").count(), "customer_id", "left"
        ).selectExpr("* EXCEPT (count)", "count IS NOT NULL AS on_list")
    )
    # Price level alone defines the list. Regularisation keeps it from dominating other features.
    training_df = customers.filter("bought_menswear")
    score = fit_probability(
        training_df, list(LOOKALIKE_FEATURES), "on_list", penalty=0.05
    )
    return customers.withColumn("lookalike_score", score).drop(*LOOKALIKE_FEATURES)


def menswear_lookalikes(
    profiles: DataFrame, fraction: Fraction = CAMPAIGN_SHARE
) -> DataFrame:
    """Return the top ``fraction`` of customers with no menswear purchases, by lookalike score."""
    prospects = lookalike_scores(profiles).filter("NOT bought_menswear")
    columns = ["customer_id", "lookalike_score", SPEND_COLUMN]
    top_prospects = select_top_fraction(
        prospects.select(*columns), "lookalike_score", ["customer_id"], fraction
    )
    return top_prospects.selectExpr("position AS list_position", *columns)


def lookalike_backtest(old_export: DataFrame, new_export: DataFrame) -> DataFrame:
    """Measure how many prospects selected from the old export joined the new export's list.

    Returns one row per ``ranking`` of the customers with no menswear purchases: by model score, and
    by spend per item alone. ``joiners_chosen`` counts the ``joiners`` in its top decile; ``lift`` is
    the ratio of that count to the count expected from random selection. The model never sees the
    new export, and uses only the features available in the old one.
    """
    missing_columns = {
        n: lit(None).cast(data_type)
        for n, data_type in FIELD_TYPES.items()
        if n not in old_export.columns
    }
    new_campaign_list = (
        build_menswear_campaign_list(select_required_columns(new_export).distinct())
        .groupBy("customer_id")
        .count()
    )
    scores = (
        f"map('lookalike_score', lookalike_score, 'spend_per_item', {SPEND_COLUMN})"
    )
    prospects = pin(
        lookalike_scores(old_export.withColumns(missing_columns))
        .filter("NOT bought_menswear")
        .join(new_campaign_list, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "count > 0 AS joined",
            f"explode({scores}) AS (ranking, score)",
        )
    )
    top_prospects = select_top_fraction(
        prospects, "score", ["customer_id"], CAMPAIGN_SHARE, "ranking", pinned=True
    )
    return (
        prospects.unionByName(top_prospects, allowMissingColumns=True)
        .groupBy("ranking")
        .agg(
            expr("count_if(position IS NULL) AS prospects"),
            expr("count_if(position IS NULL AND joined) AS joiners"),
            expr("count(position) AS chosen"),
            expr("count_if(position IS NOT NULL AND joined) AS joiners_chosen"),
        )
        .selectExpr(
            "*", "try_divide(joiners_chosen, joiners / prospects * chosen) AS lift"
        )
    )
