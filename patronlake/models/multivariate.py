"""Covariance-based models: revenue imputation and customer anomaly detection.

Both take bronze rows and deduplicate them. A single aggregation estimates the covariance matrix,
and the fitted model is then applied as a plain SQL expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronlake.functions.vectors import deviations, linear_combination, sum_of_squares
from patronlake.operators.covariance import covariance
from patronlake.schema import CORE_COLUMNS
from patronlake.workspace import pin

REVENUE_PREDICTORS = ("orders", "items", "cc_payments", "female_items", "male_items")


def impute_revenue(bronze: DataFrame) -> DataFrame:
    """Compute ``estimated_revenue`` where revenue is null, by least squares on purchase counts.

    Rows with a null predictor are ignored. The estimate is null if the fit has no unique solution.
    """
    valid_df = bronze.dropna(subset=list(REVENUE_PREDICTORS))
    training_df = valid_df.filter("revenue IS NOT NULL")
    stats = covariance(
        training_df.distinct(), [*REVENUE_PREDICTORS, "revenue"], training_df.first()
    )
    whitening = stats.whitening(len(REVENUE_PREDICTORS))
    estimate = "double(NULL)"
    if whitening is not None:
        weights = whitening.T @ whitening @ stats.matrix[:-1, -1]
        centred = deviations(REVENUE_PREDICTORS, stats.means[:-1])
        estimate = linear_combination(centred, weights, stats.means[-1])
    missing_revenue_df = valid_df.filter("revenue IS NULL").distinct()
    return missing_revenue_df.selectExpr(
        "customer_id", f"{estimate} AS estimated_revenue"
    )


def anomaly_scores(bronze: DataFrame) -> DataFrame:
    """Compute ``anomaly_score``, the squared Mahalanobis distance, for rows with no null measures.

    The score is high for a rare combination of values, even if each value is common. It is null
    for all rows if any measure is constant or linearly dependent on the others.
    """
    measures = [name for name in CORE_COLUMNS if name != "customer_id"]
    complete_df = bronze.dropna(subset=measures)
    customers = pin(complete_df.distinct())
    stats = covariance(customers, measures, complete_df.first())
    whitening = stats.whitening()
    score = "double(NULL)"
    if whitening is not None:
        score = sum_of_squares(linear_combination(measures, axis) for axis in whitening)
    centred = (
        f"{sql} AS {c}" for c, sql in zip(measures, deviations(measures, stats.means))
    )
    return customers.selectExpr("customer_id", *centred).selectExpr(
        "customer_id", f"{score} AS anomaly_score"
    )
