"""Diagnostics for the linear regression used to infer the unit of the last-order age.

The ages are integers, so six exact sums fully determine the least-squares line and its errors.
Spark computes the sums in one pass, and the arithmetic on them is exact too: results do not depend
on row order, and a perfect fit has an error of exactly zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rint, when

from patronlake.functions.units import REGRESSION_TERMS, is_fit_eligible
from patronlake.schema import FIRST_AGE, LAST_AGE
from patronlake.workspace import pin, create_small_df

# A row is an outlier if its absolute residual exceeds both this multiple of the RMSE and the floor.
OUTLIER_ERRORS = 3
OUTLIER_FLOOR = 1e-6
MAX_FITS = 20


@dataclass(frozen=True)
class RegressionLine:
    """Last-order age = intercept + slope * first-order age."""

    slope: Fraction
    intercept: Fraction

    def residual(self) -> Column:
        """Return the observed last-order age minus the predicted value."""
        return col(LAST_AGE) - (
            float(self.intercept) + float(self.slope) * col(FIRST_AGE)
        )

    def is_outlier(self, rmse: float) -> Column:
        """Check whether a row's absolute residual exceeds the outlier threshold."""
        return F.abs(self.residual()) > max(OUTLIER_FLOOR, OUTLIER_ERRORS * rmse)


@dataclass(frozen=True)
class RegressionSums:
    """Sufficient statistics for regressing last-order age (y) on first-order age (x)."""

    rows: int = 0
    x: int = 0
    y: int = 0
    xx: int = 0
    xy: int = 0
    yy: int = 0

    @staticmethod
    def aggregate(weight: str | None = None) -> Column:
        """Build the ``sums`` aggregate read by ``of``; ``weight`` names a row frequency column."""
        weight_sql = f" * {weight}" if weight else ""
        sum_exprs = (
            f"sum({term}{weight_sql})" for term in ("1L", *REGRESSION_TERMS.values())
        )
        return expr(f"struct({', '.join(sum_exprs)}) AS sums")

    @classmethod
    def of(cls, sums: tuple) -> RegressionSums:
        """Create an instance from the collected result of ``aggregate``."""
        return cls(*map(int, sums)) if sums[0] else cls()

    def __add__(self, other: RegressionSums) -> RegressionSums:
        return RegressionSums(
            *(left + right for left, right in zip(astuple(self), astuple(other)))
        )

    def line(self) -> RegressionLine | None:
        """Return the least-squares line, or None with fewer than two distinct first-order ages."""
        x_variation = self.rows * self.xx - self.x**2
        if x_variation == 0:
            return None
        slope = Fraction(self.rows * self.xy - self.x * self.y, x_variation)
        return RegressionLine(slope, (self.y - slope * self.x) / self.rows)

    def squared_error(self, line: RegressionLine) -> Fraction:
        """Return the residual sum of squares of these rows for any given line."""
        b, a = line.slope, line.intercept
        fitted_squares = b * b * self.xx + 2 * a * b * self.x + a * a * self.rows
        return self.yy - 2 * (b * self.xy + a * self.y) + fitted_squares

    def rmse(self, line: RegressionLine) -> float:
        """Return the root mean squared error of these rows for any given line."""
        return math.sqrt(self.squared_error(line) / self.rows)


def _compute_regression_sums(customers: DataFrame) -> RegressionSums:
    return RegressionSums.of(
        customers.filter(is_fit_eligible())
        .select(RegressionSums.aggregate())
        .first()
        .sums
    )


def _fit_metrics(line: RegressionLine | None, eval_sums: RegressionSums) -> tuple:
    """Return the slope, intercept and RMSE, or three nulls if there is no line."""
    if line is None:
        return None, None, None
    return float(line.slope), float(line.intercept), eval_sums.rmse(line)


def fit_summary(customers: DataFrame) -> DataFrame:
    """Return one row with the line fitted to single-order customers, its ``rmse`` and ``r2``."""
    sums = _compute_regression_sums(customers)
    line = sums.line()
    y_variation = sums.rows * sums.yy - sums.y**2
    r2 = (
        float(1 - sums.rows * sums.squared_error(line) / y_variation)
        if line and y_variation
        else None
    )
    return create_small_df(
        customers.sparkSession,
        [(sums.rows, *_fit_metrics(line, sums), r2)],
        "fit_rows bigint, slope double, intercept double, rmse double, r2 double",
    )


def find_outliers(customers: DataFrame) -> DataFrame:
    """Return outliers among single-order customers, which the global unit repair would get wrong.

    The check is a plain filter, so Spark applies it at the scan and shuffles only the outliers.
    """
    sums = _compute_regression_sums(customers)
    line = sums.line()
    is_outlier = line.is_outlier(sums.rmse(line)) if line else lit(False)
    residual = line.residual() if line else lit(None).cast("double")
    outliers = customers.filter(is_fit_eligible() & is_outlier)
    return outliers.select(
        "customer_id", FIRST_AGE, LAST_AGE, residual.alias("residual")
    )


def cross_validate(customers: DataFrame, num_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation by customer id, returning each fold's fit and test RMSE."""
    by_fold = (
        customers.filter(is_fit_eligible())
        .filter("customer_id IS NOT NULL")
        .groupBy(expr(f"int(pmod(customer_id, {num_folds})) AS fold"))
        .agg(RegressionSums.aggregate())
    )
    fold_sums = {
        fold: RegressionSums.of(sums) for fold, sums in sorted(by_fold.collect())
    }
    results = []
    for fold, test in fold_sums.items():
        train = sum(
            (sums for other, sums in fold_sums.items() if other != fold),
            RegressionSums(),
        )
        results.append((fold, train.rows, test.rows, *_fit_metrics(train.line(), test)))
    return create_small_df(
        customers.sparkSession,
        results,
        "fold int, train_rows bigint, test_rows bigint, "
        "slope double, intercept double, test_rmse double",
    )


def _iter_refits(
    customers: DataFrame, max_fits: int
) -> Iterator[tuple[RegressionSums, RegressionSums]]:
    """Yield the regression sums before and after outlier removal for each fit.

    Customers are aggregated once into distinct age pairs, and every refit is an aggregation over
    those pairs.
    """
    points = pin(
        customers.filter(is_fit_eligible()).groupBy(FIRST_AGE, LAST_AGE).count()
    )
    sums_expr = RegressionSums.aggregate(weight="count")
    inlier_sums = RegressionSums.of(points.select(sums_expr).first().sums)
    for _ in range(max_fits):
        fit_sums, line = inlier_sums, inlier_sums.line()
        if line is not None:
            points = points.filter(~line.is_outlier(fit_sums.rmse(line)))
            inlier_sums = RegressionSums.of(points.select(sums_expr).first().sums)
        yield fit_sums, inlier_sums
        if inlier_sums == fit_sums:
            return


def robust_fit(customers: DataFrame, max_fits: int = MAX_FITS) -> DataFrame:
    """Drop outliers and refit until none remain or ``max_fits`` is reached; one row per fit.

    Dropped rows stay excluded. Rows already in days bias a single fit below the true factor.
    """
    fits = [
        (
            iteration,
            fit_sums.rows,
            *_fit_metrics(fit_sums.line(), fit_sums),
            fit_sums.rows - inlier_sums.rows,
        )
        for iteration, (fit_sums, inlier_sums) in enumerate(
            _iter_refits(customers, max_fits), 1
        )
    ]
    return create_small_df(
        customers.sparkSession,
        fits,
        "round_no int, fit_rows bigint, slope double, intercept double, rmse double, "
        "removed_rows bigint",
    )


def recency_by_row(customers: DataFrame) -> DataFrame:
    """Return each last-order age in whole days as ``recency_days``, with a ``reading`` label.

    The silver layer divides every age and rounds to tens, which corrupts ages already in days.
    Here an age is 'converted' by inverting the robust fit, or kept 'as_sent' for a single-order
    customer whose raw value is closer to the first-order age. A repeat buyer's age that is
    plausible in either unit is converted like the majority but labelled 'unsure'. Without a
    positive slope, all ages are left unchanged.
    """
    *_, (final_sums, _) = _iter_refits(customers, MAX_FITS)
    line = final_sums.line()
    first_age = col(FIRST_AGE)
    raw_age = col(LAST_AGE).cast("double")
    converted, keep_raw = raw_age, lit(True)
    if line is not None and line.slope > 0:
        days = rint((raw_age - float(line.intercept)) / float(line.slope))
        converted = when(days <= 0, 0.0).otherwise(days)
        keep_raw = (
            is_fit_eligible()
            & (first_age >= 0)
            & (F.abs(raw_age - first_age) < F.abs(converted - first_age))
        )
    is_ambiguous = ~col("orders").eqNullSafe(1) & (raw_age <= first_age)
    status = (
        when(keep_raw, "as_sent").when(is_ambiguous, "unsure").otherwise("converted")
    )
    return customers.select(
        "customer_id",
        FIRST_AGE,
        LAST_AGE,
        when(keep_raw, raw_age).otherwise(converted).alias("recency_days"),
        when(raw_age.isNotNull(), status).alias("reading"),
    )
