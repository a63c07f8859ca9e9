"""DuckDB reference SQL for unit regression diagnostics."""

from patronlake.plans.common_sql import (
    CUSTOMERS_CTE,
    INTERCEPT,
    SLOPE_FIT_FILTER,
    SLOPE,
)

_RESIDUALS_CTES = f"""{CUSTOMERS_CTE},
fitted AS (FROM customers WHERE {SLOPE_FIT_FILTER}),
line AS (SELECT {SLOPE} AS slope, {INTERCEPT} AS intercept FROM fitted),
residuals AS (
    SELECT customer_id, days_since_first_order, days_since_last_order,
           days_since_last_order - (SELECT intercept FROM line)
               - (SELECT slope FROM line) * days_since_first_order AS residual
    FROM fitted)"""

UNIT_SLOPE_FIT = f"""
WITH {_RESIDUALS_CTES}
SELECT count(*) AS fit_rows, (SELECT slope FROM line) AS slope,
       (SELECT intercept FROM line) AS intercept, sqrt(avg(residual ** 2)) AS rmse,
       1 - avg(residual ** 2) / nullif(var_pop(days_since_last_order), 0) AS r2
FROM residuals"""

UNIT_FIT_OUTLIERS = f"""
WITH {_RESIDUALS_CTES}
FROM residuals
QUALIFY abs(residual) > greatest(0.000001, 3 * sqrt(avg(residual ** 2) OVER ()))"""

UNIT_SLOPE_CROSS_VALIDATION = f"""
WITH {CUSTOMERS_CTE},
fitted AS (
    SELECT *, ((customer_id % 5 + 5) % 5)::INT AS fold
    FROM customers WHERE {SLOPE_FIT_FILTER} AND customer_id IS NOT NULL),
lines AS (
    SELECT tested, count(*) AS size, {SLOPE} AS slope, {INTERCEPT} AS intercept
    FROM (SELECT *, unnest(range(5)) AS tested FROM fitted) WHERE fold != tested GROUP BY tested)
SELECT fold, coalesce(size, 0) AS train_rows, count(*) AS test_rows, slope, intercept,
       sqrt(avg((days_since_last_order - intercept - slope * days_since_first_order) ** 2))
           AS test_rmse
FROM fitted LEFT JOIN lines ON fold = tested GROUP BY fold, size, slope, intercept"""
