"""DuckDB reference SQL for column statistics and export comparisons."""

from patronlake.plans.common_sql import (
    CUSTOMERS_CTE,
    SLOPE_FIT_FILTER,
    CORE_COLUMNS_SQL,
    PROFILES_CTE,
    SLOPE,
    TOTAL_COLUMNS_SQL,
)
from patronlake.schema import CORE_COLUMNS, NUMERIC_FIELDS

COLUMN_PROFILE = "\nUNION ALL".join(f"""
SELECT '{name}' AS column_name, count(v) AS value_count, count(DISTINCT v) AS distinct_count,
       min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value, avg(v) AS mean_value,
       median(v) AS median_value, stddev_samp(v) AS stddev_value
FROM (SELECT "{name}" AS v FROM customer_profiles)""" for name in NUMERIC_FIELDS)

_NUMERIC_FIELD_NAMES = list(NUMERIC_FIELDS)
_NUMERIC_VALUES_ARRAY = (
    "[" + ", ".join(f'"{name}"::DOUBLE' for name in NUMERIC_FIELDS) + "]"
)

COLUMN_PAIR_FITS = f"""
WITH {PROFILES_CTE},
padded AS (SELECT {_NUMERIC_VALUES_ARRAY} AS cells FROM profiles UNION ALL SELECT []),
firsts AS (SELECT cells, unnest(range(1, {len(_NUMERIC_FIELD_NAMES)})) AS i FROM padded),
pairs AS (SELECT cells, i, unnest(range(i + 1, {len(_NUMERIC_FIELD_NAMES) + 1})) AS j FROM firsts),
points AS (
    SELECT i, j, cells[i] + 0 * cells[j] AS x, cells[j] + 0 * cells[i] AS y FROM pairs),
fits AS (
    SELECT i, j, count(x) AS pair_count, if(min(x) < max(x), regr_slope(y, x), NULL) AS b,
           if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS r
    FROM points GROUP BY i, j)
SELECT {_NUMERIC_FIELD_NAMES}[i] AS x_column, {_NUMERIC_FIELD_NAMES}[j] AS y_column, pair_count,
       if(abs(b) <= 1e-9, 0, b) AS slope, if(abs(r) <= 1e-9, 0, r) AS correlation
FROM fits"""

EXPORT_DIFF = f"""
WITH old_rows AS (SELECT customer_id, {TOTAL_COLUMNS_SQL} FROM bronze_customers),
new_rows AS (SELECT customer_id, {TOTAL_COLUMNS_SQL} FROM customer_profiles),
differing AS ((FROM old_rows EXCEPT FROM new_rows) UNION (FROM new_rows EXCEPT FROM old_rows)),
old_ids AS (SELECT customer_id, max(revenue) AS old_revenue FROM old_rows GROUP BY customer_id),
new_ids AS (SELECT customer_id, max(revenue) AS new_revenue FROM new_rows GROUP BY customer_id)
SELECT customer_id,
       CASE WHEN old_ids.customer_id IS NULL THEN 'added'
            WHEN new_ids.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       old_revenue, new_revenue
FROM old_ids FULL JOIN new_ids USING (customer_id)
WHERE customer_id IN (SELECT customer_id FROM differing)"""

EXPORT_DRIFT = f"""
WITH {CUSTOMERS_CTE},
exports AS (
    SELECT *, false AS is_new FROM customers
    UNION ALL SELECT DISTINCT {CORE_COLUMNS_SQL}, true FROM customer_profiles)""" + "\nUNION ALL".join(
    f"""
SELECT '{name}' AS column_name,
       avg(({name} IS NULL)::INT) FILTER (NOT is_new) AS old_null_share,
       avg(({name} IS NULL)::INT) FILTER (is_new) AS new_null_share,
       avg({name}) FILTER (NOT is_new) AS old_mean, avg({name}) FILTER (is_new) AS new_mean,
       max(abs(old_so_far / nullif(old_n, 0) - new_so_far / nullif(new_n, 0))) AS max_gap
FROM (SELECT *,
             count({name}) FILTER (NOT is_new) OVER (ORDER BY {name}) AS old_so_far,
             count({name}) FILTER (is_new) OVER (ORDER BY {name}) AS new_so_far,
             count({name}) FILTER (NOT is_new) OVER () AS old_n,
             count({name}) FILTER (is_new) OVER () AS new_n
      FROM exports)""" for name in CORE_COLUMNS[1:]
)


def _build_export_metrics_sql(table: str) -> str:
    distinct_rows_sql = f"(SELECT DISTINCT {CORE_COLUMNS_SQL} FROM {table})"
    return f"""
    SELECT 'distinct_rows' AS check_name, count(*)::DOUBLE AS figure FROM {distinct_rows_sql}
    UNION ALL SELECT 'unit_slope', {SLOPE} FROM {distinct_rows_sql} WHERE {SLOPE_FIT_FILTER}
    UNION ALL SELECT 'duplicate_share', 1 - count(DISTINCT row({CORE_COLUMNS_SQL})) / nullif(count(*), 0)
    FROM {table}"""


EXPORT_GATE = f"""
WITH drift AS ({EXPORT_DRIFT}),
checks AS (
    SELECT check_name, NULL::VARCHAR AS column_name,
           earlier.figure AS old_value, later.figure AS new_value,
           if(check_name = 'duplicate_share', new_value - old_value,
              abs((new_value - old_value) / nullif(old_value, 0))) AS change
    FROM ({_build_export_metrics_sql("bronze_customers")}) AS earlier
    JOIN ({_build_export_metrics_sql("customer_profiles")}) AS later USING (check_name)
    UNION ALL SELECT 'null_share', column_name, old_null_share, new_null_share,
                     new_null_share - old_null_share FROM drift
    UNION ALL SELECT 'distribution', column_name, old_mean, new_mean, max_gap FROM drift)
SELECT *,
       CASE WHEN check_name IN ('distinct_rows', 'distribution') THEN 0.25
            WHEN check_name = 'null_share' THEN 0.05 ELSE 0.1 END::DOUBLE AS max_change,
       CASE WHEN change IS NOT NULL THEN change <= max_change
            ELSE old_value IS NULL OR old_value IS NOT DISTINCT FROM new_value END AS passed
FROM checks"""
