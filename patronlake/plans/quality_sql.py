"""DuckDB SQL equivalents of the data quality checks."""

from patronlake.plans.common_sql import (
    ANY_CORE_COLUMN_NULL,
    CUSTOMERS_CTE,
    SLOPE_FIT_FILTER,
    IS_GUEST,
    CORE_COLUMNS_SQL,
    REPAIRED_AGE,
    SLOPE,
    build_repaired_age_sql,
)
from patronlake.plans.layers_sql import CUSTOMER_HISTORY
from patronlake.schema import CORE_COLUMNS, LAST_AGE, RECORD_FIELDS, TOTAL_COLUMNS

MISSING_VALUES = "\nUNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) FILTER ("{name}" IS NULL) AS missing_count,
       count(*) AS row_count, missing_count / nullif(row_count, 0) AS missing_share
FROM customer_profiles""" for name in RECORD_FIELDS)

_RULES = {
    "id_present": "customer_id IS NOT NULL",
    "card_flag_binary": "cc_payments IN (0, 1)",
    "items_positive": "items > 0",
    "items_add_up": "female_items + male_items + unisex_items = items",
    "devices_add_up": (
        "msite_orders + desktop_orders + android_orders + ios_orders + other_device_orders = orders"
    ),
    "deliveries_add_up": (
        "work_orders + home_orders + parcelpoint_orders + other_collection_orders = orders"
    ),
    "discount_is_fraction": "average_discount_used BETWEEN 0 AND 1",
}

PROFILE_RULE_CHECK = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS rule_name, count(*) FILTER (holds) AS passed_rows,
       count(*) FILTER (NOT holds) AS failed_rows, count(*) - count(holds) AS unknown_rows
FROM (SELECT {predicate} AS holds FROM customer_profiles)"""
    for name, predicate in _RULES.items()
)

DUPLICATE_GROUPS = """
SELECT *, count(*) AS n_copies FROM bronze_customers GROUP BY ALL HAVING n_copies > 1"""

DEDUPE_PROFILES = "SELECT DISTINCT * FROM customer_profiles"

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in CORE_COLUMNS
)

CONFLICTING_CUSTOMERS = f"""
SELECT customer_id, count(*) AS row_count, count(DISTINCT bronze_customers) AS version_count,
       concat_ws(',', {_CONFLICTING_COLUMN_EXPRS}) AS differing_columns
FROM bronze_customers WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING version_count > 1"""

_LATEST_RECORD_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("trusted_age", "orders", "items", "revenue", LAST_AGE, *CORE_COLUMNS)
)

CUSTOMER_MASTER = f"""
WITH doubted AS (
    SELECT customer_id FROM bronze_customers
    WHERE coalesce(days_since_first_order, -1) < 0 AND customer_id IS NOT NULL),
accounts AS (
    SELECT *, if(customer_id IN (FROM doubted), NULL, days_since_first_order) AS trusted_age
    FROM bronze_customers WHERE NOT {IS_GUEST})
SELECT {CORE_COLUMNS_SQL}, false AS is_shared FROM accounts
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_LATEST_RECORD_ORDER}) = 1
UNION ALL SELECT DISTINCT {CORE_COLUMNS_SQL}, true FROM bronze_customers WHERE {IS_GUEST}"""

RECOVERED_IDS = f"""
WITH old_ages AS (SELECT customer_id, max(days_since_first_order) AS age
                  FROM bronze_customers GROUP BY customer_id),
new_ages AS (SELECT customer_id, max(days_since_first_order) AS age
             FROM customer_profiles GROUP BY customer_id),
elapsed AS (
    SELECT new_ages.age - old_ages.age AS growth FROM old_ages JOIN new_ages USING (customer_id)
    WHERE growth IS NOT NULL GROUP BY growth ORDER BY count(*) DESC, growth DESC LIMIT 1),
gone AS (
    SELECT min(customer_id) AS customer_id,
           days_since_first_order + growth AS days_since_first_order, orders, items, revenue
    FROM (FROM bronze_customers ANTI JOIN customer_profiles USING (customer_id)) AS lost, elapsed
    GROUP BY 2, 3, 4, 5 HAVING count(DISTINCT lost.customer_id) = 1),
nameless AS (
    SELECT days_since_first_order, orders, items, revenue
    FROM (SELECT DISTINCT {CORE_COLUMNS_SQL} FROM customer_profiles WHERE customer_id IS NULL)
    GROUP BY ALL HAVING count(*) = 1)
SELECT gone.* FROM gone JOIN nameless USING (days_since_first_order, orders, items, revenue)"""

_DECREASED_COLUMN_EXPRS = ", ".join(
    f"if({name} < lag({name}) OVER in_order, '{name}', NULL)"
    for name in TOTAL_COLUMNS
    if name != "revenue"
)

FALLING_TOTALS = f"""
SELECT customer_id, version_no, update_id, valid_from, concat_ws(',', {_DECREASED_COLUMN_EXPRS}) AS fallen_columns
FROM (SELECT * REPLACE (cc_payments > 0 AS cc_payments) FROM ({CUSTOMER_HISTORY}))
WHERE NOT {IS_GUEST}
WINDOW in_order AS (PARTITION BY customer_id ORDER BY version_no)
QUALIFY fallen_columns != ''
"""

ANOMALY_ROWS = f"""
WITH {CUSTOMERS_CTE}
SELECT customer_id, days_since_first_order, days_since_last_order
FROM customers WHERE days_since_last_order > days_since_first_order"""

QUALITY_REPORT = f"""
WITH {CUSTOMERS_CTE},
figures AS (
    SELECT (SELECT count(*) FROM bronze_customers) AS rows_in,
           (SELECT count(*) FROM bronze_customers WHERE {ANY_CORE_COLUMN_NULL}) AS rows_with_nulls,
           (SELECT count(*) FROM customers) AS rows_out,
           (SELECT count(*) FROM ({DUPLICATE_GROUPS})) AS duplicate_groups,
           (SELECT count(*) FROM ({ANOMALY_ROWS})) AS anomalies,
           count(*) AS fit_rows, {SLOPE} AS slope
    FROM customers WHERE {SLOPE_FIT_FILTER})
SELECT *, CASE WHEN slope IS NULL THEN 'undefined' WHEN slope = 0 THEN 'zero' ELSE 'ok' END
          AS slope_status
FROM figures"""

UNIT_REPAIR_AUDIT = f"""
WITH {CUSTOMERS_CTE}
SELECT CASE WHEN orders = 1 THEN 'single' WHEN orders > 1 THEN 'repeat' ELSE 'other' END
           AS order_group,
       count(*) AS row_count,
       count(*) FILTER (days_since_last_order > days_since_first_order) AS impossible_before,
       count(*) FILTER (excess > 0) AS impossible_after,
       avg(excess) FILTER (excess > 0) AS mean_excess_days
FROM (SELECT *, {REPAIRED_AGE} - days_since_first_order AS excess FROM customers)
GROUP BY order_group"""

UNIT_REPAIR_BY_SOURCE = f"""
WITH updates AS (SELECT DISTINCT * FROM customer_updates),
slopes AS (
    SELECT source_system AS sender, {SLOPE} AS slope FROM updates WHERE {SLOPE_FIT_FILTER} GROUP BY sender)
SELECT update_id, customer_id, source_system, slope,
       {build_repaired_age_sql("slope")} AS days_since_last_order
FROM updates LEFT JOIN slopes ON source_system IS NOT DISTINCT FROM sender"""
