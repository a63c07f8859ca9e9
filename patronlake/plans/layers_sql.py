"""DuckDB reference SQL for the contents of the data lake layers."""

from patronlake.plans.common_sql import (
    CUSTOMERS_CTE,
    HEADLINE_METRICS,
    IS_GUEST,
    CORE_COLUMNS_SQL,
    LATEST_UPDATES_CTE,
    REPAIRED_AGE,
    EXPORT_SERIES_CTES,
    SPEND_PER_ITEM,
    SPEND_ORDER,
    TOTAL_COLUMNS_SQL,
    build_campaign_list_sql,
    round_to_cents_sql,
)

BRONZE_FROM_PROFILES = f"SELECT {CORE_COLUMNS_SQL} FROM customer_profiles"

SILVER_REFINE = f"""
WITH {CUSTOMERS_CTE}
SELECT * REPLACE ({REPAIRED_AGE} AS days_since_last_order) FROM customers"""

SILVER_FULL_WIDTH = f"""
WITH customers AS (SELECT DISTINCT * FROM customer_profiles)
SELECT * REPLACE ({REPAIRED_AGE} AS days_since_last_order) FROM customers"""

GOLD_PUBLISH = f"""
WITH {CUSTOMERS_CTE}, headlines AS (SELECT {HEADLINE_METRICS} FROM customers)
SELECT 'q1' AS question, NULL::BIGINT AS customer_id, round(card_revenue) AS answer FROM headlines
UNION ALL SELECT 'q2', NULL, {round_to_cents_sql("female_card_percent")} FROM headlines
UNION ALL SELECT 'q3', NULL, {round_to_cents_sql("device_mean_revenue")} FROM headlines
UNION ALL SELECT 'q4', * FROM ({build_campaign_list_sql("customers")})"""

GOLD_BY_SQL = GOLD_PUBLISH

LAYERS_BACKFILL = f"""
WITH {EXPORT_SERIES_CTES}, customers AS (SELECT DISTINCT export_no, {CORE_COLUMNS_SQL} FROM series),
headlines AS (
    FROM (SELECT DISTINCT export_no FROM partner_lines)
    LEFT JOIN (SELECT export_no, {HEADLINE_METRICS} FROM customers GROUP BY export_no) USING (export_no))
SELECT export_no, 'q1' AS question, NULL::VARCHAR AS customer_id, round(card_revenue) AS answer
FROM headlines
UNION ALL SELECT export_no, 'q2', NULL, {round_to_cents_sql("female_card_percent")} FROM headlines
UNION ALL SELECT export_no, 'q3', NULL, {round_to_cents_sql("device_mean_revenue")} FROM headlines
UNION ALL (
    SELECT export_no, 'q4', customer_id, {SPEND_PER_ITEM} AS avg_cost_spent_by_customer
    FROM customers WHERE male_items > 0
    QUALIFY row_number() OVER (PARTITION BY export_no ORDER BY {SPEND_ORDER})
        <= count(*) OVER (PARTITION BY export_no) // 10)"""

_EXCLUDE_CLOSED_ACCOUNTS = "ANTI JOIN closed USING (customer_id)"
_ERASURE_RELATIONS = {
    "bronze": ("bronze_customers", f"bronze_customers {_EXCLUDE_CLOSED_ACCOUNTS}"),
    "updates": ("customer_updates", f"customer_updates {_EXCLUDE_CLOSED_ACCOUNTS}"),
    "silver": ("customers", f"customers {_EXCLUDE_CLOSED_ACCOUNTS}"),
    "campaign": (
        f"({build_campaign_list_sql('customers')})",
        f"({build_campaign_list_sql(f'customers {_EXCLUDE_CLOSED_ACCOUNTS}')})",
    ),
}

CUSTOMER_ERASURE = f"""
WITH {CUSTOMERS_CTE}, closed AS (
    SELECT customer_id FROM (FROM bronze_customers UNION ALL BY NAME FROM customer_updates)
    WHERE NOT {IS_GUEST} EXCEPT SELECT customer_id FROM customer_profiles)
""" + "\nUNION ALL ".join(
    f"""SELECT *, (SELECT count(*) FROM {after}) AS rows_after FROM (
    SELECT '{name}' AS dataset, count(*) AS rows_before, count(closed.customer_id) AS erased_rows,
           count(DISTINCT closed.customer_id) AS erased_customers
    FROM {before} AS stored LEFT JOIN closed ON stored.customer_id = closed.customer_id)"""
    for name, (before, after) in _ERASURE_RELATIONS.items()
)

BRONZE_UPSERT = f"""
WITH {LATEST_UPDATES_CTE}
SELECT {CORE_COLUMNS_SQL}, update_id FROM latest_updates
UNION ALL
SELECT {CORE_COLUMNS_SQL}, NULL FROM bronze_customers ANTI JOIN latest_updates USING (customer_id)"""

CUSTOMER_HISTORY = f"""
WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_updates)
    QUALIFY struct_pack({TOTAL_COLUMNS_SQL}) IS DISTINCT FROM lag(struct_pack({TOTAL_COLUMNS_SQL})) OVER (
        PARTITION BY customer_id ORDER BY exported_at, update_id))
SELECT customer_id, row_number() OVER in_order AS version_no, update_id,
       exported_at AS valid_from, lead(exported_at) OVER in_order AS valid_to, {TOTAL_COLUMNS_SQL}
FROM starts
WINDOW in_order AS (PARTITION BY customer_id ORDER BY exported_at, update_id)"""
