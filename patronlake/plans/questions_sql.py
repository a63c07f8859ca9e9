"""DuckDB SQL equivalents of the headline metric queries and their breakdowns."""

from patronlake.plans.common_sql import (
    CUSTOMERS_CTE,
    HEADLINE_METRICS,
    IS_GUEST,
    PROFILES_CTE,
    round_to_cents_sql,
)
from patronlake.reports.questions import CARD_SHARE_SENTENCE
from patronlake.schema import CATEGORY_COLUMNS, PAYMENT_FLAGS, GENDER_ITEM_COLUMNS

CARD_REVENUE = f"""
WITH {CUSTOMERS_CTE}
SELECT round(sum(revenue)) AS creditcard_revenue,
       format('{{:,.2f}}', creditcard_revenue) AS creditcard_revenue_formatted
FROM customers WHERE cc_payments = 1"""

FEMALE_BUYERS_CARD_SHARE = f"""
WITH {CUSTOMERS_CTE}
SELECT count(*) AS female_buyers,
       count(*) FILTER (cc_payments = 1) AS card_payers,
       count(*) FILTER (cc_payments = 0) AS non_card_payers,
       100 * card_payers / nullif(female_buyers, 0) AS card_percent,
       printf('{CARD_SHARE_SENTENCE}%.2f%%', {round_to_cents_sql("card_percent")}) AS report_line
FROM customers WHERE female_items > 0"""

FEMALE_BUYERS_BY_CARD_FLAG = f"""
WITH {CUSTOMERS_CTE}
SELECT cc_payments, count(*) AS female_buyers
FROM customers WHERE female_items > 0 GROUP BY cc_payments"""

DEVICE_AVERAGE_REVENUE = f"""
WITH {CUSTOMERS_CTE}
SELECT {round_to_cents_sql("device_mean_revenue")} AS avg_revenue_from_ios_android_pc
FROM (SELECT {HEADLINE_METRICS} FROM customers)"""

CATEGORY_PAYMENT_SHARE = f"WITH {PROFILES_CTE}" + "\nUNION ALL".join(
    f"""
SELECT '{item_column}' AS item_column, '{flag}' AS payment_column, count(*) AS buyers,
       count(*) FILTER ({flag} = 1) AS payers, 100 * payers / nullif(buyers, 0) AS payer_percent,
       sum(revenue) FILTER ({flag} = 1) AS payer_revenue
FROM profiles WHERE {item_column} > 0"""
    for item_column in (*GENDER_ITEM_COLUMNS, *CATEGORY_COLUMNS)
    for flag in PAYMENT_FLAGS
)

DEVICE_PAYMENT_BREAKDOWN = f"""
WITH {CUSTOMERS_CTE},
marked AS (
    SELECT if(desktop_orders > 0, 'yes', 'no') AS desktop,
           if(android_orders > 0, 'yes', 'no') AS android,
           if(ios_orders > 0, 'yes', 'no') AS ios,
           if(cc_payments = 1, 'yes', 'no') AS card, revenue
    FROM customers)
SELECT coalesce(desktop, 'all') AS used_desktop, coalesce(android, 'all') AS used_android,
       coalesce(ios, 'all') AS used_ios, coalesce(card, 'all') AS paid_by_card,
       count(*) AS customers, sum(revenue) AS total_revenue, avg(revenue) AS mean_revenue
FROM marked GROUP BY CUBE (desktop, android, ios, card) HAVING count(*) > 0"""

_IMPACT_METRICS = f"""count(*) AS row_count, {HEADLINE_METRICS},
    count(*) FILTER (male_items > 0) // 10 AS campaign_size"""

DUPLICATE_IMPACT_ON_ANSWERS = f"""
WITH {CUSTOMERS_CTE},
unambiguous AS (
    FROM customers WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)
SELECT 'all_rows' AS basis, {_IMPACT_METRICS} FROM bronze_customers
UNION ALL SELECT 'distinct_rows', {_IMPACT_METRICS} FROM customers
UNION ALL SELECT 'unambiguous_ids', {_IMPACT_METRICS} FROM unambiguous"""

GOLD_ANSWERS_BY_DAY = f"""
WITH days AS (SELECT DISTINCT exported_at::DATE AS as_of_date FROM customer_updates),
standing AS (
    FROM days JOIN customer_updates ON exported_at::DATE <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, customer_id ORDER BY exported_at DESC, update_id DESC) = 1)
SELECT as_of_date, count(*) AS customers, {HEADLINE_METRICS} FROM standing GROUP BY as_of_date"""

_DAILY_INCREMENT_EXPRS = ", ".join(
    f"greatest({name} - coalesce(max({name}) OVER earlier, if(is_newcomer, 0, NULL)), 0) AS {alias}"
    for name, alias in [
        ("orders", "placed"),
        ("items", "pieces"),
        ("revenue", "dollars"),
    ]
)

DAILY_SALES = f"""
WITH days AS (
    SELECT customer_id, exported_at::DATE AS sales_date, max(days_since_first_order) AS age,
           max(orders) FILTER (orders >= greatest(
               1, list_sum([desktop_orders, android_orders, ios_orders]))) AS orders,
           max(items) FILTER (items > 0) AS items, max(revenue) FILTER (revenue > 0) AS revenue
    FROM (FROM customer_updates UNION ALL BY NAME FROM bronze_customers)
    WHERE NOT {IS_GUEST} GROUP BY 1, 2),
marked AS (
    SELECT *, age = 0 AND count(*) OVER (
               PARTITION BY customer_id ORDER BY sales_date NULLS FIRST) = 1 AS is_newcomer
    FROM days),
gains AS (
    SELECT sales_date, is_newcomer, {_DAILY_INCREMENT_EXPRS} FROM marked
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY sales_date NULLS FIRST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
guests AS (
    SELECT DISTINCT update_id, exported_at::DATE AS sales_date, orders, items, revenue
    FROM customer_updates WHERE {IS_GUEST})
SELECT sales_date, count(pieces) AS active_customers,
       count(*) FILTER (placed > 0 AND pieces > 0) AS ordering_customers,
       count(*) FILTER (is_newcomer) AS new_customers,
       sum(coalesce(least(placed, pieces), 0))::BIGINT AS new_orders,
       sum(coalesce(pieces, 0))::BIGINT AS new_items, sum(coalesce(dollars, 0)) AS new_revenue,
       count(update_id) AS guest_records, sum(greatest(orders, 0))::BIGINT AS guest_orders,
       sum(greatest(items, 0))::BIGINT AS guest_items, sum(greatest(revenue, 0)) AS guest_revenue
FROM (FROM gains UNION ALL BY NAME FROM guests) WHERE sales_date IS NOT NULL GROUP BY sales_date"""
