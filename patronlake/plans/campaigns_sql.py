"""DuckDB reference SQL for campaign list and audience queries."""

from patronlake.plans.common_sql import (
    CUSTOMERS_CTE,
    CORE_COLUMNS_SQL,
    PROFILES_CTE,
    REPAIRED_AGE,
    SPEND_PER_ITEM,
    SPEND_ORDER,
    build_campaign_list_sql,
)
from patronlake.schema import CATEGORY_COLUMNS

_PURCHASES_CTE = f"""purchases AS (
    FROM (SELECT *, row_number() OVER () AS row_no FROM profiles)
    UNPIVOT (bought FOR category IN ({", ".join(CATEGORY_COLUMNS)})) WHERE bought > 0)"""

MENSWEAR_CAMPAIGN_LIST = f"WITH {CUSTOMERS_CTE} {build_campaign_list_sql('customers')}"

MENSWEAR_SPEND_RANKING = f"""
WITH {CUSTOMERS_CTE}
SELECT row_number() OVER (ORDER BY {SPEND_ORDER}) AS list_position, *
FROM (SELECT customer_id, {SPEND_PER_ITEM} AS avg_cost_spent_by_customer
      FROM customers WHERE male_items > 0)"""

SPEND_DECILES = f"""
WITH {CUSTOMERS_CTE},
buyers AS (
    SELECT revenue, {SPEND_PER_ITEM} AS avg_cost_spent_by_customer,
           row_number() OVER (ORDER BY {SPEND_ORDER}, revenue DESC NULLS LAST) AS place,
           count(*) OVER () AS size, sum(revenue) OVER () AS all_revenue
    FROM customers WHERE male_items > 0)
SELECT ceil(10 * place / size)::INT AS decile, count(*) AS customers,
       min(avg_cost_spent_by_customer) AS min_spend, max(avg_cost_spent_by_customer) AS max_spend,
       sum(revenue) AS total_revenue, total_revenue / nullif(max(all_revenue), 0) AS revenue_share
FROM buyers GROUP BY decile"""

CATEGORY_CAMPAIGN_LISTS = f"""
WITH {PROFILES_CTE}, {_PURCHASES_CTE}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY {SPEND_ORDER}) AS list_position,
       customer_id, avg_cost_spent_by_customer
FROM (SELECT *, {SPEND_PER_ITEM} AS avg_cost_spent_by_customer FROM purchases)
QUALIFY list_position <= count(*) OVER (PARTITION BY category) // 10"""

CAMPAIGN_MAILING_LIST = f"""
WITH eligible AS (
    SELECT customer_id, max({SPEND_PER_ITEM}) FILTER (male_items > 0) AS avg_cost_spent_by_customer
    FROM customer_profiles WHERE customer_id IS NOT NULL GROUP BY customer_id
    HAVING bool_or(male_items > 0)
       AND count(*) = count(*) FILTER (trim(is_newsletter_subscriber, ' ') IN ('Y', 'y')))
FROM eligible QUALIFY row_number() OVER (ORDER BY {SPEND_ORDER}) <= count(*) OVER () // 10"""

CAMPAIGN_LIST_CHANGES = f"""
WITH {CUSTOMERS_CTE}, newer AS (SELECT DISTINCT {CORE_COLUMNS_SQL} FROM customer_profiles),
old_list AS (
    SELECT customer_id, max(avg_cost_spent_by_customer) AS old_spend
    FROM ({build_campaign_list_sql("customers")}) WHERE customer_id IS NOT NULL GROUP BY customer_id),
new_list AS (
    SELECT customer_id, max(avg_cost_spent_by_customer) AS new_spend
    FROM ({build_campaign_list_sql("newer")}) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id,
       CASE WHEN old_list.customer_id IS NULL THEN 'entered'
            WHEN new_list.customer_id IS NULL THEN 'left' ELSE 'stayed' END AS movement,
       old_spend, new_spend
FROM old_list FULL JOIN new_list USING (customer_id)"""

CAMPAIGN_BACKTEST = f"""
WITH earlier AS (
    SELECT customer_id, max({SPEND_PER_ITEM}) AS avg_cost_spent_by_customer,
           max(male_items) AS male, max(items) AS pieces, max(revenue) AS dollars
    FROM bronze_customers WHERE male_items > 0 AND items > 0 AND revenue > 0
    GROUP BY customer_id HAVING count(DISTINCT revenue) = 1),
later AS (
    SELECT customer_id, max(male_items) AS male, max(items) AS pieces, max(revenue) AS dollars
    FROM customer_profiles WHERE items > 0 AND revenue > 0
    GROUP BY customer_id HAVING count(DISTINCT revenue) = 1),
added AS (
    SELECT customer_id, avg_cost_spent_by_customer, later.male - earlier.male AS male,
           later.pieces - earlier.pieces AS pieces, later.dollars - earlier.dollars AS dollars
    FROM earlier JOIN later USING (customer_id))
SELECT decile, count(*) AS customers, count(*) FILTER (pieces > 0) AS later_buyers,
       count(*) FILTER (male > 0) AS later_menswear_buyers,
       avg(dollars) AS later_revenue_per_customer,
       sum(dollars) FILTER (pieces > 0) / sum(pieces) FILTER (pieces > 0) AS later_spend_per_item
FROM (SELECT *,
             ceil(10 * row_number() OVER (ORDER BY {SPEND_ORDER}) / count(*) OVER ())::INT AS decile
      FROM added WHERE male + pieces + dollars IS NOT NULL)
GROUP BY decile"""

RFM_SCORES = f"""
WITH {CUSTOMERS_CTE},
scored AS (
    SELECT customer_id, {REPAIRED_AGE} AS recency_days, orders, revenue, count(*) OVER () AS n
    FROM customers
    WHERE days_since_last_order IS NOT NULL AND orders IS NOT NULL AND revenue IS NOT NULL)
SELECT customer_id, recency_days,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INT AS monetary_score
FROM scored"""

TENURE_COHORTS = f"""
WITH {CUSTOMERS_CTE}
SELECT floor(days_since_first_order / 90)::BIGINT AS cohort, count(*) AS customers,
       count(*) FILTER (orders > 1) AS repeat_customers,
       count(*) FILTER (recency > 365) AS lapsed_customers,
       avg(recency) AS mean_recency_days, avg(revenue) AS mean_revenue
FROM (SELECT *, {REPAIRED_AGE} AS recency FROM customers)
WHERE days_since_first_order IS NOT NULL GROUP BY cohort"""

CATEGORY_AFFINITY = f"""
WITH RECURSIVE {PROFILES_CTE}, {_PURCHASES_CTE},
shares AS MATERIALIZED (
    SELECT row_no, category,
           count(*) OVER (PARTITION BY category) / (SELECT count(*) FROM profiles) AS share
    FROM purchases),
baskets AS (
    SELECT row_no, [category] AS names, share AS expected FROM shares
    UNION ALL
    SELECT row_no, list_append(names, category), expected * share
    FROM baskets JOIN shares USING (row_no) WHERE category > names[-1])
SELECT array_to_string(names, ',') AS categories, len(names)::INT AS set_size, count(*) AS buyers,
       count(*) / (SELECT count(*) FROM profiles) / max(expected) AS lift
FROM baskets WHERE len(names) > 1 GROUP BY names
HAVING 100 * count(*) >= (SELECT count(*) FROM profiles)"""
