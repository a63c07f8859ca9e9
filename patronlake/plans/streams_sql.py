"""DuckDB SQL batch queries that reproduce the final output of each streaming job."""

from patronlake.plans.common_sql import (
    ANY_CORE_COLUMN_NULL,
    CUSTOMERS_CTE,
    HEADLINE_METRICS,
    SLOPE_FIT_FILTER,
    JSON_LINES_CTES,
    CORE_COLUMNS_SQL,
    LATEST_UPDATES_CTE,
    REPAIRED_AGE,
    EXPORT_SERIES_CTES,
    SLOPE,
    build_campaign_list_sql,
)

STREAM_BRONZE_INGEST = (
    f"WITH {JSON_LINES_CTES} SELECT line_id, record_no, {CORE_COLUMNS_SQL} FROM records"
)

STREAM_DEDUPE_UPDATES = f"SELECT DISTINCT {CORE_COLUMNS_SQL} FROM customer_updates"

STREAM_SILVER_UPSERT = f"""
WITH {CUSTOMERS_CTE}, {LATEST_UPDATES_CTE}
SELECT * REPLACE ({REPAIRED_AGE} AS days_since_last_order)
FROM (SELECT {CORE_COLUMNS_SQL}, update_id, exported_at FROM latest_updates)"""

STREAM_GOLD_ANSWERS = f"""
WITH {LATEST_UPDATES_CTE} SELECT count(*) AS customers, {HEADLINE_METRICS} FROM latest_updates"""

STREAM_CAMPAIGN_LIST = (
    f"WITH {LATEST_UPDATES_CTE} {build_campaign_list_sql('latest_updates')}"
)

STREAM_QUALITY_WINDOWS = f"""
SELECT date_trunc('hour', exported_at) AS window_start, source_system, count(*) AS deliveries,
       count(*) FILTER ({ANY_CORE_COLUMN_NULL}) AS incomplete,
       count(*) FILTER (days_since_last_order > days_since_first_order) AS anomalies,
       count(*) FILTER (received_at - exported_at > INTERVAL 1 HOUR) AS late_deliveries
FROM customer_updates GROUP BY window_start, source_system"""

STREAM_UNIT_SLOPE = f"""
SELECT exported_at::DATE AS export_date, source_system, count(*) AS fit_rows, {SLOPE} AS slope
FROM (SELECT DISTINCT * FROM customer_updates) WHERE {SLOPE_FIT_FILTER}
GROUP BY export_date, source_system"""

STREAM_CUSTOMER_REGISTER = f"""
WITH {EXPORT_SERIES_CTES}
SELECT {CORE_COLUMNS_SQL}, min(export_no) OVER own AS first_export_no, export_no AS last_export_no,
       count(DISTINCT export_no) OVER own AS export_count,
       export_no = max(export_no) OVER () AS is_current
FROM series WHERE customer_id IS NOT NULL
WINDOW own AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (own ORDER BY export_no DESC, line_id DESC, record_no DESC) = 1"""
