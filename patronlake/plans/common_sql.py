"""Shared SQL fragments for the DuckDB reference queries."""

from patronlake.schema import (
    DOUBLE_FIELDS,
    FIELD_TYPES,
    CORE_COLUMNS,
    SHARED_IDS,
    TEXT_FIELDS,
    TOTAL_COLUMNS,
)

CORE_COLUMNS_SQL = ", ".join(CORE_COLUMNS)
TOTAL_COLUMNS_SQL = ", ".join(TOTAL_COLUMNS)
ANY_CORE_COLUMN_NULL = " OR ".join(f"{name} IS NULL" for name in CORE_COLUMNS)
IS_GUEST = f"(customer_id IN ({', '.join(map(str, SHARED_IDS))}))"

CUSTOMERS_CTE = "customers AS (SELECT DISTINCT * FROM bronze_customers)"
PROFILES_CTE = "profiles AS (SELECT DISTINCT * FROM customer_profiles)"
LATEST_UPDATES_CTE = """latest_updates AS (
    SELECT * FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY exported_at DESC, update_id DESC) = 1)"""


def round_to_cents_sql(value: str) -> str:
    """Build SQL to round a double to two decimals via its string form, so 1.005 becomes 1.01."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


SPEND_PER_ITEM = round_to_cents_sql("revenue / nullif(items, 0)")
SPEND_ORDER = "avg_cost_spent_by_customer DESC NULLS LAST, customer_id NULLS LAST"


def build_campaign_list_sql(relation: str) -> str:
    """Build SQL for the top decile of menswear buyers in ``relation``, a table or subquery."""
    return f"""
    SELECT customer_id, {SPEND_PER_ITEM} AS avg_cost_spent_by_customer
    FROM {relation} WHERE male_items > 0
    QUALIFY row_number() OVER (ORDER BY {SPEND_ORDER}) <= count(*) OVER () // 10"""


HEADLINE_METRICS = """
    sum(revenue) FILTER (cc_payments = 1) AS card_revenue,
    100 * count(*) FILTER (female_items > 0 AND cc_payments = 1)
        / nullif(count(*) FILTER (female_items > 0), 0) AS female_card_percent,
    avg(revenue) FILTER (desktop_orders > 0 OR android_orders > 0 OR ios_orders > 0)
        AS device_mean_revenue"""

SLOPE_FIT_FILTER = """(orders = 1
    AND days_since_first_order IS NOT NULL AND days_since_last_order IS NOT NULL)"""
AGE_COLUMNS_SQL = "days_since_last_order, days_since_first_order"
SLOPE = f"if(count(DISTINCT days_since_first_order) > 1, regr_slope({AGE_COLUMNS_SQL}), NULL)"
INTERCEPT = f"if(count(DISTINCT days_since_first_order) > 1, regr_intercept({AGE_COLUMNS_SQL}), NULL)"


def build_repaired_age_sql(slope: str) -> str:
    """Build SQL to divide last-order age by ``slope`` and round to the nearest ten.

    The age is unchanged if the slope is null or zero.
    """
    quotient = f"round(days_since_last_order / nullif({slope}, 0), 10)"
    return f"coalesce(round({quotient}, -1), days_since_last_order)"


REPAIRED_AGE = build_repaired_age_sql(
    f"(SELECT {SLOPE} FROM customers WHERE {SLOPE_FIT_FILTER})"
)


def build_json_lines_ctes(table: str, id_type: str) -> str:
    """Build JSON parsing CTEs: ``lines`` with parse outcomes and ``records`` from valid lines."""
    field_types = FIELD_TYPES | {"customer_id": id_type}
    typed_columns_sql = ", ".join(
        f"""(object ->> '{name}')::{data_type} AS "{name}" """
        for name, data_type in field_types.items()
    )
    return f"""
documents AS MATERIALIZED (
    SELECT *, if(json_valid(line_text), line_text, NULL)::JSON AS document FROM {table}),
listed AS MATERIALIZED (
    SELECT *,
           if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS parts,
           len(list_filter(parts, lambda p: json_type(p) = 'OBJECT')) = len(parts) AS is_objects
    FROM documents),
objects AS MATERIALIZED (
    SELECT line_id, file_name, generate_subscripts(parts, 1)::INT AS record_no,
           unnest(parts) AS object
    FROM listed WHERE is_objects),
fields AS MATERIALIZED (
    SELECT line_id, file_name, unnest(json_keys(object)) AS field_name,
           unnest(json_type(object, '$.*')) AS kind
    FROM objects),
mistyped AS (
    SELECT line_id FROM fields
    WHERE kind != 'NULL' AND CASE
        WHEN field_name = 'customer_id' AND kind = 'VARCHAR' THEN {id_type != "string"}
        WHEN field_name IN {list(TEXT_FIELDS)} THEN kind != 'VARCHAR'
        WHEN field_name IN {list(DOUBLE_FIELDS)} THEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN field_name IN {list(FIELD_TYPES)} THEN kind NOT IN ('BIGINT', 'UBIGINT') END),
lines AS MATERIALIZED (
    SELECT line_id, file_name, line_no, line_text,
           CASE WHEN regexp_full_match(line_text, '[ \\t]*') THEN 'blank'
                WHEN document IS NULL THEN 'not_json'
                WHEN NOT is_objects THEN 'not_records'
                WHEN line_id IN (FROM mistyped) THEN 'wrong_type'
                ELSE 'good' END AS outcome
    FROM listed),
good_objects AS MATERIALIZED (
    FROM objects WHERE line_id IN (SELECT line_id FROM lines WHERE outcome = 'good')),
records AS (SELECT line_id, file_name, record_no, {typed_columns_sql} FROM good_objects)"""


JSON_LINES_CTES = build_json_lines_ctes("export_lines", "bigint")

# Parse partner_lines into a ``series`` CTE, tagging each record with its export number.
EXPORT_SERIES_CTES = f"""
{build_json_lines_ctes("(SELECT *, export_no AS file_name, 0 AS line_no FROM partner_lines)", "string")},
series AS (SELECT file_name AS export_no, line_id, record_no, {CORE_COLUMNS_SQL} FROM records)"""
