"""DuckDB SQL equivalents of the queries on raw JSON lines."""

from patronlake.plans.common_sql import JSON_LINES_CTES, CORE_COLUMNS_SQL
from patronlake.schema import RECORD_FIELDS

JSON_SCAN = f"WITH {JSON_LINES_CTES} SELECT * EXCLUDE (file_name) FROM records"

JSON_QUARANTINE = f"""
WITH {JSON_LINES_CTES}
SELECT line_id, file_name, line_no, outcome AS reason, line_text
FROM lines WHERE outcome NOT IN ('good', 'blank')"""

JSON_SCHEMA_INFERENCE = f"""
WITH {JSON_LINES_CTES},
seen AS (
    SELECT field_name, list(DISTINCT kind) FILTER (kind != 'NULL') AS kinds,
           count(*) AS object_count, count(*) FILTER (kind != 'NULL') AS non_null_count
    FROM fields GROUP BY field_name)
SELECT field_name,
       CASE WHEN non_null_count = 0 THEN 'string'
            WHEN kinds <@ ['BIGINT', 'UBIGINT'] THEN 'bigint'
            WHEN kinds <@ ['BIGINT', 'UBIGINT', 'DOUBLE'] THEN 'double'
            WHEN kinds = ['BOOLEAN'] THEN 'boolean'
            WHEN kinds = ['ARRAY'] THEN 'array'
            WHEN kinds = ['OBJECT'] THEN 'struct'
            ELSE 'string' END AS inferred_type,
       object_count, non_null_count, field_name IN {RECORD_FIELDS} AS is_expected
FROM seen"""

SCHEMA_CHECK_BY_FILE = f"""
WITH {JSON_LINES_CTES},
named AS (FROM fields SEMI JOIN good_objects USING (line_id)),
required AS (SELECT file_name, unnest({list(RECORD_FIELDS)}) AS field_name FROM good_objects)
SELECT file_name, field_name, 'missing' AS problem, count(*) AS affected_records
FROM required ANTI JOIN named USING (file_name, field_name) GROUP BY file_name, field_name
UNION ALL
SELECT file_name, field_name, 'unexpected', count(*)
FROM named WHERE field_name NOT IN {RECORD_FIELDS} GROUP BY file_name, field_name"""

LAYER_RECONCILIATION = f"""
WITH {JSON_LINES_CTES},
delivered AS (
    SELECT file_name, count(*) AS line_count, count(*) FILTER (outcome = 'blank') AS blank_lines,
           count(*) FILTER (outcome NOT IN ('good', 'blank')) AS bad_lines
    FROM lines GROUP BY file_name),
copies AS (
    SELECT *, row_number() OVER (PARTITION BY {CORE_COLUMNS_SQL} ORDER BY line_id) AS copy_no FROM records),
loaded AS (
    SELECT file_name, count(*) AS bronze_rows, count(*) FILTER (copy_no = 1) AS silver_rows,
           sum(revenue) AS bronze_revenue, sum(revenue) FILTER (copy_no = 1) AS silver_revenue
    FROM copies GROUP BY file_name)
SELECT delivered.*,
       coalesce(bronze_rows, 0) AS bronze_rows, coalesce(silver_rows, 0) AS silver_rows,
       coalesce(bronze_revenue, 0) AS bronze_revenue, coalesce(silver_revenue, 0) AS silver_revenue
FROM delivered LEFT JOIN loaded USING (file_name)"""
