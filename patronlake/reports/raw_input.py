"""Checks on raw files, lines and field names before they are ingested into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from patronlake.operators.joins import join_lookup
from patronlake.schema import CORE_COLUMNS, RECORD_FIELDS
from patronlake.sources import json_lines
from patronlake.sources.archives import find_first_copies, inspect_files, add_digests
from patronlake.workspace import pin

_EXPECTED_FIELDS_SQL = ", ".join(f"'{name}'" for name in RECORD_FIELDS)


def audit_archives(files: DataFrame, password: str) -> DataFrame:
    """Report each landed file's status, member count, unpacked size and earliest identical copy."""
    hashed = add_digests(files.drop("file_name"))
    inspected = pin(
        inspect_files(pin(hashed) if "file_path" in files.columns else hashed, password)
    )
    return join_lookup(inspected, find_first_copies(inspected), "digest").select(
        "archive_id", "status", "member_count", "unpacked_bytes", "first_copy_id"
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each top-level field, without sampling.

    Lines with type mismatches are deliberately included to show how they would widen the schema.
    """
    type_counts = (
        json_lines.parse_untyped_objects(lines)
        .selectExpr("explode(fields) AS (field_name, value)")
        # A three-letter prefix identifies the type while ignoring precision and element types.
        .groupBy("field_name", expr("left(schema_of_variant(value), 3) AS kind"))
        .agg(count("*").alias("objects"))
    )
    return type_counts.groupBy("field_name").agg(
        expr("""CASE WHEN every(kind = 'VOI') THEN 'string'
                    WHEN every(kind IN ('VOI', 'BIG')) THEN 'bigint'
                    WHEN every(kind IN ('VOI', 'BIG', 'DEC', 'DOU')) THEN 'double'
                    WHEN every(kind IN ('VOI', 'BOO')) THEN 'boolean'
                    WHEN every(kind IN ('VOI', 'ARR')) THEN 'array'
                    WHEN every(kind IN ('VOI', 'OBJ')) THEN 'struct'
                    ELSE 'string' END AS inferred_type"""),
        expr("sum(objects) AS object_count"),
        expr("sum(if(kind = 'VOI', 0, objects)) AS non_null_count"),
        expr(f"field_name IN ({_EXPECTED_FIELDS_SQL}) AS is_expected"),
    )


def schema_check_by_file(lines: DataFrame) -> DataFrame:
    """Report, per file, the fields missing from all records and any unexpected fields.

    Records are pre-aggregated by their field names, so only a few rows per file are exploded.
    """
    field_sets = (
        json_lines.named_fields(json_lines.parse_lines(lines), ["file_name"])
        .groupBy("file_name", "names")
        .agg(count("*").alias("records"))
    )
    is_expected = f"field_name IN ({_EXPECTED_FIELDS_SQL})"
    return (
        field_sets.selectExpr(
            "*",
            f"explode(array_union(names, array({_EXPECTED_FIELDS_SQL}))) AS field_name",
        )
        .groupBy("file_name", "field_name")
        .agg(
            expr(f"if({is_expected}, 'missing', 'unexpected') AS problem"),
            expr("sum(records) AS affected_records"),
            expr(
                f"{is_expected} AND any(array_contains(names, field_name)) AS is_fine"
            ),
        )
        .filter("NOT is_fine")
        .drop("is_fine")
    )


def reconcile_layers(lines: DataFrame) -> DataFrame:
    """Reconcile each file's line counts with its row counts and revenue in bronze and silver.

    A duplicated row is attributed to the file that contains its smallest ``line_id``.
    """
    parsed = pin(
        json_lines.parse_lines(lines)
        .selectExpr("*", "posexplode_outer(records) AS (place, record)")
        .selectExpr(
            "line_id",
            "file_name",
            "coalesce(place, 0) = 0 AS starts_line",
            "records IS NULL AND reason IS NULL AS is_blank",
            "reason IS NOT NULL AS is_bad",
            "place IS NOT NULL AS is_record",
            *(f"record.{name}" for name in CORE_COLUMNS),
        )
    )
    bronze_stats = parsed.groupBy("file_name").agg(
        expr("count_if(starts_line) AS line_count"),
        expr("count_if(is_blank) AS blank_lines"),
        expr("count_if(is_bad) AS bad_lines"),
        expr("count_if(is_record) AS bronze_rows"),
        expr("sum(revenue) AS bronze_revenue"),
    )
    silver_stats = (
        parsed.filter("is_record")
        .groupBy(*CORE_COLUMNS)
        .agg(expr("min_by(file_name, line_id) AS file_name"))
        .groupBy("file_name")
        .agg(expr("count(*) AS silver_rows"), expr("sum(revenue) AS silver_revenue"))
    )
    return bronze_stats.join(silver_stats, "file_name", "left").selectExpr(
        "file_name",
        "line_count",
        "blank_lines",
        "bad_lines",
        "bronze_rows",
        *(
            f"coalesce({c}, 0) AS {c}"
            for c in ("silver_rows", "bronze_revenue", "silver_revenue")
        ),
    )
