"""Upsert updated records into a stored bronze layer without reloading the full export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronlake.operators.joins import join_lookup
from patronlake.operators.versions import latest
from patronlake.schema import CORE_COLUMNS, build_ddl
from patronlake.sinks.upsert import UpsertTable


def merged_bronze(
    spark: SparkSession, path: str, id_type: str = "bigint"
) -> UpsertTable:
    """Return the bronze upsert table at ``path``. Each row records its source update, if any."""
    fields = build_ddl(CORE_COLUMNS, customer_id=id_type)
    schema = f"{fields}, update_id bigint, exported_at timestamp_ntz"
    return UpsertTable(spark, path, schema, _resolve_current_rows)


def initialise_from_export(table: UpsertTable, bronze_df: DataFrame) -> None:
    """Load a full export into a new table. This is a no-op if the table is already in use."""
    initial_df = bronze_df.selectExpr(
        *CORE_COLUMNS,
        "bigint(NULL) AS update_id",
        "cast(NULL AS timestamp_ntz) AS exported_at",
    )
    table.upsert(initial_df, version=0)


def merge_updates(table: UpsertTable, updates_df: DataFrame) -> None:
    """Upsert a batch of updates. The merge is idempotent and independent of batch order."""
    table.upsert(
        latest(updates_df.selectExpr(*CORE_COLUMNS, "update_id", "exported_at"))
    )


def _resolve_current_rows(rows: DataFrame) -> DataFrame:
    """Return each customer's latest update, or all their original rows if they have no update."""
    updates_df = rows.filter("update_id IS NOT NULL")
    updated_ids_df = updates_df.select("customer_id").distinct()
    unchanged_df = join_lookup(
        rows.filter("update_id IS NULL"), updated_ids_df, "customer_id", "anti"
    )
    return unchanged_df.unionByName(latest(updates_df))
