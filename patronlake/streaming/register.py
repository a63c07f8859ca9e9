"""Maintain a register of all customers seen across a series of full exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    flatten,
    size,
    struct,
)

from patronlake.jobs.bronze import (
    select_bronze_rows,
    flatten_parsed_lines,
    select_quarantine_rows,
)
from patronlake.operators.partitions import ensure_parallelism
from patronlake.schema import CORE_COLUMNS, build_ddl
from patronlake.sinks.upsert import UpsertTable
from patronlake.sources.json_lines import parse_lines
from patronlake.streaming.runner import StreamJob
from patronlake.workspace import cached

_RECORD_ORDER = ("export_no", "line_id", "record_no")


class CustomerRegister(StreamJob):
    """Upsert successive exports into ``register`` and append invalid lines to ``quarantine``.

    Customer IDs are strings. For each ID, the table stores the latest record (ordered by export,
    line and position within the line) and the set of exports containing it. Neither is affected
    by out-of-order or duplicate lines.
    """

    inputs = ("line_id", "export_no", "line_text")

    @property
    def table(self) -> UpsertTable:
        """The customer register table."""
        schema = (
            f"{build_ddl(CORE_COLUMNS, customer_id='string')}, "
            "export_no bigint, line_id bigint, record_no int, exports array<bigint>"
        )
        return UpsertTable(
            self.spark,
            f"{self.path}/register",
            schema,
            _merge_customer_records,
            ["customer_id"],
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(ensure_parallelism(batch), text_ids=True)
        with cached(
            flatten_parsed_lines(parsed_df, "export_no", "line_id")
        ) as flattened_df:
            records_df = select_bronze_rows(flattened_df, *_RECORD_ORDER).filter(
                "customer_id IS NOT NULL"
            )
            updates_df = _merge_customer_records(
                records_df.withColumn("exports", array("export_no"))
            )
            self.table.upsert(updates_df, batch_id)
            self.append(select_quarantine_rows(flattened_df), "quarantine", batch_id)

    def result(self) -> DataFrame:
        """Return one row per customer; ``is_current`` flags those in the latest non-empty export."""
        latest_export_no = self.table.stored_rows().select(F.max("export_no")).scalar()
        return self.table.read().select(
            *CORE_COLUMNS,
            array_min("exports").alias("first_export_no"),
            col("export_no").alias("last_export_no"),
            size("exports").cast("bigint").alias("export_count"),
            (col("export_no") == latest_export_no).alias("is_current"),
        )


def _merge_customer_records(rows: DataFrame) -> DataFrame:
    latest_record = F.max(struct(*_RECORD_ORDER, *CORE_COLUMNS)).alias("newest")
    exports = array_distinct(flatten(collect_set("exports"))).alias("exports")
    return (
        rows.groupBy("customer_id")
        .agg(latest_record, exports)
        .select("newest.*", "exports")
    )
