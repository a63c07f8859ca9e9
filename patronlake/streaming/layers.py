"""Streaming jobs that maintain the bronze and silver layers from raw lines and customer updates."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patronlake.functions.units import repaired_age
from patronlake.jobs.bronze import (
    TextIdsError,
    select_bronze_rows,
    needs_text_ids,
    flatten_parsed_lines,
    select_quarantine_rows,
    build_bronze_report,
)
from patronlake.operators.partitions import ensure_parallelism
from patronlake.operators.versions import latest
from patronlake.schema import CORE_COLUMNS, LAST_AGE, build_ddl
from patronlake.sinks.upsert import UpsertTable
from patronlake.sources.json_lines import parse_lines
from patronlake.streaming.runner import StreamJob
from patronlake.streaming.state import deduplicate_stream
from patronlake.workspace import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeStream(StreamJob):
    """Parse raw JSON lines, appending records to ``bronze`` and invalid lines to ``quarantine``.

    Bronze rows retain one source column for lineage, named by ``origin``, of type ``origin_type``.
    """

    origin: str = "line_id"
    origin_type: str = "bigint"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(ensure_parallelism(batch), text_ids=self.text_ids)
        with cached(flatten_parsed_lines(parsed_df, self.origin)) as flattened_df:
            report = build_bronze_report(flattened_df)
            self.append(
                select_bronze_rows(flattened_df, self.origin, "record_no"),
                "bronze",
                batch_id,
            )
            self.append(select_quarantine_rows(flattened_df), "quarantine", batch_id)
            if report.quarantined:
                log.warning("batch %d quarantined %s", batch_id, report.quarantined)
            if needs_text_ids(flattened_df, report):
                log.warning("batch %d: %s", batch_id, TextIdsError())

    def result(self) -> DataFrame:
        core_ddl = build_ddl(CORE_COLUMNS, customer_id=self.id_type)
        return self.appended(
            "bronze", f"{self.origin} {self.origin_type}, record_no int, {core_ddl}"
        )


class DeduplicationStream(StreamJob):
    """Append the first occurrence of each record to ``records``, ignoring delivery metadata."""

    inputs = CORE_COLUMNS

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.append(batch, "records", batch_id)

    def result(self) -> DataFrame:
        return self.appended(
            "records", build_ddl(CORE_COLUMNS, customer_id=self.id_type)
        )


@dataclass(frozen=True)
class SilverStream(StreamJob):
    """Upsert each customer's latest record into ``silver``, repairing order age with ``slope``."""

    slope: float | None

    inputs = (*CORE_COLUMNS, "update_id", "exported_at")

    @property
    def table(self) -> UpsertTable:
        """The stored silver table."""
        core_ddl = build_ddl(
            CORE_COLUMNS, customer_id=self.id_type, days_since_last_order="double"
        )
        schema = f"{core_ddl}, update_id bigint, exported_at timestamp_ntz"
        return UpsertTable(
            self.spark, f"{self.path}/silver", schema, latest, ["customer_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(LAST_AGE, repaired_age(lit(self.slope).cast("double")))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(latest(batch), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
