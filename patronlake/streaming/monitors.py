"""Monitor hourly data quality and the daily unit slope for each source system.

Neither monitor uses a watermark, so rows arriving weeks late still count in their event-time window.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, window

from patronlake.functions.customers import any_null, has_invalid_order_age
from patronlake.functions.units import REGRESSION_TERMS, is_fit_eligible
from patronlake.operators.versions import latest
from patronlake.schema import FIRST_AGE, CORE_COLUMNS, LAST_AGE
from patronlake.sinks.upsert import UpsertTable
from patronlake.streaming.runner import StreamJob
from patronlake.streaming.state import materialize_batch, deduplicate_stream

_EXACT_INTEGER_TYPE = "decimal(38, 0)"
_REGRESSION_SUM_COLUMNS = ("x", "y", "xx", "xy")


class QualityMonitor(StreamJob):
    """Count total, incomplete, anomalous and late (over an hour) deliveries per hour and source."""

    inputs = ("exported_at", "received_at", "source_system", *CORE_COLUMNS)

    @property
    def table(self) -> UpsertTable:
        """Table of counts, each row tagged with the ID of the batch that last updated it."""
        schema = (
            "window_start timestamp_ntz, source_system string, deliveries bigint, "
            "incomplete bigint, anomalies bigint, late_deliveries bigint, batch_id bigint"
        )
        keys = ["window_start", "source_system"]
        merge_fn = partial(latest, keys=keys, order=["batch_id"])
        return UpsertTable(self.spark, f"{self.path}/counts", schema, merge_fn, keys)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.groupBy(window("exported_at", "1 hour"), "source_system")
            .agg(
                count("*").alias("deliveries"),
                count_if(any_null(CORE_COLUMNS)).alias("incomplete"),
                count_if(has_invalid_order_age()).alias("anomalies"),
                expr(
                    "count_if(received_at > exported_at + INTERVAL 1 HOUR) AS late_deliveries"
                ),
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(
            batch.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        ):
            materialize_batch(batch)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class UnitSlopeMonitor(StreamJob):
    """Track the unit slope per day and source system to detect unit changes on the day they occur.

    Updates are deduplicated. Each batch adds to the exact regression sums stored in the table, so
    the slopes do not depend on batch boundaries.
    """

    inputs = (
        "update_id",
        "exported_at",
        "source_system",
        "orders",
        FIRST_AGE,
        LAST_AGE,
    )

    @property
    def table(self) -> UpsertTable:
        """Table of slopes, one row per day and source system, rewritten every batch."""
        sums_ddl = ", ".join(
            f"{name} {_EXACT_INTEGER_TYPE}" for name in _REGRESSION_SUM_COLUMNS
        )
        schema = f"export_date date, source_system string, fit_rows bigint, {sums_ddl}, slope double"
        return UpsertTable(
            self.spark, f"{self.path}/slopes", schema, _fit_slopes, max_changes=0
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.filter(is_fit_eligible())).selectExpr(
            "date(exported_at) AS export_date",
            "source_system",
            "1L AS fit_rows",
            *(
                f"cast({REGRESSION_TERMS[name]} AS {_EXACT_INTEGER_TYPE}) AS {name}"
                for name in _REGRESSION_SUM_COLUMNS
            ),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(_fit_slopes(batch), batch_id):
            materialize_batch(batch)

    def result(self) -> DataFrame:
        return self.table.read().drop(*_REGRESSION_SUM_COLUMNS)


def _fit_slopes(sums: DataFrame) -> DataFrame:
    """Aggregate regression sums by day and source system, and compute the least-squares slope."""
    slope_expr = (
        "try_divide(double(fit_rows * xy - x * y), double(fit_rows * xx - x * x))"
    )
    return (
        sums.groupBy("export_date", "source_system")
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("fit_rows", *_REGRESSION_SUM_COLUMNS)
            )
        )
        .selectExpr("*", f"{slope_expr} AS slope")
    )
