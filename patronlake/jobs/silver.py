"""Build the silver layer: drop exact duplicates and convert the last-order age to days.

No other rows are removed. Rows with nulls, duplicate ids or invalid ages are retained and
counted in the report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, struct

from patronlake.functions.units import repaired_age
from patronlake.operators.duplicates import count_copies
from patronlake.reports.quality import build_quality_metrics
from patronlake.schema import LAST_AGE
from patronlake.sinks.files import require_disjoint_paths, write_parquet
from patronlake.sources.tables import read_layer
from patronlake.workspace import scale_shuffle_partitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverReport:
    """Data quality metrics for the bronze input of a silver run; see ``reports.quality``."""

    rows_in: int = 0
    rows_with_nulls: int = 0
    rows_out: int = 0
    duplicate_groups: int = 0
    anomalies: int = 0
    fit_rows: int = 0
    slope: float | None = None
    slope_status: str = "undefined"


def refine(spark: SparkSession, bronze_path: str, silver_path: str) -> SilverReport:
    """Overwrite the silver layer from the bronze layer.

    Runs as a single query with one scan and one shuffle. The shuffle output is read twice: by a
    scalar subquery that computes the report and slope, and by the write, which exposes the report
    through an ``Observation``.
    """
    require_disjoint_paths(spark, bronze_path, silver_path)
    deduplicated_df = count_copies(read_layer(spark, bronze_path))
    observation = Observation()
    silver_df = (
        deduplicated_df.withColumn(
            "report", deduplicated_df.select(struct(*build_quality_metrics())).scalar()
        )
        # The subquery needs n_copies, so the write must use it too for Spark to reuse the exchange.
        .observe(
            observation,
            first("report").alias("report"),
            F.sum("n_copies").alias("rows_in"),
        ).withColumn(LAST_AGE, repaired_age(col("report.slope")))
    )
    with scale_shuffle_partitions(spark, bronze_path):
        write_parquet(silver_df.drop("n_copies", "report"), silver_path)
    metrics = observation.get
    report = (
        SilverReport(**metrics["report"].asDict())
        if metrics.get("rows_in")
        else SilverReport()
    )
    log.info("wrote %s: %s", silver_path, report)
    if report.slope_status != "ok":
        log.warning(
            "%s is not repaired, as the unit slope is %s", LAST_AGE, report.slope_status
        )
    return report
