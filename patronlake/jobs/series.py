"""Backfill all layers for a series of exports in a single run.

Every output is partitioned by ``export_no``, and a run overwrites only the partitions of its
input exports. Each step processes all exports together, so the number of Spark jobs does not
grow with the series. Only one row per export is collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, map_from_arrays

from patronlake import storage
from patronlake.functions.customers import SPEND_COLUMN
from patronlake.functions.units import repaired_age
from patronlake.jobs import gold
from patronlake.jobs.bronze import (
    select_bronze_rows,
    null_counts,
    flatten_parsed_lines,
    select_quarantine_rows,
)
from patronlake.jobs.layers import LakePaths
from patronlake.operators.duplicates import count_copies
from patronlake.operators.joins import join_small
from patronlake.operators.partitions import rebalance_for_write
from patronlake.operators.top_share import select_top_fraction
from patronlake.reports.campaigns import CAMPAIGN_SHARE, select_menswear_buyers
from patronlake.reports.quality import build_quality_metrics
from patronlake.reports.questions import compute_headline_metrics
from patronlake.schema import LAST_AGE, RECORD_FIELDS
from patronlake.sinks.files import read_csv, overwrite_partitions
from patronlake.sources.json_lines import has_text_id, parse_lines
from patronlake.sources.tables import has_layer
from patronlake.workspace import (
    cached,
    pin,
    run_concurrently,
    scale_shuffle_partitions,
    create_small_df,
)

log = logging.getLogger(__name__)

EXPORT_COLUMN = "export_no"
REPORT_FOLDER = "report"


def backfill_series(lines_df: DataFrame, output_path: str) -> None:
    """Build quarantine, bronze, silver, gold and a report from ``export_no`` and ``line_text``.

    Ids are stored as strings if any input record or the existing bronze layer has a text id, and
    as bigints otherwise. Ranking ties are broken by the id as a string, so each export's results
    are independent of the others. Each export is repaired with its own slope. An export with no
    records produces empty outputs.
    """
    spark = lines_df.sparkSession
    paths = LakePaths.under(output_path)
    parsed_df = parse_lines(lines_df, text_ids=True).withColumn(
        "has_text_id", has_text_id()
    )
    with cached(
        flatten_parsed_lines(parsed_df, EXPORT_COLUMN, "has_text_id")
    ) as flat_df:
        export_metrics_df = pin(flat_df.groupBy(EXPORT_COLUMN).agg(*_export_metrics()))
        text_id_flags = dict(
            export_metrics_df.select(EXPORT_COLUMN, "has_text_id").collect()
        )
        if not text_id_flags:
            return
        overwrite = partial(_overwrite_partitions, list(text_id_flags))
        id_type = (
            "string"
            if any(text_id_flags.values())
            else _read_stored_id_type(spark, paths.bronze)
        )
        records_df = select_bronze_rows(flat_df, EXPORT_COLUMN).withColumn(
            "customer_id", col("customer_id").cast(id_type)
        )
        bronze_df, _ = run_concurrently(
            spark,
            lambda: overwrite(
                rebalance_for_write(records_df, EXPORT_COLUMN), paths.bronze
            ),
            lambda: overwrite(
                select_quarantine_rows(flat_df).drop("has_text_id"), paths.quarantine
            ),
        )
    with scale_shuffle_partitions(spark, paths.bronze), cached(
        count_copies(bronze_df)
    ) as deduplicated_df:
        quality_df = deduplicated_df.groupBy(EXPORT_COLUMN).agg(
            *build_quality_metrics()
        )
        count_columns = [name for name, dtype in quality_df.dtypes if dtype == "bigint"]
        report_df = export_metrics_df.join(quality_df, EXPORT_COLUMN, "left").fillna(
            0, count_columns
        )
        report_df = overwrite(
            report_df.fillna("undefined", "slope_status"),
            f"{output_path}/{REPORT_FOLDER}",
        )
        with_slope_df = join_small(
            deduplicated_df, report_df.select(EXPORT_COLUMN, "slope"), [EXPORT_COLUMN]
        )
        repaired_df = with_slope_df.withColumn(
            LAST_AGE, repaired_age(col("slope"))
        ).select(*bronze_df.columns)
        _publish_gold(
            overwrite(rebalance_for_write(repaired_df, EXPORT_COLUMN), paths.silver),
            paths.gold,
            list(text_id_flags),
        )
    for row in report_df.drop("null_counts").orderBy(EXPORT_COLUMN).collect():
        log.info("backfilled %s", row.asDict())


def read_series_answers(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the gold outputs as ``export_no``, ``question``, ``customer_id`` and ``answer``."""
    gold_path = LakePaths.under(output_path).gold
    partition_ddl = f"{EXPORT_COLUMN} bigint"
    if not storage.exists(spark, gold_path):
        return create_small_df(
            spark,
            [],
            f"{partition_ddl}, question string, customer_id string, answer double",
        )
    answer_dfs = [
        spark.read.schema(f"value string, {partition_ddl}")
        .text(f"{gold_path}/{folder}")
        .groupBy(EXPORT_COLUMN)
        .agg(
            lit(question),
            lit(None).cast("string"),
            F.max(gold.parse_published_number()),
        )
        for question, folder in gold.HEADLINE_FOLDERS.items()
    ]
    schema = f"customer_id string, {SPEND_COLUMN} double, {partition_ddl}"
    campaign_df = read_csv(spark, f"{gold_path}/{gold.CAMPAIGN_FOLDER}", schema)
    answer_dfs.append(
        campaign_df.select(EXPORT_COLUMN, lit("q4"), "customer_id", SPEND_COLUMN)
    )
    return reduce(DataFrame.union, answer_dfs).toDF(
        EXPORT_COLUMN, "question", "customer_id", "answer"
    )


def _export_metrics() -> list[Column]:
    return [
        bool_or("has_text_id").alias("has_text_id"),
        count("reject").alias("bad_lines"),
        map_from_arrays(lit(list(RECORD_FIELDS)), null_counts()).alias("null_counts"),
    ]


def _read_stored_id_type(spark: SparkSession, bronze_path: str) -> str:
    if not has_layer(spark, f"{bronze_path}/{EXPORT_COLUMN}=*"):
        return "bigint"
    return dict(spark.read.parquet(bronze_path).dtypes)["customer_id"]


def _overwrite_partitions(
    exports: Sequence[int], rows: DataFrame, path: str
) -> DataFrame:
    """Overwrite the partitions for ``exports`` and read them back."""
    overwrite_partitions(rows, path, EXPORT_COLUMN, exports)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.filter(col(EXPORT_COLUMN).isin(exports))


def _publish_gold(silver_df: DataFrame, gold_path: str, exports: Sequence[int]) -> None:
    def write_output(folder: str, rows: DataFrame) -> None:
        file_format = "text" if folder == gold.CARD_SHARE_FOLDER else "csv"
        overwrite_partitions(
            rows, f"{gold_path}/{folder}", EXPORT_COLUMN, exports, file_format
        )

    def write_headline_metrics() -> None:
        exports_df = silver_df.sparkSession.range(1).select(
            explode(lit(exports)).alias(EXPORT_COLUMN)
        )
        metrics_df = pin(
            compute_headline_metrics(
                silver_df.unionByName(exports_df, allowMissingColumns=True),
                EXPORT_COLUMN,
            )
        )
        for folder, column in gold.HEADLINE_COLUMNS.items():
            write_output(folder, metrics_df.selectExpr(EXPORT_COLUMN, column))

    def write_campaigns() -> None:
        tie_breaker = col("customer_id").cast("string").asc_nulls_last()
        campaign_df = select_top_fraction(
            select_menswear_buyers(silver_df, EXPORT_COLUMN),
            SPEND_COLUMN,
            [tie_breaker],
            CAMPAIGN_SHARE,
            EXPORT_COLUMN,
        )
        write_output(
            gold.CAMPAIGN_FOLDER,
            campaign_df.sortWithinPartitions(EXPORT_COLUMN, "position").drop(
                "position"
            ),
        )

    run_concurrently(silver_df.sparkSession, write_headline_metrics, write_campaigns)
