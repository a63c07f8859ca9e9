"""Gold: answer the four business questions from the silver layer and publish them as files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, translate

from patronlake.functions.customers import SPEND_COLUMN
from patronlake.reports.campaigns import (
    CAMPAIGN_SHARE,
    select_top_spenders,
    select_menswear_buyers,
)
from patronlake.reports.questions import compute_headline_metrics
from patronlake.reports.statements import QUESTIONS
from patronlake.sinks.files import (
    read_csv,
    require_disjoint_paths,
    write_csv,
    write_text,
)
from patronlake.sources.tables import read_layer
from patronlake.workspace import cached, pin, run_concurrently, scale_shuffle_partitions

log = logging.getLogger(__name__)

# Downstream consumers depend on these output folder names and this CSV header.
CARD_REVENUE_FOLDER = "q1_sql_out"
CARD_SHARE_FOLDER = "q2_sql_out"
DEVICE_REVENUE_FOLDER = "q3_sql_out"
CAMPAIGN_FOLDER = "q4_sql_out"
DEVICE_REVENUE_HEADER = "AVG_REVENUE_FROM_IOS_ANDROID_PC"

HEADLINE_FOLDERS = {
    "q1": CARD_REVENUE_FOLDER,
    "q2": CARD_SHARE_FOLDER,
    "q3": DEVICE_REVENUE_FOLDER,
}
HEADLINE_COLUMNS = {
    CARD_REVENUE_FOLDER: "creditcard_revenue_formatted",
    CARD_SHARE_FOLDER: "report_line",
    DEVICE_REVENUE_FOLDER: f"avg_revenue_from_ios_android_pc AS {DEVICE_REVENUE_HEADER}",
}


@dataclass(frozen=True)
class GoldReport:
    """Run summary: the three headline answers (None if no rows qualified) and the campaign size."""

    card_revenue: float | None
    female_card_percent: float | None
    device_mean_revenue: float | None
    campaign_size: int


def publish(spark: SparkSession, silver_path: str, gold_path: str) -> GoldReport:
    """Overwrite the four answer folders under ``gold_path`` from the silver layer."""
    require_disjoint_paths(spark, silver_path, gold_path)
    customers_df = read_layer(spark, silver_path)

    def write_campaign() -> None:
        # Ranking takes three passes over the buyers' ids and spend. Lost cache blocks are recomputed
        # from the stored files, so caching is as deterministic here as pinning the DataFrame.
        with cached(select_menswear_buyers(customers_df)) as buyers_df:
            publish_campaign(
                select_top_spenders(buyers_df, pinned=True).drop("position"), gold_path
            )

    with scale_shuffle_partitions(spark, silver_path):
        report, _ = run_concurrently(
            spark, lambda: publish_headlines(customers_df, gold_path), write_campaign
        )
    log.info("published %s: %s", gold_path, report)
    return report


def publish_headlines(customers_df: DataFrame, gold_path: str) -> GoldReport:
    """Answer the first three questions in one pass, and write each answer to its folder."""
    answers_df = pin(compute_headline_metrics(customers_df))
    publish_card_revenue(answers_df, gold_path)
    publish_card_share(answers_df, gold_path)
    publish_device_revenue(answers_df, gold_path)
    row = answers_df.first()
    return GoldReport(
        card_revenue=row.creditcard_revenue,
        female_card_percent=row.card_percent,
        device_mean_revenue=row.avg_revenue_from_ios_android_pc,
        campaign_size=int(row.male_buyers * CAMPAIGN_SHARE),
    )


def publish_card_revenue(answer_df: DataFrame, gold_path: str) -> None:
    """Write the formatted revenue of card payers as CSV."""
    write_csv(*_headline_output(answer_df, gold_path, CARD_REVENUE_FOLDER))


def publish_card_share(answer_df: DataFrame, gold_path: str) -> None:
    """Write the percentage of womenswear buyers who paid by card as a line of text."""
    write_text(*_headline_output(answer_df, gold_path, CARD_SHARE_FOLDER))


def publish_device_revenue(answer_df: DataFrame, gold_path: str) -> None:
    """Write the mean revenue of desktop and app users as CSV."""
    write_csv(*_headline_output(answer_df, gold_path, DEVICE_REVENUE_FOLDER))


def publish_campaign(campaign_df: DataFrame, gold_path: str) -> None:
    """Write the campaign list as CSV; read in file name order, the top-ranked rows come first."""
    write_csv(campaign_df, f"{gold_path}/{CAMPAIGN_FOLDER}")


def read_campaign(
    spark: SparkSession, gold_path: str, id_type: str = "bigint"
) -> DataFrame:
    """Read the published campaign list."""
    schema = f"customer_id {id_type}, {SPEND_COLUMN} double"
    return read_csv(spark, f"{gold_path}/{CAMPAIGN_FOLDER}", schema)


def parse_published_number() -> Column:
    """Parse the number after any '=' in a headline ``value``, stripping quotes, commas and '%'."""
    return translate(substring_index("value", "=", -1), '",%', "").try_cast("double")


def read_answers(
    spark: SparkSession, gold_path: str, id_type: str = "bigint"
) -> DataFrame:
    """Read the published files as rows of ``question``, ``customer_id`` and ``answer``."""
    null_id = lit(None).cast(id_type)
    answer_value = parse_published_number()
    answer_dfs = [
        spark.read.text(f"{gold_path}/{folder}").select(
            lit(question), null_id, F.max(answer_value)
        )
        for question, folder in HEADLINE_FOLDERS.items()
    ]
    answer_dfs.append(read_campaign(spark, gold_path, id_type).select(lit("q4"), "*"))
    return reduce(DataFrame.union, answer_dfs).toDF("question", "customer_id", "answer")


def query_silver(spark: SparkSession, silver_path: str, sql: str) -> DataFrame:
    """Run a SQL query against the silver layer, registered as the ``customers`` temp view."""
    read_layer(spark, silver_path).createOrReplaceTempView("customers")
    return spark.sql(sql)


def compute_answers_with_sql(spark: SparkSession, silver_path: str) -> DataFrame:
    """Compute the same rows as ``read_answers`` by running the four SQL queries on silver."""
    answer_dfs = (
        query_silver(spark, silver_path, sql).withColumn("question", lit(question))
        for question, sql in QUESTIONS.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), answer_dfs
    )
    return combined_df.select("question", "customer_id", "answer")


def _headline_output(
    answer_df: DataFrame, gold_path: str, folder: str
) -> tuple[DataFrame, str]:
    return answer_df.selectExpr(HEADLINE_COLUMNS[folder]), f"{gold_path}/{folder}"
