"""Incrementally maintain the published answers from a stream of customer updates.

Both jobs store the latest update per customer in a table. Each batch looks up only its own
customers, retracts their previous contributions and adds the new ones. Stale or duplicate messages
do not supersede the stored record, so they have no effect.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, lit, struct

from patronlake.functions.answers import (
    COUNT_METRICS,
    MONEY_DECIMAL_TYPE,
    MONEY_METRICS,
    sum_across_magnitudes,
    headline_answers,
    signed_metric_columns,
    sum_metrics,
)
from patronlake.functions.customers import SPEND_COLUMN
from patronlake.jobs.gold import publish_campaign, read_campaign
from patronlake.operators.ordering import add_row_numbers
from patronlake.operators.versions import UPDATE_ORDER, latest
from patronlake.reports.campaigns import (
    CAMPAIGN_SHARE,
    select_menswear_buyers,
    get_spend_order,
)
from patronlake.reports.questions import METRIC_INPUT_COLUMNS
from patronlake.schema import build_ddl
from patronlake.sinks.upsert import UpsertTable
from patronlake.streaming.runner import StreamJob
from patronlake.workspace import cached, run_concurrently

_CAMPAIGN_INPUTS = ("male_items", "items", "revenue")
# Log-scale spend buckets, each 6% wide, so about 23,000 cover all doubles. Nulls go in the lowest.
_SPEND_BUCKET_EXPR = f"int(least(greatest(signum({SPEND_COLUMN}) * log1p(abs({SPEND_COLUMN})), -720), 720) * 16) AS band"


class HeadlineAnswers(StreamJob):
    """Maintain card revenue, card share and device revenue over each customer's latest record."""

    inputs = ("customer_id", *UPDATE_ORDER, *METRIC_INPUT_COLUMNS)

    @property
    def customers(self) -> UpsertTable:
        """Table of the latest update per customer."""
        return _create_customers_table(self, METRIC_INPUT_COLUMNS)

    @property
    def answers(self) -> UpsertTable:
        """Single-row table of the answers and their running ``totals``, rewritten every batch."""
        count_fields = ", ".join(f"{name}: bigint" for name in COUNT_METRICS)
        money_fields = ", ".join(
            f"{name}: {MONEY_DECIMAL_TYPE}" for name in MONEY_METRICS
        )
        schema = (
            "customers bigint, card_revenue double, female_card_percent double, "
            f"device_mean_revenue double, totals array<struct<magnitude: int, {count_fields}, {money_fields}>>"
        )
        return UpsertTable(
            self.spark, f"{self.path}/answers", schema, _merge_answers, max_changes=0
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with _upsert_with_changelog(self.customers, batch, batch_id) as changelog_df:
            self.answers.upsert(
                _compute_answers(changelog_df.select(*signed_metric_columns())),
                batch_id,
            )

    def result(self) -> DataFrame:
        return _merge_answers(self.answers.read()).drop("totals")


class CampaignList(StreamJob):
    """Publish the menswear campaign list as CSV, based on each customer's latest record.

    Any update can change the spend cutoff and the list size. Buyer counts per spend bucket
    identify the buckets at or above the cutoff, so only those buyers are read and ranked.
    """

    inputs = ("customer_id", *UPDATE_ORDER, *_CAMPAIGN_INPUTS)

    @property
    def customers(self) -> UpsertTable:
        """Table of the latest update per customer."""
        return _create_customers_table(self, _CAMPAIGN_INPUTS)

    @property
    def buyers(self) -> UpsertTable:
        """Table of menswear buyers, sorted by spend bucket. A ``sign`` of -1 retracts a row."""
        schema = (
            f"band int, customer_id {self.id_type}, {SPEND_COLUMN} double, sign bigint"
        )
        merge_fn = partial(_sum_net_changes, ["band", "customer_id", SPEND_COLUMN])
        return UpsertTable(
            self.spark, f"{self.path}/buyers", schema, merge_fn, sorted_by="band"
        )

    @property
    def bands(self) -> UpsertTable:
        """Table of buyer counts per spend bucket, stored as the sum of ``sign``."""
        schema = "band int, sign bigint"
        merge_fn = partial(_sum_net_changes, ["band"])
        return UpsertTable(
            self.spark, f"{self.path}/bands", schema, merge_fn, max_changes=0
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with _upsert_with_changelog(self.customers, batch, batch_id) as changelog_df:
            buyer_changes_df = select_menswear_buyers(changelog_df, "sign").selectExpr(
                _SPEND_BUCKET_EXPR, "*"
            )
            run_concurrently(
                self.spark,
                lambda: self.buyers.upsert(buyer_changes_df, batch_id),
                lambda: self.bands.upsert(
                    _sum_net_changes(["band"], buyer_changes_df), batch_id
                ),
            )
        publish_campaign(self._campaign(), self.path)

    def result(self) -> DataFrame:
        if self.bands.version() is None:
            return self._campaign()
        return read_campaign(self.spark, self.path, self.id_type)

    def _campaign(self) -> DataFrame:
        bucket_counts = dict(sorted(self.bands.read().collect(), reverse=True))
        top_n = int(sum(bucket_counts.values()) * CAMPAIGN_SHARE)
        cutoff_candidates = (
            bucket
            for bucket, n in zip(bucket_counts, accumulate(bucket_counts.values()))
            if n >= top_n
        )
        top_buyers_df = self.buyers.read().filter(
            col("band") >= next(cutoff_candidates, 0)
        )
        ranked_df = add_row_numbers(top_buyers_df, get_spend_order())
        return ranked_df.filter(col("position") <= top_n).select(
            "customer_id", SPEND_COLUMN
        )


def _create_customers_table(job: StreamJob, columns: Sequence[str]) -> UpsertTable:
    key = "customer_id"
    schema = f"{key} {job.id_type}, exported_at timestamp_ntz, update_id bigint, {build_ddl(columns)}"
    return UpsertTable(
        job.spark, f"{job.path}/customers", schema, latest, [key], sorted_by=key
    )


@contextmanager
def _upsert_with_changelog(
    customers: UpsertTable, batch: DataFrame, batch_id: int
) -> Iterator[DataFrame]:
    """Upsert a batch and yield its changelog: ``sign`` is 1 for new rows, -1 for replaced rows."""
    record = struct(*batch.drop("customer_id").columns).alias("record")
    with cached(latest(batch)) as updates_df:
        # The batch is already partitioned by customer, and a union of co-partitioned DataFrames
        # needs no shuffle. There is no key skew: each stored part has at most one row per customer.
        existing_df = customers.look_up(updates_df, before=batch_id).repartition(
            "customer_id"
        )
        changelog_df = (
            updates_df.select("customer_id", record, lit(False).alias("is_old"))
            .union(existing_df.select("customer_id", record, lit(True)))
            .groupBy("customer_id")
            .agg(
                expr("max(record) AS new"),
                expr("max(record) FILTER (WHERE is_old) AS old"),
            )
            .filter("new IS DISTINCT FROM old")
            .selectExpr(
                "customer_id", "explode(map(1L, new, -1L, old)) AS (sign, record)"
            )
            .filter("record IS NOT NULL")
            .select("sign", "customer_id", "record.*")
        )
        with cached(changelog_df):
            customers.upsert(changelog_df.filter("sign > 0").drop("sign"), batch_id)
            yield changelog_df


def _compute_answers(metrics_df: DataFrame) -> DataFrame:
    by_magnitude_df = metrics_df.groupBy("magnitude").agg(*sum_metrics()).coalesce(1)
    totals = collect_list(struct(*by_magnitude_df.columns)).alias("totals")
    aggregated_df = by_magnitude_df.agg(totals, *sum_across_magnitudes())
    return aggregated_df.select("customers", *headline_answers(), "totals")


def _merge_answers(answers: DataFrame) -> DataFrame:
    return _compute_answers(answers.select(inline("totals")).coalesce(1))


def _sum_net_changes(keys: Sequence[str], rows: DataFrame) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("sign").alias("sign")).filter("sign != 0")
