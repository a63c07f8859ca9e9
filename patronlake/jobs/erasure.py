"""Erase customers from the stored layers and the update log, and report the row counts.

Bronze and the log, each a plain folder of Parquet files, are rewritten without those customers.
Retained rows are written to a sibling staging folder and marked complete before they replace the
dataset. An interruption therefore never loses other customers' rows, and rerunning the job
completes the erasure. Silver and gold are rebuilt.

The raw files and the quarantine are not modified; they need their own retention policy.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patronlake import storage
from patronlake.functions.customers import has_shared_id
from patronlake.jobs import gold, silver
from patronlake.jobs.layers import LakePaths
from patronlake.operators.joins import fits_broadcast, join_lookup
from patronlake.schema import SHARED_IDS
from patronlake.sinks.files import COMMIT_MARKER, require_disjoint_paths, write_parquet
from patronlake.workspace import pin, run_concurrently, scale_shuffle_partitions

log = logging.getLogger(__name__)

_COMPLETE = "complete"


class ErasureReport(NamedTuple):
    """Erasure counts for one dataset. A resumed run counts only the remaining work."""

    dataset: str
    rows_before: int
    erased_rows: int
    erased_customers: int
    rows_after: int


def find_closed_accounts(
    known_df: DataFrame, current_df: DataFrame, shared_ids: Sequence = SHARED_IDS
) -> DataFrame:
    """Return the ids in ``known_df`` missing from the current export, excluding shared ids."""
    account_ids_df = (
        known_df.select("customer_id").dropna().filter(~has_shared_id(shared_ids))
    )
    return account_ids_df.distinct().join(
        current_df.select("customer_id").distinct(), "customer_id", "anti"
    )


def erase(
    spark: SparkSession, lake: LakePaths, updates_path: str, ids: DataFrame
) -> list[ErasureReport]:
    """Delete all rows for each ``customer_id`` in ``ids``, which may be of any size."""
    require_disjoint_paths(spark, lake.bronze, lake.silver, lake.gold, updates_path)
    for path in (lake.bronze, updates_path):
        _commit_staged_copy(spark, path)
    bronze_df = spark.read.parquet(lake.bronze)
    id_type = dict(bronze_df.dtypes)["customer_id"]
    readers: dict[str, Callable[[], DataFrame]] = {
        "bronze": lambda: bronze_df,
        "updates": lambda: spark.read.parquet(updates_path),
        "silver": lambda: spark.read.schema(f"customer_id {id_type}").parquet(
            lake.silver
        ),
        "campaign": lambda: gold.read_campaign(spark, lake.gold, id_type),
    }
    derived_paths = {
        "silver": lake.silver,
        "campaign": f"{lake.gold}/{gold.CAMPAIGN_FOLDER}",
    }
    source_paths = {"bronze": lake.bronze, "updates": updates_path}

    def count_and_erase(dataset: str) -> tuple[int, int, int]:
        if dataset in derived_paths and not storage.exists(
            spark, derived_paths[dataset]
        ):
            return 0, 0, 0
        flagged_df = join_lookup(
            readers[dataset](), erased_ids_df, "customer_id", is_small=can_broadcast
        )
        total_rows, erased_rows, erased_customers = flagged_df.selectExpr(
            "count(*)",
            "count(is_erased)",
            "count(DISTINCT if(is_erased, customer_id, NULL))",
        ).first()
        if erased_rows and dataset in source_paths:
            _rewrite_dataset(
                flagged_df.filter("is_erased IS NULL").drop("is_erased"),
                source_paths[dataset],
            )
        return total_rows, erased_rows, erased_customers

    with scale_shuffle_partitions(spark, *source_paths.values()):
        erased_ids_df = pin(
            ids.select("customer_id", lit(True).alias("is_erased")).dropna().distinct()
        )
        can_broadcast = fits_broadcast(erased_ids_df)
        counts = dict(
            zip(
                readers,
                run_concurrently(
                    spark, *(partial(count_and_erase, name) for name in readers)
                ),
            )
        )
    rows_after = {
        name: total - erased
        for name, (total, erased, _) in counts.items()
        if name in source_paths
    }
    rows_after["silver"] = silver.refine(spark, lake.bronze, lake.silver).rows_out
    rows_after["campaign"] = gold.publish(spark, lake.silver, lake.gold).campaign_size
    reports = [ErasureReport(name, *counts[name], rows_after[name]) for name in readers]
    log.info("erased %s", reports)
    return reports


def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}.erasing"


def _rewrite_dataset(kept: DataFrame, path: str) -> None:
    write_parquet(kept, _staging_path(path))
    storage.write_note(
        kept.sparkSession, f"{_staging_path(path)}/{COMMIT_MARKER}", _COMPLETE
    )
    _commit_staged_copy(kept.sparkSession, path)


def _commit_staged_copy(spark: SparkSession, path: str) -> None:
    """Replace a dataset with its staged copy if complete, then clear staging so no rows remain."""
    marker_path = f"{_staging_path(path)}/{COMMIT_MARKER}"
    state = storage.read_text_file(spark, marker_path)
    if state == _COMPLETE:
        write_parquet(spark.read.parquet(_staging_path(path)), path)
        storage.write_note(spark, marker_path, "used")
    if state is not None:
        write_parquet(spark.range(0), _staging_path(path))
