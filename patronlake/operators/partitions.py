"""Tune partition counts: more for expensive per-row work, fewer for writing files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

# About 128 MB of Parquet for the retained columns.
ROWS_PER_FILE = 8_000_000


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it has fewer splits than the cluster has cores.

    The shuffle only pays off before expensive per-row work, such as parsing. Large inputs already
    have enough splits and are unchanged. Passing unique ``keys`` avoids the round-robin sort.
    """
    parallelism = _get_default_parallelism(df)
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def ensure_parquet_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``ensure_parallelism``, for Parquet scans, where a split gets whole row groups or none.

    Rows are counted per split to detect skew, which reads only the file footers.
    """
    parallelism = _get_default_parallelism(df)
    if df.rdd.getNumPartitions() >= parallelism:
        split_counts = df.groupBy(spark_partition_id()).count()
        total_rows, max_split_rows = split_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        if not total_rows or max_split_rows <= 2 * total_rows / parallelism:
            return df
    return df.repartition(parallelism, *keys)


def coalesce_for_write(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached DataFrame of ``row_count`` rows to write fewer files without a shuffle."""
    return df.coalesce(max(_get_default_parallelism(df), row_count // ROWS_PER_FILE))


def rebalance_for_write(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance small partitions with a shuffle to write reasonably sized files for each key."""
    return df.hint("rebalance", *keys)


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
