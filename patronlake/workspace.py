"""Scratch storage, caching and checkpointing for intermediate results.

All files go under the shared directory set by ``spark.checkpoint.dir``, so they survive executor
loss. This module never deletes files: retention is up to the directory's owner.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlake import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Rows are about ten times larger in task memory than in Parquet.
_PARQUET_BYTES_PER_PARTITION = 32 << 20
# Above this limit, tracking shuffle blocks costs more than spilling.
_MAX_SHUFFLE_PARTITIONS = 200_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    If none is configured, local mode falls back to a temporary directory. On a cluster this
    raises an error instead, because a temporary directory would be local to each node.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="patronlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def scale_shuffle_partitions(
    spark: SparkSession, *paths: str
) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count to the Parquet data size under ``paths``.

    Adaptive query execution coalesces small partitions but never splits those of an aggregation,
    so Spark's default of 200 is too low for a large layer. An explicit session setting takes
    precedence.
    """
    required_partitions = (
        sum(storage.size(spark, path) for path in paths) // _PARQUET_BYTES_PER_PARTITION
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        min(required_partitions, _MAX_SHUFFLE_PARTITIONS),
    )
    return default_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that a small one does not leave the cluster idle.

    Returns results in input order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so no Spark task is needed to read its rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
