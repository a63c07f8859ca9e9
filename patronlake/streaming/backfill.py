"""Backfill a streaming job from a table of historical data.

The table is streamed in place, regardless of its file layout. Rows are split into a few arrival
periods, each read through its own filtered file source. The job runs once per period with one more
source enabled, stopping and resuming from its checkpoint between runs like a scheduled job. A
large period spans several batches.

Spark fixes the number of state store partitions at a job's first batch. Unless the session sets
it explicitly, that number is derived from the table size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from patronlake import storage
from patronlake.operators.arrivals import arrival_periods
from patronlake.sources.folders import stream_table
from patronlake.streaming.runner import StreamJob
from patronlake.workspace import scale_shuffle_partitions

PERIODS = 3


def backfill(job: StreamJob, path: str, schema: str, id_column: str) -> DataFrame:
    """Stream a Parquet table with ``received_at`` through a job, and return the job's result.

    A rerun resumes from the last completed batch and picks up any newly added files.
    """
    spark = job.spark
    progress_dir = f"{job.path}/backfill"
    periods_started = storage.next_file_number(spark, progress_dir)
    if not periods_started:
        if storage.exists(spark, f"{job.path}/checkpoint"):
            raise FileExistsError(
                f"{job.path} belongs to a job that was fed in another way"
            )
        computed_filters = arrival_periods(
            spark.read.schema(schema).parquet(path), id_column, PERIODS
        )
        storage.write_note(
            spark, f"{progress_dir}/periods", "\n".join(computed_filters)
        )
    period_filters = storage.read_text_file(
        spark, f"{progress_dir}/periods"
    ).splitlines()
    with scale_shuffle_partitions(spark, path):
        for current_period in range(max(periods_started - 1, 0), len(period_filters)):
            storage.write_note(spark, f"{progress_dir}/{current_period}")
            sources = (
                stream_table(
                    spark, path, schema, is_open=period <= current_period
                ).filter(condition)
                for period, condition in enumerate(period_filters)
            )
            job.start(reduce(DataFrame.union, sources)).awaitTermination()
    return job.result()
