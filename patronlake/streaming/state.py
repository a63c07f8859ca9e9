"""Helpers for streaming jobs that use Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task, whereas partial
    aggregation combines them before the shuffle. Update mode emits every row a batch touched;
    a row is new if its earliest and latest batch timestamps are equal.
    """
    return (
        stream.withColumn("seen_at", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(seen_at) = max(seen_at) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def materialize_batch(batch: DataFrame) -> None:
    """Force evaluation of an already written batch; otherwise Spark does not commit its state."""
    batch.write.format("noop").mode("append").save()
