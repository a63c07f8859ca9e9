"""Tests for row replication."""

from pyspark.sql.functions import spark_partition_id

from patronlake.llm.documents import COPIES_PER_BATCH, replicate_rows
from tests.llm.corpora import create_df

COPY_COUNTS_SCHEMA = "doc_id bigint, copies bigint"


def test_copy_numbers_are_consecutive_across_batches(spark):
    counts = [
        None,
        -1,
        0,
        1,
        COPIES_PER_BATCH,
        COPIES_PER_BATCH + 1,
        2 * COPIES_PER_BATCH,
    ]
    copies = replicate_rows(
        create_df(spark, enumerate(counts), COPY_COUNTS_SCHEMA), "copies", "doc_id"
    )
    expected = [
        (doc_id, copy_no)
        for doc_id, count in enumerate(counts)
        for copy_no in range(count or 0)
    ]
    assert sorted(map(tuple, copies.select("doc_id", "copy_no").collect())) == expected


def test_heavily_replicated_row_does_not_skew_partitions(spark):
    total = 200 * COPIES_PER_BATCH
    copies = replicate_rows(
        create_df(spark, [(1, total)], COPY_COUNTS_SCHEMA), "copies", "doc_id"
    )
    partition_sizes = [
        count for _, count in copies.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == total and max(partition_sizes) < total / 4
