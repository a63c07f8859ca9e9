"""Shared helpers for document DataFrames with ``doc_id`` and ``text`` columns.

A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null text contains no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    nvl,
    regexp_count,
    sequence,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("doc_key", "text_key")
# Copies of a row are distributed across tasks in batches of this size.
COPIES_PER_BATCH = 1000


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text column."""
    return nvl(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which distinguish documents even with null or duplicate ids."""
    return [part.alias(name) for part, name in zip(_key_parts(""), ROW_KEY)]


def join_on_row_key(
    docs_df: DataFrame, attributes_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``attributes_df`` on ``ROW_KEY``, replacing any document columns of the same name."""
    join_conditions = [
        part == col(f"fact.{name}") for part, name in zip(_key_parts("doc."), ROW_KEY)
    ]
    added_columns = attributes_df.drop(*ROW_KEY).columns
    joined_df = (
        docs_df.drop(*added_columns)
        .alias("doc")
        .join(attributes_df.alias("fact"), join_conditions, how)
    )
    return joined_df.select("doc.*", *(f"fact.{name}" for name in added_columns))


def replicate_rows(df: DataFrame, count_column: str, *keys: str) -> DataFrame:
    """Replicate each row by its ``count_column`` value, numbering copies from 0 in ``copy_no``.

    ``keys`` identify a row. Rows with many copies are batched and repartitioned first to avoid skew.
    """
    num_copies = col(count_column)
    batch_start = col("copy_no")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batch_offsets = explode(sequence(lit(0), num_copies - 1, lit(COPIES_PER_BATCH)))
    single_batch_df = df.filter(num_copies.between(1, COPIES_PER_BATCH)).withColumn(
        "copy_no", batch_offsets
    )
    multi_batch_df = df.filter(num_copies > COPIES_PER_BATCH).withColumn(
        "copy_no", batch_offsets
    )
    batches_df = single_batch_df.union(
        multi_batch_df.repartition(num_partitions, *keys, "copy_no")
    )
    batch_end = least(batch_start + COPIES_PER_BATCH, num_copies) - 1
    return batches_df.withColumn("copy_no", explode(sequence(batch_start, batch_end)))


def _key_parts(prefix: str) -> list[Column]:
    return [
        nvl(col(f"{prefix}doc_id").cast("bigint"), lit(0)),
        xxhash64(f"{prefix}text"),
    ]
