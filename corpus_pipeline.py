"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data folder. All stages except the last preserve their input columns. Every stage
handles texts of any length without truncation, tolerates nulls, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from patronlake.llm import (
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
)
from patronlake.llm.queries import (
    PASSAGE_WORDS,
    SOURCE_WEIGHTS,
    read,
    trusted_documents,
)
from patronlake.operators.partitions import ensure_parallelism
from patronlake.sources.tables import get_table_path
from patronlake.workspace import new_scratch_path, scale_shuffle_partitions


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and resemble those labelled as good.

    Null and empty texts are dropped as too short. Duplicate rows and rows with a null id are
    evaluated like any other row.
    """
    docs_df = ensure_parallelism(docs, "doc_id").select(
        "doc_id", "text", struct("*").alias("row")
    )
    trusted_df = trusted_documents(docs_df, read(spark, sf_dir, "labels"))
    return quality_rules.apply_rules(docs_df, trusted_df).filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are kept once. Null and empty texts form one cluster. All rows with a null id
    are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty, as with duplicate rows. Nulls stay null.
    """
    deduplicated_df = repeated_passages.remove_repeats(docs, min_words=PASSAGE_WORDS)
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the words.

    Null is treated as its own source. Rows without words are dropped; duplicate rows all count.
    """
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text of each document chunk with its position in a training sequence.

    Rows without words are skipped. Duplicate rows are distinguished by ``copy_no``.
    """
    return packing.pack_texts(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, writing each result to shared scratch space.

    Shuffle partitions scale with each stage's input size unless the session sets a fixed number.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    input_path = get_table_path(sf_dir, "documents")
    for name, stage in STAGES:
        with scale_shuffle_partitions(spark, input_path):
            stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                f"{scratch_dir}/{name}"
            )
        input_path = f"{scratch_dir}/{name}"
    return spark.read.parquet(input_path)
