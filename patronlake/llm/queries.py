"""Named queries that run the operators on a data directory with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``quality``), ``pages`` (``page_id``, ``url``) and ``embeddings``
(``vec_id``, ``embedding``), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length, sha2, size, zeroifnull

from patronlake.llm import (
    mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    top_k,
    url_filter,
)
from patronlake.llm.documents import ROW_KEY, join_on_row_key, row_key
from patronlake.llm.url_filter import ALLOW, BLOCK
from patronlake.operators.joins import join_lookup
from patronlake.operators.partitions import ensure_parallelism
from patronlake.sources.tables import get_table_path

SHARDS = 256
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5
SOURCE_WEIGHTS = (5, 2, 1)
FOLDS, MIN_QUALITY_SCORE = 5, 0.3
# Fifty words of prose are only about 320 bytes, so the byte threshold alone would miss them.
PASSAGE_WORDS = 51


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document IDs and texts, partitioned so that expensive work uses all cores."""
    return ensure_parallelism(
        read(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the IDs and texts of the documents labelled as high quality."""
    positive_labels = labels.filter("quality = 1 AND doc_id IS NOT NULL")
    return join_lookup(
        docs.select("doc_id", "text"),
        positive_labels.select("doc_id"),
        "doc_id",
        "semi",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its lookup table slot and assigned shard."""
    return sharding.assign_shards(
        read(spark, data_dir, "documents"), sharding.shard_names(SHARDS)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    verdicts = url_filter.apply_url_rules(
        pages, url_filter.create_rules_df(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes and flag the document to keep in each."""
    classes = near_duplicates.near_duplicate_classes(read_texts(spark, data_dir))
    return classes.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 words and return each chunk's position."""
    return packing.pack_documents(read_texts(spark, data_dir)).drop(*ROW_KEY)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th vector, excluding itself."""
    vectors = top_k.quantise_embeddings(
        read(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    return top_k.top_k(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix using ``SOURCE_WEIGHTS``."""
    sizes = mixing.document_sizes(read(spark, data_dir, "documents"))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    sampled = mixing.count_sampled_words(
        sizes, targets, mixing.build_mix_schedule(sizes, targets)
    )
    return sampled.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    labels = (
        read(spark, data_dir, "labels").filter(~held_out).select("doc_id", "quality")
    )
    scores = quality_classifier.quality_scores(
        read_texts(spark, data_dir), labels.toDF("doc_id", "label")
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing repeats of 400+ bytes, and a hash of what remains.

    ``n_passage_bytes`` counts the removed bytes plus those in shorter repeats of over 50 words.
    """
    texts = read_texts(spark, data_dir)
    span_bytes = expr(
        "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    passages = repeated_passages.mark_repeats(texts, min_words=PASSAGE_WORDS)
    sizes = passages.select(*row_key(), span_bytes.alias("n_passage_bytes")).distinct()
    return join_on_row_key(repeated_passages.mark_repeats(texts), sizes).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        span_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(repeated_passages.remaining_bytes(), 256).alias("kept_sha256"),
        "n_passage_bytes",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, likelihood ratio against the trusted set and verdict."""
    docs = read_texts(spark, data_dir)
    trusted = trusted_documents(docs, read(spark, data_dir, "labels"))
    verdicts = quality_rules.apply_rules(docs, trusted)
    return verdicts.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "log_ratio"
    )
