"""Quality filtering using two base rules and a likelihood ratio between trusted and raw text.

Unigrams and bigrams are hashed into a fixed number of buckets. Their counts define one multinomial
for the trusted texts and another for the raw corpus. A document's ``log_ratio`` is the mean of
log(trusted probability / raw probability) over its n-grams. It is near or slightly above 0 for text
resembling the trusted set, and strongly negative for text dominated by n-grams the trusted set
lacks. That includes text that is heavily duplicated in the corpus but absent from the trusted set.

Texts are scanned twice and never shuffled. Each task emits at most one row per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlake.llm.text_arrays import TextSlab, measure, iter_slabs
from patronlake.llm.text_counts import surface_counts
from patronlake.workspace import run_concurrently

NUM_BUCKETS = 1 << 16
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Reject a document if its typical n-gram is a third less likely in trusted text than in raw text.
# The margin allows for good text in languages that are underrepresented in the trusted set.
MIN_LOG_RATIO = float(np.log(2 / 3))
# Additive smoothing: counts below this have little effect on a bucket's ratio.
PSEUDO_COUNT = 5.0

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_rules(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_log_ratio: float = MIN_LOG_RATIO,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Apply the quality rules to each ``text`` in ``docs``, using ``trusted`` texts as a reference.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (see
    ``surface_counts``), ``log_ratio``, ``base_failed`` (too few words or too much repetition) and
    ``kept`` (the base rules pass and the ratio is at least ``min_log_ratio``).

    Existing columns with these names are overwritten; all others are preserved. Null or empty text
    has zero counts and a ratio of 0, and long texts are not truncated. Duplicate rows all count and
    get the same result. Empty input returns no rows. Without trusted text, every ratio is 0, so
    only the base rules reject documents.
    """
    target_counts, raw_counts = run_concurrently(
        docs.sparkSession,
        *(partial(ngram_counts, texts, buckets) for texts in (trusted, docs)),
    )
    ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(target_counts, raw_counts)
    )
    schema = ", ".join(
        [*(f"{name} bigint" for name in COUNT_COLUMNS), "log_ratio double"]
    )
    metrics = measure(partial(_compute_quality_metrics, ratios), schema)
    base_failed = (metrics["n_words"] < min_words) | (
        100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
    )
    return docs.withColumns(
        {name: metrics[name] for name in (*COUNT_COLUMNS, "log_ratio")}
        | {
            "base_failed": base_failed,
            "kept": ~base_failed & (metrics["log_ratio"] >= min_log_ratio),
        }
    )


def ngram_counts(docs: DataFrame, buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_ngram_buckets, buckets), "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return log(target probability / raw probability) for each bucket.

    Raw counts are scaled to the target total before smoothing. Both multinomials then have the same
    proportion of uniform noise, so a small target set does not spuriously diverge from the corpus.
    """
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log(target_counts + PSEUDO_COUNT) - np.log(expected_counts + PSEUDO_COUNT)


def _ngram_buckets(texts: TextSlab, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = texts.tokens()
    _, bigrams = tokens.ngrams(2)
    hashes, text_indices = (np.concatenate(arrays) for arrays in zip(tokens, bigrams))
    return (hashes % np.uint64(buckets)).view(np.int64), text_indices


def _count_ngram_buckets(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for texts in iter_slabs(batch["text"]):
            counts += np.bincount(_ngram_buckets(texts, buckets)[0], minlength=buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _compute_quality_metrics(
    ratios: Broadcast, texts: TextSlab
) -> dict[str, np.ndarray]:
    buckets, text_indices = _ngram_buckets(texts, len(ratios.value))
    totals = np.bincount(text_indices, ratios.value[buckets], texts.count)
    return surface_counts(texts) | {
        "log_ratio": totals / np.maximum(texts.count_items(text_indices), 1)
    }
