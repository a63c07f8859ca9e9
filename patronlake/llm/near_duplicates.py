"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Exact duplicates are merged first. Distinct texts whose signatures match on a full band share a
*bucket*. Two texts in a bucket are joined by an edge if their exact similarity meets the threshold,
and each connected component is a duplicate *class*. The result is equivalent to verifying every
pair in every bucket, but candidate pairs are never materialized:

1. Compare each bucket's members with a single member, the pivot. This resolves a group of near
   duplicates of any size in linear time.
2. If a bucket still has more unresolved members than fit in a task, as happens with boilerplate,
   prune those with too much unique text to match anything. Compare the rest with a second pivot.
3. Compare the members outside each bucket's largest class with all members of the bucket.

All comparisons run in bounded-size *tiles*, so no bucket has to fit in a single task. Only the last
step can be quadratic, for example when the earlier steps leave two very large classes in a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_zip,
    bit_xor,
    ceil,
    col,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    nvl,
    pmod,
    sequence,
    sha2,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
)

from patronlake.llm.components import connected_components
from patronlake.llm.text_arrays import TextSlab, measure
from patronlake.llm.weighted_shingles import (
    TOLERANCE,
    band_keys,
    batch_shingles,
    merge_similar_classes,
    compute_signatures,
    slab_shingles,
)
from patronlake.workspace import pin

# Tiles are hash-partitioned, so the load is balanced only if each task receives several.
_TILES_PER_TASK = 4
# Below this size, a tile's startup overhead exceeds its processing cost.
_MIN_SHINGLES = 4000


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands: by
    default 1 in 20,000 at 0.8, and 1 in 5 billion at 0.9. ``tile_shingles`` is about half the
    number of shingles a task holds in memory at once, and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    tile_shingles: int = 500_000


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its duplicate class.

    Texts are compared in full, ignoring whitespace differences and ASCII case. Null text is treated
    as empty, and texts without words match only exact duplicates. Rows sharing an id are treated as
    one document, but each produces an output row. Rows with a null id are excluded from matching
    and get a null class. Other columns are ignored. Empty input returns no rows.
    """
    docs = docs.select(col("doc_id").cast("bigint"), nvl("text", lit("")).alias("text"))
    sketch = measure(
        partial(_compute_sketches, settings), "size bigint, buckets array<bigint>"
    )
    digest = unhex(sha2("text", 256))
    sketches = pin(
        docs.select("doc_id", digest.alias("digest"), sketch.alias("sketch"))
    )
    unique_sketches = pin(
        sketches.filter("doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), first("sketch").alias("sketch"))
    )
    components = _find_components(
        docs, _find_candidate_buckets(unique_sketches), settings
    )
    class_by_digest = pin(
        unique_sketches.join(
            components.toDF("original", "root"), "original", "left"
        ).select("digest", nvl("root", "original").alias("class_id"))
    )
    return sketches.join(class_by_digest, "digest", "left").select(
        "doc_id", when(col("doc_id").isNotNull(), col("class_id")).alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each duplicate class, preserving all columns.

    Ties on id are broken by the smallest text. All rows with a null id are kept. See
    ``near_duplicate_classes`` for other edge cases.
    """
    canonical_ids = near_duplicate_classes(docs, settings).filter("doc_id = class_id")
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "semi"
    )
    deduplicated = rows.groupBy("doc_id").agg(
        min_by("row", nvl("row.text", lit(""))).alias("row")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _find_candidate_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``pivot``, ``doc_id`` and ``size`` in shingles for multi-text buckets."""
    band_entries = unique_sketches.select(
        col("original").alias("doc_id"),
        "sketch.size",
        explode("sketch.buckets").alias("band"),
    )
    # Key each bucket by a hash of its members to deduplicate identical buckets across bands.
    shared_bands = pin(
        band_entries.groupBy("band")
        .agg(
            F.min("doc_id").alias("pivot"),
            F.max("doc_id").alias("last"),
            bit_xor(xxhash64("doc_id")).alias("bucket"),
        )
        .filter("pivot < last")
    )
    return pin(
        band_entries.join(shared_bands, "band")
        .select("bucket", "pivot", "doc_id", "size")
        .distinct()
    )


def _find_components(
    docs: DataFrame, members: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Compute the connected components of the verified edges within the buckets."""
    texts = pin(docs.join(members, "doc_id", "semi").distinct())
    find_edges = partial(_find_verified_edges, texts, settings)
    members = members.withColumn("class_id", col("doc_id"))
    components = connected_components(find_edges(_group_by_pivot(members)))
    members = _find_unresolved_buckets(members, components)
    probe_sizes = (
        members.filter("is_probe").groupBy("bucket").agg(F.sum("size").alias("load"))
    )
    if not probe_sizes.filter(col("load") > settings.tile_shingles).isEmpty():
        members = _prune_candidates(members, texts, settings)
        components = connected_components(
            components.union(find_edges(_group_by_pivot(members)))
        )
        members = _find_unresolved_buckets(members, components)
    return connected_components(components.union(find_edges(members)))


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Regroup candidates into one bucket per pivot, with the pivot as the only probe."""
    is_probe = (col("doc_id") == col("pivot")).alias("is_probe")
    bucket = col("pivot").alias("bucket")
    return pin(
        members.select(bucket, "doc_id", "size", "class_id", is_probe).distinct()
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain multiple classes.

    Pivots are excluded because they have already been compared with every member. Members outside
    a bucket's largest class are marked as probes.
    """
    with_classes = pin(
        members.filter("doc_id IS DISTINCT FROM pivot")
        .join(components.toDF("doc_id", "root"), "doc_id", "left")
        .select("bucket", "doc_id", "size", nvl("root", "doc_id").alias("class_id"))
    )
    unresolved = pin(
        with_classes.groupBy("bucket", "class_id")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(max_by("class_id", "size").alias("largest"), F.count("*").alias("classes"))
        .filter("classes > 1")
    )
    is_probe = (col("class_id") != col("largest")).alias("is_probe")
    return pin(
        with_classes.join(unresolved, "bucket").select(*with_classes.columns, is_probe)
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Drop members that cannot meet the threshold and choose a new ``pivot`` for each bucket.

    The pivot is the member with the highest shared shingle weight.

    If two texts share fractions x and y of their weight, their similarity is at most
    1 / (1 / x + 1 / y - 1). A text can overlap with another class only on shingles that occur in
    multiple classes, and each one's weight in the other text is at most its maximum over all texts.
    Pruning on this upper bound never loses an edge.
    """
    shingle_arrays = measure(
        partial(_compute_shingle_arrays, settings),
        "hashes array<bigint>, shares array<double>",
    )
    shingles = (
        texts.join(members.select("doc_id", "class_id").distinct(), "doc_id")
        .select("doc_id", "class_id", shingle_arrays.alias("listed"))
        .select(
            "doc_id", "class_id", inline(arrays_zip("listed.hashes", "listed.shares"))
        )
    )
    is_cross_class = (F.min("class_id") < F.max("class_id")).alias("is_contested")
    shared_shingles = pin(
        shingles.groupBy("hashes")
        .agg(is_cross_class, F.max("shares").alias("greatest"))
        .filter("is_contested")
    )
    overlap = (
        shingles.join(shared_shingles, "hashes")
        .groupBy("doc_id")
        .sum("shares", "greatest")
    )
    with_overlap = pin(
        members.join(overlap.toDF("doc_id", "common", "theirs"), "doc_id")
    )
    pivots = pin(
        with_overlap.groupBy("bucket").agg(
            F.max("common").alias("most"), max_by("doc_id", "common").alias("pivot")
        )
    )
    inverse_bound = 1 / col("common") + 1 / least("most", "theirs") - 1
    return with_overlap.join(pivots, "bucket").filter(
        inverse_bound * (settings.threshold - TOLERANCE) <= 1
    )


def _find_verified_edges(
    texts: DataFrame, settings: NearDuplicateConfig, members: DataFrame
) -> DataFrame:
    """Compare each probe with all members of its bucket and return edges between matching classes.

    A bucket's tiles form a grid. Probes are replicated across a row and members down a column.
    Tiles are sized below the limit when that spreads a large bucket over its share of the tasks.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shingles_per_task = members.select(F.sum("size") / num_partitions).scalar()
    min_tile_size = greatest(shingles_per_task / _TILES_PER_TASK, lit(_MIN_SHINGLES))
    # With many probes, smaller tiles would increase the replication of every text.
    balanced_tile_size = greatest(
        min_tile_size, sqrt(shingles_per_task * col("probed"))
    )
    tile_size = least(balanced_tile_size, lit(settings.tile_shingles))
    grids = pin(
        members.groupBy("bucket")
        .agg(
            expr("sum(size) FILTER (WHERE is_probe) AS probed"),
            F.sum("size").alias("total"),
        )
        .select(
            "bucket", *(ceil(col(name) / tile_size) for name in ("probed", "total"))
        )
        .toDF("bucket", "height", "width")
    )
    height, width = col("height"), col("width")
    row, column = (pmod(xxhash64("doc_id"), count) for count in (height, width))
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    column_tiles = sequence(column, height * width - 1, width)
    tiles = when(col("is_probe"), array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    return (
        members.join(grids, "bucket")
        .select(
            "bucket", explode(tiles).alias("tile"), "doc_id", "class_id", "is_probe"
        )
        .join(texts, "doc_id")
        .groupBy("bucket", "tile")
        .applyInArrow(
            lambda tile: _find_tile_edges(settings, tile), "node bigint, root bigint"
        )
    )


def _find_tile_edges(settings: NearDuplicateConfig, tile: pa.Table) -> pa.Table:
    shingles = batch_shingles(tile["text"].combine_chunks(), settings.shingle_words)
    class_ids = tile["class_id"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    roots = merge_similar_classes(shingles, class_ids, is_probe, settings.threshold)
    return pa.table(
        {"node": class_ids[class_ids != roots], "root": roots[class_ids != roots]}
    )


def _compute_sketches(settings: NearDuplicateConfig, texts: TextSlab) -> dict:
    shingles = slab_shingles(texts, settings.shingle_words)
    keys = band_keys(
        compute_signatures(shingles, settings.bands * settings.band_rows),
        settings.bands,
    )
    sizes = shingles.totals()
    return {
        "size": sizes,
        "buckets": [row if size else None for row, size in zip(keys, sizes)],
    }


def _compute_shingle_arrays(settings: NearDuplicateConfig, texts: TextSlab) -> dict:
    shingles = slab_shingles(texts, settings.shingle_words)
    offsets = np.cumsum(shingles.totals())[:-1]
    hashes = shingles.hashes.view(np.int64)
    return {
        "hashes": np.split(hashes, offsets),
        "shares": np.split(shingles.shares, offsets),
    }
