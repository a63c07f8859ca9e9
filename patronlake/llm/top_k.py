"""Exact top-k search by inner product, with the three-phase uniform threshold (Cao and Wang, 2004).

An inner product is the sum of partial scores over m slices of the vector, so every query has m
score *lists*. The goal is to find the k largest sums without computing all of them.

1. Collect the top entries of the local lists. The k-th best of their total scores is a safe
   *cutoff*: a lower bound for every row in the result.
2. Send the cutoff to all tasks. A total that reaches it has a partial score of at least cutoff / m,
   so only those entries are collected. That threshold is also an upper bound on the missing partial
   scores, which is used to prune rows.
3. Compute the missing partial scores of the remaining rows, and rank those that reach the cutoff.

Queries and rows are partitioned into blocks, and a task processes one *tile*: a block of each. All
partial scores for a query-row pair are in the same tile, so the last two phases need no shuffle
between them, and tiles emit only the rows that reach the cutoff, slightly more than k per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    max_by,
    row_number,
    size,
    struct,
    transform,
)

from patronlake.workspace import pin

NUM_LISTS = 2
BLOCK_CELLS = 1 << 20

# Just below the int64 maximum. Split evenly across the lists, so no sum or bound can overflow.
MAX_SCORE = 9 * 10**18

_SCORES_PER_BATCH = 1 << 20
_INT64_MIN = np.iinfo(np.int64).min


class _Scores(NamedTuple):
    """Exact scores with their query and row indices within a tile."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


class _Tile(NamedTuple):
    """A batch of queries and a block of rows sorted by id, with their vectors split into slices."""

    queries: pa.Table
    row_ids: np.ndarray
    slices: list[tuple[np.ndarray, np.ndarray]]

    def lists(self) -> Iterator[np.ndarray]:
        """Yield the query-by-row partial scores for each slice, with self-matches masked out."""
        is_self_match = self.queries["vec_id"].to_numpy()[:, None] == self.row_ids
        for queries, rows in self.slices:
            partial_scores = self._multiplied(np.matmul, queries, rows.T)
            partial_scores[is_self_match] = _INT64_MIN
            yield partial_scores

    def look_up(
        self, slice_idx: int, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute one slice's partial scores for the given pairs of query and row indices."""

        def pairwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            terms = (x[queries] * y[rows] for x, y in zip(left.T, right.T))
            return sum(terms, np.zeros(len(rows), right.dtype))

        return self._multiplied(pairwise_dot, *self.slices[slice_idx])

    def _multiplied(
        self, product: Callable, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute exact partial scores, saturating where a float estimate indicates overflow."""
        if left.dtype == float:
            return product(left, right).astype(np.int64)
        limit = MAX_SCORE // len(self.slices)
        estimate = product(left * 1.0, right * 1.0)
        exact = np.clip(product(left, right), -limit, limit)
        return np.where(
            abs(estimate) < 1.01 * MAX_SCORE,
            exact,
            np.where(estimate > 0, limit, -limit),
        )


def quantise_embeddings(
    embeddings: DataFrame, scale: int, column: str = "embedding"
) -> DataFrame:
    """Quantise embeddings to the integers floor(scale * x), returning ``vec_id`` and ``vector``.

    Drops rows with a null id, a null vector, or a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = forall(column, lambda x: F.abs(x.cast("double")) < math.inf)
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    vector = F.min(transform(column, lambda x: floor(x.cast("double") * scale))).alias(
        "vector"
    )
    return valid_embeddings.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        vector
    )


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    *,
    lists: int = NUM_LISTS,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return the top k rows per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must match the output of ``quantise_embeddings``; extra columns are ignored. The row
    with the query's own id is excluded. Ties go to the smaller id. If there are fewer than k
    candidates, all are returned, so empty input returns no rows. Shorter vectors are zero-padded.
    Partial scores saturate at ``MAX_SCORE / lists`` instead of overflowing. Below that limit,
    ``lists`` and ``block_cells`` (vector components per block) do not affect the result.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be positive")
    # Only the first k duplicates of a vector can be in a result, plus one to allow for a self-match.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = rows.select("vec_id", "vector", duplicate_rank.alias("copy_no"))
    rows = pin(rows.filter(col("copy_no") <= k + 1).drop("copy_no"))
    queries = pin(queries.select("vec_id", "vector"))
    height = _count_blocks(queries, block_cells)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    width = max(_count_blocks(rows, block_cells), math.ceil(parallelism / height))
    apply_phase = partial(_apply_to_tiles, rows, height, width, lists)

    initial_top_k = _rank_top_k(apply_phase(queries, partial(_score_local_top_k, k)), k)
    last_ranked = max_by(struct("score", "vec_id"), "rank")
    cutoffs = initial_top_k.groupBy("query_id").agg(
        last_ranked["score"], last_ranked["vec_id"]
    )
    queries_with_cutoffs = queries.join(
        cutoffs.toDF("vec_id", "cutoff", "cutoff_id"), "vec_id"
    )
    return _rank_top_k(apply_phase(pin(queries_with_cutoffs), _filter_by_cutoff), k)


def _count_blocks(vectors: DataFrame, block_cells: int) -> int:
    cells = vectors.select(count("*") * (F.max(size("vector")) + 1)).first()[0]
    return math.ceil((cells or 1) / block_cells)


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _apply_to_tiles(
    rows: DataFrame,
    height: int,
    width: int,
    lists: int,
    queries: DataFrame,
    phase: Callable[[_Tile], _Scores],
) -> DataFrame:
    """Run ``phase`` on each tile in a grid of ``height`` query blocks by ``width`` row blocks."""

    def replicate_to_tiles(vectors: DataFrame, tile_ids_sql: str) -> DataFrame:
        replicated = vectors.withColumn(
            "tile", explode(expr(tile_ids_sql).cast("array<int>"))
        )
        return replicated.repartitionById(min(height * width, 100_000), "tile").groupBy(
            "tile"
        )

    first_tile = f"pmod(xxhash64(vec_id), {height}) * {width}"
    query_groups = replicate_to_tiles(
        queries, f"sequence({first_tile}, {first_tile} + {width - 1})"
    )
    row_groups = replicate_to_tiles(
        rows,
        f"sequence(pmod(xxhash64(vec_id), {width}), {height * width - 1}, {width})",
    )
    return query_groups.cogroup(row_groups).applyInArrow(
        lambda left, right: _run_phase(phase, lists, left, right),
        "query_id bigint, vec_id bigint, score bigint",
    )


def _run_phase(
    phase: Callable[[_Tile], _Scores], lists: int, queries: pa.Table, rows: pa.Table
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(rows):
        rows = rows.sort_by("vec_id")
        row_ids = rows["vec_id"].to_numpy()
        batch_size = max(_SCORES_PER_BATCH // len(rows), 1)
        slices = list(
            zip(
                *(
                    np.array_split(matrix, lists, 1)
                    for matrix in _to_padded_matrices(queries, rows)
                )
            )
        )
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            tile = _Tile(
                queries[batch],
                row_ids,
                [(left[batch], right) for left, right in slices],
            )
            query_idx, row_idx, scores = phase(tile)
            results.append(
                np.stack(
                    [
                        tile.queries["vec_id"].to_numpy()[query_idx],
                        row_ids[row_idx],
                        scores,
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad the vectors to equal length. Use doubles, which multiply faster, when exact."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    components = np.arange(max(table_lengths.max() for table_lengths in lengths))
    matrices = [np.zeros((len(table), len(components)), np.int64) for table in tables]
    for matrix, table, table_lengths in zip(matrices, tables, lengths):
        matrix[components < table_lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    fits_float64 = all((matrix**2.0).sum(axis=1).max() < 2**52 for matrix in matrices)
    return [matrix.astype(float) for matrix in matrices] if fits_float64 else matrices


def _score_local_top_k(k: int, tile: _Tile) -> _Scores:
    """Phase 1: compute total scores for the top k entries of each list."""
    all_queries = np.arange(len(tile.queries))
    top_indices = []
    for partial_scores in tile.lists():
        for _ in range(min(k, len(tile.row_ids))):
            best = partial_scores.argmax(axis=1)
            top_indices.append(
                (all_queries * len(tile.row_ids) + best)[
                    partial_scores[all_queries, best] > _INT64_MIN
                ]
            )
            partial_scores[all_queries, best] = _INT64_MIN
    queries, rows = np.divmod(np.unique(np.concatenate(top_indices)), len(tile.row_ids))
    scores = sum(
        tile.look_up(slice_idx, queries, rows) for slice_idx in range(len(tile.slices))
    )
    return _Scores(queries, rows, scores)


def _filter_by_cutoff(tile: _Tile) -> _Scores:
    """Phases 2 and 3: return the rows that rank at or above each query's cutoff."""
    cutoff, cutoff_id = (
        tile.queries[name].to_numpy()[:, None] for name in ("cutoff", "cutoff_id")
    )
    # A row that would lose the tie-break against the cutoff row must score one higher.
    min_score = cutoff + (tile.row_ids > cutoff_id)
    threshold = -(-min_score // len(tile.slices))
    entries = []
    for partial_scores in tile.lists():
        indices = np.flatnonzero(partial_scores >= threshold)
        entries.append((indices, partial_scores.ravel()[indices]))

    candidates = np.unique(np.concatenate([indices for indices, _ in entries]))
    min_score, threshold = min_score.ravel()[candidates], threshold.ravel()[candidates]
    upper_bounds = np.tile(threshold - 1, (len(entries), 1))
    for bound, (indices, values) in zip(upper_bounds, entries):
        bound[np.searchsorted(candidates, indices)] = values
    may_reach_cutoff = upper_bounds.sum(axis=0) >= min_score

    queries, rows = np.divmod(candidates, len(tile.row_ids))
    for slice_idx, bound in enumerate(upper_bounds):
        missing = may_reach_cutoff & (bound < threshold)
        bound[missing] = tile.look_up(slice_idx, queries[missing], rows[missing])
    scores = upper_bounds.sum(axis=0)
    return _Scores(*(values[scores >= min_score] for values in (queries, rows, scores)))
