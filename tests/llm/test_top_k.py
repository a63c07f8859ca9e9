"""Test threshold-based top-k search against brute-force pairwise scoring."""

import math
import random

import pytest

from patronlake.llm.top_k import MAX_SCORE, quantise_embeddings, top_k
from tests.llm.corpora import create_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(vectors, k):
    for query_id, query in vectors:
        scores = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in vectors
            if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "spread, lists, block_cells",
    [(1, 2, 400), (50, 3, 1 << 20), (3, 1, 500), (4 * 10**8, 9, 600)],
)
def test_matches_reference_with_ties_duplicates_zeros_and_large_values(
    spark, spread, lists, block_cells
):
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(100)]
    vectors += [[spread] * 6] * 40 + [[0] * 6, [], [spread], [-spread] * 7]
    rows = list(zip(rng.sample(range(-500, 500), len(vectors)), vectors))
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    actual = top_k(
        vectors_df, vectors_df, 5, lists=lists, block_cells=block_cells
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(reference_top_k(rows, 5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_candidates_than_k(spark, count):
    rows = [(1, [5, 5]), (2, [-3, -9]), (3, [-1, 0])][:count]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    assert sorted(map(tuple, top_k(vectors_df, vectors_df, 5).collect())) == sorted(
        reference_top_k(rows, 5)
    )


def test_ranks_large_magnitude_vectors_and_clamps_only_on_int64_overflow(spark):
    rows = [(0, [2**60 + 1, 0]), (1, [3, 0]), (2, [2**40, 0]), (3, [-(2**62), 0])]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    ranked_df = (
        top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5)
        .orderBy("rank")
        .select("vec_id", "score")
    )
    assert ranked_df.collect() == [
        (2, MAX_SCORE // 2),
        (1, 3 * 2**60 + 3),
        (3, -MAX_SCORE // 2),
    ]
    overflow_df = create_df(
        spark, [(1, [3e38, -3e38])], "vec_id int, embedding array<float>"
    )
    assert quantise_embeddings(overflow_df, 256).first().vector == [2**63 - 1, -(2**63)]


def test_quantisation_drops_invalid_and_duplicate_rows(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan], [math.inf, 0.0], [-math.inf]]
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, []),
        (None, [1.0]),
        *enumerate(invalid_embeddings, 3),
    ]
    schema = "vec_id int, embedding array<float>, vector string"
    embeddings_df = create_df(spark, [(*row, "x") for row in rows], schema)
    assert sorted(map(tuple, quantise_embeddings(embeddings_df, 256).collect())) == [
        (1, [128, -1]),
        (2, []),
    ]
