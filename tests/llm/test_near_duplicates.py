"""Test signatures, similarities and near-duplicate clusters against reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patronlake.llm import queries
from patronlake.llm.components import connected_components
from patronlake.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from patronlake.llm.weighted_shingles import (
    batch_shingles,
    merge_similar_classes,
    probability_jaccard,
    compute_signatures,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edited, create_df, random_text


def reference_weights(text):
    words = (text or "").encode().lower().split()
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x, y):
    all_shingles = list(x.keys() | y.keys())
    xs, ys = (np.array([weights.get(j, 0) for j in all_shingles]) for weights in (x, y))
    return sum(1 / np.maximum(xs / x[i], ys / y[i]).sum() for i in x.keys() & y.keys())


def reference_components(nodes, edges):
    components = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        components = {
            node: low if label == high else label for node, label in components.items()
        }
    return components


def reference_clusters(texts):
    weights = {doc_id: reference_weights(text) for doc_id, text in texts.items()}

    def is_near_duplicate(a, b):
        if weights[a].keys().isdisjoint(weights[b].keys()):
            return (texts[a] or "") == (texts[b] or "")
        return reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9

    return reference_components(
        texts, [pair for pair in combinations(texts, 2) if is_near_duplicate(*pair)]
    )


def make_near_duplicate_texts():
    """Build borderline near-duplicates, a transitive chain and groups of texts sharing a passage."""
    base = random_text(1, 200)
    passage = random_text(2, 120)
    chain_words = random_text(3, 600).split()
    texts = [edited(base, seed, seed % 7) for seed in range(50)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 15)]
    passage_texts = [
        f"{passage} {random_text(100 + seed, 8 + seed)}" for seed in range(50)
    ]
    texts += [
        *passage_texts,
        *(edited(text, 1, 1) for text in passage_texts[30:]),
        base.upper(),
        "a b",
        "A  b",
    ]
    texts += ["a b c d e " * 30 + random_text(seed, 25) for seed in (4, 5)]
    random.Random(0).shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "first, second",
    [
        (random_text(1, 300), edited(random_text(1, 300), 1, 8)),
        (
            "a b c d e f " * 40 + random_text(2, 20),
            "a b c d e f " * 2 + random_text(2, 30),
        ),
        ("a b c d e f", "a b c d e"),
    ],
    ids=["edited", "weighted", "tiny"],
)
def test_signature_match_rate_approximates_exact_similarity(first, second):
    exact_similarity = reference_similarity(
        reference_weights(first), reference_weights(second)
    )
    shingles = batch_shingles(pa.array([first, second]), 5)
    first_signature, second_signature = compute_signatures(shingles, 4000)
    assert np.mean(first_signature == second_signature) == pytest.approx(
        exact_similarity, abs=0.03
    )
    doc_masks = [shingles.owners == doc_index for doc_index in (0, 1)]
    _, *common_indices = np.intersect1d(
        *(shingles.hashes[mask] for mask in doc_masks), return_indices=True
    )
    common_weights = (
        shingles.shares[mask][indices]
        for mask, indices in zip(doc_masks, common_indices)
    )
    assert probability_jaccard(*common_weights) == pytest.approx(exact_similarity)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [random_text(seed, 1 + seed**2) for seed in range(50)]
    batch_signatures = compute_signatures(batch_shingles(pa.array(texts), 5), 125)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(batch_shingles(pa.array([text]), 5), 125) == signature
        ).all()


@pytest.mark.parametrize("seed", range(3))
def test_pruning_bounds_miss_no_matches_in_templated_texts(seed):
    rng = random.Random(seed)
    template = [random_text(part, 9) for part in range(6)]
    texts = [
        " ".join(
            f"{part} {rng.randrange(2 + 2 * n)}" for n, part in enumerate(template)
        )
        + f" {template[0]}" * rng.randrange(3)
        for _ in range(90)
    ]
    all_docs_mask = np.ones(len(texts), bool)
    actual = merge_similar_classes(
        batch_shingles(pa.array(texts), 5), np.arange(90), all_docs_mask, 0.8
    )
    assert dict(enumerate(actual)) == reference_clusters(dict(enumerate(texts)))
    assert 1 < len(set(actual)) < len(texts)


@pytest.mark.parametrize("tile_shingles", [500_000, 600])
def test_clusters_match_all_pairs_reference(spark, tile_shingles):
    texts = make_near_duplicate_texts()
    actual = near_duplicate_classes(
        documents(spark, texts), NearDuplicateConfig(tile_shingles=tile_shingles)
    )
    assert dict(actual.collect()) == reference_clusters(dict(enumerate(texts)))


def test_query_matches_all_pairs_reference(spark, sample_root):
    data_dir = f"{sample_root}/sf0.001"
    actual = (
        queries.near_duplicate_classes(spark, data_dir)
        .select("doc_id", "class_id")
        .collect()
    )
    assert dict(actual) == reference_clusters(
        dict(queries.read_texts(spark, data_dir).collect())
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = random_text(1, 120_000)
    rows = [
        (5, long_text, "first"),
        (5, long_text, "first"),
        (6, edited(long_text, 1, 300), "near copy"),
        (7, f"{random_text(1, 60_000)} {random_text(2, 60_000)}", "same beginning"),
        (None, long_text, "no id"),
        (8, None, "null"),
        (9, "", "empty"),
    ]
    docs = create_df(spark, rows, "doc_id bigint, text string, class_id string")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    labels = sorted(row.class_id for row in deduplicated.collect())
    assert labels == ["first", "no id", "null", "same beginning"]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    star_edges = [(999, n) for n in range(100, 140)]
    edges = [*zip(chain, chain[1:]), *star_edges, (7, 7), (-2, -1), (-1, -2)]
    actual = connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
