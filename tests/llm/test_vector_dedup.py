"""Tests for near-duplicate embedding detection against brute-force pairwise comparison."""

import logging

import numpy as np
import pytest

from registry_lake.llm import queries, vector_graph
from registry_lake.llm.vector_clusters import fit_codebooks, nearest_clusters, unit
from registry_lake.llm.vector_dedup import near_duplicates
from registry_lake.llm.vector_index import GraphSettings
from tests.helpers import to_multiset, table_rows
from tests.llm.corpus import with_extra_columns, make_df, min_component_ids

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = min_component_ids(ids, np.argwhere(np.triu(adjacency)).tolist())
    return [
        (vec_id, int(n_links), component_id, vec_id == component_id)
        for vec_id, n_links, component_id in zip(
            ids, adjacency.sum(axis=1), component_ids
        )
    ]


def random_vectors_at_cosine(rng, vectors, cosines):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_handles_edge_case_ids_and_vectors(spark):
    valid_vectors = [
        [1, 0],
        [1, 0],
        [3, -0.0],
        [1e300, 1e299],
        [1e-320, 0],
        [0, 1],
        [0, 1],
        [1, 0, 0],
        [-1, 0],
        [0, -1],
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [float("nan"), 1],
        [float("inf"), 1],
    ]
    ids = [4, 4, None, 2, 3, None, None, 9, 9, None]
    rows = [*zip(ids, valid_vectors), *enumerate(invalid_vectors, 20)]
    actual_df = near_duplicates(with_extra_columns(make_df(spark, rows, SCHEMA))).drop(
        "recall"
    )
    expected = [(vec_id, 4, 2, vec_id == 2) for vec_id in ids[:5]] + [
        (None, 1, None, True)
    ] * 2
    assert to_multiset(actual_df) == to_multiset(
        [
            *expected,
            *((vec_id, 0, vec_id, True) for vec_id in [9, 9, None, *range(20, 28)]),
        ]
    )


def test_finds_multi_shard_cluster_chain_and_isolated_pairs(spark, as_if_large):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(1200, 32)))
    cluster = random_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (700, 1)), rng.uniform(0.965, 0.999, 700)
    )
    neighbors = random_vectors_at_cosine(
        rng, base_vectors[100:400], rng.uniform(0.94, 0.99, 300)
    )
    angles = np.arange(12)[:, None] * 0.3
    orthogonal = random_vectors_at_cosine(rng, base_vectors[1:2], np.zeros(1))
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            neighbors,
            np.cos(angles) * base_vectors[1] + np.sin(angles) * orthogonal,
            cluster[:50],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = make_df(spark, zip(ids, vectors.tolist()), SCHEMA)
    actual = {
        row.vec_id: row
        for row in near_duplicates(
            embeddings_df, settings=GraphSettings(shard_size=400)
        ).collect()
    }

    expected = brute_force(ids, vectors)
    true_component = {vec_id: component_id for vec_id, _, component_id, _ in expected}
    assert all(actual[vec_id].n_links <= n_links for vec_id, n_links, _, _ in expected)
    assert all(
        true_component[row.component_id] == true_component[vec_id]
        for vec_id, row in actual.items()
    )
    assert sum(row.n_links for row in actual.values()) % 2 == 0
    recalls = [
        actual[vec_id].n_links / n_links
        for vec_id, n_links, _, _ in expected
        if n_links
    ]
    assert np.mean(recalls) >= actual[0].recall - 1e-9 >= 0.97
    assert (
        np.mean(
            [
                actual[vec_id].n_links
                for vec_id, n_links, _, _ in expected
                if n_links == 1
            ]
        )
        >= 0.95
    )


def test_large_dense_cluster_avoids_pairwise_search(spark):
    rng = np.random.default_rng(5)
    base_vectors = unit(rng.normal(size=(300, 32)))
    cosines = np.concatenate([np.full(30_000, 0.995), rng.uniform(0.95, 0.96, 10)])
    vectors = np.vstack(
        [
            random_vectors_at_cosine(
                rng, np.tile(base_vectors[0], (len(cosines), 1)), cosines
            ),
            base_vectors[1:],
        ]
    )
    actual = (
        near_duplicates(make_df(spark, enumerate(vectors.tolist()), SCHEMA))
        .orderBy("vec_id")
        .collect()
    )

    non_core_adjacency = vectors[30_000:] @ vectors.T >= 0.95
    assert 0 < non_core_adjacency[:10, :30_000].mean() < 1
    assert [row.n_links for row in actual] == [
        *(non_core_adjacency[:, :30_000].sum(axis=0) + 29_999),
        *(non_core_adjacency.sum(axis=1) - 1),
    ]
    assert all(row.component_id == (0 if row.n_links else row.vec_id) for row in actual)


def test_failed_recall_check_widens_search(spark, caplog):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(400, 48)))
    vectors = np.vstack(
        [base_vectors, random_vectors_at_cosine(rng, base_vectors, np.full(400, 0.75))]
    )
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    low_recall_settings = GraphSettings(shard_size=100, probes=2)
    with caplog.at_level(logging.INFO, "registry_lake.llm.vector_dedup"):
        actual = near_duplicates(
            embeddings_df,
            0.74,
            min_recall=0.99,
            sample_size=200,
            settings=low_recall_settings,
        ).collect()
    assert sum("recall" in message for message in caplog.messages) > 1
    assert sum(row.n_links for row in actual) >= 0.97 * 800


def test_pruning_drops_neighbors_reachable_via_closer_neighbor():
    angles = np.array([0, 0.1, 0.2, 0.3, -0.5])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = vector_graph.robust_prune(
        vectors, np.array([0]), np.array([[3, 0, 2, 4, 1, 1]]), degree=4, alpha=1.2
    )
    assert edges.tolist() == [[0, 0], [1, 4]]


def test_greedy_search_from_medoids_only_finds_neighbors():
    rng = np.random.default_rng(3)
    vectors = unit(rng.normal(size=(2000, 64)))
    vectors[1200:] = random_vectors_at_cosine(
        rng, np.tile(vectors[0], (800, 1)), np.full(800, 0.995)
    )
    settings = GraphSettings()
    graph = vector_graph.build_graph(vectors, settings.degree, settings.alpha)
    query_vectors = random_vectors_at_cosine(rng, vectors[1:201], np.full(200, 0.96))
    matches = vector_graph.ShardSearch(
        vectors, graph, 0.95, settings.beam
    ).within_range(query_vectors, np.full(200, -1))
    assert graph.shape[1] == settings.degree
    assert matches.sum() == matches[np.arange(200), np.arange(1, 201)].sum() >= 180


def test_codebooks_encode_many_clusters_with_few_centroids():
    vectors = unit(np.random.default_rng(4).normal(size=(3000, 24)))
    codebooks = fit_codebooks(vectors, 1e6, 0.95)
    assert sum(map(len, codebooks)) < 200
    assert len(np.unique(nearest_clusters(vectors, codebooks, 2)[:, 0])) > 2900


def test_query_matches_brute_force(spark, sample):
    rows = table_rows(sample, "embeddings")
    expected = brute_force(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    actual_df = queries.embedding_duplicates(spark, sample)
    assert to_multiset(actual_df.drop("recall")) == to_multiset(expected)
    assert actual_df.first().recall == pytest.approx(1)
