"""Tests for tiled embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np

from deskflow.llm import queries
from deskflow.llm.embedding_duplicates import (
    TileComparator,
    embedding_duplicates,
    principal_axes,
)
from tests import plain
from tests.compare import assert_rows
from tests.llm.corpus import connected_components, create_dataframe

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_duplicates(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return [
        (n, int(row.sum()) - 1, roots[n], n == roots[n])
        for n, row in zip(ids, adjacency)
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = plain.table(sample_dir, "embeddings")
    expected = brute_force_duplicates(
        [r["vec_id"] for r in rows], np.array([r["embedding"] for r in rows])
    )
    assert_rows(queries.embedding_duplicate_groups(spark, sample_dir), expected)


def test_counts_pairs_once_across_tiles_and_within_dense_clusters(awkward):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(500, 12)) * 0.7 ** np.arange(12)
    dense_cluster = scattered[0] + rng.normal(size=(150, 12)) * 0.02
    vectors = np.vstack([scattered, dense_cluster, np.tile(scattered[1], (300, 1))])
    ids = rng.permutation(len(vectors)).tolist()
    actual_df = embedding_duplicates(
        create_dataframe(awkward, zip(ids, vectors), EMBEDDINGS_SCHEMA), tile_size=70
    )
    assert_rows(actual_df, brute_force_duplicates(ids, vectors))


def test_principal_axes_capture_variance_and_prune_dissimilar_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 32)) * np.linspace(1, 3, 32)
    vectors[:, 5] *= 5
    vectors[399] = vectors[7] * 2
    rows = [(len(vector), vector) for vector in vectors]
    axes = principal_axes(
        create_dataframe(spark, rows, "length int, vector array<double>")
    )
    assert abs(axes[5, 0]) > 0.95 and np.allclose(axes.T @ axes, np.eye(32))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = TileComparator(axes, 0.95).survivors(unit_vectors, split=200)
    assert [(left.tolist(), right.tolist()) for left, right in candidates] == [
        ([7], [399])
    ]


def test_handles_edge_case_embeddings(spark):
    def make_vector_with_cosine(cosine):
        return [cosine, math.copysign(math.sqrt(1 - cosine**2), cosine - 0.95), 0.0]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
    ]
    cases = [
        ((n, vector), (n, 0, n, True))
        for n, vector in enumerate(invalid_vectors * 2, 100)
    ] + [
        ((1, [1e300, 0.0, 0.0]), (1, 2, 1, True)),
        ((2, [1e-300, 0.0, 0.0]), (2, 2, 1, False)),
        ((3, make_vector_with_cosine(0.950000001)), (3, 2, 1, False)),
        ((4, make_vector_with_cosine(0.949999999)), (4, 0, 4, True)),
        ((5, [1.0, 0.0]), (5, 2, 5, True)),
        ((6, [1.0, -0.0]), (6, 2, 5, False)),
        ((8, [1.0, 0.1]), (8, 2, 5, False)),
        ((7, [0.0, 0.0, 2.0]), (7, 1, 7, True)),
        ((7, [0.0, 0.0, 2.0]), (7, 1, 7, True)),
        ((None, [0.0, 0.0, 2.0]), (None, 0, None, True)),
    ]
    rows, expected = zip(*cases)
    assert_rows(
        embedding_duplicates(create_dataframe(spark, rows, EMBEDDINGS_SCHEMA)), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert embedding_duplicates(
        create_dataframe(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()
