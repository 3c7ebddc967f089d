"""Tests for embedding deduplication, comparing the pivot-cell range join with brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from roadpulse.llm import embedding_dedup
from roadpulse.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.corpus import find_connected_components, table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(vectors, labels, min_cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, root, root == n)
        for n, root in enumerate(components)
    ]


def create_embeddings_df(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    return table(spark, SCHEMA, rows)


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "cell_rows", "slice_rows"),
    [(3, 0.99, 4, 2048), (5, 0.9, 40, 15), (16, 0.98, 512, 100)],
)
def test_finds_each_similar_pair_once_across_cells_and_tiles(
    spark, dimensions, min_cosine, cell_rows, slice_rows
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(900, dimensions))
    vectors[600:850] = vectors[0] + 0.1 * vectors[600:850]
    vectors[850:] = vectors[590:640]
    labels = np.arange(900) % 2

    embeddings_df = create_embeddings_df(spark, vectors, labels)
    result = find_embedding_duplicates(
        embeddings_df, min_cosine, cell_rows, slice_rows=slice_rows
    )
    assert sorted(result.collect()) == brute_force_dedup(vectors, labels, min_cosine)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 16))
    vectors[200:840] = vectors[0] + 0.03 * vectors[200:840]
    vectors[840:880] = vectors[0] + 0.15 * vectors[840:880]
    vectors[880:] = vectors[830:850]
    labels = (np.arange(900) % 9 == 0).astype(int)
    captured_tiles = []
    original_into_tiles = embedding_dedup._into_tiles

    def spy_into_tiles(*args):
        captured_tiles.append(original_into_tiles(*args))
        return captured_tiles[0]

    monkeypatch.setattr(embedding_dedup, "_into_tiles", spy_into_tiles)
    result = find_embedding_duplicates(
        create_embeddings_df(spark, vectors, labels), cell_rows=16, slice_rows=24
    )
    assert sorted(result.collect()) == brute_force_dedup(vectors, labels, 0.98)
    # A self-join of the cluster would replicate each of its vectors to about 50 tiles.
    assert captured_tiles[0].count() < 5 * 900


def test_handles_edge_cases_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e-300, 1e-300], 1),
        *[(31, [1e300, 1e300], 1)] * 2,
        (None, [1.0, 1.0], 1),
    ]
    embeddings_df = table(spark, SCHEMA, rows).withColumns(
        {"node": lit(1), "kept": lit("x")}
    )
    duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    result = find_embedding_duplicates(embeddings_df, cell_rows=2).collect()
    assert sorted(map(tuple, result), key=str) == sorted(
        singletons + duplicates, key=str
    )


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(table(spark, SCHEMA, [])).isEmpty()
