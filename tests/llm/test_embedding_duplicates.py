"""Tests for binary codes and embedding clustering against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from airloom.llm.binary_codes import fit_quantising_rotation, unit
from airloom.llm.embedding_duplicates import cluster_embeddings
from tests.llm.corpora import connected_components, make_df

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def find_duplicate_components(spark, vectors, **settings):
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    actual = cluster_embeddings(df, **settings).orderBy("vec_id").toArrow()
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return actual["n_links"].to_numpy(), actual["component_id"].to_numpy(), adjacency


def test_rotation_balances_variance_across_bits():
    rng = np.random.default_rng(0)
    anisotropic = rng.normal(size=(2000, 8)) * np.geomspace(1, 0.05, 8)
    rotation = fit_quantising_rotation(anisotropic, rng)
    stddevs = (anisotropic @ rotation).std(axis=0)
    assert rotation @ rotation.T == pytest.approx(np.eye(8))
    assert stddevs.max() < 1.5 * stddevs.min()


@pytest.mark.parametrize("shift", [0, 0.8])
def test_high_recall_and_no_false_positives_near_threshold(spark, shift):
    rng = np.random.default_rng(1)
    bases = unit(rng.normal(shift, size=(1500, 64)))
    cosines = np.repeat([0.9001, 0.8999], [1000, 500])
    degrees, _, adjacency = find_duplicate_components(
        spark, np.vstack([bases, 7 * rotate_vectors(bases, cosines, rng)])
    )
    assert (degrees <= adjacency.sum(axis=1)).all()
    assert degrees.sum() >= 0.95 * adjacency.sum()


def test_small_blocks_give_exact_components_for_dense_clusters_duplicates_and_chains(
    strained,
):
    rng = np.random.default_rng(2)
    bases = unit(rng.normal(size=(200, 32)))
    dense_cluster = rotate_vectors(bases[[0] * 150], rng.uniform(0.93, 1, 150), rng)
    chain = [bases[1:2]]
    for _ in range(20):
        chain.append(rotate_vectors(chain[-1], np.array([0.93]), rng))
    vectors = np.vstack(
        [bases, dense_cluster, dense_cluster[:20], bases[[2] * 100], *chain]
    )
    degrees, labels, adjacency = find_duplicate_components(
        strained, vectors, recall=0.9999, block_rows=24
    )
    expected = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert labels.tolist() == list(expected.values())
    assert (degrees <= adjacency.sum(axis=1)).all()
    assert degrees.sum() >= 0.99 * adjacency.sum()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    rows = [*enumerate(invalid_vectors), (None, [1, 2])]
    rows += [
        (20, [1, 2]),
        (20, [1, 2]),
        (21, [1e300, 2e300]),
        (22, [1, 2, 0]),
        (23, [2, 4, 0]),
    ]
    actual = (
        cluster_embeddings(make_df(spark, rows, VECTOR_SCHEMA))
        .orderBy("vec_id")
        .collect()
    )
    singletons = [
        (vec_id, 0, vec_id) for vec_id in [None, *range(len(invalid_vectors))]
    ]
    clustered = [(20, 1, 20), (20, 1, 20), (21, 1, 20), (22, 1, 22), (23, 1, 22)]
    assert list(map(tuple, actual)) == singletons + clustered


def test_distinct_vectors_with_same_id_create_no_false_edges(spark):
    rows = [
        (1, [1, 0, 0]),
        (1, [0, 1, 0]),
        (2, [2, 0, 0]),
        (3, [0, 3, 0]),
        (4, [0, 0, 1]),
    ]
    actual = (
        cluster_embeddings(make_df(spark, rows, VECTOR_SCHEMA))
        .orderBy("vec_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (1, 2, 1),
        (1, 2, 1),
        (2, 1, 1),
        (3, 1, 1),
        (4, 0, 4),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5])]])
def test_handles_empty_and_single_row_input(spark, rows):
    actual = cluster_embeddings(make_df(spark, rows, VECTOR_SCHEMA)).collect()
    assert list(map(tuple, actual)) == [(1, 0, 1)] * len(rows)
