"""Tests that LSH finds the same similar pairs as brute force and counts each pair once."""

import math

import numpy as np
import pyarrow as pa
import pytest

from reelsift.llm.cross_polytope import (
    CrossPolytope,
    random_rotation,
    probes_home_bucket,
)
from reelsift.llm.embedding_dedup import find_similar_embeddings
from reelsift.sources.tables import create_local_df
from tests.llm.corpus import reference_connected_components, with_clashing_columns
from tests.support.settings import NO_BROADCAST_CONF, spark_settings

SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "61"}


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_random_rotation_is_orthogonal():
    rotated = random_rotation(np.eye(128, dtype=np.float32), np.random.default_rng(0))
    np.testing.assert_allclose(rotated.T @ rotated, np.eye(128), atol=1e-5)
    assert np.abs(rotated).max() < 0.5


@pytest.mark.parametrize(
    ("n_vectors", "width"), [(500, 64), (50_000, 300), (10**9, 64)]
)
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors, width):
    rng = np.random.default_rng(1)
    index = CrossPolytope.tuned(n_vectors, 0.95, 0.999)
    vectors = l2_normalize(rng.normal(size=(2_000, width)))
    probes = index.probes(vectors)
    neighbor_probes = index.probes(make_vectors_at_cosine(vectors, 0.95, rng))

    def collision_rate(left, right):
        tables = zip(left.swapaxes(0, 1), right.swapaxes(0, 1))
        return np.any(
            [probes_home_bucket(a, b) | probes_home_bucket(b, a) for a, b in tables],
            axis=0,
        ).mean()

    assert collision_rate(probes, neighbor_probes) >= 0.995
    assert collision_rate(probes[:, :, :1], neighbor_probes[:, :, :1]) < collision_rate(
        probes, neighbor_probes
    )
    assert collision_rate(probes, neighbor_probes[::-1]) < 0.02


def test_buckets_are_disjoint_across_hash_tables_and_dimensions():
    rng = np.random.default_rng(4)
    index = CrossPolytope(axes=(4, 5), n_tables=3)
    probes_by_dim = (
        index.probes(l2_normalize(rng.normal(size=(500, dim)))) for dim in (63, 64)
    )
    bucket_sets = [
        set(table.ravel())
        for probes in probes_by_dim
        for table in probes.swapaxes(0, 1)
    ]
    assert len(set.union(*bucket_sets)) == sum(map(len, bucket_sets)) == 2 * 3 * 8 * 10


@pytest.mark.parametrize(
    ("block_vectors", "settings"), [(512, SMALL_BATCH_CONF), (16, NO_BROADCAST_CONF)]
)
def test_neighbor_counts_and_components_match_brute_force(
    spark, block_vectors, settings
):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(300, 64)))
    cluster = make_vectors_at_cosine(base[[0] * 150], 0.973, rng)
    near_threshold = make_vectors_at_cosine(
        base[1:101], rng.uniform(0.94, 0.96, (100, 1)), rng
    )
    long_tail_cluster = make_vectors_at_cosine(
        base[[200] * 200], 1 - rng.exponential(0.01, (200, 1)), rng
    )
    duplicates = [*cluster[[0] * 40], *long_tail_cluster[:9], 3 * base[-1]]
    vectors = rng.permutation(
        [*base, *cluster, *near_threshold, *long_tail_cluster, *duplicates]
    )
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency)
    )

    df = create_local_df(spark, list(enumerate(vectors)), SCHEMA)
    with spark_settings(spark, settings):
        result_df = find_similar_embeddings(
            df, recall=1 - 1e-7, block_vectors=block_vectors
        )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    assert sorted(result_df.collect()) == expected


def test_counts_large_near_duplicate_cluster_without_materializing_pairs(spark):
    rng, size = np.random.default_rng(3), 20_000
    vectors = make_vectors_at_cosine(l2_normalize(np.ones((size, 64))), 0.995, rng)
    df = spark.createDataFrame(
        pa.table({"vec_id": range(size), "embedding": list(vectors)})
    )
    counts_df = find_similar_embeddings(df).groupBy("n_links", "component_id").count()
    assert counts_df.collect() == [(size - 1, 0, size)]


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1e200, 1e190],
        [1.0, 0.0, 0.0],
        [1.0] * 5_000,
        [2.0] * 5_000,
    ]
    rows = [
        *enumerate(valid_vectors),
        (0, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    singletons = [(vec_id, 0, vec_id) for vec_id in range(10, 22)]
    actual = sorted(row[:3] for row in find_similar_embeddings(df).collect())
    assert actual == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
        (3, 1, 3),
        (4, 1, 3),
        *singletons,
    ]
    assert find_similar_embeddings(df.limit(0)).collect() == []
