"""Clusters against a plain reading of the rounds, and the bounds that rule centroids out."""

import hashlib
import os

import numpy as np
import pytest

from tallyho.llm import clusters

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def by_hand(rows, k, rounds):
    """Every vector compared with every centroid, in Python integers."""
    rows = [(i, [int(np.floor(256 * c)) for c in v]) for i, v in rows]
    order = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min((away(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        joined = [near(v)[1] for _, v in rows]
        for j in range(len(centroids)):
            if own := [v for (_, v), a in zip(rows, joined) if a == j]:
                centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    return sorted(((i, near(v)[1], near(v)[0]) for i, v in rows), key=str), centroids


def test_clusters_equal_full_comparison_with_ties_repeats_and_odd_rows(spark):
    draw = np.random.default_rng(5)
    grid = [(i, [float(c) / 4 for c in draw.integers(-2, 3, 4)]) for i in range(300)]  # many equal distances
    rows = grid + [grid[7], (None, [0.0, 1.0, 0.0, 1.0]), (900, [0.5] * 4)] * 2
    odd = [(901, None), (902, [1.0, None, 0.0, 0.0]), (903, [1.0, float("nan"), 0.0, 0.0]), (904, [1.0, float("inf"), 0.0, 0.0]),
           (905, [1.0] * 3), (906, []), (907, [1e300] * 4)]
    members, centroids = clusters.cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA), k=9, rounds=3, size=4)
    expected, moved = by_hand(rows, 9, 3)
    assert sorted((tuple(r) for r in members.collect()), key=str) == expected
    assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == moved
    assert {r["cluster"]: r["inertia"] for r in centroids.where("n > 0").collect()} == {
        j: sum(d for _, c, d in expected if c == j) for j in {c for _, c, _ in expected}}


def test_fewer_vectors_than_clusters_and_none(spark):
    few = spark.createDataFrame([(1, [0.0, 1.0], ""), (2, [0.0, 1.0], ""), (3, [1.0, 1.0], "")], SCHEMA)
    members, centroids = clusters.cluster_vectors(few, size=2)
    assert centroids.count() == 3 and {r["distance"] for r in members.collect()} == {0}
    members, centroids = clusters.cluster_vectors(few.where("false"), size=2)
    assert members.count() == centroids.count() == 0


def test_bounds_enclose_true_distances_and_rule_out_far_centroids():
    draw = np.random.default_rng(3)
    around = draw.normal(size=(20, 64)) * 800
    x = np.round(around[draw.integers(0, 20, 2_000)] + draw.normal(size=(2_000, 64)) * 40).astype(np.int64)
    centroids = np.round(around).astype(np.int64)
    simplex = clusters.Simplex(x[:200], 24)
    place = lambda points: simplex.apexes(clusters.squared_distances(points, simplex.pivots))
    a, b = place(x), place(centroids)
    true = clusters.squared_distances(x, centroids)
    low = ((a[:, None] - b) ** 2).sum(axis=2)
    high = low + 4 * np.outer(a[:, -1], b[:, -1])
    assert (low <= true * (1 + 1e-9) + 1).all() and (high >= true * (1 - 1e-9) - 1).all()
    cluster, distance, compared = clusters.nearest(x, a, centroids, b)
    assert (cluster == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()
    assert compared < 2 * len(x)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_every_usable_embedding_has_a_cluster(spark, data_root, table_set):
    root = os.path.join(data_root, table_set)
    usable = spark.read.parquet(f"{root}/embeddings.parquet").where("embedding is not null").count()
    found = clusters.embedding_clusters(spark, root).collect()
    assert len(found) == usable
    assert {r["inertia"] for r in found} == {sum(r["distance"] for r in found)}
