"""Clustering against a direct computation with Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from saleslake.llm import clustering, queries

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def direct(rows, k, rounds, width):
    """(id, cluster, distance) of every usable row, and the centroids."""
    points = []
    for vec_id, x, *_ in rows:
        if x is not None and len(x) == width and all(v is not None and math.isfinite(v) for v in x):
            points.append((vec_id, [math.floor(1024 * float(np.float32(v))) for v in x]))
    key = lambda p: (p[0] is None, hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1])
    centroids = [p for _, p in sorted(points, key=key)[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p: min((far(p, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(p)[1] for _, p in points]
        for i in range(len(centroids)):
            some = [p for (_, p), c in zip(points, own) if c == i]
            if some:
                centroids[i] = [sum(column) // len(some) for column in zip(*some)]
    return sorted((str(i), nearest(p)[1], nearest(p)[0]) for i, p in points), centroids


def test_clusters_match_direct_computation(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(6, 5))
    rows = [(i, (middles[i % 6] + rng.normal(size=5) / 3).tolist(), "x") for i in range(300)]
    rows += [(i, [round(v) / 4 for v in x], "ties") for i, x, _ in rows[:60]]  # repeated ids
    rows += [(7, rows[7][1], "again"), (None, rows[0][1], None), (900, None, None), (901, [1.0] * 4, None), (902, [1.0, None, 0.0, 0.0, 0.0], None)]
    rows += [(903, [float("nan")] * 5, None), (904, [float("inf")] + [0.0] * 4, None), (905, [0.0] * 5, None), (906, [-0.0001] * 5, None)]
    got, centroids = clustering.cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), k=8, rounds=4, width=5)
    expected, means = direct(rows, 8, 4, 5)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in got.collect()) == expected
    assert centroids.tolist() == means


def test_search_is_exact_and_saves_comparisons():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-40, 40, (60, 2))
    points = rng.integers(-40, 40, (3000, 2))  # a small grid has many ties
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    cluster, distance, computed = clustering.Orchard(centroids).nearest(points)
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()
    assert computed < distances.size / 2


def test_few_equal_or_no_vectors(spark):
    same, centroids = clustering.cluster(spark.createDataFrame([(1, [0.5, 0.5], None)] * 3, SCHEMA), width=2)
    assert [tuple(r) for r in same.collect()] == [(1, 0, 0)] * 3 and centroids.tolist() == [[512, 512]] * 3
    none, centroids = clustering.cluster(spark.createDataFrame([(1, None, None)], SCHEMA))
    assert none.count() == 0 and len(centroids) == 0


def test_query_adds_up_distances(spark, small_dir, tmp_path):
    rows = queries.vector_clusters(spark, small_dir).collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for r in rows:
        assert r.cluster_inertia == sum(x.distance for x in rows if x.cluster == r.cluster)
    table = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    expected, means = direct(table, 8, 10, 64)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in rows) == expected
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in means]
    assert all(r.centroid_sha256 == digests[r.cluster] for r in rows)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_clusters(spark, str(tmp_path)).count() == 0
