import hashlib
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tagstream.llm.clustering import assign_clusters, fit_centroids
from tagstream.llm.vantage_tree import VantageTree


def nearest_by_force(points, queries):
    squared = ((queries[:, None, :] - points[None]) ** 2).sum(axis=2)
    return squared.argmin(axis=1), squared.min(axis=1)


@given(st.integers(1, 60), st.integers(1, 6), st.integers(1, 2000), st.integers(0, 2**32 - 1))
@settings(max_examples=150, deadline=None)
def test_tree_finds_the_first_of_the_nearest(number, size, spread, seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(-spread, spread + 1, (number, size))
    queries = np.concatenate([rng.integers(-spread, spread + 1, (80, size)), points])
    for got, want in zip(VantageTree(points).nearest(queries), nearest_by_force(points, queries)):
        assert (got == want).all()


def test_tree_skips_far_points(monkeypatch):
    rng = np.random.default_rng(1)
    points, queries = rng.integers(0, 10**6, (2000, 2)), rng.integers(0, 10**6, (50, 2))
    seen = []
    einsum = np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, a, b: seen.append(len(a)) or einsum(how, a, b))
    VantageTree(points).nearest(queries)
    assert sum(seen) < 50 * 2000 / 10


def clusters_by_force(rows, clusters, rounds):
    """Plain version: (vec_id, cluster, distance) rows and the centroids."""
    usable = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([[math.floor(1024 * x) for x in v] for _, v in usable]).reshape(-1, 64)
    order = sorted(range(len(usable)), key=lambda i: (hashlib.sha256(f"3:{usable[i][0]}".encode()).hexdigest(), usable[i][1]))
    centroids = points[order[:clusters]]
    for _ in range(rounds):
        own, _ = nearest_by_force(centroids, points)
        centroids = np.array([points[own == c].sum(0) // (own == c).sum() if (own == c).any() else m for c, m in enumerate(centroids)])
    own, squared = nearest_by_force(centroids, points)
    return [(i, int(c), int(d)) for (i, _), c, d in zip(usable, own, squared)], centroids


def test_clusters_equal_the_plain_version(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(5, 64))
    vectors = [(i, (centres[i % 5] + 0.5 * rng.normal(size=64)).tolist()) for i in range(600)]
    common = vectors[0][1]
    odd = [None, [], [1.0] * 63, [*common[:63], None], [*common[:63], math.nan], [*common[:63], -math.inf]]
    rows = vectors + [(1000 + i, common) for i in range(300)] + [(7, common), (7, vectors[8][1])] + [(2000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, cluster string").repartition(7)
    for rounds in (0, 3, 10):
        want, centroids = clusters_by_force(rows, 8, rounds)
        fitted = fit_centroids(df, rounds=rounds)
        assert (fitted == centroids).all()
        got = assign_clusters(df, fitted).collect()
        assert sorted((r[0], r[1], r[2]) for r in got) == sorted(want)
        for r in got:
            assert r["inertia"] == sum(d for _, _, d in want)
            assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
            assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]].tolist())).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64), (3, None)], "vec_id bigint, embedding array<float>")
    assert [(r[0], r[1], r[2]) for r in assign_clusters(df, fit_centroids(df)).orderBy("vec_id").collect()] == [(1, 0, 0), (2, 0, 0)]
    assert assign_clusters(df.limit(0), fit_centroids(df.limit(0))).collect() == []
