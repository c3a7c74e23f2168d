import hashlib

import numpy as np
import pytest

from methyloom.llm import clusters
from tests.conftest import data_root


def brute(rows, k, rounds, seed=1):
    """Clusters by comparing every vector with every centroid."""
    lots = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in rows)
    centroids = np.array([v for _, v in lots[:k]])
    x = np.array([v for _, v in rows])
    for last in [False] * rounds + [True]:
        distance = ((x[:, None] - centroids[None]) ** 2).sum(2)
        at = distance.argmin(1)
        if not last:
            centroids = np.array([x[at == c].sum(0) // (at == c).sum() if (at == c).any() else m for c, m in enumerate(centroids)])
    return centroids, sorted(zip([i for i, _ in rows], at.tolist(), distance.min(1).tolist()))


def test_equals_comparing_every_pair(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-4, 5, 3).tolist()) for i in range(500)]  # few values, so many ties and equal centroids
    rows += rows[:40] + [(600, [90, -70, 0])]
    odd = [(None, [1, 1, 1]), (601, None), (602, [1, None, 1])]
    members, found = clusters.cluster(spark.createDataFrame(rows + odd, "id long, vector array<long>").repartition(5), 12, 3)
    centroids, want = brute(rows, 12, 3)
    assert sorted(tuple(r) for r in members.collect()) == want
    found = {r.cluster: r for r in found.collect()}
    assert [found[c].centroid for c in range(12)] == centroids.tolist()
    assert sum(r["size"] for r in found.values()) == len(rows) and sum(r.inertia for r in found.values()) == sum(d for *_, d in want)


def test_search_skips_far_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (200, 4))
    x = centroids[rng.integers(0, 200, 300)] + rng.integers(-5, 6, (300, 4))
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            seen.append(np.size(at))
            return np.asarray(super().__getitem__(at))

    start = ((x[:, None] - centroids[None]) ** 2).sum(2).argmin(1)
    at, best = clusters.nearest(x.view(Counted), centroids, start)
    assert (at == start).all() and (best == ((x - centroids[at]) ** 2).sum(1)).all()
    assert sum(seen) < 0.02 * x.shape[0] * len(centroids)


@pytest.mark.parametrize("rows", [[], [(1, [3, 4])]])
def test_few_rows(spark, rows):
    members, found = clusters.cluster(spark.createDataFrame(rows, "id long, vector array<long>"))
    assert [tuple(r) for r in members.collect()] == [(i, 0, 0) for i, _ in rows] and found.count() == len(rows)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_all_embeddings(spark, sf):
    table = spark.read.parquet(data_root(sf) + "/embeddings.parquet").collect()
    rows = [(r.vec_id, [int(np.floor(v * 64)) for v in map(float, r.embedding)]) for r in table
            if r.embedding and len(r.embedding) == 64 and all(v is not None and np.isfinite(v) for v in r.embedding)]
    centroids, want = brute(rows, 16, 3)
    got = clusters.clustered_embeddings(spark, data_root(sf)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    total = {c: sum(d for _, at, d in want if at == c) for c in range(16)}
    for r in got:
        name = hashlib.sha256(",".join(map(str, centroids[r.cluster].tolist())).encode()).hexdigest()
        assert (r.cluster_inertia, r.inertia, r.centroid_sha256) == (total[r.cluster], sum(total.values()), name)
