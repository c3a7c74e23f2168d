import math

import numpy as np
import pandas as pd
import pytest
from methyloom.operators import selection as S
from methyloom.plans import feature_jobs as J
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(J.impute_by_group, J.IMPUTE_BY_GROUP_SQL),
                                     (J.similarity_to_distance, J.SIMILARITY_TO_DISTANCE_SQL)],
                         ids=["impute_by_group", "similarity_to_distance"])
def test_job_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same(job(spark, root), sql, root)


def brute_knn_fill(x: np.ndarray, k: int) -> np.ndarray:
    """Reference KNN fill by samples over a dense matrix with NaN gaps."""
    n, _ = x.shape
    obs = ~np.isnan(x)
    out = x.copy()
    for s in range(n):
        for p in np.where(~obs[s])[0]:
            cands = []
            for d in range(n):
                if d == s or not obs[d, p]:
                    continue
                both = obs[s] & obs[d]
                if not both.any():
                    continue
                cands.append((np.mean((x[s, both] - x[d, both]) ** 2), d))
            cands.sort()
            top = cands[:k]
            if not top:
                continue
            zero = [x[d, p] for dist, d in top if dist == 0]
            if zero:
                v = np.mean(zero)
            else:
                v = sum(x[d, p] / dist for dist, d in top) / sum(1 / dist for dist, d in top)
            out[s, p] = min(max(v, 0.0), 1.0)
    return out


def small_grid(seed=3, n=23, p=17):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, (n, p))
    x[rng.uniform(size=x.shape) < 0.15] = np.nan
    x[4, :] = np.nan          # a sample with nothing observed
    x[:, 5] = np.nan          # a probe nobody observes
    x[7] = x[8]               # an exact twin: zero distance
    return x


def to_long(x):
    rows = []
    for i in range(x.shape[0]):
        for j in range(x.shape[1]):
            v = x[i, j]
            rows.append((f"s{i:03d}", f"p{j:03d}", None if np.isnan(v) else float(v)))
    return rows


def brute_knn(x, k, metric):
    n = x.shape[0]
    out = {}
    for a in range(n):
        ds = []
        for b in range(n):
            if a == b:
                continue
            u, v = x[a], x[b]
            if metric == "euclidean":
                d = float(np.sqrt(((u - v) ** 2).sum()))
            elif metric == "cosine":
                d = 1 - u @ v / np.sqrt((u @ u) * (v @ v))
            else:
                uc, vc = u - u.mean(), v - v.mean()
                d = 1 - uc @ vc / np.sqrt((uc @ uc) * (vc @ vc))
            ds.append((d, f"s{b:03d}"))
        ds.sort()
        out[f"s{a:03d}"] = ds[:k]
    return out


def test_feature_vectors_order(spark):
    df = spark.createDataFrame([("a", "p1", 0.1, 2), ("a", "p2", 0.2, 1), ("b", "p2", 0.5, 1)],
                               "sample_id string, probe_id string, beta double, rank long")
    got = {r.sample_id: r.features for r in S.feature_vectors(df).collect()}
    assert got["a"] == [0.2, 0.1]
    assert got["b"] == [0.5, None]


def joins_on_probes(df) -> list[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Join" in line and "probe_id" in line]
