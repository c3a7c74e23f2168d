import numpy as np
import pandas as pd
import pytest

from methyloom.operators import cellmix as X
from methyloom.operators.deconvolve import reference_free
from methyloom.plans import cell_jobs as J
from methyloom.session import scratch_path
from tests.conftest import data_root


def projected_gradient(g, c, steps=20000):
    """Slow reference: projected gradient onto {w >= 0, sum w <= 1}."""
    w = np.zeros(len(c))
    lr = 0.5 / np.linalg.norm(g, 2)
    for _ in range(steps):
        w = w - lr * 2 * (g @ w - c)
        w = np.clip(w, 0, None)
        if w.sum() > 1:
            # Euclidean projection onto the simplex.
            u = np.sort(w)[::-1]
            css = np.cumsum(u)
            rho = np.nonzero(u * np.arange(1, len(u) + 1) > (css - 1))[0][-1]
            theta = (css[rho] - 1) / (rho + 1.0)
            w = np.clip(w - theta, 0, None)
    return w


def test_cell_counts_recover_planted_mix(spark):
    rng = np.random.default_rng(4)
    types = ["B", "Mono", "NK", "T"]
    probes = [f"cg{i:05d}" for i in range(60)]
    prof = rng.uniform(0, 1, (60, 4))
    truth = {f"s{i}": rng.dirichlet(np.ones(4)) * 0.95 for i in range(8)}
    refs = [("p", t, p, float(prof[j, ti])) for j, p in enumerate(probes) for ti, t in enumerate(types)]
    refs.append(("p", "B", "cg99999", None))  # a marker missing one type is not a marker
    cells = [(s, p, float(prof[j] @ w)) for s, w in truth.items() for j, p in enumerate(probes)]
    cells.append(("lonely", "cg00000", 0.4))   # observes fewer markers than types
    cr = spark.createDataFrame(refs, "panel string, cell_type string, probe_id string, beta double")
    cdf = spark.createDataFrame(cells, "sample_id string, probe_id string, beta double")
    profiles = X.panel_profiles(cr, "p")
    assert profiles.count() == 60
    got = X.estimate_cell_counts(cdf, cdf.select("sample_id").distinct(), profiles, 4).toPandas()
    for r in got.itertuples():
        if r.sample_id == "lonely":
            assert pd.isna(r.proportion) and r.n_markers == 1
        else:
            assert abs(r.proportion - truth[r.sample_id][types.index(r.cell_type)]) < 1e-6
            assert r.n_markers == 60


def test_box_summary_matches_pandas(spark):
    rng = np.random.default_rng(1)
    vals = list(rng.normal(0.3, 0.05, 30)) + [0.95, -0.5]
    df = spark.createDataFrame([(f"s{i}", "T", float(v)) for i, v in enumerate(vals)] + [("x", "T", None)],
                               "sample_id string, cell_type string, proportion double")
    r = X.box_summary(df).collect()[0]
    s = pd.Series(vals)
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert r.n == 32 and abs(r.median - s.median()) < 1e-12
    assert abs(r.whisker_low - s[s >= lo].min()) < 1e-12 and abs(r.whisker_high - s[s <= hi].max()) < 1e-12
    assert r.n_outliers == int(((s < lo) | (s > hi)).sum())


def test_reference_free_recovers_low_rank(spark):
    rng = np.random.default_rng(9)
    k, n, p = 3, 30, 80
    mu = rng.uniform(0, 1, (p, k))
    om = rng.dirichlet(np.ones(k), n)
    y = mu @ om.T
    rows = [(f"s{j:02d}", f"p{i:03d}", float(y[i, j])) for i in range(p) for j in range(n)]
    cells = spark.createDataFrame(rows, "sample_id string, probe_id string, beta double")
    props, profiles = reference_free(cells, k, 10, scratch_path(spark, "rf-test"))
    w = props.toPandas().pivot(index="sample_id", columns="component", values="proportion").sort_index()
    m = profiles.toPandas().pivot(index="probe_id", columns="component", values="beta").sort_index()
    assert (w.values >= -1e-12).all() and (w.values.sum(axis=1) <= 1 + 1e-9).all()
    assert (m.values >= 0).all() and (m.values <= 1).all()
    resid = np.abs(m.values @ w.values.T - y).mean()
    baseline = np.abs(y - y.mean(axis=1, keepdims=True)).mean()
    assert resid < 0.5 * baseline


@pytest.mark.parametrize("job", [J.cell_type_summary, J.cell_mix_by_disease, J.row_normalize])
def test_summary_jobs_run(spark, job):
    df = job(spark, data_root("odd"))
    assert df.count() > 0
