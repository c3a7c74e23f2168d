"""Type II adjustment by beta-mixture quantile normalisation.

Per array, the betas of type I probes and of type II probes are each fitted
with a three-state (unmethylated, hemimethylated, methylated) beta mixture
by EM with moment-matched M steps.  Type II probes assigned to the
unmethylated or methylated state are mapped through their state's fitted
CDF onto the type I state's inverse CDF; hemimethylated ones are rescaled
linearly into the gap the two mapped states leave.  Type I probes are not
changed.  One task handles one array (bounded by the array design).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from methyloom.functions.special import beta_pdf, betainc, betaincinv

FLOOR = 1e-6
GRID = 2001


def _moments(x: np.ndarray, w: np.ndarray) -> tuple[float, float]:
    sw = w.sum()
    if sw <= 1e-9:
        return 1.0, 1.0
    m = float((w * x).sum() / sw)
    v = float((w * (x - m) ** 2).sum() / sw)
    m = min(max(m, 1e-3), 1 - 1e-3)
    v = min(max(v, 1e-6), m * (1 - m) * 0.99)
    common = m * (1 - m) / v - 1
    return m * common, (1 - m) * common


def fit_beta_mixture(x: np.ndarray, iters: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(weights, a, b) of a three-state beta mixture, states ordered U, H, M."""
    x = np.clip(x, FLOOR, 1 - FLOOR)
    resp = np.stack([x < 0.25, (x >= 0.25) & (x <= 0.75), x > 0.75], axis=1).astype(float) + 1e-3
    resp /= resp.sum(axis=1, keepdims=True)
    a, b = np.ones(3), np.ones(3)
    for _ in range(iters):
        w = resp.mean(axis=0)
        for k in range(3):
            a[k], b[k] = _moments(x, resp[:, k])
        dens = np.stack([w[k] * beta_pdf(x, a[k], b[k]) for k in range(3)], axis=1) + 1e-300
        resp = dens / dens.sum(axis=1, keepdims=True)
    order = np.argsort(a / (a + b))
    return w[order], a[order], b[order]


def _state(x: np.ndarray, w, a, b) -> np.ndarray:
    dens = np.stack([w[k] * beta_pdf(x, a[k], b[k]) for k in range(3)], axis=1)
    return dens.argmax(axis=1)


def _map(x: np.ndarray, a2, b2, a1, b1) -> np.ndarray:
    """Quantile map from Beta(a2, b2) to Beta(a1, b1) through interpolation
    grids (exact CDF on the grid, monotone bisection for the inverse)."""
    grid = np.linspace(0, 1, GRID)
    cdf2 = betainc(a2, b2, grid)
    p = np.interp(x, grid, cdf2)
    pgrid = np.linspace(0, 1, GRID)
    inv1 = betaincinv(a1, b1, pgrid)
    return np.interp(p, pgrid, inv1)


def adjust_array(beta: np.ndarray, design: np.ndarray) -> tuple[np.ndarray, str]:
    """Adjusted betas of one array and a status (`ok`, or why it was left)."""
    x = np.clip(beta.astype(float), FLOOR, 1 - FLOOR)
    t1, t2 = design == "I", design == "II"
    if t1.sum() < 30 or t2.sum() < 30:
        return np.where(beta <= 0, FLOOR, beta), "too few probes"
    w1, a1, b1 = fit_beta_mixture(x[t1])
    w2, a2, b2 = fit_beta_mixture(x[t2])
    out = x.copy()
    x2 = x[t2]
    st = _state(x2, w2, a2, b2)
    new = x2.copy()
    for k in (0, 2):
        sel = st == k
        if sel.any():
            new[sel] = _map(x2[sel], a2[k], b2[k], a1[k], b1[k])
    h = st == 1
    if h.any():
        top_u = new[st == 0].max() if (st == 0).any() else 0.0
        bot_m = new[st == 2].min() if (st == 2).any() else 1.0
        lo, hi = x2[h].min(), x2[h].max()
        span = hi - lo if hi > lo else 1.0
        new[h] = top_u + (x2[h] - lo) / span * max(bot_m - top_u, 0.0)
    out[t2] = np.clip(new, FLOOR, 1 - FLOOR)
    out[t1] = np.where(beta[t1] <= 0, FLOOR, beta[t1])
    return out, "ok"


BMIQ_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()), T.StructField("probe_id", T.StringType()),
    T.StructField("beta", T.DoubleType()), T.StructField("status", T.StringType())])


def normalize_bmiq(cells: DataFrame, designs: DataFrame) -> DataFrame:
    """(sample_id, probe_id, beta, status) with type II betas mapped onto the
    array's type I distribution; missing betas stay NULL and probes without
    a known design are left as they are."""
    obs = cells.where(F.col("beta").isNotNull()).join(designs, "probe_id", "left")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        beta = pdf["beta"].to_numpy(dtype=float)
        design = pdf["design"].fillna("").to_numpy()
        adj, status = adjust_array(beta, design)
        return pd.DataFrame({"sample_id": pdf["sample_id"], "probe_id": pdf["probe_id"], "beta": adj,
                             "status": status})

    adjusted = obs.groupBy("sample_id").applyInPandas(run, BMIQ_SCHEMA)
    missing = cells.where(F.col("beta").isNull()).select("sample_id", "probe_id", "beta",
                                                         F.lit("missing").alias("status"))
    return adjusted.unionByName(missing)
