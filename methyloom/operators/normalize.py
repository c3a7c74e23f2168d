"""Per-array normalisation of scanner intensities.

* ``noob``: normal-exponential background correction with parameters from
  the out-of-band signal of type I probes (the intensity a type I probe
  shows in the colour it is not designed for), then dye balancing on the
  normalisation controls.  Parameters are grouped aggregates per array and
  channel; the correction is a native expression.
* ``mixture_background``: the signal is a mixture of exponentials fitted by
  EM and the background a normal truncated at its mode, fitted on the
  out-of-band signal; the EM runs in NumPy inside one task per array and
  channel (bounded by the array design).
* ``dye_balance``: red and green scaled to the mean of their normalisation
  control levels.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from methyloom.functions.stats import normal_upper_tail

NOOB_OFFSET = 15.0


def _type1_addresses(manifest: DataFrame) -> DataFrame:
    m = manifest.where((F.col("kind") != "control") & (F.col("design") == "I"))
    return (m.select("platform", "channel", F.explode(F.array("address_a", "address_b")).alias("address"))
            .where(F.col("address").isNotNull()).distinct())


def channel_values(intens: DataFrame, platforms: DataFrame, manifest: DataFrame) -> DataFrame:
    """(sample_id, channel, value, band): every intensity that belongs to a
    measured probe, tagged `in` (the probe's own channel; both for type II)
    or `oob` (the other channel of a type I probe)."""
    t1 = _type1_addresses(manifest)
    t2 = (manifest.where((F.col("kind") != "control") & (F.col("design") == "II"))
          .select("platform", F.col("address_a").alias("address")).distinct())
    base = intens.join(platforms.select("sample_id", "platform"), "sample_id")
    one = base.join(t1, ["platform", "address"]).select(
        "sample_id", F.explode(F.array(
            F.struct(F.lit("Red").alias("ch"), F.col("red").cast("double").alias("v"),
                     F.when(F.col("channel") == "Red", "in").otherwise("oob").alias("band")),
            F.struct(F.lit("Grn").alias("ch"), F.col("green").cast("double").alias("v"),
                     F.when(F.col("channel") == "Grn", "in").otherwise("oob").alias("band")))).alias("_x"))
    two = base.join(t2, ["platform", "address"]).select(
        "sample_id", F.explode(F.array(
            F.struct(F.lit("Red").alias("ch"), F.col("red").cast("double").alias("v"), F.lit("in").alias("band")),
            F.struct(F.lit("Grn").alias("ch"), F.col("green").cast("double").alias("v"),
                     F.lit("in").alias("band")))).alias("_x"))
    return one.unionByName(two).select("sample_id", F.col("_x.ch").alias("channel"), F.col("_x.v").alias("value"),
                                       F.col("_x.band").alias("band"))


def noob_parameters(values: DataFrame) -> DataFrame:
    """(sample_id, channel, mu, sigma, alpha): background mean and SD from
    the out-of-band median and scaled median absolute deviation; signal mean
    above background from the in-band mean."""
    oob = values.where(F.col("band") == "oob")
    med = oob.groupBy("sample_id", "channel").agg(F.percentile("value", 0.5).alias("mu"))
    mad = oob.join(med, ["sample_id", "channel"]).groupBy("sample_id", "channel").agg(
        (F.lit(1.4826) * F.percentile(F.abs(F.col("value") - F.col("mu")), 0.5)).alias("sigma"))
    inband = values.where(F.col("band") == "in").groupBy("sample_id", "channel").agg(F.avg("value").alias("_m"))
    return (med.join(mad, ["sample_id", "channel"]).join(inband, ["sample_id", "channel"])
            .select("sample_id", "channel", "mu", F.greatest(F.col("sigma"), F.lit(1.0)).alias("sigma"),
                    F.greatest(F.col("_m") - F.col("mu"), F.lit(10.0)).alias("alpha")))


def normexp_signal(x: Column, mu: Column, sigma: Column, alpha: Column) -> Column:
    """E[S | X = x] for X = B + S, B ~ N(mu, sigma²), S ~ Exp(mean alpha):
    m + σ·φ(m/σ)/Φ(m/σ) with m = x − mu − σ²/alpha, using the asymptote
    −σ²/m far in the lower tail."""
    m = x - mu - sigma * sigma / alpha
    t = m / sigma
    phi = F.exp(-t * t / 2) / F.lit(math.sqrt(2 * math.pi))
    cdf = normal_upper_tail(-t)
    exact = m + sigma * phi / cdf
    return F.when(t > -30, exact).otherwise(-sigma * sigma / m)


def noob(intens: DataFrame, platforms: DataFrame, manifest: DataFrame, offset: float = NOOB_OFFSET) -> DataFrame:
    """Background-corrected intensities (same shape as ``intens``, doubles)."""
    params = noob_parameters(channel_values(intens, platforms, manifest))
    red = params.where(F.col("channel") == "Red").select(
        "sample_id", F.col("mu").alias("mr"), F.col("sigma").alias("sr"), F.col("alpha").alias("ar"))
    grn = params.where(F.col("channel") == "Grn").select(
        "sample_id", F.col("mu").alias("mg"), F.col("sigma").alias("sg"), F.col("alpha").alias("ag"))
    j = intens.join(red, "sample_id").join(grn, "sample_id")
    return j.select(
        "sample_id", "cohort", "address",
        (normexp_signal(F.col("red").cast("double"), F.col("mr"), F.col("sr"), F.col("ar")) + F.lit(offset)).alias("red"),
        (normexp_signal(F.col("green").cast("double"), F.col("mg"), F.col("sg"), F.col("ag")) + F.lit(offset)).alias("green"),
        "n_beads")


def dye_balance(intens: DataFrame, platforms: DataFrame, manifest: DataFrame) -> DataFrame:
    """Scale red by ref / (mean red of NORM_A, NORM_T) and green by
    ref / (mean green of NORM_C, NORM_G), ref being the mean of the two."""
    ctl = (manifest.where(F.col("kind") == "control")
           .select("platform", F.col("address_a").alias("address"), "control_type").distinct())
    j = intens.join(platforms.select("sample_id", "platform"), "sample_id").join(ctl, ["platform", "address"])
    t = F.col("control_type")
    f = j.groupBy("sample_id").agg(
        F.avg(F.when(t.isin("NORM_A", "NORM_T"), F.col("red"))).alias("_r"),
        F.avg(F.when(t.isin("NORM_C", "NORM_G"), F.col("green"))).alias("_g"))
    f = f.select("sample_id", F.try_divide((F.col("_r") + F.col("_g")) / 2, F.col("_r")).alias("_fr"),
                 F.try_divide((F.col("_r") + F.col("_g")) / 2, F.col("_g")).alias("_fg"))
    return intens.join(f, "sample_id", "left").select(
        "sample_id", "cohort", "address",
        (F.col("red") * F.coalesce(F.col("_fr"), F.lit(1.0))).alias("red"),
        (F.col("green") * F.coalesce(F.col("_fg"), F.lit(1.0))).alias("green"), "n_beads")


def _log_norm_cdf(t: np.ndarray) -> np.ndarray:
    erfc = np.frompyfunc(math.erfc, 1, 1)
    p = np.asarray(erfc(-t / math.sqrt(2.0)), dtype=float) * 0.5
    out = np.log(np.maximum(p, 1e-300))
    far = t < -30
    out[far] = -0.5 * t[far] ** 2 - np.log(-t[far]) - 0.5 * math.log(2 * math.pi)
    return out


def fit_exponential_mixture(s: np.ndarray, k: int = 3, iters: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """(weights, means) of a k-component exponential mixture on s > 0."""
    s = s[s > 0]
    if len(s) < k * 5:
        return np.array([1.0]), np.array([max(float(np.mean(s)) if len(s) else 1.0, 1.0)])
    means = np.quantile(s, np.linspace(0.2, 0.9, k))
    w = np.full(k, 1.0 / k)
    for _ in range(iters):
        logp = np.log(w)[None, :] - np.log(means)[None, :] - s[:, None] / means[None, :]
        logp -= logp.max(axis=1, keepdims=True)
        r = np.exp(logp)
        r /= r.sum(axis=1, keepdims=True)
        nk = r.sum(axis=0) + 1e-12
        w = nk / len(s)
        means = np.maximum((r * s[:, None]).sum(axis=0) / nk, 1.0)
    return w, means


def mixture_correct(x: np.ndarray, oob: np.ndarray, inband: np.ndarray) -> np.ndarray:
    """E[S | X] under a truncated-normal background (mode and lower-side
    spread of the out-of-band values) and an exponential-mixture signal."""
    if len(oob) == 0:
        return x.astype(float)
    mu = float(np.median(oob))
    low = oob[oob <= mu] - mu
    sigma = max(float(np.sqrt(np.mean(low ** 2))) if len(low) else 1.0, 1.0)
    w, means = fit_exponential_mixture(inband - mu)
    x = x.astype(float)
    logs, conds = [], []
    for wk, ak in zip(w, means):
        m = x - mu - sigma * sigma / ak
        t = m / sigma
        log_f = np.log(wk) - np.log(ak) - (x - mu) / ak + sigma * sigma / (2 * ak * ak) + _log_norm_cdf(t)
        logphi = -0.5 * t * t - 0.5 * math.log(2 * math.pi)
        ratio = np.exp(logphi - _log_norm_cdf(t))
        cond = np.where(t > -30, m + sigma * ratio, -sigma * sigma / np.minimum(m, -1e-12))
        logs.append(log_f)
        conds.append(cond)
    logs = np.vstack(logs)
    post = np.exp(logs - logs.max(axis=0, keepdims=True))
    post /= post.sum(axis=0, keepdims=True)
    return np.maximum((post * np.vstack(conds)).sum(axis=0), 1e-6)


MIXTURE_SCHEMA = T.StructType([
    T.StructField("sample_id", T.StringType()), T.StructField("address", T.LongType()),
    T.StructField("channel", T.StringType()), T.StructField("value", T.DoubleType())])


def mixture_background(intens: DataFrame, platforms: DataFrame, manifest: DataFrame) -> DataFrame:
    """Background-corrected intensities by the mixture model, one NumPy fit
    per array and channel."""
    t1 = _type1_addresses(manifest)
    tagged = intens.join(platforms.select("sample_id", "platform"), "sample_id").join(
        t1.withColumnRenamed("channel", "_pc"), ["platform", "address"], "left")
    long = tagged.select("sample_id", "address", F.explode(F.array(
        F.struct(F.lit("Red").alias("channel"), F.col("red").cast("double").alias("value"),
                 (F.col("_pc") == "Grn").alias("oob"), (F.col("_pc") == "Red").alias("inb")),
        F.struct(F.lit("Grn").alias("channel"), F.col("green").cast("double").alias("value"),
                 (F.col("_pc") == "Red").alias("oob"), (F.col("_pc") == "Grn").alias("inb")))).alias("_v")).select(
        "sample_id", "address", "_v.channel", "_v.value",
        F.coalesce(F.col("_v.oob"), F.lit(False)).alias("oob"), F.coalesce(F.col("_v.inb"), F.lit(True)).alias("inb"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf["value"].to_numpy(dtype=float)
        corrected = mixture_correct(x, x[pdf["oob"].to_numpy()], x[pdf["inb"].to_numpy() & ~pdf["oob"].to_numpy()])
        return pd.DataFrame({"sample_id": pdf["sample_id"], "address": pdf["address"],
                             "channel": pdf["channel"], "value": corrected})

    corr = long.groupBy("sample_id", "channel").applyInPandas(fit, MIXTURE_SCHEMA)
    wide = corr.groupBy("sample_id", "address").agg(
        F.max(F.when(F.col("channel") == "Red", F.col("value"))).alias("red"),
        F.max(F.when(F.col("channel") == "Grn", F.col("value"))).alias("green"))
    return intens.select("sample_id", "cohort", "address", "n_beads").join(wide, ["sample_id", "address"]).select(
        "sample_id", "cohort", "address", "red", "green", "n_beads")
