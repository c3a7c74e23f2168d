"""Functional normalisation of array signals.

1. Control summaries: per array, the mean log2 intensity of every control
   type in each channel (a few dozen numbers per array).
2. Control components: per cohort, principal components of the centred
   control summaries.
3. Quantiles: per array and signal series (methylated and unmethylated
   signal of type I red, type I green and type II probes, with X and Y
   probes apart) the signal at ``n_quantiles`` evenly spaced probabilities.
4. Model: per cohort and series, the quantiles regressed on the arrays'
   leading control components; the part they explain is removed from each
   array's quantiles.  Series of X and Y probes have a model for each sex, so
   what differs between the sexes stays.
5. Map: each signal's percent rank within its array and series is carried
   onto the array's adjusted quantiles by linear interpolation.

The number of components comes from ``qc_params`` or, when set to -1, from
cross-validated residuals of step 4 and the knee of that curve.

Steps 2 to 4 need only sums of products over arrays.  Every task adds up its own
arrays, so a cohort of any size reaches the small solves as a few rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from methyloom.functions.arrays import dot
from methyloom.functions.stats import safe_log2

N_QUANTILES = 200
MAX_COMPONENTS = 10  # most components that the residual curve looks at, unless more are requested
FOLDS = 5
DEFAULT_COMPONENTS = 2


def summed_products(rows: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """(keys, n, xx, xy, yy) per group of two array columns: the number of
    rows, Σ x·xᵀ and Σ x·yᵀ as flat arrays, and Σ y·y."""
    schema = T.StructType([rows.schema[k] for k in keys] + [
        T.StructField("n", T.LongType()), T.StructField("xx", T.ArrayType(T.DoubleType())),
        T.StructField("xy", T.ArrayType(T.DoubleType())), T.StructField("yy", T.DoubleType())])

    def frame(sums: dict) -> pd.DataFrame:
        return pd.DataFrame([(*key, n, xx.ravel(), xy.ravel(), yy) for key, (n, xx, xy, yy) in sums.items()],
                            columns=schema.names)

    def within_task(frames):
        sums: dict = {}
        for pdf in frames:
            for key, part in pdf.groupby(keys, sort=False, dropna=False):
                a, b = np.stack(part["x"].to_numpy()), np.stack(part["y"].to_numpy())
                new = (len(part), a.T @ a, a.T @ b, float((b * b).sum()))
                sums[key] = tuple(p + q for p, q in zip(sums[key], new)) if key in sums else new
        if sums:
            yield frame(sums)

    def over_tasks(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return frame({key: (pdf["n"].sum(), pdf["xx"].sum(), pdf["xy"].sum(), pdf["yy"].sum())})

    values = rows.select(*keys, F.col(x).alias("x"), F.col(y).alias("y"))
    return values.mapInPandas(within_task, schema).groupBy(*keys).applyInPandas(over_tasks, schema)


def control_summaries(intens: DataFrame, platforms: DataFrame, manifest: DataFrame) -> DataFrame:
    """(sample_id, cohort, features array): mean log2 red and green per
    control type, in type-name order (NULL where a type is absent)."""
    ctl = (manifest.where(F.col("kind") == "control")
           .select("platform", F.col("address_a").alias("address"), "control_type").distinct())
    types = ctl.select("control_type").distinct()
    j = intens.join(platforms.select("sample_id", "platform"), "sample_id").join(ctl, ["platform", "address"])
    per = j.groupBy("sample_id", "cohort", "control_type").agg(
        F.avg(safe_log2(F.col("red").cast("double"))).alias("r"), F.avg(safe_log2(F.col("green").cast("double"))).alias("g"))
    arrays = per.select("sample_id", "cohort").distinct()
    full = arrays.crossJoin(F.broadcast(types)).join(per, ["sample_id", "cohort", "control_type"], "left")
    return full.groupBy("sample_id", "cohort").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("control_type", "r", "g"))),
                              lambda s: F.array(s["r"], s["g"]))).alias("features"))


def control_components(summaries: DataFrame, k: int) -> DataFrame:
    """(sample_id, cohort, scores): scores on the cohort's k leading control
    components, or on as many as there are features.  NULL features count as the
    mean of the cohort's known ones."""
    long = summaries.select("sample_id", "cohort", F.posexplode("features").alias("i", "v"))
    means = long.groupBy("cohort", "i").agg(F.avg("v").alias("mu")).groupBy("cohort").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "mu"))), lambda s: s["mu"]).alias("mu"))
    centred = summaries.join(means, "cohort").select(
        "sample_id", "cohort", F.zip_with("features", "mu", lambda a, b: F.coalesce(a - b, F.lit(0.0))).alias("x"))

    def axes(pdf: pd.DataFrame) -> pd.DataFrame:
        size = int(round(len(pdf["xx"].iloc[0]) ** 0.5))
        vals, vecs = np.linalg.eigh(pdf["xx"].iloc[0].reshape(size, size))
        v = vecs[:, np.argsort(vals)[::-1][:k]]
        v = v * np.sign(v[np.abs(v).argmax(axis=0), range(v.shape[1])])  # the largest loading is positive
        return pd.DataFrame({"cohort": pdf["cohort"], "axes": [list(v.T)]})

    found = summed_products(centred, ["cohort"], "x", "x").groupBy("cohort").applyInPandas(
        axes, "cohort string, axes array<array<double>>")
    return centred.join(found, "cohort").select(
        "sample_id", "cohort", F.transform("axes", lambda axis: dot(axis, F.col("x"))).alias("scores"))


def signal_series(signals: DataFrame, sexes: DataFrame) -> DataFrame:
    """(sample_id, cohort, probe_id, series, sex, value): methylated and
    unmethylated signal tagged by probe class.  X and Y probes form series of their
    own, with the array's sex from ``sexes`` (sample_id, sex); other series have
    the sex ``any``."""
    on_sex = F.col("chrom").isin("chrX", "chrY")
    cls = F.concat(F.when(F.col("design") == "II", F.lit("II")).otherwise(F.concat(F.lit("I"), F.col("channel"))),
                   F.when(on_sex, F.substring("chrom", 4, 1)).otherwise(F.lit("")))
    return signals.join(sexes.select("sample_id", F.col("sex").alias("_sex")), "sample_id", "left").select(
        "sample_id", "cohort", "probe_id",
        F.when(on_sex, F.coalesce("_sex", F.lit("unknown"))).otherwise(F.lit("any")).alias("sex"),
        F.explode(F.array(F.struct(F.concat(cls, F.lit("_M")).alias("series"), F.col("meth").alias("value")),
                          F.struct(F.concat(cls, F.lit("_U")).alias("series"), F.col("unmeth").alias("value")))).alias("_s")).select(
        "sample_id", "cohort", "probe_id", F.col("_s.series").alias("series"), "sex", F.col("_s.value").alias("value")).where(
        F.col("value").isNotNull())


def quantile_table(series: DataFrame, n_q: int = N_QUANTILES) -> DataFrame:
    """(sample_id, cohort, series, sex, q): the signals at n_q evenly spaced
    probabilities, lowest first."""
    probs = [i / (n_q - 1) for i in range(n_q)]
    return series.groupBy("sample_id", "cohort", "series", "sex").agg(F.percentile("value", probs).alias("q"))


def fold_sums(quantiles: DataFrame, scores: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Sums of products of (1, scores) and the quantiles per cohort, series,
    sex and fold of arrays: all that the models below need."""
    rows = quantiles.join(scores, ["sample_id", "cohort"]).select(
        "cohort", "series", "sex", F.pmod(F.xxhash64("sample_id"), F.lit(folds)).cast("int").alias("fold"),
        F.concat(F.array(F.lit(1.0)), "scores").alias("x"), "q")
    return summed_products(rows, ["cohort", "series", "sex", "fold"], "x", "q")


def _shaped(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    size = int(round(len(pdf["xx"].iloc[0]) ** 0.5))
    return (np.stack(pdf["xx"].to_numpy()).reshape(len(pdf), size, size),
            np.stack(pdf["xy"].to_numpy()).reshape(len(pdf), size, -1))


def _solve(xx: np.ndarray, xy: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(xx, xy, rcond=1e-12)[0]


def cv_residuals(sums: DataFrame) -> DataFrame:
    """(cohort, n_pcs, residual): mean squared error of predicting held-out
    arrays' quantiles from 0, 1, ... control components, by fold, over the
    series that all arrays share.  NULL when a cohort has too few arrays."""

    def curve(pdf: pd.DataFrame) -> pd.DataFrame:
        size = int(round(len(pdf["xx"].iloc[0]) ** 0.5))
        sse, cells = np.zeros(size), np.zeros(size)
        for _, part in pdf.groupby("series"):
            xx, xy = _shaped(part)
            n = part["n"].to_numpy()
            for f in range(len(part)):
                for m in range(1, size + 1):
                    if n.sum() - n[f] <= m:
                        continue
                    w = _solve((xx.sum(0) - xx[f])[:m, :m], (xy.sum(0) - xy[f])[:m])
                    sse[m - 1] += part["yy"].iloc[f] - 2 * (w * xy[f, :m]).sum() + (w * (xx[f, :m, :m] @ w)).sum()
                    cells[m - 1] += n[f] * xy.shape[2]
        residual = np.divide(sse, cells, out=np.full(size, np.nan), where=cells > 0)
        return pd.DataFrame({"cohort": pdf["cohort"].iloc[0], "n_pcs": range(size),
                             "residual": [None if np.isnan(r) else max(r, 0.0) for r in residual]})

    return sums.where("sex = 'any'").groupBy("cohort").applyInPandas(curve, "cohort string, n_pcs int, residual double")


def adjusted_quantiles(quantiles: DataFrame, scores: DataFrame, sums: DataFrame, n_pcs: DataFrame) -> DataFrame:
    """(sample_id, series, adj): each array's quantiles minus the part that
    the first n_pcs control components of its cohort explain.  The mean over the
    arrays of a model stays as it is.  A model of n arrays uses n - 2 components
    at most; more would explain anything."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        xx, xy = (v.sum(0) for v in _shaped(pdf))
        n = int(pdf["n"].sum())
        m = max(0, min(int(pdf["n_pcs"].iloc[0]), len(xx) - 1, n - 2))
        w = np.zeros((len(xx) - 1, xy.shape[1]))
        if m:
            w[:m] = _solve(xx[: m + 1, : m + 1], xy[: m + 1])[1:]
        return pd.DataFrame({**{c: [pdf[c].iloc[0]] for c in ("cohort", "series", "sex")},
                             "centre": [xx[0, 1:] / n], "w": [list(w.T)]})

    models = sums.join(n_pcs, "cohort").groupBy("cohort", "series", "sex").applyInPandas(
        fit, "cohort string, series string, sex string, centre array<double>, w array<array<double>>")
    rows = quantiles.join(scores, ["sample_id", "cohort"]).join(models, ["cohort", "series", "sex"])
    rows = rows.withColumn("_x", F.zip_with("scores", "centre", lambda a, b: a - b))
    return rows.select("sample_id", "series", F.zip_with("q", "w", lambda v, w: v - dot(w, F.col("_x"))).alias("adj"))


def map_to_quantiles(series: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Each signal replaced by the adjusted quantile curve of its array and
    series at its percent rank (linear interpolation)."""
    w = Window.partitionBy("sample_id", "series").orderBy("value")
    ranked = series.withColumn("_pr", F.percent_rank().over(w))
    j = ranked.join(adjusted, ["sample_id", "series"])
    n = F.size("adj")
    pos = F.col("_pr") * (n - 1)
    lo = F.floor(pos).cast("int")
    hi = F.least(lo + 1, n - 1)
    frac = pos - lo
    a = F.element_at("adj", lo + 1)
    b = F.element_at("adj", hi + 1)
    return j.select("sample_id", "cohort", "probe_id", "series", (a + frac * (b - a)).alias("value"))


def knee(curve: pd.DataFrame, default: int = DEFAULT_COMPONENTS) -> int:
    """Knee of a decreasing convex curve (x = n_pcs, y = residual): the point
    farthest below the chord after scaling both axes to [0, 1]; ``default``
    when the curve has no knee."""
    c = curve.dropna().sort_values("n_pcs")
    if len(c) < 3:
        return default
    x = c["n_pcs"].to_numpy(dtype=float)
    y = c["residual"].to_numpy(dtype=float)
    if y.max() == y.min():
        return default
    xn = (x - x.min()) / (x.max() - x.min())
    yn = (y - y.min()) / (y.max() - y.min())
    diff = (1 - yn) - xn
    i = int(np.argmax(diff))
    if diff[i] <= 0 or i in (0, len(x) - 1):
        return default
    return int(x[i])


def choose_components(residuals: DataFrame, requested: DataFrame) -> DataFrame:
    """(cohort, n_pcs): the requested number of components (as many as there
    are, if fewer), or the knee of the cohort's residual curve where that number is
    -1 or absent."""

    def pick(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cohort": [pdf["cohort"].iloc[0]], "knee": [knee(pdf)], "most": [pdf["n_pcs"].max()]})

    knees = residuals.groupBy("cohort").applyInPandas(pick, "cohort string, knee int, most int")
    return knees.join(requested, "cohort", "left").select(
        "cohort", F.least("most", F.when(F.col("requested") >= 0, F.col("requested")).otherwise(F.col("knee"))).alias("n_pcs"))
