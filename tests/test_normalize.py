import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from methyloom.operators import bmiq as B
from methyloom.operators import funnorm as FN
from methyloom.operators import normalize as NZ


def test_normexp_positive_and_order_preserving(spark):
    xs = np.concatenate([np.linspace(0, 400, 50), np.linspace(400, 30000, 50)])
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r.s for r in df.orderBy("x").select(
        NZ.normexp_signal(F.col("x"), F.lit(300.0), F.lit(60.0), F.lit(2000.0)).alias("s")).collect()]
    assert min(got) > 0
    assert all(b >= a - 1e-9 for a, b in zip(got, got[1:]))
    # Far above background the correction is a shift by about mu + sigma²/alpha.
    assert abs(got[-1] - (30000 - 300 - 60 ** 2 / 2000)) < 1.0


def test_mixture_correct_positive_and_monotone():
    rng = np.random.default_rng(0)
    background = rng.normal(400, 50, 3000)
    signal = np.concatenate([rng.exponential(300, 2000), rng.exponential(5000, 2000)])
    x = np.concatenate([background[:1000] + signal[:1000], background[1000:2000] + signal[1000:2000],
                        background[2000:] + signal[2000:3000]])
    out = NZ.mixture_correct(x, background[:500], x)
    order = np.argsort(x)
    assert (out > 0).all()
    assert (np.diff(out[order]) >= -1e-6).all()


def test_bmiq_leaves_type1_and_moves_type2_towards_it():
    rng = np.random.default_rng(1)
    t1 = np.concatenate([rng.beta(2, 30, 400), rng.beta(30, 2, 400), rng.beta(10, 10, 100)])
    # Type II is compressed towards the middle, as the chemistry does.
    t2 = np.concatenate([rng.beta(4, 20, 400), rng.beta(20, 4, 400), rng.beta(10, 10, 100)])
    beta = np.concatenate([t1, t2])
    design = np.array(["I"] * len(t1) + ["II"] * len(t2))
    out, status = B.adjust_array(beta, design)
    assert status == "ok"
    assert np.allclose(out[: len(t1)], t1)
    low_before = np.median(t2[:400])
    low_after = np.median(out[len(t1): len(t1) + 400])
    assert abs(low_after - np.median(t1[:400])) < abs(low_before - np.median(t1[:400]))


def test_knee_of_decreasing_convex_curve():
    curve = pd.DataFrame({"n_pcs": range(8), "residual": [10, 4, 2, 1.6, 1.4, 1.3, 1.25, 1.2]})
    assert FN.knee(curve) in (1, 2)
    flat = pd.DataFrame({"n_pcs": range(5), "residual": [1.0] * 5})
    assert FN.knee(flat) == FN.DEFAULT_COMPONENTS


def test_read_sheet_skips_title_lines(spark, tmp_path):
    from methyloom.sources.tables import read_sheet
    from methyloom.operators.sheets import select_covariates
    # A made-up sheet for the test: a title line, then the header.
    p = tmp_path / "sheet.csv"
    p.write_text("Sheet exported 2020\nSentrix,Age (years),Unnamed: 0,disease\n2001_R01C01,40.5,1,glioma\n"
                 "2002_R02C01,NA,2,control\n")
    df = read_sheet(spark, str(p), header_line=1)
    assert df.count() == 2 and dict(df.dtypes)["Age (years)"] == "double"
    out = select_covariates(df, ["Age (years)", "Unnamed: 0"], {"Age (years)": "age"})
    assert out.columns == ["disease", "age"]


def adjusted(spark, q: np.ndarray, x: np.ndarray, sex: list[str], k: int) -> np.ndarray:
    """Adjusted quantiles of arrays with quantiles ``q`` and control scores ``x``."""
    ids = [f"a{i:02d}" for i in range(len(q))]
    quant = spark.createDataFrame([(a, "c1", "II_M", s, v.tolist()) for a, s, v in zip(ids, sex, q)],
                                  "sample_id string, cohort string, series string, sex string, q array<double>")
    scores = spark.createDataFrame([(a, "c1", v.tolist()) for a, v in zip(ids, x)],
                                   "sample_id string, cohort string, scores array<double>")
    n_pcs = spark.createDataFrame([("c1", k)], "cohort string, n_pcs int")
    found = FN.adjusted_quantiles(quant, scores, FN.fold_sums(quant, scores), n_pcs).toPandas()
    return np.stack(found.sort_values("sample_id")["adj"].to_numpy())


def test_adjusted_quantiles_remove_control_explained_shift(spark):
    rng = np.random.default_rng(4)
    n, nq = 12, 20
    base = np.linspace(100, 5000, nq)
    s1 = rng.normal(0, 1, n)
    s1 -= s1.mean()
    group = np.where(np.arange(n) < 6, 0.0, 300.0)  # a planted group effect unrelated to the controls
    before = base + 800 * s1[:, None] + group[:, None] * np.arange(nq) / nq
    mat = adjusted(spark, before, np.stack([s1, np.zeros(n), np.zeros(n)], 1), ["any"] * n, 1)
    # The control-explained spread across arrays shrinks a lot ...
    assert mat.std(axis=0).mean() < 0.2 * before.std(axis=0).mean()
    # ... while the planted group difference survives.
    assert mat[6:, -1].mean() - mat[:6, -1].mean() > 150


def test_difference_between_the_sexes_survives(spark):
    """Men and women differ in a control component too, so one common model
    would take the difference for a technical one."""
    rng = np.random.default_rng(5)
    n, nq = 20, 10
    female = np.arange(n) < 10
    x = np.stack([rng.normal(0, 0.2, n) + 2.0 * female], 1)
    before = np.linspace(100, 5000, nq) + 400 * x + 3000.0 * female[:, None]
    sexes = ["F" if f else "M" for f in female]
    apart, together = adjusted(spark, before, x, sexes, 1), adjusted(spark, before, x, ["any"] * n, 1)

    def gap(m):
        return (m[female] - m[~female]).mean()

    assert gap(apart) > 3000 and abs(gap(together)) < 500
    assert apart[female].std(axis=0).max() < 1 and apart[~female].std(axis=0).max() < 1


@pytest.mark.parametrize("asked,chosen", [(14, 14), (40, 16), (3, 3)])
def test_any_requested_number_of_components_is_chosen(spark, asked, chosen):
    residuals = spark.createDataFrame([("c1", m, 1.0 / (m + 1)) for m in range(17)], "cohort string, n_pcs int, residual double")
    requested = spark.createDataFrame([("c1", asked)], "cohort string, requested int")
    assert [r.n_pcs for r in FN.choose_components(residuals, requested).collect()] == [chosen]


def test_cross_validated_residual_finds_the_planted_components(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(0, 1, (40, 5))
    q = 1000 + (x[:, :2] @ rng.normal(0, 100, (2, 8))) + rng.normal(0, 1, (40, 8))
    quant = spark.createDataFrame([(f"a{i}", "c1", "II_M", "any", v.tolist()) for i, v in enumerate(q)],
                                  "sample_id string, cohort string, series string, sex string, q array<double>")
    scores = spark.createDataFrame([(f"a{i}", "c1", v.tolist()) for i, v in enumerate(x)],
                                   "sample_id string, cohort string, scores array<double>")
    got = {r.n_pcs: r.residual for r in FN.cv_residuals(FN.fold_sums(quant, scores)).collect()}
    assert got[0] > got[1] > 50 * got[2] and got[2] < 2 and len(got) == 6
    folds = {f"a{i}": r.f for i, r in enumerate(spark.createDataFrame([(f"a{i}",) for i in range(40)], "s string").select(
        F.pmod(F.xxhash64("s"), F.lit(FN.FOLDS)).alias("f")).collect())}
    fold = np.array([folds[f"a{i}"] for i in range(40)])
    errors = []
    for f in set(fold):
        one = np.column_stack([np.ones(40), x[:, :2]])
        w = np.linalg.lstsq(one[fold != f], q[fold != f], rcond=None)[0]
        errors.append((q[fold == f] - one[fold == f] @ w) ** 2)
    assert abs(got[2] - np.concatenate(errors).mean()) < 1e-6
