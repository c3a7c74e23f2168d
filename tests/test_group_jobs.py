"""Grouped imputation, feature selection and batch tests on small hand-made tables."""

import pytest

from methyloom.plans import feature_jobs as J

# Cohort B lacks probe p9, so p9 takes no part.  s3 of group x misses p2.
BETAS = {
    "A": {"s1": {"p1": 0.1, "p2": 0.2, "p3": 0.9, "p9": 0.5}, "s2": {"p1": 0.3, "p2": 0.4, "p3": 0.7, "p9": None},
          "s3": {"p1": 0.3, "p2": None, "p3": 0.7, "p9": None}},
    "B": {"s4": {"p1": 0.5, "p2": 0.5, "p3": 0.1}, "s5": {"p1": 0.7, "p2": 0.3, "p3": 0.2},
          "s6": {"p1": 0.6, "p2": 0.1, "p3": None}},
}
PHENO = [("s1", "x, early", "A", "M"), ("s2", "x", "A", "unknown"), ("s3", "x", "A", "F"),
         ("s4", "y", "B", "M"), ("s5", "y", "B", "F"), ("s6", None, "B", "F")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    rows = [(s, p, b, c) for c, samples in BETAS.items() for s, cells in samples.items() for p, b in cells.items()]
    spark.createDataFrame(rows, "sample_id string, probe_id string, beta double, cohort string").write.parquet(
        f"{folder}/beta_values.parquet")
    spark.createDataFrame([(s, d, c, x, "b", "blood", 40.0) for s, d, c, x in PHENO],
                          "sample_id string, disease string, cohort string, sex string, batch string, tissue string, age double"
                          ).write.parquet(f"{folder}/pheno.parquet")
    return folder


def test_probes_of_one_cohort_only_take_no_part_in_grouped_imputation(spark, root):
    got = {(r.sample_id, r.probe_id): round(r.beta, 9) for r in J.impute_by_group(spark, root, 0.5, 0.5).collect()}
    assert got == {("s1", "p1"): 0.1, ("s1", "p2"): 0.2, ("s1", "p3"): 0.9, ("s2", "p1"): 0.3, ("s2", "p2"): 0.4,
                   ("s2", "p3"): 0.7, ("s3", "p1"): 0.3, ("s3", "p2"): 0.3, ("s3", "p3"): 0.7, ("s4", "p1"): 0.5,
                   ("s4", "p2"): 0.5, ("s4", "p3"): 0.1, ("s5", "p1"): 0.7, ("s5", "p2"): 0.3, ("s5", "p3"): 0.2}


def test_feature_matrix_is_complete(spark, root):
    """s3 equals s2 on every shared probe, so it takes p2 from there.  s6 has no
    disease and stays out."""
    rows = J.impute_select_features(spark, root).collect()
    got = {(r.sample_id, r.probe_id): r.beta for r in rows}
    assert {p for _, p in got} == {"p1", "p2", "p3"} and {s for s, _ in got} == {"s1", "s2", "s3", "s4", "s5"}
    assert len(rows) == 15 and None not in got.values() and got["s3", "p2"] == 0.4
    assert {r.probe_id: r.rank for r in rows} == {"p3": 1, "p1": 2, "p2": 3}


def test_probe_that_a_group_cannot_fill_is_dropped_for_all(spark, root):
    cells = spark.createDataFrame([("s1", "p1", 0.1), ("s2", "p1", 0.2), ("s1", "p2", 0.3), ("s2", "p2", 0.3),
                                   ("s4", "p1", 0.4), ("s5", "p1", 0.6)], "sample_id string, probe_id string, beta double")
    matrix, _ = J.build_feature_matrix(cells, spark.read.parquet(f"{root}/pheno.parquet"))
    assert sorted((r.sample_id, r.probe_id) for r in matrix.collect()) == [(s, "p1") for s in ("s1", "s2", "s4", "s5")]


def test_selection_ignores_test_samples(spark, root, monkeypatch):
    """p3 varies most over all samples.  Over those of train and validation no probe
    varies, so the smallest ids win."""
    from methyloom.plans import pheno_jobs
    splits = spark.createDataFrame([("s2", "train"), ("s3", "val"), ("s1", "test"), ("s4", "test"), ("s5", "test")],
                                   "sample_id string, split string")
    monkeypatch.setattr(pheno_jobs, "split_train_val_test", lambda *_: splits)
    rows = J.select_features_train_val(spark, root, n=2).collect()
    assert {(r.probe_id, r.rank) for r in rows} == {("p1", 1), ("p2", 2)} and {r.split for r in rows} == {"train", "val", "test"}
    assert {r.sample_id for r in rows} == {"s1", "s2", "s3", "s4", "s5"}
