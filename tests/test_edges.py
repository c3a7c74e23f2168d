"""Hand-worked values that lie exactly on an edge or a threshold."""

import pytest

from methyloom.operators import funnorm, matrix, pheno
from methyloom.session import reuse_written, scratch_path


def test_a_probe_at_the_missingness_threshold_goes(spark):
    cells = [(f"s{i}", p, None if (p, i) == ("gap", 0) else 0.5) for i in range(10) for p in ("gap", "full")]
    kept = matrix.filter_missingness(spark.createDataFrame(cells, "sample_id string, probe_id string, beta double"), t_probe=0.1)
    assert {r.probe_id for r in kept.collect()} == {"full"}


def test_means_come_from_the_given_samples_only(spark):
    grid = spark.createDataFrame([("a", "p", 0.2), ("b", "p", None), ("test", "p", 0.9)], "sample_id string, probe_id string, beta double")
    filled = matrix.impute_mean(grid, grid.where("sample_id <> 'test'"))
    assert {r.sample_id: r.beta for r in filled.collect()} == {"a": 0.2, "b": 0.2, "test": 0.9}


def test_a_missing_control_feature_counts_as_the_mean(spark):
    rows = [(f"s{i}", "c", [10.0 + i, 9.0]) for i in range(5)] + [("gap", "c", [12.0, None])]
    scores = funnorm.control_components(spark.createDataFrame(rows, "sample_id string, cohort string, features array<double>"), 1)
    assert {r.sample_id: r.scores[0] for r in scores.collect()}["gap"] == pytest.approx(0, abs=1e-9)


def test_a_sheet_of_one_sex_names_the_column_gender(spark):
    sheet = lambda *sexes: pheno.rename_if_single_sex(pheno.recode_sex(
        spark.createDataFrame([(str(i), s) for i, s in enumerate(sexes)], "sample_id string, recorded string"), "recorded")).columns
    assert "gender" in sheet("M", "male", None) and "Sex" not in sheet("M", None)
    assert "Sex" in sheet("M", "f") and "gender" not in sheet("M", "f")


def test_a_derived_table_follows_its_input(spark):
    source = scratch_path(spark, "source")
    build = lambda path: spark.read.parquet(source).write.parquet(path)
    derived = lambda: spark.read.parquet(reuse_written(spark, "derived", [source], build)).count()
    spark.range(3).write.parquet(source)
    assert derived() == derived() == 3
    spark.range(4).write.mode("append").parquet(source)
    assert derived() == 7
