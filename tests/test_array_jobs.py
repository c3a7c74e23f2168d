import pandas as pd
import pytest
from pyspark.sql import functions as F

from methyloom.operators.reliability import probe_reliability
from methyloom.plans import array_jobs as J
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reliability_matches_sql(spark, sf):
    root = data_root(sf)
    assert_same(J.probe_reliability(spark, root), J.PROBE_RELIABILITY_SQL, root)


def test_reliability_by_hand(spark):
    """Two specimens on two plates; the second plate reads 0.3 higher everywhere."""
    arrays = spark.createDataFrame([("a1", "a", "p"), ("b1", "b", "p"), ("a2", "a", "q"), ("b2", "b", "q")], "sample_id string, specimen string, plate string")
    rows = [("same", 0.1, 0.5, 0.4, 0.8), ("swaps", 0.1, 0.5, 0.8, 0.4), ("flat", 0.1, 0.1, 0.4, 0.4), ("gone", None, None, None, None), ("once", 0.1, 0.5, None, None)]
    betas = spark.createDataFrame([(s, p, v) for p, *vs in rows for s, v in zip(["a1", "b1", "a2", "b2"], vs)], "sample_id string, probe_id string, beta double")
    got = {r.probe_id: (r.n_arrays, r.n_specimens, r.icc and round(r.icc, 9), r.reliable) for r in probe_reliability(betas, arrays).collect()}
    assert got == {"same": (4, 2, 1.0, True), "swaps": (4, 2, -1.0, False), "flat": (4, 2, None, False), "gone": (0, 0, None, False), "once": (2, 2, None, False)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reports_match_sql(spark, sf):
    root = data_root(sf)
    found = J.array_reports(spark, root)
    assert_same(found.drop("main_cell_type", "main_share"), J.ARRAY_REPORTS_SQL, root)
    shares = found.where("main_share is not null").toPandas()
    types = set(pd.read_parquet(f"{root}/cell_refs.parquet").query("panel == 'blood_sorted_a'").cell_type)
    assert set(shares.main_cell_type) <= types and shares.main_share.between(0, 1 + 1e-9).all()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_training_sets(spark, sf):
    root = data_root(sf)
    found = J.arrays_to_training_sets(spark, root)
    assert_same(found.drop("split"), J.TRAINING_CELLS_SQL, root)
    per_sample = found.groupBy("sample_id").agg(F.countDistinct("split").alias("n")).toPandas()
    assert (per_sample.n == 1).all() and len(per_sample) == duck(J.TRAINING_CELLS_SQL, root).sample_id.nunique()
