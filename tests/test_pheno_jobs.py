import pytest
from pyspark.sql import functions as F

from methyloom.operators import pheno as P
from methyloom.plans import pheno_jobs as J
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (J.split_key, J.SPLIT_KEY_SQL),
    (J.strip_spaces, J.STRIP_SPACES_SQL),
    (J.encode_sex, J.ENCODE_SEX_SQL),
    (J.parse_barcode, J.PARSE_BARCODE_SQL),
    (J.override_controls, J.OVERRIDE_CONTROLS_SQL),
    (J.bin_column, J.BIN_COLUMN_SQL),
    (J.category_counts, J.CATEGORY_COUNTS_SQL),
    (J.group_summary, J.GROUP_SUMMARY_SQL),
    (J.filter_classes, J.FILTER_CLASSES_SQL),
    (J.drop_null_outcomes, J.DROP_NULL_OUTCOMES_SQL),
    (J.encode_labels, J.ENCODE_LABELS_SQL),
    (J.partition_sheet_by_subtype, J.PARTITION_SHEET_BY_SUBTYPE_SQL),
    (J.overwrite_pheno, J.OVERWRITE_PHENO_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same(job(spark, root), sql, root)


def test_split_sizes_match_rounding(spark):
    root = data_root("sf0.01")
    got = J.split_train_val_test(spark, root).toPandas()
    pheno = spark.read.parquet(f"{root}/pheno.parquet").select("sample_id", "disease").toPandas()
    merged = got.merge(pheno, on="sample_id")
    want = duck(J.SPLIT_SIZES_SQL, root).set_index("disease")
    for disease, grp in merged[merged.disease.notna()].groupby("disease"):
        assert (grp.split != "test").sum() == want.loc[disease, "n_train_val"]
        assert (grp.split == "val").sum() == want.loc[disease, "n_val"]
    assert (merged[merged.disease.isna()].split == "test").all()
    assert len(got) == len(pheno)


def _hand_pheno(spark):
    rows = [(f"s{i}", k) for k, n in (("a", 1), ("b", 3), ("c", 5), ("d", 7)) for i in range(n)]
    rows = [(f"{k}{i}", k) for i, (_, k) in enumerate(rows)]
    return spark.createDataFrame(rows, "sample_id string, disease string")


def test_encode_sex_hand_cases(spark):
    df = spark.createDataFrame([("1", "Male"), ("2", "f"), ("3", "unknown"), ("4", None), ("5", " male")],
                               "sample_id string, sex string")
    got = {r.sample_id: r.Sex for r in P.recode_sex(df).collect()}
    assert got == {"1": "M", "2": "F", "3": "NA", "4": "NA", "5": "NA"}


def test_bin_column_hand_case(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([0, 2.5, 5, 7.5, 10])] + [("x", None)],
                               "sample_id string, age double")
    got = {r.sample_id: r.label for r in P.bin_column(df, "age", 4).collect()}
    assert got == {"0": "(-0.01,2.5]", "1": "(-0.01,2.5]", "2": "(2.5,5.0]", "3": "(5.0,7.5]",
                   "4": "(7.5,10.0]", "x": "nan"}


def test_filter_classes_low_count(spark):
    df = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "b")], "sample_id string, disease string")
    got = sorted(r.sample_id for r in P.filter_classes(df, low_count=2).collect())
    assert got == ["2", "3"]
