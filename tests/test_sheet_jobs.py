import pytest

from methyloom.plans import sheet_jobs as J
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (J.geo_sample_sheet, J.GEO_SAMPLE_SHEET_SQL),
    (J.tcga_sample_sheet, J.TCGA_SAMPLE_SHEET_SQL),
    (J.link_custom_sheet, J.LINK_CUSTOM_SHEET_SQL),
    (J.merge_sheets, J.MERGE_SHEETS_SQL),
    (J.concat_sheets, J.CONCAT_SHEETS_SQL),
    (J.merge_pheno, J.MERGE_PHENO_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same(job(spark, root), sql, root)


def test_listing_junk_changes_nothing(spark):
    from methyloom.operators import sheets as SH
    from methyloom.sources.landing import landed_basenames
    root = data_root("sf0.01")
    files = spark.read.parquet(f"{root}/idat_files.parquet")
    # made-up listing entries that are not plain scanner files
    junk = spark.createDataFrame(
        [("landing/GSE1/GSM4000000_1_R01C01_Grn.idat.gz", 1, None), ("landing/GSE1/GSM4000000_x.txt", 1, None)],
        "path string, size_bytes long, modified_at timestamp")
    geo = spark.read.parquet(f"{root}/geo_sheet.parquet")
    a, _ = SH.geo_sample_sheet(geo, landed_basenames(files))
    b, _ = SH.geo_sample_sheet(geo, landed_basenames(files.unionByName(junk)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_custom_sheet_keeps_text_as_it_is(spark, tmp_path):
    """A made-up sheet: title lines, a nameless index, and fields with commas, quotes,
    spaces and line breaks."""
    path = tmp_path / "sheet.csv"
    path.write_text('Sheet 7\nexported, by hand\n,geo_accession,disease_state,age,gender,site.a\n'
                    '0,007,"glioma, ""late""\nrelapse", 40.5,M ,x\n1,007,NA,,"",é\n1,007,NA,,"",é\n')
    got = J.read_custom_sheet(spark, str(path), 2, {"age": "Age", "gender": "Sex", "site.a": None}).collect()
    assert got[0].asDict() == {"AccNum": "007", "disease": 'glioma, "late"\nrelapse', "Age": 40.5, "Sex": "M ", "site.a": "x"}
    assert [tuple(r) for r in got[1:]] == [("007", None, None, None, "é")] * 2
    with pytest.raises(ValueError, match="no column 'smoker'"):
        J.read_custom_sheet(spark, str(path), 2, {"smoker": None})
