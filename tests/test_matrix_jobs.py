import pytest

from methyloom.plans import matrix_jobs as J
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (J.impute_mean, J.IMPUTE_MEAN_SQL),
    (J.impute_zero, J.IMPUTE_ZERO_SQL),
    (J.filter_missingness, J.FILTER_MISSINGNESS_SQL),
    (J.select_top_mad, J.SELECT_TOP_MAD_SQL),
    (J.dataset_shape, J.DATASET_SHAPE_SQL),
    (J.missingness_report, J.MISSINGNESS_REPORT_SQL),
    (J.beta_distribution, J.BETA_DISTRIBUTION_SQL),
    (J.probe_coverage_by_platform, J.PROBE_COVERAGE_BY_PLATFORM_SQL),
    (J.sex_probe_share, J.SEX_PROBE_SHARE_SQL),
    (J.keep_autosomal, J.KEEP_AUTOSOMAL_SQL),
    (J.drop_snp_probes, J.DROP_SNP_PROBES_SQL),
    (J.subset_samples, J.SUBSET_SAMPLES_SQL),
    (J.subset_probes, J.SUBSET_PROBES_SQL),
    (J.set_background, J.SET_BACKGROUND_SQL),
    (J.combine_cohorts, J.COMBINE_COHORTS_SQL),
    (J.external_validation_set, J.EXTERNAL_VALIDATION_SET_SQL),
    (J.mask_outliers, J.MASK_OUTLIERS_SQL),
    (J.list_ids, J.LIST_IDS_SQL),
    (J.validate_beta_values, J.VALIDATE_BETA_VALUES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same(job(spark, root), sql, root)


def test_listed_probes_keep_their_order(spark):
    from methyloom.operators import matrix as M
    cells = spark.createDataFrame([("s", p, 0.5) for p in "abc"], "sample_id string, probe_id string, beta double")
    listed = spark.createDataFrame([("c", 1), ("x", 2), ("a", 3), ("c", 4)], "probe_id string, place int")
    kept, lacking = M.subset_probes(cells, listed)
    assert {r.probe_id: r.ordinal for r in kept.collect()} == {"c": 1, "a": 2}
    assert [r.probe_id for r in lacking.collect()] == ["x"]
