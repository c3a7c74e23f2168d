import math

import pytest
from pyspark.sql import functions as F

from methyloom.functions.stats import normal_upper_tail
from methyloom.plans import signal_jobs as J
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (J.idat_intensities, J.IDAT_INTENSITIES_SQL),
    (J.signal_ratios, J.SIGNAL_RATIOS_SQL),
    (J.raw_signals, J.RAW_SIGNALS_SQL),
    (J.bead_counts, J.BEAD_COUNTS_SQL),
    (J.detection_pvalues, J.DETECTION_PVALUES_SQL),
    (J.qc_failure_rates, J.QC_FAILURE_RATES_SQL),
    (J.mask_failed_cells, J.MASK_FAILED_CELLS_SQL),
    (J.predict_sex, J.PREDICT_SEX_SQL),
    (J.intensity_outliers, J.INTENSITY_OUTLIERS_SQL),
    (J.control_probe_outliers, J.CONTROL_PROBE_OUTLIERS_SQL),
    (J.apply_qc, J.APPLY_QC_SQL),
    (J.qc_issue_summary, J.QC_ISSUE_SUMMARY_SQL),
    (J.qc_checkpoint_resume, J.QC_CHECKPOINT_RESUME_SQL),
    (J.qc_filter_signals, J.QC_FILTER_SIGNALS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same(job(spark, root), sql, root)


def test_normal_tail_relative_error(spark):
    zs = [-5.0, -1.0, 0.0, 0.5, 1.0, 3.0, 5.0, 8.0, 15.0, 25.0, 35.0, 37.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.p for r in df.select(normal_upper_tail(F.col("z")).alias("p")).collect()]
    for z, p in zip(zs, got):
        want = 0.5 * math.erfc(z / math.sqrt(2.0))
        assert abs(p - want) <= 2e-7 * want, (z, p, want)


def test_resume_with_new_thresholds(spark):
    root = data_root("sf0.01")
    path = J.write_qc_shares(spark, root)
    strict = J.resume_qc(spark, path, {"p_detection_cpgs": 0.0, "p_beadnum_cpgs": 0.0}).count()
    default = J.resume_qc(spark, path).count()
    again = J.resume_qc(spark, path).count()
    assert default == again
    assert strict >= default
    assert default == duck(J.QC_FAILURE_RATES_SQL, root).shape[0]
