"""Raw-to-beta routes over whole scanner tables."""

import pytest
from pyspark.sql import functions as F

from methyloom.operators import signals as G
from methyloom.plans import norm_jobs as J
from methyloom.plans.signal_jobs import ScannerInputs
from methyloom.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def with_bad_array(spark, tmp_path_factory):
    """The scanner tables, and a copy with one more array that is made up for
    the test: another array's files with hardly any signal left."""
    root, copy = data_root("sf0.001"), str(tmp_path_factory.mktemp("scans"))
    old = ScannerInputs(spark, root).platforms.orderBy("sample_id").first().sample_id
    new = "GSM9999999_999999999999_R01C01"
    for name in ("idat_files", "idat_records"):
        df = read_table(spark, root, name)
        extra = df.where(F.col("path").contains(old)).withColumn("path", F.replace("path", F.lit(old), F.lit(new)))
        if name == "idat_records":
            extra = extra.withColumn("mean_intensity", (F.col("mean_intensity") % 40).cast("int")).withColumn("n_beads", F.lit(1))
        df.unionByName(extra).write.parquet(f"{copy}/{name}.parquet")
    for name in ("manifest", "qc_params", "geo_sheet", "tcga_clinical", "tcga_file_map", "pheno"):
        read_table(spark, root, name).write.parquet(f"{copy}/{name}.parquet")
    return root, copy, new


@pytest.mark.parametrize("job", [J.functional_norm_preprocess, J.cohort_preprocess_fanout])
def test_a_bad_array_changes_no_other_result(spark, with_bad_array, job):
    root, copy, new = with_bad_array
    want = {(r.sample_id, r.probe_id): r.beta for r in job(spark, root).collect()}
    got = {(r.sample_id, r.probe_id): r.beta for r in job(spark, copy).collect()}
    assert want and new not in {s for s, _ in got}
    assert got.keys() == want.keys()
    assert all((a is None) == (want[k] is None) and (a is None or abs(a - want[k]) < 1e-9) for k, a in got.items())


class Rescans(ScannerInputs):
    """Specimens that were scanned on three plates, as one cohort."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        arrays = read_table(spark, root, "rescan_arrays")
        paths = arrays.select(F.col("array_id").alias("sample_id"), F.lit("rescans").alias("cohort"), F.explode(
            F.array(F.lit("Grn"), F.lit("Red"))).alias("channel")).withColumn(
            "path", F.concat(F.lit("landing/rescans/"), "sample_id", F.lit("_"), "channel", F.lit(".idat")))
        self.intens = G.intensities_of(paths, read_table(spark, root, "rescan_records"))
        self.platforms = G.array_platforms(self.intens, self.manifest)


def test_functional_normalisation_removes_the_plate(spark):
    """The spread of a probe over scans of the same specimen is technical.  It
    shrinks, while specimens keep differing from each other."""
    root = data_root("sf0.01")
    s = Rescans(spark, root).stored()
    specimens = read_table(spark, root, "rescan_arrays").select(F.col("array_id").alias("sample_id"), "specimen")

    def spreads(signals):
        per = (G.with_ratios(signals, J.FUNNORM_OFFSET).join(specimens, "sample_id").groupBy("probe_id", "specimen")
               .agg(F.var_samp("beta").alias("within"), F.avg("beta").alias("mean")))
        return per.groupBy("probe_id").agg(F.avg("within").alias("w"), F.var_samp("mean").alias("b")).agg(
            F.avg("w"), F.avg("b")).first()

    before, after = spreads(s.signals()), spreads(J.ControlModel(s, s.intens, s.platforms).normalised())
    assert after[0] < 0.5 * before[0]
    assert after[1] > 0.5 * before[1]
