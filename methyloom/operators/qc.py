"""Quality control of arrays and probes.

Shares of failed cells, sex prediction, signal and control-probe outliers
are all per-array or per-(cohort, probe) aggregates; cohort statistics are
taken over the small per-array tables, never over the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from methyloom.functions import text as T
from methyloom.functions.stats import safe_log2
from methyloom.operators.cells import nan_to_null
from methyloom.operators.signals import DETECTION_CUTOFF, MIN_BEADS

ISSUE_DETECTION = "detection p-value"
ISSUE_BEADS = "bead number"
# The issue names that remove an array.
REMOVING_ISSUES = (
    "detection p-value", "bead number", "sex mismatch", "sex outlier",
    "Methylated vs Unmethylated", "dye.bias", "bisulfite1", "bisulfite2",
)
DEFAULT_THRESHOLDS = {
    "p_detection_samples": 0.05, "p_beadnum_samples": 0.05,
    "p_detection_cpgs": 0.05, "p_beadnum_cpgs": 0.05,
}


def qc_shares(cells: DataFrame, detection_cutoff: float = DETECTION_CUTOFF,
              min_beads: int = MIN_BEADS) -> DataFrame:
    """Threshold-free QC table: (cohort, entity, id, detection_share,
    beadnum_share), per array over its probes and per cohort and probe over
    the cohort's arrays.  Undetected means detection_p above the cut-off or
    unknown; low bead means fewer than ``min_beads``."""
    undetected = (F.col("detection_p").isNull() | (F.col("detection_p") > F.lit(detection_cutoff))).cast("double")
    low = (F.col("n_beads") < F.lit(min_beads)).cast("double")
    base = cells.select("sample_id", "probe_id", "cohort", undetected.alias("_u"), low.alias("_l"))
    per_array = base.groupBy("cohort", "sample_id").agg(
        F.avg("_u").alias("detection_share"), F.avg("_l").alias("beadnum_share")).select(
        "cohort", F.lit("sample").alias("entity"), F.col("sample_id").alias("id"),
        "detection_share", "beadnum_share")
    per_probe = base.groupBy("cohort", "probe_id").agg(
        F.avg("_u").alias("detection_share"), F.avg("_l").alias("beadnum_share")).select(
        "cohort", F.lit("probe").alias("entity"), F.col("probe_id").alias("id"),
        "detection_share", "beadnum_share")
    return per_array.unionByName(per_probe)


def flag_shares(shares: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """(cohort, entity, id, issue, share) of shares strictly above their
    threshold."""
    t = dict(DEFAULT_THRESHOLDS)
    t.update(thresholds or {})
    is_sample = F.col("entity") == "sample"
    t_det = F.when(is_sample, F.lit(t["p_detection_samples"])).otherwise(F.lit(t["p_detection_cpgs"]))
    t_bead = F.when(is_sample, F.lit(t["p_beadnum_samples"])).otherwise(F.lit(t["p_beadnum_cpgs"]))
    rows = F.explode(F.array(
        F.struct(F.lit(ISSUE_DETECTION).alias("issue"), F.col("detection_share").alias("share"),
                 (F.col("detection_share") > t_det).alias("hit")),
        F.struct(F.lit(ISSUE_BEADS).alias("issue"), F.col("beadnum_share").alias("share"),
                 (F.col("beadnum_share") > t_bead).alias("hit"))))
    return (shares.select("cohort", "entity", "id", rows.alias("_r"))
            .where(F.col("_r.hit"))
            .select("cohort", "entity", "id", F.col("_r.issue").alias("issue"), F.col("_r.share").alias("share")))


def flag_shares_by_cohort(shares: DataFrame, params: DataFrame) -> DataFrame:
    """Like ``flag_shares`` with each cohort's own four thresholds (columns
    of ``params``, keyed by cohort)."""
    j = shares.join(params.select("cohort", "p_detection_samples", "p_beadnum_samples", "p_detection_cpgs",
                                  "p_beadnum_cpgs"), "cohort", "left")
    is_sample = F.col("entity") == "sample"
    d = DEFAULT_THRESHOLDS
    t_det = F.when(is_sample, F.coalesce("p_detection_samples", F.lit(d["p_detection_samples"]))).otherwise(
        F.coalesce("p_detection_cpgs", F.lit(d["p_detection_cpgs"])))
    t_bead = F.when(is_sample, F.coalesce("p_beadnum_samples", F.lit(d["p_beadnum_samples"]))).otherwise(
        F.coalesce("p_beadnum_cpgs", F.lit(d["p_beadnum_cpgs"])))
    rows = F.explode(F.array(
        F.struct(F.lit(ISSUE_DETECTION).alias("issue"), F.col("detection_share").alias("share"),
                 (F.col("detection_share") > t_det).alias("hit")),
        F.struct(F.lit(ISSUE_BEADS).alias("issue"), F.col("beadnum_share").alias("share"),
                 (F.col("beadnum_share") > t_bead).alias("hit"))))
    return (j.select("cohort", "entity", "id", rows.alias("_r")).where(F.col("_r.hit"))
            .select("cohort", "entity", "id", F.col("_r.issue").alias("issue"), F.col("_r.share").alias("share")))


def recorded_sex(geo_sheet: DataFrame, file_map: DataFrame, clinical: DataFrame) -> DataFrame:
    """(key, kind, recorded_raw): the sex on the sheets, by ``sheet_key``."""
    return recorded_value(geo_sheet, file_map, clinical, F.col("gender"), F.col("gender"))


def recorded_age(geo_sheet: DataFrame, file_map: DataFrame, clinical: DataFrame) -> DataFrame:
    """(key, kind, recorded_raw): the age in years on the sheets, by ``sheet_key``.  Tumour
    projects record it in days."""
    return recorded_value(geo_sheet, file_map, clinical, nan_to_null("age"), nan_to_null("age_at_diagnosis") / 365.25)


def sheet_key(name: str = "sample_id") -> list[Column]:
    """The columns key and kind that link an array name to the sheets."""
    series = F.col(name).startswith("GSM")
    return [F.when(series, F.substring_index(name, "_", 1)).otherwise(F.col(name)).alias("key"),
            F.when(series, "geo").otherwise("tcga").alias("kind")]


def recorded_value(geo_sheet: DataFrame, file_map: DataFrame, clinical: DataFrame, on_geo: Column, on_clinical: Column) -> DataFrame:
    """(key, kind, recorded_raw) linking array names to a value on their sheets:
    public-series names through the accession before the first `_`,
    tumour-project names through the file manifest to the patient."""
    geo = (geo_sheet.groupBy("geo_accession").agg(F.max(on_geo).alias("recorded_raw"))
           .withColumnRenamed("geo_accession", "key").withColumn("kind", F.lit("geo")))
    fm = file_map.select(
        F.when(F.col("file_name").endswith(T.GREEN_SUFFIX) | F.col("file_name").endswith(T.RED_SUFFIX),
               F.substring("file_name", F.lit(1), F.length("file_name") - F.lit(len(T.GREEN_SUFFIX)))).alias("key"),
        T.patient_of("cases").alias("patient")).where(F.col("key").isNotNull())
    fm = fm.groupBy("key").agg(F.max("patient").alias("patient"))
    clin = clinical.groupBy("bcr_patient_barcode").agg(F.max(on_clinical).alias("recorded_raw"))
    tcga = (fm.join(clin, fm.patient == clin.bcr_patient_barcode).select("key", "recorded_raw")
            .withColumn("kind", F.lit("tcga")))
    return geo.unionByName(tcga)


def predict_sex_by_cohort(signals: DataFrame, sexes: DataFrame, params: DataFrame) -> DataFrame:
    """``predict_sex`` with each cohort's sex_cutoff and sex_sd."""
    return predict_sex(signals, sexes, params=params.select("cohort", "sex_cutoff", "sex_sd"))


def predict_sex(signals: DataFrame, sexes: DataFrame, cutoff: float = -2.0, sd_mult: float = 5.0,
                params: DataFrame | None = None) -> DataFrame:
    """(sample_id, cohort, xy_diff, predicted, recorded, mismatch, outlier).

    xy_diff is the median log2(M + U) over chrY probes minus that over chrX
    probes; below ``cutoff`` the array is female.  Outliers lie more than
    ``sd_mult`` sample standard deviations from the mean of arrays of the
    same cohort and predicted sex.
    """
    cn = safe_log2(F.col("meth") + F.col("unmeth"))
    xy = (signals.where(F.col("chrom").isin("chrX", "chrY"))
          .groupBy("sample_id", "cohort").agg(
              (F.percentile(F.when(F.col("chrom") == "chrY", cn), 0.5)
               - F.percentile(F.when(F.col("chrom") == "chrX", cn), 0.5)).alias("xy_diff")))
    if params is not None:
        xy = xy.join(params, "cohort", "left")
        cut = F.coalesce(F.col("sex_cutoff"), F.lit(cutoff))
        mult = F.coalesce(F.col("sex_sd"), F.lit(sd_mult))
    else:
        cut, mult = F.lit(cutoff), F.lit(sd_mult)
    xy = xy.withColumn("_cut", cut).withColumn("_mult", mult)
    pred = xy.withColumn("predicted", F.when(F.col("xy_diff") < F.col("_cut"), F.lit("F")).otherwise(F.lit("M")))
    pred = pred.select("*", *sheet_key())
    joined = pred.join(sexes, ["key", "kind"], "left").withColumn("recorded", T.encode_sex("recorded_raw"))
    stats = joined.groupBy("cohort", "predicted").agg(F.avg("xy_diff").alias("_mu"),
                                                      F.stddev_samp("xy_diff").alias("_sd"))
    out = joined.join(stats, ["cohort", "predicted"], "left")
    return out.select(
        "sample_id", "cohort", "xy_diff", "predicted", "recorded",
        (F.col("recorded").isin("M", "F") & (F.col("recorded") != F.col("predicted"))).alias("mismatch"),
        F.coalesce(F.abs(F.col("xy_diff") - F.col("_mu")) > F.col("_mult") * F.col("_sd"),
                   F.lit(False)).alias("outlier"))


def intensity_outliers(signals: DataFrame, sd_mult: float = 3.0, min_arrays: int = 3) -> DataFrame:
    """(sample_id, cohort, med_m, med_u, residual, outlier): per-array median
    signals, the residual from the cohort's least-squares line of med_m on
    med_u, and whether it lies beyond ``sd_mult`` sample standard deviations."""
    med = signals.groupBy("sample_id", "cohort").agg(
        F.percentile("meth", 0.5).alias("med_m"), F.percentile("unmeth", 0.5).alias("med_u"))
    fit = med.groupBy("cohort").agg(
        F.regr_intercept("med_m", "med_u").alias("_a"), F.regr_slope("med_m", "med_u").alias("_b"),
        F.count("*").alias("_n"))
    res = med.join(fit, "cohort").withColumn(
        "residual", F.when(F.col("_n") >= min_arrays, F.col("med_m") - (F.col("_a") + F.col("_b") * F.col("med_u"))))
    sd = res.groupBy("cohort").agg(F.stddev_samp("residual").alias("_sd"))
    return res.join(sd, "cohort").select(
        "sample_id", "cohort", "med_m", "med_u", "residual",
        F.coalesce(F.abs(F.col("residual")) > F.lit(sd_mult) * F.col("_sd"), F.lit(False)).alias("outlier"))


def control_outliers(summaries: DataFrame, sd_mult: float = 5.0) -> DataFrame:
    """(sample_id, cohort, summary, value, z, outlier) with z taken against
    the cohort's mean and sample standard deviation of each summary."""
    stats = summaries.groupBy("cohort", "summary").agg(F.avg("value").alias("_mu"),
                                                        F.stddev_samp("value").alias("_sd"))
    z = F.try_divide(F.col("value") - F.col("_mu"), F.col("_sd"))
    return summaries.join(stats, ["cohort", "summary"]).select(
        "sample_id", "cohort", "summary", "value", z.alias("z"),
        F.coalesce(F.abs(z) > F.lit(sd_mult), F.lit(False)).alias("outlier"))


def array_issues(flags: DataFrame, sex: DataFrame, intensity: DataFrame, controls: DataFrame) -> DataFrame:
    """(cohort, sample_id, issue) of every array-level issue."""
    a = flags.where(F.col("entity") == "sample").select("cohort", F.col("id").alias("sample_id"), "issue")
    b = sex.where("mismatch").select("cohort", "sample_id", F.lit("sex mismatch").alias("issue"))
    c = sex.where("outlier").select("cohort", "sample_id", F.lit("sex outlier").alias("issue"))
    d = intensity.where("outlier").select("cohort", "sample_id", F.lit("Methylated vs Unmethylated").alias("issue"))
    e = controls.where("outlier").select("cohort", "sample_id", F.col("summary").alias("issue"))
    return a.unionByName(b).unionByName(c).unionByName(d).unionByName(e).distinct()


def remove_failed(cells: DataFrame, issues: DataFrame, flags: DataFrame) -> DataFrame:
    """Cells without arrays having a removing issue and without probes
    flagged in their cohort."""
    bad_arrays = issues.where(F.col("issue").isin(list(REMOVING_ISSUES))).select("sample_id").distinct()
    bad_probes = flags.where(F.col("entity") == "probe").select("cohort", F.col("id").alias("probe_id")).distinct()
    return (cells.join(bad_arrays, "sample_id", "left_anti")
            .join(bad_probes, ["cohort", "probe_id"], "left_anti"))


def _median_and_mad(per_array: DataFrame, metric: str) -> DataFrame:
    """(cohort, <metric>_med, <metric>_mad): cohort median of a per-array
    metric and the median absolute deviation about it."""
    med = per_array.groupBy("cohort").agg(F.percentile(metric, 0.5).alias(f"{metric}_med"))
    dev = per_array.join(med, "cohort").groupBy("cohort").agg(
        F.percentile(F.abs(F.col(metric) - F.col(f"{metric}_med")), 0.5).alias(f"{metric}_mad"))
    return med.join(dev, "cohort")


def signal_route_qc(cells: DataFrame, summaries: DataFrame, detection_cutoff: float = 1e-7,
                    min_beads: int = MIN_BEADS, max_poor: float = 0.05, n_mad: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """(kept arrays (sample_id, cohort), dropped probes (cohort, probe_id)).

    An array goes when over ``max_poor`` of its cells are poor (detection p
    above the cut-off or too few beads), when its bisulfite1 control lies
    below the cohort median − n_mad·MAD, or when its mean log2 total
    intensity or mean beta lies beyond n_mad·MAD of the cohort median.  A
    probe goes when over ``max_poor`` of its cells on the kept arrays of its
    cohort are poor."""
    poor = (F.coalesce(F.col("detection_p") > F.lit(detection_cutoff), F.lit(False))
            | (F.col("n_beads") < F.lit(min_beads))).cast("double")
    c = cells.select("sample_id", "cohort", "probe_id", poor.alias("_poor"),
                     safe_log2(F.col("meth") + F.col("unmeth")).alias("_lt"), F.col("beta"))
    per = c.groupBy("sample_id", "cohort").agg(
        F.avg("_poor").alias("poor_share"), F.avg("_lt").alias("mean_log2"), F.avg("beta").alias("mean_beta"))
    bis = summaries.where(F.col("summary") == "bisulfite1").select("sample_id", F.col("value").alias("bisulfite1"))
    per = per.join(bis, "sample_id", "left")
    stats = (_median_and_mad(per, "bisulfite1").join(_median_and_mad(per, "mean_log2"), "cohort")
             .join(_median_and_mad(per, "mean_beta"), "cohort"))
    j = per.join(stats, "cohort")

    def beyond(m):
        return F.coalesce(F.abs(F.col(m) - F.col(f"{m}_med")) > F.lit(n_mad) * F.col(f"{m}_mad"), F.lit(False))

    low_bis = F.coalesce(F.col("bisulfite1") < F.col("bisulfite1_med") - F.lit(n_mad) * F.col("bisulfite1_mad"),
                         F.lit(False))
    drop = (F.col("poor_share") > F.lit(max_poor)) | low_bis | beyond("mean_log2") | beyond("mean_beta")
    kept = j.where(~drop).select("sample_id", "cohort")
    probe_poor = (c.join(kept.select("sample_id"), "sample_id", "left_semi")
                  .groupBy("cohort", "probe_id").agg(F.avg("_poor").alias("_s")))
    dropped = probe_poor.where(F.col("_s") > F.lit(max_poor)).select("cohort", "probe_id")
    return kept, dropped
