"""Normalisation and raw-to-beta preprocessing jobs.

Route A (functional normalisation): QC on raw signals → remove failed arrays
→ normal-exponential background and dye correction → functional
normalisation on control components → beta with offset 100 → failed cells
masked → failed probes removed.

Route B (mixture background): mixture background and dye correction →
signal QC filter → beta → optional type II adjustment (BMIQ) → outliers
masked.

Every step keeps the cohort in its keys, so all cohorts run as one job,
each with its own parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from methyloom.functions import text as T
from methyloom.operators import bmiq as B
from methyloom.operators import funnorm as FN
from methyloom.operators import normalize as NZ
from methyloom.operators import qc as Q
from methyloom.operators import signals as G
from methyloom.operators.cohorts import mask_outliers
from methyloom.plans.signal_jobs import ScannerInputs
from methyloom.session import reuse_written, scratch_path
from methyloom.sources.tables import read_table

FUNNORM_OFFSET = 100.0


def _signals_of(intens: DataFrame, s: ScannerInputs) -> DataFrame:
    return G.raw_signals(intens, s.platforms, s.manifest)


def noob_corrected(spark: SparkSession, s: ScannerInputs) -> DataFrame:
    """Background- and dye-corrected intensities of every complete array,
    written once per session and folder and read by the jobs built on
    them."""

    def build(path: str) -> None:
        s.stored()
        NZ.dye_balance(NZ.noob(s.intens, s.platforms, s.manifest), s.platforms, s.manifest).write.mode(
            "overwrite").parquet(path)

    return spark.read.parquet(reuse_written(
        spark, f"noob|{s.root}", [f"{s.root}/{t}.parquet" for t in ("idat_records", "idat_files", "manifest", "pheno")], build))


def normalize_noob(spark: SparkSession, root: str) -> DataFrame:
    """Per-array normal-exponential background and dye correction; returns
    corrected signals with beta per array and probe."""
    s = ScannerInputs(spark, root)
    corrected = noob_corrected(spark, s)
    return G.with_ratios(_signals_of(corrected, s)).select("sample_id", "probe_id", "meth", "unmeth", "beta")


def normalize_mixture_background(spark: SparkSession, root: str) -> DataFrame:
    """Per-array mixture-model background and dye correction; returns
    corrected signals with beta per array and probe."""
    s = ScannerInputs(spark, root).stored()
    corrected = NZ.dye_balance(NZ.mixture_background(s.intens, s.platforms, s.manifest), s.platforms, s.manifest)
    return G.with_ratios(_signals_of(corrected, s)).select("sample_id", "probe_id", "meth", "unmeth", "beta")


def probe_designs(manifest: DataFrame) -> DataFrame:
    return (manifest.where((F.col("kind") != "control") & F.col("design").isNotNull())
            .groupBy("probe_id").agg(F.max("design").alias("design")))


def normalize_bmiq(spark: SparkSession, root: str) -> DataFrame:
    """Type II betas of every processed sample mapped onto its type I
    distribution; betas ≤ 0 first become 1e-6."""
    from methyloom.plans.matrix_jobs import load_cells
    return B.normalize_bmiq(load_cells(spark, root), probe_designs(read_table(spark, root, "manifest")))


def cohort_subtypes(spark: SparkSession, root: str, arrays: DataFrame) -> DataFrame:
    """(cohort, subtype): the qc_params subtype of each cohort: the cohort
    itself when it is a subtype, else the most common disease superclass of
    its arrays on the public-series sheet (matched trimmed and ignoring
    case)."""
    params = read_table(spark, root, "qc_params").select("subtype", F.lower(F.trim("subtype")).alias("_k"))
    geo = read_table(spark, root, "geo_sheet").groupBy("geo_accession").agg(
        F.max(F.lower(F.trim(T.before_first("disease_state", ",")))).alias("_k"))
    by_label = (arrays.withColumn("geo_accession", F.substring_index("sample_id", "_", 1))
                .join(geo, "geo_accession").join(params, "_k")
                .groupBy("cohort", "subtype").agg(F.count("*").alias("_n"))
                .groupBy("cohort").agg(F.max_by("subtype", F.struct("_n", F.col("subtype"))).alias("by_label")))
    direct = params.select(F.col("subtype").alias("cohort"), F.col("subtype").alias("direct"))
    cohorts = arrays.select("cohort").distinct()
    return cohorts.join(direct, "cohort", "left").join(by_label, "cohort", "left").select(
        "cohort", F.coalesce("direct", "by_label").alias("subtype"))


def cohort_parameters(spark: SparkSession, root: str, arrays: DataFrame) -> DataFrame:
    """(cohort, subtype, n_pcs, thresholds..., sex_sd, sex_cutoff) with the
    defaults (-1, 0.05 each, 5, -2) where a value is missing."""
    params = read_table(spark, root, "qc_params")

    def nan_null(c: str):
        return F.when(~F.isnan(F.col(c)), F.col(c))

    j = cohort_subtypes(spark, root, arrays).join(params, "subtype", "left")
    return j.select(
        "cohort", "subtype", F.coalesce("n_pcs", F.lit(-1)).alias("n_pcs"),
        *[F.coalesce(nan_null(c), F.lit(0.05)).alias(c) for c in
          ("p_beadnum_samples", "p_detection_samples", "p_beadnum_cpgs", "p_detection_cpgs")],
        F.coalesce(nan_null("sex_sd"), F.lit(5.0)).alias("sex_sd"),
        F.coalesce(nan_null("sex_cutoff"), F.lit(-2.0)).alias("sex_cutoff"))


class ControlModel:
    """Control components, signal quantiles and the chosen number of
    components of a set of arrays, each stored once as a table.

    ``corrected`` holds the arrays' background-corrected intensities.  The
    components come from the raw intensities of the same arrays, so arrays that
    quality control removed have no say in them."""

    def __init__(self, s: ScannerInputs, corrected: DataFrame, arrays: DataFrame):
        spark, path = s.spark, scratch_path(s.spark, "control-model")

        def stored(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{path}/{name}")
            return spark.read.parquet(f"{path}/{name}")

        requested = cohort_parameters(spark, s.root, s.platforms).select("cohort", F.col("n_pcs").alias("requested"))
        most = max(FN.MAX_COMPONENTS, requested.agg(F.max("requested")).first()[0] or 0)
        raw = s.intens.join(arrays.select("sample_id"), "sample_id", "left_semi")
        self.scores = stored(FN.control_components(FN.control_summaries(raw, s.platforms, s.manifest), most), "scores")
        on_sex = s.manifest.where(F.col("chrom").isin("chrX", "chrY"))
        sexes = Q.predict_sex(G.raw_signals(raw, s.platforms, on_sex), s.sexes()).select(
            "sample_id", F.col("predicted").alias("sex"))
        self.series = stored(FN.signal_series(_signals_of(corrected, s), sexes), "series")
        self.quantiles = stored(FN.quantile_table(self.series), "quantiles")
        self.sums = stored(FN.fold_sums(self.quantiles, self.scores), "sums")
        self.residuals = stored(FN.cv_residuals(self.sums), "residuals")
        self.n_pcs = FN.choose_components(self.residuals, requested)

    def normalised(self) -> DataFrame:
        """Signals (sample_id, cohort, probe_id, meth, unmeth) on the adjusted quantiles."""
        adjusted = FN.adjusted_quantiles(self.quantiles, self.scores, self.sums, self.n_pcs)
        mapped = FN.map_to_quantiles(self.series, adjusted)
        return mapped.groupBy("sample_id", "cohort", "probe_id").agg(
            F.max(F.when(F.col("series").endswith("_M"), F.col("value"))).alias("meth"),
            F.max(F.when(F.col("series").endswith("_U"), F.col("value"))).alias("unmeth"))


def choose_control_pcs(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated residual of each number of control components per
    cohort, with the number chosen (qc_params, or the knee when -1)."""
    s = ScannerInputs(spark, root).stored()
    model = ControlModel(s, noob_corrected(spark, s), s.platforms)
    return model.residuals.join(model.n_pcs.withColumnRenamed("n_pcs", "_chosen"), "cohort").select(
        "cohort", "n_pcs", "residual", (F.col("n_pcs") == F.col("_chosen")).alias("chosen"))


def normalize_functional(spark: SparkSession, root: str) -> DataFrame:
    """Functional normalisation of background-corrected signals, with the
    number of control components from qc_params or the residual knee."""
    s = ScannerInputs(spark, root).stored()
    out = ControlModel(s, noob_corrected(spark, s), s.platforms).normalised()
    return G.with_ratios(out, FUNNORM_OFFSET).select("sample_id", "probe_id", "meth", "unmeth", "beta")


def route_a(spark: SparkSession, root: str, per_cohort_params: bool) -> DataFrame:
    """Raw intensities to a QC-filtered, functionally normalised beta dataset
    (sample_id, probe_id, cohort, beta).

    Background and dye correction treat every array by itself, so the shared
    corrected table serves here too; the arrays that quality control removes leave
    before anything else is taken over a cohort, the failure shares of probes included."""
    s = ScannerInputs(spark, root).stored()
    cells = s.stored_cells()
    params = cohort_parameters(spark, root, s.platforms)

    def flags(some: DataFrame) -> DataFrame:
        shares = Q.qc_shares(some)
        return Q.flag_shares_by_cohort(shares, params) if per_cohort_params else Q.flag_shares(shares)

    if per_cohort_params:
        sex = Q.predict_sex_by_cohort(cells, s.sexes(), params)
    else:
        sex = Q.predict_sex(cells, s.sexes())
    inten = Q.intensity_outliers(cells)
    ctl = Q.control_outliers(G.control_summaries(s.intens, s.platforms, s.manifest))
    path = scratch_path(spark, "route-a")
    Q.array_issues(flags(cells), sex, inten, ctl).write.mode("overwrite").parquet(f"{path}/issues")
    bad = spark.read.parquet(f"{path}/issues").where(F.col("issue").isin(list(Q.REMOVING_ISSUES))).select("sample_id").distinct()
    s.platforms.join(bad, "sample_id", "left_anti").select("sample_id").write.mode("overwrite").parquet(f"{path}/kept_arrays")
    kept = spark.read.parquet(f"{path}/kept_arrays")
    cells = cells.join(kept, "sample_id", "left_semi")
    flags(cells).where(F.col("entity") == "probe").write.mode("overwrite").parquet(f"{path}/removed_probes")
    bad_probes = spark.read.parquet(f"{path}/removed_probes").select("cohort", F.col("id").alias("probe_id")).distinct()
    corrected = noob_corrected(spark, s).join(kept, "sample_id", "left_semi")
    normed = G.with_ratios(ControlModel(s, corrected, kept).normalised(), FUNNORM_OFFSET)
    failed = cells.where(G.failed_cell()).select("sample_id", "probe_id", F.lit(True).alias("_failed"))
    out = (normed.join(failed, ["sample_id", "probe_id"], "left")
           .join(bad_probes, ["cohort", "probe_id"], "left_anti")
           .select("sample_id", "probe_id", "cohort",
                   F.when(F.col("_failed").isNull(), F.col("beta")).alias("beta")))
    out.write.mode("overwrite").parquet(f"{path}/dataset")
    return spark.read.parquet(f"{path}/dataset")


def functional_norm_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Route A with the default QC thresholds."""
    return route_a(spark, root, per_cohort_params=False)


def cohort_preprocess_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Route A for every cohort at once, each with its own qc_params row
    (thresholds, sex cut-off and spread, component count)."""
    return route_a(spark, root, per_cohort_params=True)


def mixture_bg_preprocess(spark: SparkSession, root: str, adjust_type2: bool = True) -> DataFrame:
    """Route B: mixture background and dye correction, signal QC filter,
    beta, optional type II adjustment and outlier masking; per cohort."""
    s = ScannerInputs(spark, root).stored()
    cells = s.stored_cells()
    kept, dropped = Q.signal_route_qc(cells, G.control_summaries(s.intens, s.platforms, s.manifest))
    path = scratch_path(spark, "route-b")
    kept.write.mode("overwrite").parquet(f"{path}/kept_arrays")
    dropped.write.mode("overwrite").parquet(f"{path}/dropped_probes")
    kept, dropped = spark.read.parquet(f"{path}/kept_arrays"), spark.read.parquet(f"{path}/dropped_probes")
    intens = s.intens.join(kept.select("sample_id"), "sample_id", "left_semi")
    corrected = NZ.dye_balance(NZ.mixture_background(intens, s.platforms, s.manifest), s.platforms, s.manifest)
    signals = G.with_ratios(_signals_of(corrected, s), FUNNORM_OFFSET).join(dropped, ["cohort", "probe_id"], "left_anti")
    betas = signals.select("sample_id", "probe_id", "cohort", "beta")
    if adjust_type2:
        adjusted = B.normalize_bmiq(betas.select("sample_id", "probe_id", "beta"), probe_designs(s.manifest))
        betas = adjusted.join(betas.select("sample_id", "probe_id", "cohort"), ["sample_id", "probe_id"]).select(
            "sample_id", "probe_id", "cohort", "beta")
    masked = mask_outliers(betas, 3.0).join(betas.select("sample_id", "probe_id", "cohort"), ["sample_id", "probe_id"])
    out = masked.select("sample_id", "probe_id", "cohort", "beta")
    out.write.mode("overwrite").partitionBy("cohort").parquet(f"{path}/dataset")
    return spark.read.parquet(f"{path}/dataset").select("sample_id", "probe_id", F.col("cohort").cast("string"), "beta")
