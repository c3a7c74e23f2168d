"""Cell-type composition jobs: reference projection, summaries per cell type
and disease, row-normalised mixes and reference-free factorisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from methyloom.operators import cellmix as X
from methyloom.operators import cells as C
from methyloom.operators.panels import marker_panel
from methyloom.plans.matrix_jobs import load_cells
from methyloom.session import scratch_path
from methyloom.sources.tables import read_table

PANEL = "blood_sorted_a"


def cell_counts(spark: SparkSession, root: str, panel: str = PANEL) -> DataFrame:
    cells = load_cells(spark, root)
    profiles = X.panel_profiles(read_table(spark, root, "cell_refs"), panel)
    first = profiles.select("types").first()
    n_types = len(first["types"]) if first else 0
    samples = C.sample_ids(read_table(spark, root, "beta_values"))
    return X.estimate_cell_counts(cells, samples, profiles, n_types)


def estimate_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cell-type proportions of every sample against the blood panel."""
    return cell_counts(spark, root)


def cell_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of the estimated proportions per cell type."""
    return X.box_summary(cell_counts(spark, root))


def cell_mix_by_disease(spark: SparkSession, root: str) -> DataFrame:
    """Mean estimated proportions per cohort, disease label and cell type."""
    est = cell_counts(spark, root)
    pheno = read_table(spark, root, "pheno").select("sample_id", "cohort", F.trim("disease").alias("disease"))
    return est.join(pheno, "sample_id").groupBy("cohort", "disease", "cell_type").agg(
        F.count("proportion").alias("n"), F.avg("proportion").alias("mean_proportion"))


def row_normalize(spark: SparkSession, root: str, transpose: bool = False) -> DataFrame:
    """Estimated proportions divided by each sample's total (or each cell
    type's total when transposed)."""
    return X.row_normalize(cell_counts(spark, root), "sample_id", "cell_type", "proportion", transpose)


def deconvolve_reference_free(spark: SparkSession, root: str, k: int = 7, rounds: int = 10) -> DataFrame:
    """K cell profiles in [0, 1] and non-negative proportions (Σ ≤ 1) fitted
    without a reference panel; returns the proportions and writes the
    profiles as a table."""
    from methyloom.operators.deconvolve import reference_free
    path = scratch_path(spark, "deconvolution")
    proportions, profiles = reference_free(load_cells(spark, root), k, rounds, path)
    profiles.write.mode("overwrite").parquet(f"{path}/profiles")
    return proportions


def sorted_panel_cell_counts(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Cell-type proportions of the blended tubes against a panel built from the sorted
    ones.  The panel is written as a reference table."""
    tubes = read_table(spark, root, "blend_samples").select("sample_id", F.col("sorted_type").alias("cell_type"))
    raw = read_table(spark, root, "blend_betas")
    path, is_sorted = scratch_path(spark, "sorted-panel"), F.col("cell_type").isNotNull()
    marker_panel(C.clean_cells(raw), tubes.where(is_sorted), "sorted_tubes", n).write.parquet(f"{path}/panel")
    profiles = X.panel_profiles(spark.read.parquet(f"{path}/panel"), "sorted_tubes")
    types = tubes.where(is_sorted).select("cell_type").distinct()
    blends = C.sample_ids(raw).join(tubes.where(~is_sorted), "sample_id", "left_semi")
    cells = C.clean_cells(raw.join(profiles, "probe_id", "left_semi"))
    found = X.estimate_cell_counts(cells, blends, profiles, types.count())
    # Without any marker there is no estimate, but every blend still has its rows.
    return blends.crossJoin(types).join(found, ["sample_id", "cell_type"], "left").select(
        "sample_id", "cell_type", "proportion", F.coalesce("n_markers", F.lit(0)).cast("long").alias("n_markers"))
