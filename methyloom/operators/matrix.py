"""Matrix-wide operators over the long cell table: missingness filter,
simple imputers, subsets and probe alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from methyloom.operators.cells import expand_grid, probe_ids, sample_ids


def missing_fractions(cells: DataFrame, samples: DataFrame | None = None,
                      probes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Missing share of every sample and probe of the grid, from counts only.

    Absent pairs are missing, so the share is 1 − observed ÷ grid size along
    the other axis; the grid itself is never materialised for this.
    """
    samples = sample_ids(cells) if samples is None else samples
    probes = probe_ids(cells) if probes is None else probes
    n_samples = samples.agg(F.count("*").alias("n_samples"))
    n_probes = probes.agg(F.count("*").alias("n_probes"))
    obs = cells.where(F.col("beta").isNotNull())
    per_probe = (
        probes.join(obs.groupBy("probe_id").agg(F.count("*").alias("n_obs")), "probe_id", "left")
        .crossJoin(F.broadcast(n_samples))
        .select("probe_id", ((F.col("n_samples") - F.coalesce(F.col("n_obs"), F.lit(0))) / F.col("n_samples")).alias("missing"))
    )
    per_sample = (
        samples.join(obs.groupBy("sample_id").agg(F.count("*").alias("n_obs")), "sample_id", "left")
        .crossJoin(F.broadcast(n_probes))
        .select("sample_id", ((F.col("n_probes") - F.coalesce(F.col("n_obs"), F.lit(0))) / F.col("n_probes")).alias("missing"))
    )
    return per_sample, per_probe


def filter_missingness(cells: DataFrame, t_probe: float | None = None,
                       t_sample: float | None = None) -> DataFrame:
    """Drop probes and samples whose missing share is ≥ its threshold (None
    disables one).  Both shares come from the unfiltered matrix.  Returns the
    kept grid with NULL for missing cells."""
    per_sample, per_probe = missing_fractions(cells)
    samples = per_sample if t_sample is None else per_sample.where(F.col("missing") < t_sample)
    probes = per_probe if t_probe is None else per_probe.where(F.col("missing") < t_probe)
    grid = expand_grid(samples.select("sample_id"), probes.select("probe_id"))
    return (grid.join(cells.select("sample_id", "probe_id", "beta"), ["probe_id", "sample_id"], "left")
            .select("sample_id", "probe_id", "beta"))


def impute_mean(grid_cells: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Fill each NULL with the mean of the probe's observed values, taken from
    ``known`` (some of the samples) if given."""
    means = (grid_cells if known is None else known).groupBy("probe_id").agg(F.avg("beta").alias("_mean"))
    return (
        grid_cells.join(means, "probe_id")
        .select("sample_id", "probe_id", F.coalesce("beta", "_mean").alias("beta"))
    )


def impute_zero(grid_cells: DataFrame) -> DataFrame:
    return grid_cells.select("sample_id", "probe_id", F.coalesce("beta", F.lit(0.0)).alias("beta"))


def subset_samples(cells: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the listed samples (a DataFrame with a ``sample_id`` column)."""
    return cells.join(ids.select("sample_id").distinct(), "sample_id", "left_semi")


def subset_probes(cells: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells, lacking): the cells of the listed probes (probe_id, place) with each
    probe's ``ordinal`` from 1, and the listed probes that no cell names, which take
    no ordinal.  A repeated id counts at its first place."""
    first = listed.where(F.col("probe_id").isNotNull()).groupBy("probe_id").agg(F.min("place").alias("place"))
    named = probe_ids(cells)
    ordinals = first.join(named, "probe_id", "left_semi").select(
        "probe_id", F.row_number().over(Window.orderBy("place")).cast("long").alias("ordinal"))
    return cells.join(ordinals, "probe_id"), first.join(named, "probe_id", "left_anti").select("probe_id")


def set_background(cells: DataFrame, listed: DataFrame) -> DataFrame:
    """Overwrite the listed probes with one background value: the mean over
    the other probes of each probe's mean observed beta."""
    listed = listed.select("probe_id").distinct()
    others = cells.join(listed, "probe_id", "left_anti")
    background = (
        others.groupBy("probe_id").agg(F.avg("beta").alias("m"))
        .agg(F.avg("m").alias("_bg"))
    )
    flagged = cells.join(listed.withColumn("_listed", F.lit(True)), "probe_id", "left")
    return (
        flagged.crossJoin(F.broadcast(background))
        .select("sample_id", "probe_id",
                F.when(F.col("_listed"), F.col("_bg")).otherwise(F.col("beta")).alias("beta"))
    )


def assemble_dataset(cells: DataFrame, pheno: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cells, pheno, checks) of the samples present on both sides.  The
    checks row counts what the long table must never hold: repeated
    (sample_id, probe_id) pairs, NaN betas and cells of samples without
    covariates before trimming."""
    ids = cells.select("sample_id").distinct().join(pheno.select("sample_id"), "sample_id", "left_semi")
    kept_cells = cells.join(ids, "sample_id", "left_semi")
    kept_pheno = pheno.join(ids, "sample_id", "left_semi")
    repeats = cells.groupBy("sample_id", "probe_id").count().where(F.col("count") > 1).agg(
        F.count("*").alias("repeated_pairs"))
    nans = cells.agg(F.count(F.when(F.isnan("beta"), 1)).alias("nan_cells"))
    orphans = cells.join(pheno.select("sample_id"), "sample_id", "left_anti").agg(
        F.count("*").alias("cells_without_pheno"))
    return kept_cells, kept_pheno, repeats.crossJoin(nans).crossJoin(orphans)
