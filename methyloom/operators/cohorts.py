"""Operators across cohorts: stacking datasets on their shared probes,
aligning a query cohort to a training probe list, and masking outliers
within each probe."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from methyloom.operators.cells import clean_cells, sample_ids


def shared_probes(beta_values: DataFrame) -> DataFrame:
    """Probe ids present (with any value, NULL included) in every cohort of
    the table.  Counted from distinct (cohort, probe) pairs, so the shuffle
    carries one row per cohort and probe, never the cells."""
    pairs = beta_values.select("cohort", "probe_id").distinct()
    n_cohorts = beta_values.select("cohort").distinct().agg(F.count("*").alias("_n"))
    per_probe = pairs.groupBy("probe_id").agg(F.count("*").alias("_k"))
    return (per_probe.crossJoin(F.broadcast(n_cohorts))
            .where(F.col("_k") == F.col("_n")).select("probe_id"))


def combine_cohorts(beta_values: DataFrame, pheno: DataFrame,
                    exclude: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(cells, pheno) of the cohorts not excluded, stacked on the probes they
    all share.  The probe set does not depend on cohort order, and excluding
    a cohort can only add shared probes."""
    raw = beta_values
    if exclude:
        raw = raw.where(~F.col("cohort").isin(list(exclude)))
    kept = raw.join(shared_probes(raw), "probe_id", "left_semi")
    cells = clean_cells(kept, keep_cohort=True)
    samples = sample_ids(raw)
    return cells, pheno.join(samples, "sample_id", "left_semi")


def align_to_training(train: DataFrame, query: DataFrame, method: str = "mid") -> DataFrame:
    """Query samples over exactly the training probes.

    A present pair keeps its cleaned beta (NULL stays NULL); an absent pair
    is filled with 0.5 (``mid``) or with the query's background beta, the
    mean over its probes of each probe's mean observed beta
    (``background``).  ``filled`` marks the absent pairs.
    """
    if method not in ("mid", "background"):
        raise ValueError(f"unknown fill method {method!r}")
    train_probes = train.select("probe_id").distinct()
    cells = clean_cells(query)
    if method == "mid":
        fill = cells.sparkSession.range(1).select(F.lit(0.5).alias("_fill"))
    else:
        fill = (cells.groupBy("probe_id").agg(F.avg("beta").alias("_m"))
                .agg(F.avg("_m").alias("_fill")))
    grid = train_probes.crossJoin(sample_ids(query))
    return (grid.join(cells.withColumn("_present", F.lit(True)), ["probe_id", "sample_id"], "left")
            .crossJoin(F.broadcast(fill))
            .select("sample_id", "probe_id",
                    F.when(F.col("_present"), F.col("beta")).otherwise(F.col("_fill")).alias("beta"),
                    F.col("_present").isNull().alias("filled")))


def mask_outliers(cells: DataFrame, k: float = 3.0) -> DataFrame:
    """Blank values below q1 − k·iqr or above q3 + k·iqr of their probe
    (linearly interpolated quartiles over observed values); ``masked`` marks
    what this step blanked.

    Quartiles are exact per probe: a probe group holds one value per sample,
    so the buffer is bounded by the cohort size, not by the matrix.
    """
    q = (cells.where(F.col("beta").isNotNull()).groupBy("probe_id")
         .agg(F.percentile("beta", 0.25).alias("_q1"), F.percentile("beta", 0.75).alias("_q3")))
    iqr = F.col("_q3") - F.col("_q1")
    out = (F.col("beta") < F.col("_q1") - F.lit(k) * iqr) | (F.col("beta") > F.col("_q3") + F.lit(k) * iqr)
    return (cells.join(q, "probe_id", "left")
            .withColumn("masked", F.coalesce(out, F.lit(False)))
            .select("sample_id", "probe_id",
                    F.when(F.col("masked"), None).otherwise(F.col("beta")).alias("beta"), "masked"))
