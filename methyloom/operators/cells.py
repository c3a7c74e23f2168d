"""The long cell table and the samples × probes grid.

A beta matrix is kept long: one row per (sample_id, probe_id).  The raw table
may hold NaN, exact repeats and repeats that disagree; ``clean_cells`` turns it
into one row per pair where NaN is NULL, a repeat counts once and a pair whose
observed values disagree is NULL (missing).

The cleaned table is hash-partitioned on ``probe_id``.  Per-probe statistics,
the grid expansion and the join back to the cells all reuse that partitioning,
so a whole matrix step costs the single shuffle of the raw rows.  Probe keys
are not skewed: a probe holds at most one row per sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def nan_to_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def clean_cells(beta_values: DataFrame, keep_cohort: bool = False) -> DataFrame:
    """One row per (sample_id, probe_id) with NaN as NULL, repeats once and
    conflicting pairs NULL.  NULL rows beside an observed value do not
    conflict with it.

    Betas are compared as arrays of one number, for which Spark sorts a task's rows and merges
    neighbours; a hash table of all pairs would take several times the memory."""
    cols = [F.col("sample_id"), F.col("probe_id"), nan_to_null("beta").alias("beta")]
    if keep_cohort:
        cols.append(F.col("cohort"))
    seen = F.when(F.col("beta").isNotNull(), F.array("beta"))
    aggs = [F.min(seen)[0].alias("_lo"), F.max(seen)[0].alias("_hi")]
    if keep_cohort:
        aggs.append(F.max("cohort").alias("cohort"))
    out = (
        beta_values.select(*cols)
        .repartition("probe_id")
        .groupBy("probe_id", "sample_id")
        .agg(*aggs)
        .withColumn("beta", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")))
    )
    keep = ["sample_id", "probe_id", "beta"] + (["cohort"] if keep_cohort else [])
    return out.select(*keep)


def sample_ids(table: DataFrame) -> DataFrame:
    """Distinct sample ids.  Pass the raw table: the scan reads one column and
    the map-side distinct shrinks the shuffle to the id list."""
    return table.select("sample_id").distinct()


def probe_ids(table: DataFrame) -> DataFrame:
    return table.select("probe_id").distinct()


def expand_grid(samples: DataFrame, probes: DataFrame) -> DataFrame:
    """Every (sample_id, probe_id) of the matrix.

    The full grid *is* the output of the matrix operators (a missing value is
    a NULL row, never an absent one), so its size equals the matrix.  The probe
    side keeps its partitioning on ``probe_id`` and the sample list is the
    replicated side; AQE broadcasts it only when its measured size is under
    the broadcast threshold, and otherwise plans a partitioned product.
    """
    return probes.select("probe_id").crossJoin(samples.select("sample_id"))


def to_grid(cells: DataFrame, samples: DataFrame | None = None, probes: DataFrame | None = None) -> DataFrame:
    """Cells over the full grid of the given (default: all named) samples and
    probes; absent pairs become NULL rows."""
    samples = sample_ids(cells) if samples is None else samples
    probes = probe_ids(cells) if probes is None else probes
    grid = expand_grid(samples, probes)
    return (grid.join(cells.select("sample_id", "probe_id", "beta"), ["probe_id", "sample_id"], "left")
            .select("sample_id", "probe_id", "beta"))


def observed(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("beta").isNotNull())


def probe_means(cells: DataFrame) -> DataFrame:
    """Mean over observed samples of each probe (NULL for a probe with none)."""
    return cells.groupBy("probe_id").agg(F.avg("beta").alias("probe_mean"))
