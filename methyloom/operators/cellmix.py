"""Cell-type composition: projection onto a reference panel, reference-free
factorisation, and summaries of the estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from methyloom.operators import solvers as V


def panel_profiles(cell_refs: DataFrame, panel: str) -> DataFrame:
    """(probe_id, types, profile): markers of the panel that every cell type
    measures, with the cell types in name order and their betas in that
    order.  The panel is a reference table bounded by its marker count."""
    rows = cell_refs.where(F.col("panel") == panel).select("probe_id", "cell_type", "beta")
    n_types = rows.select("cell_type").distinct().agg(F.count("*").alias("_t"))
    per = rows.groupBy("probe_id").agg(
        F.array_sort(F.collect_list(F.struct("cell_type", "beta"))).alias("_s"),
        F.count("beta").alias("_nb"))
    return (per.crossJoin(F.broadcast(n_types))
            .where((F.col("_nb") == F.col("_t")) & (F.size("_s") == F.col("_t")))
            .select("probe_id", F.transform("_s", lambda s: s["cell_type"]).alias("types"),
                    F.transform("_s", lambda s: s["beta"]).alias("profile")))


def estimate_cell_counts(cells: DataFrame, samples: DataFrame, profiles: DataFrame, n_types: int) -> DataFrame:
    """(sample_id, cell_type, proportion, n_markers): proportions w ≥ 0 with
    Σw ≤ 1 minimising the squared error between a sample's observed marker
    betas and Σ w_t·profile_t.  Samples observing fewer markers than cell
    types get NULL proportions.

    Per sample only the K×K normal equations are formed (native sums over
    its markers); the constrained solve runs on those small systems."""
    obs = cells.where(F.col("beta").isNotNull()).join(profiles, "probe_id")
    eqs = V.normal_equations(obs, ["sample_id"], "profile", "beta", n_types)
    types = profiles.agg(F.first("types").alias("types"))
    solved = V.solve_groups(eqs, ["sample_id"], n_types, "simplex", min_rows=n_types)
    full = (samples.select("sample_id").distinct().join(solved, "sample_id", "left")
            .crossJoin(F.broadcast(types)))
    return full.select(
        "sample_id", F.posexplode("types").alias("_i", "cell_type"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_markers"), "w").select(
        "sample_id", "cell_type", F.col("w")[F.col("_i")].alias("proportion"), "n_markers")


def box_summary(estimates: DataFrame, key: str = "cell_type", value: str = "proportion") -> DataFrame:
    """Per key over non-NULL values: n, quartiles by linear interpolation,
    whiskers (extreme values within 1.5 IQR of the quartiles) and the count
    of values beyond them."""
    v = estimates.where(F.col(value).isNotNull())
    q = v.groupBy(key).agg(F.count("*").alias("n"), F.percentile(value, 0.25).alias("q1"),
                           F.percentile(value, 0.5).alias("median"), F.percentile(value, 0.75).alias("q3"))
    j = v.join(q, key)
    iqr = F.col("q3") - F.col("q1")
    low, high = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    inside = (F.col(value) >= low) & (F.col(value) <= high)
    return j.groupBy(key, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col(value) >= low, F.col(value))).alias("whisker_low"),
        F.max(F.when(F.col(value) <= high, F.col(value))).alias("whisker_high"),
        F.count(F.when(~inside, 1)).cast("long").alias("n_outliers")).select(
        key, F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def row_normalize(table: DataFrame, row: str, col: str, value: str, transpose: bool = False) -> DataFrame:
    """(row_id, col_id, value): each value divided by the sum of its row's
    non-NULL values (NULL for a zero or NULL sum), rows being columns when
    ``transpose``."""
    r, c = (col, row) if transpose else (row, col)
    sums = table.groupBy(r).agg(F.sum(value).alias("_s"))
    return table.join(sums, r).select(
        F.col(r).cast("string").alias("row_id"), F.col(c).cast("string").alias("col_id"),
        F.when(F.col("_s") != 0, F.try_divide(F.col(value), F.col("_s"))).alias("value"))
