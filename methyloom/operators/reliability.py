"""How well each probe repeats its value when the same DNA is scanned again."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

NO_SPREAD = 1e-24  # below this a mean square is rounding error, far under one step of the scanner


def probe_reliability(betas: DataFrame, arrays: DataFrame, min_icc: float = 0.5) -> DataFrame:
    """(probe_id, n_arrays, n_specimens, icc, reliable) for every probe of ``betas``.

    ``arrays`` holds sample_id, specimen and plate.  Plates differ by a constant per probe, so each beta is taken
    about its probe's mean on the plate.  icc is the intraclass correlation of a one-way analysis of
    variance over specimens: the share of a probe's variance that lies between specimens, corrected
    for unequal numbers of scans.  It is NULL, and the probe not reliable, with one specimen, without
    any repeated scan or without any variance."""
    known = betas.join(arrays, "sample_id")
    plates = known.groupBy("probe_id", "plate").agg(F.avg("beta").alias("_plate_mean"))
    about = known.join(plates, ["probe_id", "plate"]).withColumn("beta", F.col("beta") - F.col("_plate_mean"))
    per = about.groupBy("probe_id", "specimen").agg(
        F.count("beta").alias("n"), F.avg("beta").alias("mean"), (F.var_pop("beta") * F.count("beta")).alias("within"))
    # The centred betas of a probe sum to 0, so its specimens' means lie about 0 too.
    s = per.groupBy("probe_id").agg(
        F.sum("n").alias("n_arrays"), F.count(F.when(F.col("n") > 0, 1)).alias("n_specimens"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum("within").alias("within"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("between"))
    n, groups = F.col("n_arrays"), F.col("n_specimens")
    msb, msw = F.try_divide("between", groups - 1), F.try_divide("within", n - groups)
    k = F.try_divide(n - F.try_divide("nn", n), groups - 1)
    total = msb + (k - 1) * msw
    icc = F.when((groups >= 2) & (n > groups) & (F.abs(total) > NO_SPREAD), (msb - msw) / total)
    return s.select("probe_id", "n_arrays", "n_specimens", icc.alias("icc")).withColumn(
        "reliable", F.coalesce(F.col("icc") >= min_icc, F.lit(False)))
