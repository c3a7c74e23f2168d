"""Association of every probe with a number such as age, adjusted for other covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from methyloom.functions.special import t_test_p


def probe_association(cells: DataFrame, samples: DataFrame) -> DataFrame:
    """(probe_id, n, slope, std_error, t_stat, p_value, q_value) for every probe of ``cells``.

    ``samples`` holds sample_id, x (the number), level (0 or 1) and cohort, none of
    them NULL; other samples and missing betas take no part.  Each probe's betas are regressed on x, the level
    and one term per cohort.  Instead of a wide design, all three are centred within each cohort, which
    gives the same slope: per probe and cohort a row of variances and covariances, then sums of those.
    p is two-sided; q is p adjusted for the false discovery rate (Benjamini and Hochberg).  All columns after
    n are NULL when x follows from the other terms, no degree of freedom is left or all betas are equal."""
    used = cells.where(F.col("beta").isNotNull()).join(samples, "sample_id")
    pairs = {"xx": ("x", "x"), "xl": ("x", "level"), "ll": ("level", "level"), "xy": ("x", "beta"), "ly": ("level", "beta"), "yy": ("beta", "beta")}
    per = used.groupBy("probe_id", "cohort").agg(
        F.count("*").alias("n"), F.min("beta").alias("low"), F.max("beta").alias("high"),
        *[(F.count("*") * F.covar_pop(a, b)).alias(name) for name, (a, b) in pairs.items()])
    s = per.groupBy("probe_id").agg(
        F.sum("n").alias("n"), F.count("*").alias("cohorts"), (F.min("low") == F.max("high")).alias("flat"),
        *[F.sum(name).alias(name) for name in pairs])
    has_level = F.col("ll") > 1e-9
    # What is left of x and beta once the level has explained its part.
    def rest(name: str, a: str, b: str) -> F.Column:
        return F.col(name) - F.when(has_level, F.col(a) * F.col(b) / F.col("ll")).otherwise(0.0)

    s = s.select("probe_id", "n", "flat", "xx", rest("xx", "xl", "xl").alias("rx"), rest("xy", "xl", "ly").alias("rxy"),
                 rest("yy", "ly", "ly").alias("ry"), (F.col("n") - F.col("cohorts") - has_level.cast("long") - 1).alias("df"))
    sound = ~F.col("flat") & (F.col("df") > 0) & (F.col("rx") > 1e-9 * F.col("xx"))
    s = s.withColumn("slope", F.when(sound, F.col("rxy") / F.col("rx")))
    error = F.sqrt(F.greatest(F.col("ry") - F.col("slope") * F.col("rxy"), F.lit(0.0)) / F.col("df") / F.col("rx"))
    s = s.withColumn("std_error", F.when(sound, error)).withColumn("t_stat", F.try_divide("slope", "std_error"))

    s = s.withColumn("p_value", t_test_p(F.col("t_stat"), F.col("df")))
    # One row per probe of the array design.
    tests = F.count("p_value").over(Window.partitionBy())
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("p_value"), "probe_id"))
    from_last = Window.orderBy(F.desc("_place")).rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_m", tests).withColumn("_place", place).withColumn(
        "q_value", F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), F.min(F.col("p_value") * F.col("_m") / F.col("_place")).over(from_last))))
    return cells.select("probe_id").distinct().join(s, "probe_id", "left").select(
        "probe_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "slope", "std_error", "t_stat", "p_value", "q_value")
