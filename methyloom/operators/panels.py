"""Cell-type panels from tubes that hold one sorted cell type each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from methyloom.functions.special import t_test_p

NO_VARIANCE = 1e-20  # sums of squares below this are rounding error


def type_contrasts(cells: DataFrame, tubes: DataFrame) -> DataFrame:
    """(probe_id, cell_type, mean, difference, p_value): each type's tubes against all other tubes.

    ``tubes`` holds sample_id and cell_type.  p is of the two-sided t test with pooled variance; unequal means
    without any variance give 0.  One row per probe and type is all that is compared: the other
    types' spread about their common mean follows from their counts, means and sums of squares."""
    per = (cells.where(F.col("beta").isNotNull()).join(tubes, "sample_id").groupBy("probe_id", "cell_type").agg(
        F.count("*").cast("double").alias("n"), F.avg("beta").alias("mean"), (F.var_pop("beta") * F.count("*")).alias("ss")))
    pairs = per.groupBy("probe_id").agg(F.collect_list(F.struct("cell_type", "n", "mean", "ss")).alias("_all"))
    each = pairs.select("probe_id", "_all", F.explode("_all").alias("_t")).select(
        "probe_id", "_t.*", F.filter("_all", lambda o: o["cell_type"] != F.col("_t.cell_type")).alias("_others"))

    def total(value) -> Column:
        return F.aggregate("_others", F.lit(0.0), lambda acc, o: acc + value(o))

    each = each.where(F.size("_others") > 0).withColumn("n2", total(lambda o: o["n"]))
    each = each.withColumn("mean2", total(lambda o: o["n"] * o["mean"]) / F.col("n2"))
    each = each.withColumn("squares", F.col("ss") + total(
        lambda o: o["ss"] + o["n"] * (o["mean"] - F.col("mean2")) * (o["mean"] - F.col("mean2"))))
    # Rounded, so that equal differences tie whatever the order of their sums.
    each = each.withColumn("difference", F.round(F.col("mean") - F.col("mean2"), 12)).withColumn("df", F.col("n") + F.col("n2") - 2)
    varied = F.col("squares") > NO_VARIANCE
    error = F.sqrt(F.col("squares") / F.col("df") * (1 / F.col("n") + 1 / F.col("n2")))
    each = each.withColumn("t", F.when(varied & (F.col("df") > 0), F.col("difference") / error))
    return each.select("probe_id", "cell_type", "mean", "difference", F.when(
        ~varied, F.when(F.col("difference") != 0, 0.0).otherwise(1.0)).otherwise(t_test_p(F.col("t"), F.col("df"))).alias("p_value"))


def marker_panel(cells: DataFrame, tubes: DataFrame, name: str, n: int = 50, below: float = 1e-8) -> DataFrame:
    """(panel, cell_type, probe_id, beta): the markers of all types with every type's mean beta.

    A type's markers are the ``n`` probes that exceed the other types most and the ``n`` that fall
    below them most, among those with p under ``below``."""
    contrasts = type_contrasts(cells, tubes)
    side = Window.partitionBy("cell_type", F.signum("difference")).orderBy(F.abs("difference").desc(), "probe_id")
    found = contrasts.where((F.col("p_value") < below) & (F.col("difference") != 0)).withColumn("_place", F.row_number().over(side))
    markers = found.where(F.col("_place") <= n).select("probe_id").distinct()
    return contrasts.join(markers, "probe_id", "left_semi").select(F.lit(name).alias("panel"), "cell_type", "probe_id", F.col("mean").alias("beta"))
