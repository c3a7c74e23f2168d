"""Reference-free deconvolution: betas Y (probes × samples) ≈ M Ωᵀ with K
profiles M in [0, 1] and proportions Ω ≥ 0, Σ ≤ 1 per sample.

Alternating least squares: the proportion step solves one small simplex
problem per sample, the profile step one box problem per probe; each is
reduced to K×K normal equations by native grouped sums, so a step costs one
shuffle of the cells.  Every round's factors are written and read back,
which bounds the lineage however many rounds run.
"""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from methyloom.operators import solvers as V


def initial_profiles(cells: DataFrame, k: int, seed: int = 1, dims: int = 32) -> DataFrame:
    """(probe_id, mu): mean beta of each probe within K sample clusters.
    The clusters come from bisecting k-means on a random-projection sketch
    of each sample (``dims`` coordinates), which keeps the clustering cheap
    however many probes there are."""
    from methyloom.operators.neighbors import projection_sketch
    sketch = projection_sketch(cells, dims)
    vecs = sketch.groupBy("sample_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("probe_id", "beta"))), lambda s: s["beta"]).alias("f"))
    vecs = vecs.select("sample_id", array_to_vector("f").alias("f"))
    model = BisectingKMeans(k=k, seed=seed, maxIter=10, featuresCol="f", predictionCol="cluster").fit(vecs)
    clusters = model.transform(vecs).select("sample_id", "cluster")
    means = cells.join(clusters, "sample_id").groupBy("probe_id", "cluster").agg(F.avg("beta").alias("m"))
    comps = cells.sparkSession.range(k).withColumnRenamed("id", "cluster")
    grid = cells.select("probe_id").distinct().crossJoin(F.broadcast(comps))
    full = grid.join(means, ["probe_id", "cluster"], "left").withColumn("m", F.coalesce("m", F.lit(0.5)))
    return full.groupBy("probe_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("cluster", "m"))), lambda s: s["m"]).alias("mu"))


def reference_free(cells: DataFrame, k: int, rounds: int, path: str) -> tuple[DataFrame, DataFrame]:
    """(proportions (sample_id, component, proportion), profiles (probe_id,
    component, beta)) after ``rounds`` alternating steps."""
    spark = cells.sparkSession
    # The observed cells feed every round; they are written once.
    cells.where(F.col("beta").isNotNull()).select("sample_id", "probe_id", "beta").write.mode(
        "overwrite").parquet(f"{path}/observed")
    obs = spark.read.parquet(f"{path}/observed")
    mu = initial_profiles(obs, k)
    for r in range(rounds):
        eq_s = V.normal_equations(obs.join(mu, "probe_id"), ["sample_id"], "mu", "beta", k)
        omega = V.solve_groups(eq_s, ["sample_id"], k, "simplex").select("sample_id", F.col("w").alias("omega"))
        omega.write.mode("overwrite").parquet(f"{path}/omega-{r}")
        omega = spark.read.parquet(f"{path}/omega-{r}")
        eq_p = V.normal_equations(obs.join(omega, "sample_id"), ["probe_id"], "omega", "beta", k)
        mu = V.solve_groups(eq_p, ["probe_id"], k, "box").select("probe_id", F.col("w").alias("mu"))
        mu.write.mode("overwrite").parquet(f"{path}/mu-{r}")
        mu = spark.read.parquet(f"{path}/mu-{r}")
    proportions = omega.select("sample_id", F.posexplode("omega").alias("component", "proportion"))
    profiles = mu.select("probe_id", F.posexplode("mu").alias("component", "beta"))
    return proportions, profiles
