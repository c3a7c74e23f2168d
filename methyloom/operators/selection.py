"""Feature selection: rank probes by spread or smoothness and keep the best n."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from methyloom.operators import neighbors as N
from methyloom.operators.blocks import vectors
from methyloom.session import cut_lineage

EDGES_AT_ONCE = 1000  # edges of the sample graph that are multiplied in one go


def probe_mad(cells: DataFrame, stored: bool = False) -> DataFrame:
    """Mean absolute deviation about the probe mean over observed cells (not
    the median deviation).  Probes with no observed cell are left out.

    ``stored`` cells, which are cheap to read, are read twice instead of shuffled: once for
    the means, which are written, and once for the deviations."""
    obs = cells.where(F.col("beta").isNotNull())
    if stored:
        centred = obs.join(cut_lineage(obs.groupBy("probe_id").agg(F.avg("beta").alias("_mu"))), "probe_id")
    else:
        centred = obs.withColumn("_mu", F.avg("beta").over(Window.partitionBy("probe_id")))
    return centred.groupBy("probe_id").agg(F.avg(F.abs(F.col("beta") - F.col("_mu"))).alias("mad"))


def rank_scores(scores: DataFrame, score: str, n: int | None, descending: bool = True) -> DataFrame:
    """Keep the n best rows of a per-probe score table with a 1-based rank;
    ties go to the smaller probe_id.

    The table holds one row per probe (bounded by the array design, not by the
    number of samples), so the final ordering runs over probe statistics only,
    never over cells.
    """
    order = [F.col(score).desc() if descending else F.col(score).asc(), F.col("probe_id").asc()]
    kept = scores.orderBy(*order)
    if n is not None:
        kept = kept.limit(int(n))
    return kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def select_top_mad(cells: DataFrame, n: int | None = 300000, stored: bool = False) -> DataFrame:
    """(probe_id, mad, rank) of the n probes with the largest mean absolute
    deviation.  ``stored``: see ``probe_mad``."""
    return rank_scores(probe_mad(cells, stored), "mad", n).select("probe_id", "mad", "rank")


def undirected_edges(knn: DataFrame) -> DataFrame:
    """(a, b) with a < b for every pair where either is among the other's
    nearest neighbours; each edge once."""
    return knn.select(F.least("sample_id", "neighbor_id").alias("a"),
                      F.greatest("sample_id", "neighbor_id").alias("b")).distinct()


def select_spectral(cells: DataFrame, knn: DataFrame, n: int | None) -> DataFrame:
    """(probe_id, score, rank): score = 1 − Σ_edges 2·f_a·f_b ÷ Σ_a d_a·f_a²
    over the sample graph with unit weights; smaller is smoother.

    Work is edges × probes (the graph is sparse: at most k edges per sample
    each way).  Every task knows the graph and scores its own probes."""
    num, spans = N.numbered_samples(cells.select(F.lit("").alias("grp"), "sample_id"))
    width = spans[-1][1] if spans else 0
    edges = undirected_edges(knn).select(F.col("a").alias("sample_id"), F.col("b").alias("neighbor_id"))
    shared = cells.sparkSession.sparkContext.broadcast(N.numbered_edges(edges, num))

    def smoothness(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = shared.value
        degree = np.bincount(np.append(a, b), minlength=width)
        for part in parts:
            for names, v in zip(part["probes"], part["x"]):
                f = np.nan_to_num(np.frombuffer(v.as_buffer()).reshape(-1, width))
                joint = sum((f[:, a[at : at + EDGES_AT_ONCE]] * f[:, b[at : at + EDGES_AT_ONCE]]).sum(1) for at in range(0, len(a), EDGES_AT_ONCE))
                own = (f * f) @ degree.astype(float)
                score = 1 - np.divide(2.0 * joint, own, out=np.full(len(f), np.nan), where=own > 0)
                yield pa.RecordBatch.from_arrays([names.values, pa.array(score, from_pandas=True)], names=["probe_id", "score"])

    scores = N.packed(cells.select("sample_id", "probe_id", "beta"), num, width).mapInArrow(smoothness, "probe_id string, score double")
    return rank_scores(scores.where(F.col("score").isNotNull()), "score", n, descending=False).select(
        "probe_id", "score", "rank")


def feature_vectors(matrix: DataFrame) -> DataFrame:
    """(sample_id, features): element i is the beta of the probe of rank i,
    NULL when the sample lacks it; every vector has one element per rank.

    One sample's vector is bounded by the probe count of the array design."""
    n_probes = matrix.select("probe_id").distinct().agg(F.count("*"))
    return vectors(matrix.select("sample_id", F.col("rank").alias("place"), F.col("beta").cast("double").alias("value")), n_probes).withColumnRenamed(
        "v", "features")


def probe_correlations(cells: DataFrame) -> DataFrame:
    """(i, j, s): Pearson correlation of every ordered pair of the given
    probes over samples observing both (NULL when undefined).  Meant for a
    short probe list: the pairs are probes² per sample."""
    obs = cells.where(F.col("beta").isNotNull()).select("sample_id", "probe_id", "beta")
    a = obs.select("sample_id", F.col("probe_id").alias("i"), F.col("beta").alias("x"))
    b = obs.select("sample_id", F.col("probe_id").alias("j"), F.col("beta").alias("y"))
    r = a.join(b, "sample_id").groupBy("i", "j").agg(F.corr("x", "y").alias("s"))
    return r.withColumn("s", F.when(~F.isnan("s"), F.col("s")))


def similarity_to_distance(sims: DataFrame, i: str = "i", j: str = "j", s: str = "s") -> DataFrame:
    """D(i, j) = 1 − (s(i, j) + s(j, i)) ÷ 2 over every ordered pair of the
    id set; NULL when either similarity is NULL or absent."""
    ids = sims.select(F.col(i).alias("_id")).union(sims.select(F.col(j).alias("_id"))).distinct()
    pairs = ids.select(F.col("_id").alias("i")).crossJoin(ids.select(F.col("_id").alias("j")))
    fwd = sims.select(F.col(i).alias("i"), F.col(j).alias("j"), F.col(s).alias("_s1"))
    rev = sims.select(F.col(j).alias("i"), F.col(i).alias("j"), F.col(s).alias("_s2"))
    return (pairs.join(fwd, ["i", "j"], "left").join(rev, ["i", "j"], "left")
            .select("i", "j", (F.lit(1.0) - (F.col("_s1") + F.col("_s2")) / F.lit(2.0)).alias("distance")))


def select_on_train_val(cells: DataFrame, splits: DataFrame, n: int | None) -> DataFrame:
    """(sample_id, split, probe_id, beta, rank): probes ranked by mean
    absolute deviation over train and validation samples only, kept for
    samples of every split, so test values never move the selection."""
    labelled = cells.join(splits.select("sample_id", "split"), "sample_id")
    fit = labelled.where(F.col("split").isin("train", "val"))
    ranked = select_top_mad(fit, n)
    return labelled.join(ranked.select("probe_id", "rank"), "probe_id").select(
        "sample_id", "split", "probe_id", "beta", F.col("rank").cast("long"))
