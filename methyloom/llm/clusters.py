"""Centroid clustering of whole-number vectors with Orchard's search.

Every centroid keeps a list of all centroids, nearest first.  A vector starts at the
centroid it belonged to before and walks that centroid's list.  Whenever it meets a closer
centroid, it jumps to that one's list.  A centroid that lies strictly beyond twice the
current distance, and all after it, cannot be closer (triangle inequality), so the
walk ends there.  All arithmetic is on integers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from methyloom.llm.tables import written
from methyloom.sources.tables import read_table

LARGEST = 2**26  # squared distances of components up to this size fit into 64 bits for some 500 dimensions
BLOCK = "ids binary, kind string, vectors binary, clusters binary, distances binary, size array<long>, inertia array<long>, sums array<long>"


def nearest(vectors: np.ndarray, centroids: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and the
    squared distance to it.  All vectors walk their lists side by side."""
    gaps = np.stack([((centroids - c) ** 2).sum(1) for c in centroids])
    lists = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, lists, 1)
    at, place = start.astype(np.int64), np.zeros(len(vectors), np.int64)
    best = ((vectors - centroids[at]) ** 2).sum(1)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[np.arange(len(vectors)), at] = True
    walking = np.arange(len(vectors))
    while len(walking):
        walking = walking[place[walking] < len(centroids)]
        walking = walking[gaps[at[walking], place[walking]] <= 4 * best[walking]]
        met = lists[at[walking], place[walking]]
        place[walking] += 1
        new = ~visited[walking, met]
        rows, met = walking[new], met[new]
        visited[rows, met] = True
        distance = ((vectors[rows] - centroids[met]) ** 2).sum(1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (met < at[rows]))
        rows = rows[closer]
        at[rows], best[rows], place[rows] = met[closer], distance[closer], 0
    return at, best


def _assigned(ids: bytes, vectors: np.ndarray, start: np.ndarray, centroids: np.ndarray) -> dict:
    """One block of vectors with their clusters, and what the block adds to each cluster."""
    at, distance = nearest(vectors, centroids, start)
    groups = [at == c for c in range(len(centroids))]
    low, high = int(vectors.min(initial=0)), int(vectors.max(initial=0))
    kind = next(k for k in ("int8", "int16", "int32") if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return {"ids": ids, "kind": kind, "vectors": vectors.astype(kind).tobytes(),
            "clusters": at.astype(np.int32).tobytes(), "distances": distance.tobytes(),
            "size": [int(g.sum()) for g in groups], "inertia": [int(distance[g].sum()) for g in groups],
            "sums": np.concatenate([vectors[g].sum(0) for g in groups]).tolist()}


def _first_assignment(centroids: np.ndarray):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in filter(len, parts):
            vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            if np.abs(vectors).max(initial=0) > LARGEST:
                raise ValueError(f"components beyond {LARGEST} would overflow")
            yield pa.RecordBatch.from_pylist([_assigned(
                part["id"].to_numpy(zero_copy_only=False).tobytes(), vectors, np.zeros(len(vectors), int), centroids)])
    return run


def _next_assignment(centroids: np.ndarray):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(-1, centroids.shape[1]).astype(np.int64)
                yield pa.RecordBatch.from_pylist([_assigned(
                    row["ids"], vectors, np.frombuffer(row["clusters"], np.int32), centroids)])
    return run


def _totals(blocks: DataFrame, column: str) -> np.ndarray:
    """An array column added up over all blocks; its length depends on the
    number of clusters and dimensions only."""
    rows = blocks.select(F.posexplode(column).alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).collect()
    return np.array([row.v for row in sorted(rows)], np.int64)


def _members(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for row in part.to_pylist():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row[name], kind)) for name, kind in
                 (("ids", np.int64), ("clusters", np.int32), ("distances", np.int64))], names=["id", "cluster", "distance"])


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Group vectors (id long, vector array<long>) around k centroids.

    The centroids start as the k vectors with the smallest SHA-256 of ``seed:id``.
    Each round assigns every vector to the nearest centroid and moves every
    centroid that has vectors to their mean, rounded down; then vectors are assigned
    once more.  Returns the members (id, cluster, distance) and the clusters
    (cluster, centroid, size, inertia), with squared distances.

    Vectors must be equally long.  Rows with a null id or vector, or a null component,
    take no part; repeated rows count as often as they occur.  Fewer than k
    vectors make fewer clusters, and an empty table makes none.

    Vectors are packed into blocks once, which each round reads and writes
    in place, without a shuffle.  Only sums per cluster reach Spark's driver.
    """
    spark = vectors.sparkSession
    whole = vectors.select("id", "vector").where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([row.vector for row in whole.orderBy(lot, "vector").limit(k).collect()], np.int64)
    if not len(centroids):
        return (spark.createDataFrame([], "id long, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long"))
    blocks = written(whole.mapInArrow(_first_assignment(centroids), BLOCK), "vector-blocks")
    for _ in range(rounds):
        size, sums = _totals(blocks, "size"), _totals(blocks, "sums").reshape(centroids.shape)
        centroids = np.where(size[:, None] > 0, sums // np.maximum(size, 1)[:, None], centroids)
        blocks = written(blocks.mapInArrow(_next_assignment(centroids), BLOCK), "vector-blocks")
    found = zip(centroids.tolist(), _totals(blocks, "size").tolist(), _totals(blocks, "inertia").tolist())
    return (blocks.select("ids", "clusters", "distances").mapInArrow(_members, "id long, cluster int, distance long"),
            spark.createDataFrame([(i, *x) for i, x in enumerate(found)],
                                  "cluster int, centroid array<long>, size long, inertia long"))


def clustered_embeddings(spark: SparkSession, root: str, width: int = 64) -> DataFrame:
    """All embeddings of ``width`` finite components in 16 clusters, with
    components in steps of 1/64."""
    x = F.col("embedding")
    fit = (F.size(x) == width) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = read_table(spark, root, "embeddings").where(x.isNotNull() & fit).select(
        F.col("vec_id").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * 64)).alias("vector"))
    members, clusters = cluster(vectors)
    told = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"),
                           F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
                           F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(told), "cluster").select(  # one row per cluster
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
