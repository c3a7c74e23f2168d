"""Exact top-k inner-product search with the threshold algorithm.

Vectors are grouped into blocks.  A block keeps, for every dimension, its vectors
in order of that component.  A query reads all these lists from its favourable
end at once; each vector met is scored in full, once.  The components at the
current depth bound the score of everything not yet met, so the search stops as
soon as the k-th best score is above that bound (Fagin, Lotem and Naor).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from methyloom.llm.tables import written
from methyloom.sources.tables import read_table

BLOCK = 4096  # candidates in a block
QUERY_BLOCK = 512


def threshold_search(vectors: np.ndarray, order: np.ndarray, ids: np.ndarray, query: np.ndarray,
                     own: int, k: int, step: int = 64) -> list[tuple[int, int]]:
    """The k best (score, id) for one query in one block, ties to smaller ids.
    ``order[d]`` lists the rows by rising component d."""
    use = np.flatnonzero(query)
    q, rows = query[use], len(vectors)
    lists = np.where((q > 0)[:, None], order[use, ::-1], order[use])
    met = ids == own
    found_score, found_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for depth in range(0, rows, step):
        new = np.zeros(rows, bool)
        new[lists[:, depth : depth + step]] = True
        new &= ~met
        met |= new
        new = np.flatnonzero(new)
        found_score = np.concatenate([found_score, vectors[new] @ query])
        found_id = np.concatenate([found_id, ids[new]])
        best = np.lexsort((found_id, -found_score))[:k]
        found_score, found_id = found_score[best], found_id[best]
        deepest = lists[:, min(depth + step, rows) - 1]
        if len(best) == k and found_score[-1] > int(q @ vectors[deepest, use]):
            break
        if met.all():
            break
    if not len(use):  # every score is 0, so the smallest ids win
        rest = np.sort(ids[ids != own])[:k]
        return [(0, int(i)) for i in rest]
    return list(zip(found_score.tolist(), found_id.tolist()))


def _pack(rows_per_block: int):
    """Pack the rows of a partition into blocks: ids and vectors as bytes."""
    def pack(frames):
        for frame in frames:
            frame = frame.sort_values("id", kind="stable")
            for width, same in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(same), rows_per_block):
                    part = same.iloc[at : at + rows_per_block]
                    yield pd.DataFrame({
                        "width": [width], "ids": [part["id"].to_numpy(np.int64).tobytes()],
                        "vectors": [np.stack(part["vector"].to_numpy()).astype(np.int64).tobytes()]})
    return pack


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both tables: id long, vector array<long>.  Returns query_id, rank (from 1), id,
    score.  A row is never its own candidate (same id); ties go to smaller ids.
    Rows with a null id or vector, or a null component, take no part; rows that
    repeat an id count once, with the greatest of their vectors.  Only vectors of equal length are compared.

    Blocks of queries meet blocks of candidates: each pair of blocks is one
    small search, and only k rows per query and block are merged.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.where(F.col("id").isNotNull() & F.col("vector").isNotNull()
                        & ~F.exists("vector", lambda x: x.isNull())).groupBy("id").agg(F.max("vector").alias("vector"))

    blocks = "width int, ids binary, vectors binary"
    candidates = written(clean(vectors).mapInPandas(_pack(BLOCK), blocks), "top-k-candidates")
    asked = written(clean(queries).mapInPandas(_pack(QUERY_BLOCK), blocks), "top-k-queries")
    pairs = (candidates.join(asked.select("width", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")), "width")
             .repartition(F.xxhash64("ids", "q_ids")))

    def search(frames):
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids, q_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.q_ids, np.int64)
                block = np.frombuffer(row.vectors, np.int64).reshape(-1, row.width)
                order = np.argsort(block, axis=0, kind="stable").T
                out = [(q, s, i) for q, query in zip(q_ids.tolist(), np.frombuffer(row.q_vectors, np.int64).reshape(-1, row.width))
                       for s, i in threshold_search(block, order, ids, query, q, k)]
                yield pd.DataFrame(out, columns=["query_id", "score", "id"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.mapInPandas(search, "query_id long, score long, id long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Five best matches among all embeddings for every fiftieth one, with
    components in steps of 1/256."""
    x = F.col("embedding")
    finite = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = read_table(spark, root, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector"))
    found = top_k(vectors, vectors.where(F.col("id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
