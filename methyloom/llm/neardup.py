"""Groups of near-duplicate documents by MinHash and odd sketches.

A document is its set of word shingles.  ``SAMPLES`` MinHash values per set are used
twice.  Joined in bands of ``ROWS`` they put similar sets into common buckets.
Folded into a bitmap, where each value flips one bit (an odd sketch), they estimate
the similarity of two sets by the bits in which their bitmaps differ.  A second bitmap
takes all shingles of a set.  Two of these never differ in more bits than the sets
have shingles apart, so they rule out pairs of short texts without any error.

Sets in a bucket are first compared with one of them, its pivot, ``TURNS`` times over.
What this links is one component.  From then on only pairs that would join two
components are of interest, so a large family of copies costs work in proportion
to its size.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methyloom.llm.graphs import components
from methyloom.llm.tables import hashed_bits, in_small_batches, only_hashed, written
from methyloom.llm.words import Words, batches, mix, run_hashes
from methyloom.sources.tables import read_table

SAMPLES = 200
ROWS = 5
BITS = 512
TURNS = 3

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes."""
    for some in batches(texts):
        words = Words([x.lower() for x in texts[some]])  # bytes: only A-Z change
        hashes = words.hashes(21)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            yield np.unique(run_hashes(hashes[a:b], min(length, b - a))) if b > a else hashes[:0]


def minhashes(shingles: np.ndarray) -> np.ndarray:
    return np.min([(shingles[at : at + 2048, None] * _FACTORS).min(0) for at in range(0, len(shingles), 2048)], axis=0)


def bands(samples: np.ndarray) -> np.ndarray:
    """One key per band, for each row of MinHash values."""
    parts = samples.reshape(len(samples), -1, ROWS)
    total = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(ROWS):
        total = mix(total * np.uint64(31) + parts[:, :, i])
    return total.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps in which every MinHash value flips one bit, as 64-bit integers."""
    slot = (mix(samples + np.arange(samples.shape[1], dtype=np.uint64)) % np.uint64(BITS)).astype(np.int64)
    slot += np.arange(len(samples))[:, None] * BITS
    odd = np.bincount(slot.ravel(), minlength=len(samples) * BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8").reshape(len(samples), -1)


def _differing_bits(similarity: float) -> float:
    """Bits in which the sketches of two sets differ, on average."""
    return BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * SAMPLES * (1 - similarity)))


def _close(percent: int) -> Column:
    """Whether the bitmaps of two sets, a and b, allow the similarity.  The estimate may
    lie at most six standard errors below it; the other limits are exact."""
    part = percent / 100
    least = part - 6 * (part * (1 - part) / SAMPLES) ** 0.5
    sizes = F.col("size_a") + F.col("size_b")
    return ((100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
            & (_distance("sketch_a", "sketch_b") <= _differing_bits(max(0.0, least)))
            & ((100 + percent) * _distance("parity_a", "parity_b") <= (100 - percent) * sizes))


def _distance(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(BITS // 64)), F.lit(0))


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle flips one bit, as 64-bit integers."""
    odd = np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8")


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    def sign(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 500):
                some = part.slice(at, 500)
                sets = list(shingle_sets([x or b"" for x in some["text"].to_pylist()], length))
                samples = np.array([minhashes(s) if len(s) else np.zeros(SAMPLES, np.uint64) for s in sets])
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                         for x in (odd_sketches(samples), np.array([parity(s) for s in sets]), bands(samples))]
                keys = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets])
                yield pa.RecordBatch.from_arrays([some["id"], pa.array([len(s) for s in sets], pa.int64()), keys, *lists],
                                                 names=["id", "n_shingles", "key", "sketch", "parity", "bands"])

    return docs.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sign, "id long, n_shingles long, key binary, sketch array<long>, parity array<long>, bands array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Shingles of the wanted sets (node, key)."""
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, 500):
                some = part.slice(at, 500)
                rows = [(node, s.view(np.int64)) for node, key, s in zip(
                    some["node"].to_pylist(), some["key"].to_pylist(), shingle_sets(some["text"].to_pylist(), length))
                    if hashlib.blake2b(s.tobytes(), digest_size=16).digest() == key]
                yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.list_(pa.int64()))],
                                                 names=["node", "shingles"])

    likely = only_hashed(docs.select("id", "text"), "id", hashed_bits(wanted, "node"))
    texts = likely.join(wanted, F.col("id") == F.col("node")).select("node", "key", F.col("text").cast("binary").alias("text"))
    return written(texts.mapInArrow(read, "node long, shingles array<long>"), "near-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one, two = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    shared = pairs.join(one, "a").join(two, "b").select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sum"))
    return shared.where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Link documents (id long, text string) whose shingle sets have a Jaccard
    similarity of at least ``percent`` percent, and number the groups.

    Returns id, n_shingles, component_id (the smallest id that links reach) and kept,
    true for that document.  A text of fewer than ``length`` words is one shingle.
    Texts without words are linked with nothing.  Rows that share an id are one
    document; rows without an id are kept and have no component.
    """
    signed = written(_signatures(in_small_batches(docs), length), "near-signatures")
    sets = written(signed.where("n_shingles > 0 and id is not null").groupBy("key").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("size"), *(F.first(c).alias(c) for c in ("sketch", "parity", "bands"))), "near-nodes")
    members = sets.select("node", F.explode("bands").alias("band"))
    shared = written(members.groupBy("band").count().where("count > 1").select("band"), "near-bands")
    buckets = written(members.join(shared, "band"), "near-buckets")
    bitmaps = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("size", "sketch", "parity")]
    sketch = lambda x: sets.select(F.col("node").alias(x), *bitmaps(x))
    close = _close(percent)
    full = _full_sets(docs, buckets.select("node").distinct().join(sets.select("node", "key"), "node"), length)

    links, grouped = None, buckets.withColumn("component", F.col("node"))
    for turn in range(TURNS):
        order = F.xxhash64("node", "band", F.lit(turn))  # another pivot in each bucket and turn
        pivots = written(grouped.groupBy("band").agg(
            F.min_by("node", order).alias("pivot"), F.min_by("component", order).alias("home"),
            F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("band", "pivot", "home"), "near-pivots")
        pairs = grouped.join(pivots, "band").where("component <> home").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
        pairs = (pairs.join(sketch("a"), "a").join(sketch("b"), "b").where(close)
                 .groupBy("a").agg(F.min_by("b", _distance("sketch_a", "sketch_b")).alias("b")))
        new = written(_confirmed(pairs, full, percent), "near-links")
        links = new if links is None else links.union(new)
        groups = written(components(links), "near-groups")
        grouped = written(buckets.join(groups, "node", "left").select(
            "band", "node", F.coalesce("component", "node").alias("component")), "near-grouped")

    # Buckets that still hold several components: all pairs between these, but
    # for those within the largest component of each bucket.
    mixed = written(grouped.groupBy("band").agg(F.mode("component").alias("main"), F.min("component").alias("least"),
                                                F.max("component").alias("most")).where("least < most").select("band", "main"), "near-mixed")
    rest = written(grouped.join(mixed, "band").join(sets.select("node", "size", "sketch", "parity", "bands"), "node"), "near-rest")
    side = lambda x: rest.select("band", F.col("node").alias(x), F.col("component").alias(f"component_{x}"),
                                 (F.col("component") == F.col("main")).alias(f"main_{x}"), *bitmaps(x), F.col("bands").alias(f"bands_{x}"))
    once = F.array_intersect("bands_a", "bands_b")[0] == F.col("band")  # in the first band that both share
    pairs = (side("a").where("not main_a").join(side("b"), "band")
             .where((F.col("component_a") != F.col("component_b")) & (F.col("main_b") | (F.col("a") < F.col("b"))) & close & once)
             .select("a", "b"))
    links = links.union(_confirmed(pairs, full, percent)).union(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
    groups = components(links)

    known = written(sets.select("key", "node").join(groups, "node", "left").select(
        "key", F.coalesce("component", "node").alias("component")), "near-result")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.select("id", "n_shingles", "key").join(known, "key", "left").select(
        "id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def minhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates among all documents, on two-word shingles."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs, length=2).withColumnRenamed("id", "doc_id")
