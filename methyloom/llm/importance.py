"""Importance resampling: draw documents that look like a target collection.

Words and short word runs (n-grams) are hashed into buckets.  A bucket's gain tells how much
more common it is in the target than in the corpus, and a document weighs as much as its
n-grams gain on average.  Gumbel noise on top of the weights turns taking the highest scores
into sampling without replacement (Xie et al., data selection by importance resampling).

N-grams are counted without a Python object for each.  A batch of texts shares one
open-addressed table in NumPy arrays.  Its keys are 64-bit xxHash values, checked byte
by byte, and every occurrence gets the slot of its n-gram.  What is needed once per n-gram, its
bucket, is worked out per slot, and occurrences gather it from there.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from methyloom.llm.tables import in_small_batches, written
from methyloom.llm.words import Words, batches
from methyloom.sources.tables import read_table

BUCKETS = 10_000
CHUNK = 500_000  # words that share one table

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
GAPS = re.compile(b"  +")

P1, P2, P3, P4, P5 = map(np.uint64, (  # the primes of XXH64
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Spans:
    """Stretches of a byte buffer, hashed and compared in bulk."""

    def __init__(self, buffer: bytes, starts: np.ndarray, ends: np.ndarray):
        self.bytes, self.starts, self.sizes = buffer + bytes(8), starts, ends - starts
        single = np.frombuffer(self.bytes, np.uint8)
        self.single = single
        # eights[i]: the eight bytes from i on, as a number
        self.eights = np.ndarray((len(buffer) + 1,), "<u8", self.bytes, strides=(1,))

    def hashes(self) -> np.ndarray:
        """XXH64 of every stretch."""
        at, left = self.starts.copy(), self.sizes.astype(np.uint64)
        h = P5 + left
        for lane in range(3):
            on = np.flatnonzero(self.sizes >= 8 * lane + 8)
            h[on] = _turn(h[on] ^ _turn(self.eights[at[on]] * P2, 31) * P1, 27) * P1 + P4
            at[on] += 8
        on = np.flatnonzero(self.sizes & 4)
        h[on] = _turn(h[on] ^ (self.eights[at[on]] & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
        at[on] += 4
        for i in range(3):
            on = np.flatnonzero((self.sizes & 3) > i)
            h[on] = _turn(h[on] ^ self.single[at[on] + i].astype(np.uint64) * P5, 11) * P1
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        h ^= h >> np.uint64(32)
        for i in np.flatnonzero(self.sizes >= 32):  # long ones are rare and take other steps
            h[i] = xxhash.xxh64_intdigest(self[i])
        return h

    def __getitem__(self, i: int) -> bytes:
        return self.bytes[self.starts[i] : self.starts[i] + self.sizes[i]]

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether stretches a[i] and b[i] hold the same bytes."""
        size = self.sizes[a]
        same = size == self.sizes[b]
        on, depth = np.flatnonzero(same), 0
        while len(on):
            rest = np.minimum(size[on] - depth, 8).astype(np.uint64)
            unequal = self.eights[self.starts[a[on]] + depth] ^ self.eights[self.starts[b[on]] + depth]
            same[on] = unequal << (np.uint64(64) - np.uint64(8) * rest) == 0
            depth += 8
            on = on[same[on] & (size[on] > depth)]
        return same


def intern(spans: Spans, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owners, slots): an open-addressed table with linear probing.  ``slots``
    is every stretch's place in it, the same for equal bytes only, and ``owners``
    the stretch that each place stands for, or -1."""
    size = 1 << (2 * len(keys)).bit_length()
    owners = np.full(size, -1, np.int64)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    waiting = np.arange(len(keys))
    while len(waiting):
        at = slots[waiting]
        free = owners[at] < 0
        owners[at[free]] = waiting[free]  # where several want one place, one gets it
        owner = owners[at]
        found = keys[owner] == keys[waiting]
        found[found] = spans.equal(owner[found], waiting[found])
        waiting = waiting[~found]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    return owners, slots


class Grams:
    """The n-grams of up to ``longest`` words in a batch of texts."""

    def __init__(self, texts: list[str | None], longest: int):
        self.words = Words([GAPS.sub(b" ", (x or "").encode().translate(FOLD)) for x in texts])
        self.longest = longest
        self.n_words = np.diff(self.words.first)
        self.n_grams = sum(np.maximum(self.n_words - n, 0) for n in range(longest))

    def chunks(self, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per chunk: the text of every occurrence and its slot, then the buckets and counts of
        the slots in use.  A long text spreads over several chunks."""
        text = np.repeat(np.arange(len(self.n_words)), self.n_words)
        last = np.repeat(self.words.first[1:], self.n_words)  # where the text of each word ends
        for at in range(0, len(text), CHUNK):
            heads = np.arange(at, min(at + CHUNK, len(text)))
            runs = [heads[heads + n < last[heads]] for n in range(self.longest)]
            ends = np.concatenate([self.words.ends[run + n] for n, run in enumerate(runs)])
            heads = np.concatenate(runs)
            low = int(self.words.starts[heads[0]])
            spans = Spans(self.words.buffer[low : int(ends.max())], self.words.starts[heads] - low, ends - low)
            owners, slots = intern(spans, spans.hashes())
            used = np.flatnonzero(owners >= 0)
            place = np.zeros(len(owners), np.int64)
            place[used] = np.arange(len(used))
            slots = place[slots]
            ends = spans.starts + spans.sizes
            ends, starts, data = ends[owners[used]].tolist(), spans.starts[owners[used]].tolist(), spans.bytes
            bucket = np.array([zlib.crc32(data[a:b]) for a, b in zip(starts, ends)], np.int64) % buckets
            yield text[heads], slots, bucket, np.bincount(slots, minlength=len(used))


def _text_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        sizes = pa.compute.fill_null(pa.compute.binary_length(part["text"]), 0).to_pylist()
        for some in batches([range(n) for n in sizes]):  # ranges stand for texts of their lengths
            yield part.slice(some.start, some.stop - some.start)


def bucket_counts(docs: DataFrame, longest: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.  Every task counts
    for itself, so its size never depends on the corpus."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in _text_batches(parts):
            for _, _, bucket, times in Grams(part["text"].to_pylist(), longest).chunks(buckets):
                total += np.bincount(bucket, times, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = in_small_batches(docs).select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for row in rows.collect():  # one row per bucket
        found[row.bucket] = row.n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share
    in the corpus, rounded down.  Every bucket counts once more than it occurs."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 2) -> DataFrame:
    """(id, n_words, n_features, weight) of documents (id, text): the number of
    words and n-grams, and the mean gain of the n-grams, rounded down (0 without any)."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _text_batches(parts):
            grams = Grams(part["text"].to_pylist(), longest)
            total = np.zeros(part.num_rows)
            for text, slots, bucket, _ in grams.chunks(len(gains)):
                total += np.bincount(text, gains[bucket][slots], part.num_rows)
            weight = total.astype(np.int64) // np.maximum(grams.n_grams, 1)
            yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, (grams.n_words, grams.n_grams, weight))],
                                             names=["id", "n_words", "n_features", "weight"])

    return in_small_batches(docs).select("id", "text").mapInArrow(run, "id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             longest: int = 2, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents (id long, text) that have at least ``least_words``
    words, preferring those that resemble the texts of ``target`` (text).

    Returns every document: id, n_words, n_features, weight, score and ``rank`` (from 1,
    by falling score, ties to smaller ids; null if not drawn).  Null and empty
    texts weigh 0 and are never drawn.  Noise depends on seed and id alone, so reruns
    agree and repeated rows get equal scores; a null id counts as an empty one
    and comes last in a tie.  With an empty target or corpus all weights still exist.

    Ranks need no global sort: scores are whole numbers, so one row per score tells how
    many documents lie above it, and only equal scores are ordered among themselves.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    u = (F.conv(F.substring(lot, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = written(weigh(docs, gains, longest).withColumn(
        "score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(u)))), "resample-scores")
    enough = F.col("n_words") >= least_words
    per_score = scored.where(enough).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("_above"),
                                 F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("_drawn"))
    per_score = written(per_score.where("_above < _drawn"), "resample-ranks")
    among = Window.partitionBy("score", enough).orderBy(F.asc_nulls_last("id"), "n_words", "n_features", "weight")
    place = F.col("_above") + F.row_number().over(among)
    return scored.join(per_score, "score", "left").select(
        "id", "n_words", "n_features", "weight", "score",
        F.when(enough & (place <= F.col("_drawn")), place).cast("long").alias("rank"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of all documents, drawn to resemble the benchmark texts."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    drawn = resample(docs, read_table(spark, root, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
