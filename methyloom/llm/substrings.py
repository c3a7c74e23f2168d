"""Remove word sequences that already occurred earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document.  Each window belongs to
the bucket of its minimiser, the smallest hash among its ``SEED_WORDS``-word runs.
Neighbouring windows mostly share a minimiser, so they travel together as one
string (a super-k-mer) instead of one string each.  Equal windows always meet in
the same bucket, where sorting finds every copy but the first.

Windows repeated within one batch of documents are settled before anything is
shuffled.  A passage that stands in a third of all documents thus reaches its bucket
once per batch.  Windows are compared by two independent 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methyloom.llm.tables import in_small_batches
from methyloom.llm.words import Words, batches, mix, run_hashes
from methyloom.sources.tables import read_table

WINDOW = 20
SEED_WORDS = 5
BUCKET_BYTES = 8_000_000  # text of one bucket, about
NO_ID = 2**63 - 1

PACKED = "bucket long, ids binary, tags binary, starts binary, sizes binary, words binary, known binary"
SPANS = pa.schema([("id", pa.int64()), ("tag", pa.int64()), ("from", pa.int32()), ("to", pa.int32())])
_SPAN = np.dtype([("id", "<i8"), ("tag", "<i8"), ("from", "<i4"), ("to", "<i4")])


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[: len(x) - step], x[step:])
        done += step
    return x


def _repeated(one: np.ndarray, two: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Marks each window that equals one with a smaller index.  Windows at
    the same place (repeated rows of a document) are not copies of each other."""
    mask = np.zeros(len(one), bool)
    if not len(one):
        return mask
    order = np.argsort(one)
    a, b = one[order], two[order]
    heads = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    first = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    mask[order] = place[order] != place[first]
    return mask


def _spans(ids: np.ndarray, tags: np.ndarray, place: np.ndarray, window: int) -> np.ndarray:
    """Word spans that marked windows cover; ``place`` is document << 32 | start."""
    if not len(place):
        return np.zeros(0, _SPAN)
    cut = np.flatnonzero(np.diff(place) != 1) + 1
    head, last = np.append(0, cut), np.append(cut, len(place)) - 1
    out = np.empty(len(head), _SPAN)
    doc = place[head] >> 32
    out["id"], out["tag"] = ids[doc], tags[doc]
    out["from"], out["to"] = place[head] & 0xFFFFFFFF, (place[last] & 0xFFFFFFFF) + window
    return out


def _pack(ids: np.ndarray, tags: np.ndarray, texts: list[bytes], window: int, buckets: int) -> Iterator[dict]:
    """Super-k-mers of some documents by bucket; the spans of copies found
    among these documents come along in ``known`` of one row."""
    order = np.lexsort((tags, ids))
    ids, tags = ids[order], tags[order]
    document = np.cumsum(np.append(0, (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])))
    own = np.flatnonzero(np.append(True, np.diff(document)))
    words = Words([texts[i] for i in order])
    one, two = words.hashes(11), words.hashes(12)
    counts = np.diff(words.first)
    doc = np.repeat(document, counts)
    start = np.arange(len(words)) - np.repeat(words.first[:-1], counts)
    at = np.flatnonzero(start + window <= np.repeat(counts, counts))  # windows within one document
    if not len(at):
        return
    place = doc[at] << 32 | start[at]
    copy = _repeated(run_hashes(one, window)[at], run_hashes(two, window)[at], place)
    known = _spans(ids[own], tags[own], place[copy], window)
    seed = min(SEED_WORDS, window)
    smallest = _smallest(run_hashes(one, seed), window - seed + 1)
    at, place = at[~copy], place[~copy]
    least = smallest[at]
    cut = np.flatnonzero((np.diff(at) != 1) | (least[1:] != least[:-1])) + 1
    head, last = np.append(0, cut), np.append(cut, len(at)) - 1
    bucket = (mix(least[head]) % np.uint64(buckets)).astype(np.int64)
    by = np.argsort(bucket, kind="stable")
    bucket, head, last = bucket[by], head[by], last[by]
    sizes = (last - head + window).astype(np.int32)
    left, right = words.starts[at[head]], words.ends[at[last] + window - 1]
    strings = [words.buffer[a:b] for a, b in zip(left.tolist(), right.tolist())]
    source = own[place[head] >> 32]
    starts = (place[head] & 0xFFFFFFFF).astype(np.int32)
    press = zstandard.ZstdCompressor(level=3)
    cut = np.flatnonzero(np.diff(bucket)) + 1
    for a, b in zip(np.append(0, cut).tolist(), np.append(cut, len(bucket)).tolist()):
        yield {"bucket": int(bucket[a]), "ids": ids[source[a:b]].tobytes(), "tags": tags[source[a:b]].tobytes(),
               "starts": starts[a:b].tobytes(), "sizes": sizes[a:b].tobytes(),
               "words": press.compress(b"\n".join(strings[a:b])), "known": known.tobytes() if a == 0 else None}


def _copies(rows: pa.Table, window: int) -> pa.Table:
    """Spans of all windows in a bucket that also start earlier."""
    join = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
    ids, tags, starts, sizes = join("ids", "<i8"), join("tags", "<i8"), join("starts", "<i4"), join("sizes", "<i4")
    unpack = zstandard.ZstdDecompressor()
    words = Words([unpack.decompress(x) for x in rows["words"].to_pylist()])
    one, two = (run_hashes(words.hashes(seed), window) for seed in (11, 12))
    order = np.lexsort((starts, tags, ids))
    ids, tags, starts = ids[order], tags[order], starts[order]
    document = np.cumsum(np.append(0, (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])))
    own = np.flatnonzero(np.append(True, np.diff(document)))
    windows = sizes[order] - window + 1
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    at = np.repeat((np.cumsum(sizes, dtype=np.int64) - sizes)[order], windows) + offset
    place = np.repeat(document << 32 | starts, windows) + offset
    copy = _repeated(one[at], two[at], place)
    known = np.frombuffer(b"".join(x for x in rows["known"].to_pylist() if x), _SPAN)
    found = np.concatenate([_spans(ids[own], tags[own], place[copy], window), known])
    return pa.table({name: np.ascontiguousarray(found[name]) for name in SPANS.names}, schema=SPANS)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word spans (id, tag, from, to) covered by windows that start earlier
    elsewhere.  ``docs``: id long, tag long, text binary, none of them null."""
    size = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    buckets = 1 + 3 * size // BUCKET_BYTES

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, tags = part["id"].to_numpy(), part["tag"].to_numpy()
            texts = part["text"].to_pylist()
            for some in batches(texts):
                rows = list(_pack(ids[some], tags[some], texts[some], window, buckets))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_PACKED)

    return docs.select("id", "tag", "text").mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(
        lambda rows: _copies(rows, window), "id long, tag long, from int, to int")


_PACKED = pa.schema([("bucket", pa.int64())] + [(x, pa.binary()) for x in ("ids", "tags", "starts", "sizes", "words", "known")])


def _cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        kept, total, removed = [], [], []
        for text, spans in zip(part["text"], part["spans"]):
            words = text.as_py().split()
            left, at = [], 0
            for span in sorted((x["from"], x["to"]) for x in spans.as_py() or ()):
                left += words[at : span[0]]
                at = max(at, span[1])
            left += words[at:]
            kept.append(b" ".join(left))
            total.append(len(words))
            removed.append(len(words) - len(left))
        yield pa.RecordBatch.from_arrays(
            [part["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), part["spans"]],
            names=["id", "n_words", "n_removed", "kept", "spans"])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents (id long, text string) without words of repeated windows.

    Returns id, n_words, n_removed, ``kept`` (the words left, joined by one space)
    and ``spans``, the removed word spans, which may overlap.  All windows are judged
    on the input: a window goes if the same words start earlier, that is in
    a document with a smaller id or further up in the same one.

    Null texts have no words.  A null id comes after all others.  Rows that repeat
    id and text are one document and get equal results; rows that share only
    the id are compared in the order of their texts' checksums.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = in_small_batches(docs).select("id", F.coalesce("id", F.lit(NO_ID)).alias("_id"), text.alias("text"), F.crc32(text).alias("tag"))
    found = repeated_spans(keyed.select(F.col("_id").alias("id"), "tag", "text"), window)
    spans = found.groupBy(F.col("id").alias("_id"), "tag").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    joined = keyed.join(spans, ["_id", "tag"], "left").select("id", "text", "spans")
    return joined.mapInArrow(_cut, "id long, n_words long, n_removed long, kept string, spans array<struct<from:int,to:int>>")


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts and a digest of what remains of it."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
