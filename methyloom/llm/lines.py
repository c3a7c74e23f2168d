"""Remove lines that are nearly the same as an earlier line of the corpus.

Lines are compared as sets of words by an exact similarity join.  The words of a line
are put in order, rarest first.  Two sets that are similar enough must share one of
their first few words (prefix filter), be of like size (length filter), and have
enough words left after the shared one (positional filter).  A bitmap of each set
gives one more lower bound on their difference.  Short sets store it folded to half its
size, which they don't fill.  What passes is verified on the full sets.

Of all earlier lines that pass for a line, the likeliest is verified first; the
others only if that fails.  A line with thousands of near-copies thus needs few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methyloom.llm.tables import hashed_bits, in_small_batches, only_hashed, written
from methyloom.llm.words import Words, batches, mix
from methyloom.sources.tables import read_table

SLOTS = 2**20  # counters of word frequencies; rare words may share one
PLACE = ("id", "spot")  # spot: checksum of the text << 31 | line number
BITS = ("bits_a", "bits_b", "bits_c")  # a bitmap of 192 bits, or of 96
AT_ONCE = 200_000  # lines by token that are compared in one go
LONG = 40  # words of the longest lines whose bitmap is folded
LINES = "id long, spot long, one long, two long, size int, prefix array<int>, " + ", ".join(f"{b} long" for b in BITS)
PAIRS = "id long, spot long, other_id long, other_spot long, more boolean"


def word_levels(docs: DataFrame) -> np.ndarray:
    """How frequent words are, on a scale of 0 to 255 per counter."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for part in parts:
            texts = part["text"].to_pylist()
            for some in batches(texts):
                total += np.bincount((Words(texts[some]).hashes(31) >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], names=["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(SLOTS, np.uint8)
    levels[rows["slot"].to_numpy()] = np.minimum(255, 6 * np.log2(rows["n"].to_numpy()))
    return levels


def line_sets(texts: list[bytes], levels: np.ndarray):
    """The word sets of all lines: text and line number of each line, where its
    words start, and the words' tokens, which sort by rarity."""
    words = Words(texts)
    hashes = words.hashes(31)
    token = levels[(hashes >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(55) | hashes >> np.uint64(9)
    breaks = np.flatnonzero(np.frombuffer(words.buffer, np.uint8) == 10)
    above = np.searchsorted(breaks, words.starts)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    line = above + doc
    order = np.lexsort((token, line))
    token, line, doc, above = token[order].view(np.int64), line[order], doc[order], above[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (line[1:] != line[:-1])
    token, line, doc, above = token[new], line[new], doc[new], above[new]
    heads = np.flatnonzero(np.diff(line, prepend=-1))
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])[:-1]
    return doc[heads], above[heads] - np.searchsorted(breaks, begins)[doc[heads]], heads, token


def folded(bits: list[np.ndarray]) -> list[np.ndarray]:
    """The bitmap of 96 bits in which both halves of one of 192 bits are laid over each other."""
    a, b, c = bits
    half = np.uint64(32)
    return [a ^ (b >> half | c << half), (b ^ c >> half) & np.uint64(2**32 - 1), np.zeros_like(c)]


def _summaries(docs: DataFrame, levels, percent: int) -> DataFrame:
    """Size, first words and bitmaps of every line with a word.  Sets so small that one
    more word makes them too different resemble only equal sets; they get no first words."""
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, ids, tags = part["text"].to_pylist(), part["id"].to_numpy(), part["tag"].to_numpy()
            for some in batches(texts, 2_000_000):
                doc, number, heads, token = line_sets(texts[some], levels.value)
                if not len(heads):
                    continue
                size = np.diff(np.append(heads, len(token)))
                hashed = mix(token.view(np.uint64))
                one, two = np.add.reduceat(hashed, heads), np.add.reduceat(mix(hashed), heads)
                slot = hashed % np.uint64(192)
                bit = np.uint64(1) << (slot & np.uint64(63))
                bits = [np.bitwise_xor.reduceat(np.where(slot >> np.uint64(6) == i, bit, np.uint64(0)), heads) for i in range(3)]
                bits = [np.where(size > LONG, x, y) for x, y in zip(bits, folded(bits))]
                first = np.where(100 * size < percent * (size + 1), 0, size - -(-percent * size // 100) + 1)
                inside = np.arange(len(token)) - np.repeat(heads, size) < np.repeat(first, size)
                offsets = np.append(0, np.cumsum(first))
                own = doc + some.start
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own]), pa.array(tags[own] << 31 | number), *(pa.array(x.view(np.int64)) for x in (one, two)),
                     pa.array(size.astype(np.int32)), pa.ListArray.from_arrays(offsets.astype(np.int32), token[inside].astype(np.int32)),
                     *(pa.array(x.view(np.int64)) for x in bits)],
                    names=["id", "spot", "one", "two", "size", "prefix", *BITS])

    return docs.mapInArrow(read, LINES)


def _likeliest(percent: int):
    """For each line among those that share a token, the earlier one that is likeliest
    to be similar.  The lines of a token come by size, so that each is compared
    with those of like size only."""
    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, enough = [], 0, AT_ONCE
        for part in parts:
            held.append(part)
            rows += len(part)
            if rows < enough:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            token = table["token"].to_numpy()
            whole = int(np.searchsorted(token, token[-1]))  # the last token may go on
            if whole:
                yield pairs(table.slice(0, whole))
            held, rows = table.slice(whole).combine_chunks().to_batches(), len(token) - whole
            enough = max(AT_ONCE, 2 * rows)
        if rows:
            yield pairs(pa.Table.from_batches(held).combine_chunks())

    def pairs(table: pa.Table) -> pa.RecordBatch:
        token, at, size, id_, spot = (table[c].to_numpy() for c in ("token", "at", "size", "id", "spot"))
        bits = [table[c].to_numpy().view(np.uint64) for c in BITS]  # of signed numbers NumPy counts the bits of the absolute value
        small = [np.where(size > LONG, x, y) for x, y in zip(folded(bits), bits)]
        apart = lambda some, a, b: sum(np.bitwise_count(x[a] ^ x[b]).astype(np.int64) for x in some)
        size, at = size.astype(np.int64), at.astype(np.int64)
        inside = np.arange(len(token)) - np.maximum.accumulate(np.where(np.diff(token, prepend=token[0] - 1) != 0, np.arange(len(token)), 0))
        best, other, passed = np.full(len(token), -1, np.int64), np.full(len(token), -1), np.zeros(len(token), np.int32)
        live, lag = np.flatnonzero(inside >= 1), 1
        while len(live):
            live = live[100 * size[live - lag] >= percent * size[live]]  # what follows is smaller still
            a, b = live - lag, live
            both = size[a] + size[b]
            common = -(-percent * both // (100 + percent))  # words that similar sets of these sizes share
            margin = both - 2 * common
            far = apart(small[:2], a, b)
            good = np.flatnonzero(margin >= far)
            a, b, common, margin, far = a[good], b[good], common[good], margin[good], far[good]
            far = np.where(size[a] > LONG, apart(bits, a, b), far)
            good = (margin >= far) & (np.minimum(size[a] - at[a], size[b] - at[b]) + np.minimum(at[a], at[b]) >= common)
            a, b, margin = a[good], b[good], (margin - far)[good]
            ahead = (id_[a] < id_[b]) | ((id_[a] == id_[b]) & (spot[a] < spot[b]))
            behind = ~ahead & ((id_[a] != id_[b]) | (spot[a] != spot[b]))  # two words of a line may have one token
            for first, later, near in ((a[ahead], b[ahead], margin[ahead]), (b[behind], a[behind], margin[behind])):
                passed[later] += 1
                better = near > best[later]
                best[later[better]], other[later[better]] = near[better], first[better]
            lag += 1
            live = live[inside[live] >= lag]
        b = np.flatnonzero(other >= 0)
        a = other[b]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (id_[b], spot[b], id_[a], spot[a], passed[b] > 1)],
                                          names=["id", "spot", "other_id", "other_spot", "more"])

    return compare


def _all_likely(entries: DataFrame, open_: DataFrame, percent: int) -> DataFrame:
    """Every earlier line that may be similar, for the lines in ``open_`` only."""
    asked = written(entries.join(open_, list(PLACE)), "line-asked").alias("b")  # few, so their real size should count
    col = lambda side, name: F.col(f"{side}.{name}")
    apart = sum((F.bit_count(col("a", c).bitwiseXOR(col("b", c))) for c in BITS), F.lit(0))
    size_a, size_b = col("a", "size"), col("b", "size")
    both = size_a + size_b
    margin = both - 2 * F.ceil(percent * both / (100 + percent) - 1e-9)
    likely = ((col("a", "token") == col("b", "token"))
              & (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
              & (((size_a > LONG) != (size_b > LONG)) | (apart <= margin))  # only bitmaps of one size compare
              & (F.struct(*(col("a", c) for c in PLACE)) < F.struct(*(col("b", c) for c in PLACE))))
    return entries.alias("a").join(asked, likely).select(
        "b.id", "b.spot", col("a", "id").alias("other_id"), col("a", "spot").alias("other_spot")).distinct()


def _verified(docs: DataFrame, pairs: DataFrame, levels, percent: int) -> DataFrame:
    """The pairs whose full word sets are similar enough."""
    wanted = pairs.select(*PLACE).union(pairs.select("other_id", "other_spot")).distinct()
    by_text = written(wanted.groupBy("id", F.shiftright("spot", 31).alias("tag")).agg(
        F.collect_list(F.col("spot").bitwiseAND(F.lit(2**31 - 1))).alias("lines")), "line-wanted")

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part["text"].to_pylist()
            for some in batches(texts, 2_000_000):
                doc, number, heads, token = line_sets(texts[some], levels.value)
                ask = {(i, n) for i, x in enumerate(part["lines"][some.start : some.stop].to_pylist()) for n in x}
                ends = np.append(heads[1:], len(token))
                rows = [(d + some.start, n, token[a:b]) for d, n, a, b in zip(doc.tolist(), number.tolist(), heads.tolist(), ends.tolist())
                        if (d, n) in ask]
                own = pa.array([d for d, *_ in rows], pa.int64())
                spot = part["tag"].take(own).to_numpy(zero_copy_only=False).astype(np.int64) << 31 | np.array([n for _, n, _ in rows], np.int64)
                yield pa.RecordBatch.from_arrays([part["id"].take(own), pa.array(spot, pa.int64()), pa.array([t for *_, t in rows], pa.list_(pa.int64()))],
                                                 names=["id", "spot", "words"])

    likely = only_hashed(docs, "id", hashed_bits(by_text, "id"))
    sets = written(likely.join(by_text, ["id", "tag"]).select("id", "tag", "text", "lines").dropDuplicates(["id", "tag"])
                   .mapInArrow(read, "id long, spot long, words array<long>"), "line-sets")
    other = sets.select(F.col("id").alias("other_id"), F.col("spot").alias("other_spot"), F.col("words").alias("other"))
    both = F.size(F.array_intersect("words", "other"))
    return (pairs.join(sets, list(PLACE)).join(other, ["other_id", "other_spot"])
            .where(100 * both >= percent * (F.size("words") + F.size("other") - both)).select(*PLACE).distinct())


def _cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        texts = []
        for text, gone in zip(part["text"].to_pylist(), part["_gone"].to_pylist()):
            if gone:
                gone = set(gone)
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
            texts.append(text)
        names = [n for n in part.schema.names if n != "_gone"]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else part[n] for n in names], names=names)


def remove_similar_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents (id long, text string, ...) without lines that resemble an earlier one.

    A line goes if its word set has a Jaccard similarity of at least ``percent``
    percent with that of a line further up or in a document with a smaller id,
    whether or not that line stays itself.  Lines without a word always stay.  Null
    texts stay null; rows that repeat id and text are one document; rows without an
    id are left as they are.
    All columns are kept, under their names.
    """
    text = F.col("text").cast("binary")
    tag = F.crc32(text) % 2**16
    keyed = in_small_batches(docs).where("id is not null and text is not null").select("id", text.alias("text"), tag.alias("tag"))
    levels = docs.sparkSession.sparkContext.broadcast(word_levels(keyed))
    lines = _summaries(keyed, levels, percent)  # read twice, which is cheaper than to store it
    first = F.min(F.struct(*PLACE)).alias("first")
    sets = written(lines.groupBy("one", "two").agg(first, *(F.first(c).alias(c) for c in ("size", "prefix", *BITS))), "line-first")
    repeated = (lines.select(*PLACE, "one", "two").join(sets.select("one", "two", "first"), ["one", "two"])
                .where(F.struct(*PLACE) > F.col("first")).select(*PLACE))

    entries = sets.select(F.posexplode("prefix").alias("at", "token"), "size", *BITS, "first.id", "first.spot")
    together = entries.repartition("token").sortWithinPartitions("token", "size")
    likely = written(together.mapInArrow(_likeliest(percent), PAIRS), "line-pairs")
    similar = written(_verified(keyed, likely.drop("more").distinct(), levels, percent), "line-similar")

    # Lines whose likeliest partner failed although others passed the filters.
    open_ = written(likely.where("more").select(*PLACE).distinct().join(similar, list(PLACE), "left_anti"), "line-open")
    others = written(_all_likely(entries, open_, percent), "line-others")
    similar = similar.union(_verified(keyed, others, levels, percent))

    # Lines equal to a removed one are later than it, so they are in ``repeated``.
    gone = written(repeated.union(similar).distinct().groupBy(F.col("id").alias("_id"), F.shiftright("spot", 31).alias("_tag")).agg(
        F.collect_list(F.col("spot").bitwiseAND(F.lit(2**31 - 1))).alias("_gone")), "line-gone")
    bits = hashed_bits(gone, "_id")
    touched = only_hashed(docs, "id", bits).join(gone, (F.col("id") == F.col("_id")) & (tag == F.col("_tag")), "left")
    return touched.drop("_id", "_tag").mapInArrow(_cut, docs.schema).union(only_hashed(docs, "id", bits, present=False))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that resemble an earlier one."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return remove_similar_lines(docs).select(F.col("id").alias("doc_id"), F.size(F.split("text", "\n")).alias("n_lines"), "text")
