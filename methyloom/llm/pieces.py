"""Sampled SentencePiece segmentations of whole texts, and their decoding.

A text can be cut into pieces of the vocabulary in many ways.  Each cut has a
probability, the product of its pieces' probabilities.  Forward filtering sums the
probability of all cuts of each word up to each letter; backward sampling then
draws the last piece, the one before it, and so on.  The random numbers
come from the row's key and the position in the text, so a row is always cut the
same way, on any machine and next to any other rows.

No piece reaches from one word into the next, so a word is filtered once and
shared by its occurrences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from methyloom.llm.tables import in_small_batches
from methyloom.llm.words import batches, mix
from methyloom.sources.tables import read_table

MARK = "▁"  # how pieces write a space
LITERAL = "\udc81"  # stands for that very character where a text contains it
UNIT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
FILTER = 2**20
BATCH = 2_000_000  # letters of text that are cut together
KNOWN_WORDS = 250_000  # filtered words that a Python worker remembers, some 500 bytes each
_PRIME = np.uint64(0x9E3779B97F4A7C15)


class PieceModel:
    """The pieces of a SentencePiece model file with their probabilities.

    Models made by merging pairs score their pieces by whole numbers, 0, -1, -2, ... in
    the order of merging; these ranks are turned into probabilities by Zipf's law.
    Other models score pieces by log probability.  ``temperature`` flattens (below 1) or
    sharpens (above 1) the distribution.
    """

    def __init__(self, path: str, temperature: float = 0.3):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        ids = range(self.size)
        self.bytes = np.zeros(256, np.int32)
        self.texts = [b""] * self.size
        normal = []
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.texts[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.texts[i] = piece.replace(MARK, " ").encode()
                normal.append((piece, i, model.get_score(i)))
        score = np.array([s for *_, s in normal])
        if np.array_equal(score, np.round(score)):
            score = -np.log(10 + np.minimum(-score, len(score)))
        self.longest = max(len(p) for p, *_ in normal)
        self.least = float(score.min()) * temperature - 2  # of a letter that no piece has
        keys = np.array([self._key(p) for p, *_ in normal], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([i for _, i, _ in normal], np.int64)[order]
        self.scores = score[order] * temperature
        self._forget()
        self.maybe = np.zeros(FILTER, bool)
        self.maybe[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def _key(piece: str) -> np.uint64:
        total = np.zeros(1, np.uint64)
        for letter in piece:
            total = total * _PRIME + np.uint64(ord(letter) + 1)
        return mix(total)[0]

    def edges(self, letters: np.ndarray, inside: np.ndarray) -> Iterator[tuple]:
        """For each piece length: where pieces of it end, their ids and scores.
        ``inside[i]`` is the number of letters of its word up to letter i."""
        total = np.zeros(len(letters), np.uint64)
        for length in range(1, self.longest + 1):
            if length > 1:  # one more letter in front
                total[length - 1 :] += letters[: len(letters) - length + 1] * np.uint64(pow(int(_PRIME), length - 1, 2**64))
            else:
                total = letters.copy()
            at = np.flatnonzero(inside >= length)
            if not len(at):
                return
            key = mix(total[at])
            some = self.maybe[(key >> np.uint64(44)).astype(np.int64)]
            at, key = at[some], key[some]
            slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[slot] == key
            yield length, at[found], self.ids[slot[found]], self.scores[slot[found]]

    def lattice(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Filter all words at once.  Returns the end of each word, and the edges
        ordered by end: where each letter's edges start, their length, piece and
        running probability among the edges with the same end."""
        sizes = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        start = np.cumsum(sizes) - sizes
        inside = np.arange(len(letters)) - np.repeat(start, sizes) + 1
        found = list(self.edges(letters, inside))
        single = np.ones(len(letters), bool)
        if found:
            single[found[0][1]] = False
        alone = np.flatnonzero(single)  # letters that must be spelled as bytes
        found.append((1, alone, self.size + letters[alone].astype(np.int64) - 1, np.full(len(alone), self.least)))
        length = np.concatenate([np.full(len(at), n) for n, at, *_ in found])
        end, piece, score = (np.concatenate([x[i] for x in found]) for i in (1, 2, 3))
        # Edges by the position of their end within the word, then by end.
        order = np.argsort(inside[end] << 40 | end << 8 | length)  # a batch has under 2**32 letters
        length, end, piece, score = length[order], end[order], piece[order], score[order]
        depth = inside[end]
        steps = np.flatnonzero(np.diff(depth, prepend=0))
        total = np.zeros(len(letters))  # log probability of all cuts up to each letter
        chance = np.empty(len(end))
        for a, b in zip(steps, np.append(steps[1:], len(end))):
            before = end[a:b] - length[a:b]
            value = score[a:b] + np.where(depth[a] > length[a:b], total[before], 0.0)
            heads = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            count = np.diff(np.append(heads, b - a))
            top = np.repeat(np.maximum.reduceat(value, heads), count)
            weight = np.exp(value - top)
            whole = np.add.reduceat(weight, heads)
            total[end[a:b][heads]] = np.log(whole) + top[heads]
            chance[a:b] = weight / np.repeat(whole, count)
        order = np.argsort(end << 8 | length)
        length, end, piece, chance = length[order], end[order], piece[order], chance[order]
        running = np.cumsum(chance)
        heads = np.flatnonzero(np.diff(end, prepend=-1))
        running -= np.repeat(running[heads] - chance[heads], np.diff(np.append(heads, len(end))))
        running[np.append(heads[1:], len(end)) - 1] = 1.0
        return start + sizes, length, piece, end + np.minimum(running, 1.0)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ends = np.zeros(0, np.int64)
        self.filtered = np.zeros(0, np.int8), np.zeros(0, np.int32), np.zeros(0)

    def _filter_new(self, count: int) -> None:
        """Append the lattices of the last ``count`` words to the known ones."""
        letters = int(self.ends[-1]) if len(self.ends) else 0
        ends, length, piece, running = self.lattice(list(islice(self.known, len(self.known) - count, None)))
        self.ends = np.append(self.ends, ends + letters)
        new = length.astype(np.int8), piece.astype(np.int32), running + letters
        self.filtered = tuple(map(np.append, self.filtered, new))

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all texts in one array, and where each text ends."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        known, before = self.known, len(self.known)
        units, counts = [], []
        for text in texts:
            own = UNIT.findall(MARK + text.replace(MARK, LITERAL).replace(" ", MARK)) if text else []
            units += [known.setdefault(x, len(known)) for x in own]
            counts.append(len(own))
        if not units:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        if len(known) > before:
            self._filter_new(len(known) - before)
        ends, (length, piece, running) = self.ends, self.filtered
        begins = np.append(0, ends[:-1])
        units, counts = np.array(units), np.array(counts)
        place = np.arange(len(units)) - np.repeat(np.cumsum(counts) - counts, counts)
        seed = mix(np.repeat(keys, counts) + place.astype(np.uint64) * _PRIME)
        live, drawn = np.argsort(units), []  # equal words together, which keeps the search in fast memory
        at, first = ends[units[live]], begins[units[live]]
        number = np.zeros(len(units), np.int64)
        while len(live):
            draw = (mix(seed[live] + number[live].astype(np.uint64)) >> np.uint64(12)).astype(float) / 2.0**52
            edge = np.searchsorted(running, at - 1 + draw, side="right")
            drawn.append((live, piece[edge]))
            number[live] += 1
            at = at - length[edge]
            more = at > first
            live, at, first = live[more], at[more], first[more]
        stop = np.cumsum(number)
        out = np.empty(stop[-1], np.int64)
        for step, (own, pieces) in enumerate(drawn, 1):
            out[stop[own] - step] = pieces
        text_end = np.append(0, stop)[np.cumsum(counts)]
        if (out >= self.size).any():
            out, text_end = self._spell(out, text_end)
        return out.astype(np.int32), text_end

    def _spell(self, pieces: np.ndarray, text_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace letters that no piece has by the pieces of their bytes."""
        where = np.flatnonzero(pieces >= self.size)
        letters, back = np.unique(pieces[where] - self.size, return_inverse=True)
        spelled = [(MARK if chr(x) == LITERAL else chr(x)).encode() for x in letters.tolist()]
        sizes = np.ones(len(pieces), np.int64)
        sizes[where] = np.array([len(x) for x in spelled])[back]
        stop = np.cumsum(sizes)
        out = np.repeat(pieces, sizes)
        for i in range(4):
            has = np.array([len(x) > i for x in spelled])[back]
            value = self.bytes[[x[i] if len(x) > i else 0 for x in spelled]][back]
            out[(stop - sizes)[where[has]] + i] = value[has]
        return out, np.append(0, stop)[text_end]

    def decode(self, ids: list[int]) -> bytes:
        """The exact text; the space that encoding puts in front is taken off."""
        return b"".join(map(self.texts.__getitem__, ids))[1:]


@lru_cache(1)
def model_of(path: str, temperature: float) -> PieceModel:
    """The model of a Python worker, which its tasks share with all words they filtered."""
    return PieceModel(path, temperature)


def _columns(part: pa.RecordBatch, *but: str) -> dict:
    return {n: c for n, c in zip(part.schema.names, part.columns) if n not in but}


def encode_pieces(docs: DataFrame, model: str, temperature: float = 0.3, seed: int = 0, check: bool = False) -> DataFrame:
    """Add ``pieces``, a sampled segmentation of ``text``, to documents (id, text, ...).
    With ``check``, decode them again on the spot and add ``lossless``: whether that gives the text.

    ``seed`` gives another segmentation of every row.  Null texts have null pieces,
    empty ones none.  Rows with equal ids and texts are cut alike; a null id is
    an id like any other.  Columns of the same names are replaced.
    """
    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model_of(model, temperature)
        for part in parts:
            texts, keys = part["text"].to_pylist(), part["_key"].to_numpy().astype(np.uint64)
            for some in batches([x or "" for x in texts], BATCH):
                ids, ends = pieces.encode([x or "" for x in texts[some]], keys[some])
                offsets = pa.array(np.append(0, ends).astype(np.int32))
                absent = pa.array([x is None for x in texts[some]])
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids), mask=absent)
                own = _columns(part.slice(some.start, some.stop - some.start), "_key")
                new = {"pieces": lists}
                if check:
                    cuts = zip(texts[some], np.append(0, ends[:-1]).tolist(), ends.tolist())
                    new["lossless"] = pa.array([not x or pieces.decode(ids[a:b].tolist()) == x.encode() for x, a, b in cuts])
                yield pa.RecordBatch.from_arrays([*own.values(), *new.values()], names=[*own, *new])

    added = [T.StructField("pieces", T.ArrayType(T.IntegerType()))] + [T.StructField("lossless", T.BooleanType())] * check
    docs = in_small_batches(docs).drop(*(f.name for f in added))
    schema = T.StructType([*docs.schema.fields, *added])
    return docs.withColumn("_key", F.xxhash64("id", F.lit(seed))).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for; null for null pieces."""
    def decode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model)
        for part in parts:
            for at in range(0, part.num_rows, 500):
                some = part.slice(at, 500)
                texts = [None if x is None else pieces.decode(x) for x in some["pieces"].to_pylist()]
                own = _columns(some)
                yield pa.RecordBatch.from_arrays([*own.values(), pa.array(texts, pa.binary()).cast(pa.string())], names=[*own, "decoded"])

    encoded = in_small_batches(encoded).drop("decoded")
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def sampled_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Sampled pieces of all documents, and whether they decode to the text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return encode_pieces(docs, model, check=True).select(F.col("id").alias("doc_id"), "pieces", "lossless")
