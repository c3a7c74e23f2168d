"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the three-letter subsequences they share, with
less weight for letters further apart.  ``id-iot`` or ``idxiot`` therefore stay close to
``idiot``, and new endings stay close to a known stem.  Training uses labelled texts;
a sentence is as toxic as its most toxic word (a multiple-instance machine), and a
text as its most toxic sentence.

The machine is fitted on Nyström features, the similarities to some landmark words.
As every feature is a sum over subsequences, the fitted machine folds
into one table of subsequence weights, so scoring takes the same time per
letter however many landmarks there are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from methyloom.llm.tables import in_small_batches
from methyloom.llm.words import Words, batches
from methyloom.sources.tables import read_table

DECAY = 0.7  # weight of each letter that a subsequence spans
REACH = 6  # letters from the first to the last of a subsequence, at most
SLOTS = 2**16
STEPS = [(i, j) for i in range(1, REACH) for j in range(i + 1, REACH + 1)]
OTHER = re.compile(r"[\W_]+")
TEXTS_PER_CLASS = 4000
LANDMARKS = 400


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot, weight and word number of every subsequence; a word's weights
    have a sum of squares of 1.  Word ends count as letters."""
    lengths = np.array([len(w) + 3 for w in words], np.int64)
    letters = np.frombuffer("".join(f"\x02{w}\x03\x03" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    slots, weights, owners = [], [], []
    for i, j in STEPS:
        n = len(letters) - j
        if n <= 0:
            continue
        inside = owner[:n] == owner[j:]
        key = (letters[:n] * np.uint64(0x9E3779B97F4A7C15) + letters[i : i + n]) * np.uint64(0xC2B2AE3D27D4EB4F) + letters[j:]
        key = (key * np.uint64(0x165667B19E3779F9))[inside] >> np.uint64(48)
        slots.append(key.astype(np.int64))
        weights.append(np.full(len(key), DECAY ** (j - 2)))
        owners.append(owner[:n][inside])
    if not slots:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    slots, weights, owners = map(np.concatenate, (slots, weights, owners))
    norm = np.sqrt(np.bincount(owners, weights**2, len(words)))
    return slots, weights / norm[owners], owners


@dataclass
class Model:
    """The weight of each subsequence, the offset, and the curve from the margin
    of a text to a probability."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def margins(self, words: list[str]) -> np.ndarray:
        slots, weights, owners = subsequences(words)
        return np.bincount(owners, weights * self.weights[slots], len(words)) + self.offset

    def text_margins(self, texts: list[bytes]) -> np.ndarray:
        """The highest margin of any word of each text; -2 without words."""
        found = np.full(len(texts), -2.0)
        for some in batches(texts, 1_000_000):
            words = Words(texts[some])
            if not len(words):
                continue
            _, at, back = np.unique(words.hashes(5), return_index=True, return_inverse=True)
            names = [plain(words.buffer[a:b]) for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            margin = np.concatenate([self.margins(names[i : i + 5_000]) for i in range(0, len(names), 5_000)])[back]
            full = np.flatnonzero(np.diff(words.first))
            found[some.start + full] = np.maximum(-2, np.maximum.reduceat(margin, words.first[full]))
            spelled, doc = spelled_out(words)
            if spelled:
                np.maximum.at(found, some.start + doc, self.margins(spelled))
        return found

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.text_margins(texts) + self.shift, -30, 30)))


def plain(word: bytes) -> str:
    """The letters and digits of a word, in lower case."""
    return OTHER.sub("", word.decode().lower())


def spelled_out(words: Words) -> tuple[list[str], np.ndarray]:
    """Words written letter by letter (``i d i o t``), and their texts."""
    single = np.concatenate([[False], words.ends - words.starts == 1, [False]])
    change = np.flatnonzero(single[1:] != single[:-1])
    head, end = change[0::2], change[1::2]
    long = end - head >= 4
    head, end = head[long], end[long]
    names = [plain(b"".join(words.buffer[words.starts[i] : words.ends[i]] for i in range(a, b))) for a, b in zip(head, end)]
    return names, np.searchsorted(words.first, head, side="right") - 1


def _separate(features: np.ndarray, side: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        active = side * (x @ w) < 1
        xa, ca = x[active], cost[active]
        new = np.linalg.solve(ridge + (xa * ca[:, None]).T @ xa, (xa * ca[:, None]).T @ side[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def _telling(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Which terms stand in toxic texts far more often than chance explains,
    given in how many places of toxic and of clean texts each stands."""
    n = toxic + clean
    p = np.clip(toxic / np.maximum(n, 1), 1e-9, 1 - 1e-9)
    surprise = n * (p * np.log(p / share) + (1 - p) * np.log((1 - p) / (1 - share)))
    return (p > max(0.8, share)) & (surprise > np.log(len(n) + 1) + 3)


def train(texts: list[bytes], toxic: np.ndarray, seed: int = 0) -> Model:
    """Fit the machine on whole texts with labels 0 and 1.

    The words that mark toxic texts are found by how often they, or words with the same
    four first letters, stand in texts of either label.  Each word before them
    counts once, so copies of one text add nothing.  They are told apart from the
    words of clean texts; words seen only in toxic texts, but not often enough
    to tell, are left out.  With one label only, every score is that label's.
    """
    toxic = np.asarray(toxic, np.int64)
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    nothing = Model(np.zeros(SLOTS), -1.0, 0.0, 6.0 if share > 0.5 else -6.0)
    if share in (0.0, 1.0):
        return nothing
    known: dict[str, int] = {}
    pairs = []
    for some in batches(texts, 500_000):
        words = Words(texts[some])
        if len(words):
            _, at, back = np.unique(words.hashes(5), return_index=True, return_inverse=True)
            number = np.array([known.setdefault(plain(words.buffer[a:b]), len(known))
                               for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
            number = number[back]
            before = np.append(0, number[:-1])
            label = np.repeat(toxic[some], np.diff(words.first))
            pairs.append(np.unique(label << 62 | before << 31 | number))
    if not pairs:
        return nothing
    pairs, names = np.unique(np.concatenate(pairs)), list(known)
    label, before, number = pairs >> 62, pairs >> 31 & 0x7FFFFFFF, pairs & 0x7FFFFFFF

    def counts(term: np.ndarray, size: int) -> list[np.ndarray]:
        return [np.bincount(np.unique(before[label == x] << 32 | term[number[label == x]]) & 0xFFFFFFFF, minlength=size) for x in (1, 0)]

    in_toxic, in_clean = counts(np.arange(len(names)), len(names))
    stems: dict[str, int] = {}
    stem = np.array([stems.setdefault(w[:4], len(stems)) for w in names])
    marked = _telling(in_toxic, in_clean, share) | _telling(*counts(stem, len(stems)), share)[stem] & (in_clean == 0)
    del pairs, label, before, number, known, stems, stem
    rng = np.random.default_rng(seed)
    insults, usual = np.flatnonzero(marked), np.flatnonzero(~marked & (in_clean > 0))
    if not len(insults) or not len(usual):
        return nothing
    pick = lambda some, n: some if len(some) <= n else np.sort(rng.choice(some, n, replace=False))
    insults = pick(insults, 2000)
    picked = np.union1d(usual[np.argsort(-in_clean[usual], kind="stable")[:3000]], pick(usual, 3000))
    landmarks = [names[i] for i in np.concatenate([pick(insults, LANDMARKS // 2), pick(picked, LANDMARKS // 2)])]

    slots, weights, owners = subsequences(landmarks)
    table = np.zeros((SLOTS, len(landmarks)), np.float32)
    np.add.at(table, (slots, owners), weights)

    def similar(words: list[str]) -> np.ndarray:
        out = np.empty((len(words), len(landmarks)))
        for at in range(0, len(words), 100):
            slots, weights, owners = subsequences(words[at : at + 100])
            order = np.argsort(owners, kind="stable")
            heads = np.flatnonzero(np.diff(owners[order], prepend=-1))
            out[at : at + 100] = np.add.reduceat(table[slots[order]] * weights[order, None], heads).astype(np.float64)
        return out

    values, vectors = np.linalg.eigh(similar(landmarks))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    model, hard = nothing, picked
    for _ in range(3):  # again with the usual words that come out too near to insults
        picked = np.union1d(picked, hard)
        side = np.append(np.ones(len(insults)), -np.ones(len(picked)))
        cost = np.where(side > 0, 10 * np.sqrt(len(picked) / len(insults)), 10.0)
        w = _separate(similar([names[i] for i in np.append(insults, picked)]) @ root, side, cost)
        model = Model((table @ (root @ w[:-1]).astype(np.float32)).astype(float), float(w[-1]), 1.0, 0.0)
        margin = np.concatenate([model.margins([names[i] for i in usual[at : at + 5_000]]) for at in range(0, len(usual), 5_000)])
        hard = usual[np.argsort(-margin)[:2000]]

    # A logistic curve from the highest margin in a text to its label.
    margin = np.stack([model.text_margins(texts), np.ones(len(texts))], 1)
    curve = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(margin @ curve, -30, 30)))
        slope = (margin * (p * (1 - p))[:, None]).T @ margin + 0.01 * np.eye(2)
        curve = curve - np.linalg.solve(slope, margin.T @ (p - toxic) + 0.01 * curve)
    model.slope, model.shift = max(0.0, float(curve[0])), float(curve[1])
    return model


def fit(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> Model:
    """Train on labelled documents (id, text; id, toxic).

    At most ``per_class`` texts of each label are used, those with the smallest hashed
    ids, so the driver's share of the work has a fixed size.  Of several
    labels for an id the highest counts; null ids and labels do not.
    """
    known = labels.where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("id"), "id").limit(per_class) for x in (0, 1)]
    rows = docs.select("id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "id").select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), "toxic").toArrow()
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to documents with a
    ``text``.  Null and empty texts get the score of a text without suspicious words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(parts):
        for part in parts:
            texts = [x or b"" for x in part["_text"].to_pylist()]
            columns = [c for n, c in zip(part.schema.names, part.columns) if n != "_text"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shared.value.scores(texts))], schema=None,
                                             names=[*(n for n in part.schema.names if n != "_text"), "score"])

    kept = in_small_batches(docs).drop("score")
    schema = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType())])
    return kept.withColumn("_text", F.col("text").cast("binary")).mapInArrow(add, schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; a quarter of the labels is held out from training."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = F.coalesce(F.crc32(F.col("id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), "toxic").where(~held_out)
    scored = score(docs, fit(docs, labels)).select("id", "score")
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
