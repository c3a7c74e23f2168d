import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from methyloom.llm import importance
from tests.conftest import data_root

ODD = [None, "", " ", "a", "A a b", "ÄÖ ä, x-y\0z", "long" * 30 + " " + "long" * 30, "tail eight1 12345678 123456789"]


def grams(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def brute(docs, target, percent=25, least=20, seed=7):
    def bucket(g):
        return zlib.crc32(g.encode()) % 10000

    s, t = (Counter(bucket(g) for x in texts for g in grams(x)[1]) for texts in ([x for _, x in docs], target))
    rows = {}
    for i, text in docs:
        n, found = grams(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in map(bucket, found)]
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain) // len(gain) if gain else 0
        rows[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((-r[3], i) for i, r in rows.items() if r[0] >= least)
    for rank, (_, i) in enumerate(fit[: percent * len(fit) // 100], 1):
        rows[i][4] = rank
    return {(i, *r) for i, r in rows.items()}


def test_hashes_and_slots():
    rng = np.random.default_rng(0)
    words = [bytes(rng.integers(97, 100, n).astype(np.uint8)) for n in rng.integers(1, 5, 500).tolist() + list(range(1, 45))] * 2
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    spans = importance.Spans(b" ".join(words), ends - [len(w) for w in words], ends)
    assert spans.hashes().tolist() == [xxhash.xxh64_intdigest(w) for w in words]
    # Keys that all clash leave the bytes to decide.
    for keys in (spans.hashes(), np.full(len(words), 7, np.uint64)):
        owners, slots = importance.intern(spans, keys)
        assert [spans[owners[s]] for s in slots] == words
        assert len(set(slots.tolist())) == len(set(words)) == (owners >= 0).sum()


def test_equals_counting_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(importance, "CHUNK", 7)
    rng = np.random.default_rng(1)
    docs = [(i, " ".join(rng.choice(["red", "Green", "blue", "x1", "é"], n))) for i, n in enumerate(rng.integers(0, 60, 120))]
    docs += [(1000 + i, x) for i, x in enumerate(ODD)]
    target = ["blue blue x1 red", None, "é green"]
    df = spark.createDataFrame(docs, "id long, text string").repartition(4)
    got = importance.resample(df, spark.createDataFrame([(x,) for x in target], "text string"))
    assert {tuple(r) for r in got.collect()} == brute(docs, target)


def test_prefers_what_resembles_the_target(spark):
    docs = [(i, ("apples and pears " if i % 2 else "screws and nails ") * 10) for i in range(400)]
    got = importance.resample(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(
        [("apples with pears " * 200,)], "text string"))
    drawn = [r.id for r in got.where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(i % 2 for i in drawn) > 85


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "w " * 30
    docs = spark.createDataFrame([(1, text)] * 3 + [(None, text), (2, None)], "id long, text string")
    none = docs.where("false")
    got = importance.resample(docs, none, percent=100).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4] and len(got) == 5
    assert importance.resample(none, docs).collect() == []


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_all_documents(spark, sf):
    tables = [spark.read.parquet(f"{data_root(sf)}/{t}.parquet").collect() for t in ("documents", "benchmark")]
    want = brute([(r.doc_id, r.text) for r in tables[0]], [r.text for r in tables[1]])
    got = importance.resampled_documents(spark, data_root(sf)).collect()
    assert {tuple(r) for r in got} == {(i, *r) for i, _, *r in want}
