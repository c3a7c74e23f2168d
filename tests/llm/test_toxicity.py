import random

import numpy as np
import pytest

from methyloom.llm import toxicity

# Made-up text: the "insults" are harmless invented or mild words.
INSULTS = ["nitwit", "blockhead", "dunderkopf"]


def corpus(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ten", "sar", "du", "pe"]) for _ in range(rng.randrange(1, 5)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(5, 60))]
        if i % 5 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words) + ".", int(i % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = corpus(1500, 1)
    return toxicity.train([t.encode() for _, t, _ in rows], np.array([y for *_, y in rows]))


def test_held_out_accuracy(model):
    rows = corpus(1000, 2)
    found = model.scores([t.encode() for _, t, _ in rows]) >= 0.3
    assert np.mean(found == np.array([y for *_, y in rows], bool)) > 0.99


@pytest.mark.parametrize("insult", ["nit-wit", "nitxwit", "n.i.t.w.i.t", "n i t w i t", "blockheads", "BLOCKHEAD!", "dunder_kopf"])
def test_gaps_and_insertions(model, insult):
    clean, toxic = model.scores([b"kalo mi sarten dupe", f"kalo mi {insult} dupe".encode()])
    assert clean < 0.3 <= toxic


def test_odd_rows_and_extra_columns(spark):
    rows = corpus(600, 3) + [(2000, None, 0), (2001, "", 1), (2002, " , . ", None), (None, "no id", 1), (0, "twice", 0), (2003, "ka " * 100_000, 0)]
    df = spark.createDataFrame(rows, "id long, text string, toxic int")
    docs = df.selectExpr("id", "text", "'x' score", "1 `_other`")
    got = toxicity.score(docs, toxicity.fit(docs, df.select("id", "toxic"))).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert next(r.score for r in got if r.id == 2000) < 0.3


def test_one_label_and_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string, toxic int")
    assert toxicity.score(none, toxicity.fit(none, none)).collect() == []
    one = spark.createDataFrame([(1, "ka lo", 0), (2, "mi", 0)], "id long, text string, toxic int")
    assert all(r.score < 0.1 for r in toxicity.score(one, toxicity.fit(one, one)).collect())
