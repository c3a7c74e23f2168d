import random
import re

import pytest

from methyloom.llm import substrings


def brute(docs, window):
    """docs: distinct (id, text) in order; the words left of each."""
    seen, out = set(), {}
    for key, text in docs:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone |= set(range(i, i + window))
            seen.add(run)
        left = [w for i, w in enumerate(words) if i not in gone]
        out[key, text] = (len(words), len(gone), b" ".join(left).decode())
    return out


@pytest.mark.parametrize("window", [4, 20])
def test_equals_comparing_all_windows(spark, monkeypatch, window):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 20_000)
    rng = random.Random(window)
    word = lambda: rng.choice(["a", "b", "é", "the", " x"]) + str(rng.randrange(40))
    passages = [" ".join(word() for _ in range(30)) for _ in range(8)]
    docs = []
    for i in range(300):
        parts = [" ".join(word() for _ in range(rng.randrange(30))) for _ in range(3)]
        docs.append((i * 2, rng.choice([" ", "\n", "\t \r\n"]).join([parts[0], rng.choice(passages), parts[1], rng.choice(passages), parts[2]])))
    docs += [(1, None), (3, ""), (5, " \n "), (7, "same " * 5000), (9, docs[0][1]), (2**40, docs[4][1])]
    rows = docs + [docs[3], (None, docs[8][1])]
    df = spark.createDataFrame(rows, "id long, text string").repartition(5).selectExpr("*", "1 tag", "2 spans")
    got = substrings.remove_repeats(df, window).collect()
    expected = brute(sorted(docs, key=lambda x: x[0]) + [rows[-1]], window)
    assert len(got) == len(rows)
    assert {(r.id, r.n_words, r.n_removed, r.kept) for r in got} == {(k[0], *v) for k, v in expected.items()}


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "id long, text string")).collect() == []
