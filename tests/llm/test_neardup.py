import random
import re

import pytest

from methyloom.llm.graphs import components
from methyloom.llm.neardup import near_duplicates


def brute(rows, length, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(length, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {(i, len(sets[i]), root(i), root(i) == i) for i in sets}


@pytest.mark.parametrize("length", [2, 5])
def test_equals_comparing_all_pairs(spark, length):
    rng = random.Random(length)
    word = lambda: rng.choice("ABcdefgh") + str(rng.randrange(60))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(40)))) for i in range(80)]
    for i in range(80, 400):  # copies with a few changes, and copies of those
        words = (rows[rng.randrange(6)] if i % 2 else rows[rng.randrange(i)])[1].split()
        for _ in range(rng.randrange(4)):
            if words:
                words[rng.randrange(len(words))] = word()
        rows.append((i, "\n".join(words)))
    rows += [(500, None), (501, ""), (502, " \t"), (503, "one"), (504, "ONE"), (505, "Éa"), (506, "éa"), (507, "w " * 30_000)]
    df = spark.createDataFrame([*rows, rows[3], (None, rows[0][1])], "id long, text string").repartition(4).selectExpr("*", "1 key", "2 node")
    got = [tuple(r) for r in near_duplicates(df, length).collect()]
    assert len(got) == len(rows) + 2
    assert {r for r in got if r[0] is not None} == brute(rows, length, 80)
    assert [r[2:] for r in got if r[0] is None] == [(None, True)]


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 800), (800, 900), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {800: 800, 900: 800}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "id long, text string")).collect() == []
