import random
import re

import numpy as np
import pyarrow as pa

from methyloom.llm.lines import BITS, _likeliest, folded, remove_similar_lines


def brute(rows, percent=80):
    earlier, out = [], {}
    for i, text in sorted((r for r in rows if r[0] is not None and r[1] is not None), key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            same = lambda x: 100 * len(x & words) >= percent * len(x | words)
            if not words or not any(map(same, earlier)):
                kept.append(line)
            if words:
                earlier.append(words)
        out[i] = "\n".join(kept)
    return out


def test_equals_comparing_all_lines(spark):
    rng = random.Random(9)
    word = lambda: rng.choice("abcdé") + str(rng.randrange(80))
    lines = [[word() for _ in range(rng.randrange(3, 25))] for _ in range(12)]

    def line():
        words = list(rng.choice(lines)) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(25))]
        for _ in range(rng.randrange(4)):
            if words:
                words[rng.randrange(len(words))] = word()
        return rng.choice([" ", "  "]).join(words)
    rows = [(i, "\n".join(line() for _ in range(rng.randrange(6)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "\n\n"), (403, " ".join(map(str, range(30_000)))), (404, " ".join(map(str, range(9, 30_000))))]
    df = spark.createDataFrame([*rows, rows[5], (None, rows[0][1])], "id long, text string").repartition(4).selectExpr("id", "text", "id spot", "'x' tag")
    got = remove_similar_lines(df)
    assert got.columns == ["id", "text", "spot", "tag"]
    got = got.collect()
    assert len(got) == len(rows) + 2
    expected = brute(rows) | {400: None}
    assert {r.id: r.text for r in got if r.id is not None} == expected
    assert [r.text for r in got if r.id is None] == [rows[0][1]]


def test_short_lines_take_part(spark):
    rows = [(1, "Menu\nRead more\none two three four"), (2, "more Read\n\nRead less\nMenu"),
            (3, "one two three four five\none two three\n \nMenu")]
    got = remove_similar_lines(spark.createDataFrame(rows, "id long, text string"))
    assert {r.id: r.text for r in got.collect()} == {1: rows[0][1], 2: "\nRead less", 3: "one two three\n "}


def test_empty_table(spark):
    assert remove_similar_lines(spark.createDataFrame([], "id long, text string")).collect() == []


def test_every_pair_at_the_limit_is_found(spark):
    word = lambda i, j: f"w{i}x{j}"  # 22 of 26 words shared by lines of 24, and 90 of 110 by lines of 100
    rows = []
    for i in range(600):
        n, shared = (24, 22) if i % 2 else (100, 90)
        rows.append((i, " ".join(word(i, j) for j in range(n))))
        rows.append((i + 1000, " ".join(word(i, j) for j in range(n - shared, 2 * n - shared))))
    got = remove_similar_lines(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r.id for r in got if not r.text} == {i + 1000 for i in range(600)}


def test_folding_a_bitmap_halves_its_slots():
    rng = np.random.default_rng(3)
    slots = [rng.choice(10_000, 60, replace=False) for _ in range(2)]
    bits = []
    for some in slots:
        whole = 0
        for slot in some % 192:
            whole ^= 1 << int(slot)
        bits.append([np.array([whole >> 64 * i & 2**64 - 1], np.uint64) for i in range(3)])
        small = 0
        for slot in some % 96:
            small ^= 1 << int(slot)
        assert [int(x[0]) for x in folded(bits[-1])] == [small & 2**64 - 1, small >> 64, 0]


def test_a_line_does_not_resemble_itself():
    row = {"token": 7, "at": 0, "size": 9, "id": 1, "spot": 5} | dict.fromkeys(BITS, 0)
    part = pa.RecordBatch.from_pylist([row, row | {"at": 1}])
    found = pa.Table.from_batches(_likeliest(80)(iter([part])))
    assert found.num_rows == 0
