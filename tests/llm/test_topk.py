import numpy as np

from methyloom.llm import topk


def brute(rows, queries, k):
    out = set()
    for q, qv in queries:
        scores = sorted((-sum(a * b for a, b in zip(qv, v)), i) for i, v in rows if i != q and len(v) == len(qv))[:k]
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)}
    return out


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 50)
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-9, 10, 6).tolist()) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(30)]  # ties
    rows += [(900, [0] * 6), (901, [5, 5])]
    odd = [(None, [1] * 6), (902, None), (903, [1, None, 1, 1, 1, 1]), rows[3]]
    df = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    got = topk.top_k(df, df.where("id % 10 = 0 or id > 800"), 5)
    assert {tuple(r) for r in got.collect()} == brute(rows, [r for r in rows if r[0] % 10 == 0 or r[0] > 800], 5)


def test_stops_before_the_end_of_the_lists():
    vectors = np.zeros((5000, 4), np.int64)
    vectors[:, 0] = np.arange(5000)
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                scored.append(len(at))
            return super().__getitem__(at)

    found = topk.threshold_search(vectors.view(Counted), np.argsort(vectors, 0, kind="stable").T, np.arange(5000),
                                  np.array([1, 0, 0, 0]), -1, 3)
    assert [i for _, i in found] == [4999, 4998, 4997]
    assert sum(scored) < 500


def test_empty_table(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert topk.top_k(none, none).collect() == []
