import numpy as np
import pytest

from methyloom.llm import mixing


def fill(sizes, weights, share=1.5, most=2.0):
    """Share out by weight, then again and again what exceeds a limit."""
    total, targets, open_ = share * sum(sizes), [None] * len(sizes), set(range(len(sizes)))
    while open_:
        level = (total - sum(t for t in targets if t is not None)) / sum(weights[i] for i in open_)
        over = {i for i in open_ if weights[i] * level >= most * sizes[i]}
        if not over:
            for i in open_:
                targets[i] = weights[i] * level
            break
        for i in over:
            targets[i] = most * sizes[i]
        open_ -= over
    return targets


@pytest.mark.parametrize("sizes", [[100, 1000, 10], [5, 0, 7, 900, 30, 30], [10, 10, 10]])
def test_targets_equal_repeated_sharing(spark, sizes):
    weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
    rows = [(f"s{i}", n, w) for i, (n, w) in enumerate(zip(sizes, weights))]
    df = spark.createDataFrame(rows, "source string, source_size long, weight int")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(fill(sizes, weights))


def corpus(spark):
    rng = np.random.default_rng(1)
    docs = [(i, " ".join(["w"] * int(rng.integers(1, 60))), "big" if i % 3 else f"s{i % 4}", 9) for i in range(1500)]
    docs += [(2000, None, "big", 1), (2001, "", None, 1), (2002, "a b", None, 1), (2002, "a b", None, 1), (None, "c d e", "s1", 1)]
    return spark.createDataFrame(docs, "doc_id long, text string, source string, taken int")


def test_mix_meets_targets_with_whole_passes_first(spark):
    rows = mixing.mix(corpus(spark)).collect()
    assert len(rows) == 1505
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(corpus(spark)).collect()), key=str)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        passes = {r.taken // r.size for r in own if r.size}
        whole = int(own[0].target // own[0].source_size) if own[0].source_size else 0
        assert passes <= {whole, whole + 1} and max(passes, default=0) <= 2


def test_quality_raises_the_chance(spark):
    docs = spark.range(4000).selectExpr("id", "'s' source", "10L size", "if(id % 2 = 0, 4.0, 1.0) quality")
    targets = spark.createDataFrame([("s", 40000, 12000.0)], "source string, source_size long, target double")
    taken = [r.id % 2 for r in mixing.take_words(docs, targets).where("taken > 0").collect()]
    assert len(taken) == 1200 and taken.count(0) > 2.5 * taken.count(1)


def test_empty_table(spark):
    assert mixing.mix(corpus(spark).limit(0)).collect() == []
