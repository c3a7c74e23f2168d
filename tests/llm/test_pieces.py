import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from methyloom.llm.pieces import MARK, PieceModel, decode_pieces, encode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return PieceModel(PATH)


def texts():
    rng = random.Random(5)
    parts = ["a", "the", "Wörter", " ", "  ", "\n", "\t", "é", "中文", "12", "!?", "🙂", "<s>", "\x00", "walking", MARK, "<0x41>"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]


def test_every_sample_decodes_to_the_text(spark):
    plain = sentencepiece.SentencePieceProcessor(model_file=PATH)
    rows = list(enumerate(texts())) + [(900, None), (901, ""), (902, "x" * 50_000), (903, "the same " * 20_000), (None, "no id"), (7, texts()[7])]
    df = spark.createDataFrame(rows, "id long, text string").repartition(5).selectExpr("*", "1 pieces", "'x' decoded")
    got = decode_pieces(encode_pieces(df, PATH), PATH).collect()
    assert len(got) == len(rows) and all(r.decoded == r.text for r in got)
    assert all(plain.decode(r.pieces) == r.text for r in got if r.text and MARK not in r.text and "\x00" not in r.text)
    assert encode_pieces(df, PATH, check=True).where("lossless").count() == len(rows)
    again = {(r.id, r.text): r.pieces for r in encode_pieces(df.repartition(2), PATH).collect()}
    assert again == {(r.id, r.text): r.pieces for r in got}
    other = {r.id: r.pieces for r in encode_pieces(df, PATH, seed=1).collect()}
    assert sum(other[r.id] != r.pieces for r in got) > 200


def cuts(model, word):
    """All ways to cut a word, with their probabilities."""
    known = dict(zip(model.ids.tolist(), model.scores.tolist()))
    names = {model.texts[i].replace(b" ", MARK.encode()).decode(): i for i in known}

    def rest(at):
        if at == len(word):
            yield (), 0.0
        for to in range(at + 1, len(word) + 1):
            if word[at:to] in names:
                i = names[word[at:to]]
                for more, score in rest(to):
                    yield (i, *more), score + known[i]
    found = {c: math.exp(s) for c, s in rest(0)}
    return {c: p / sum(found.values()) for c, p in found.items()}


def test_samples_follow_the_lattice(model):
    flat = PieceModel(PATH, temperature=0.2)
    expected = cuts(flat, MARK + "token")
    ids, ends = flat.encode(["token"] * 40_000, np.arange(40_000, dtype=np.uint64))
    seen = Counter(tuple(x) for x in np.split(ids, ends[:-1]))
    assert set(seen) <= {tuple(c) for c in expected} and len(expected) > 10
    for cut, p in expected.items():
        assert abs(seen[cut] / 40_000 - p) < 5 * math.sqrt(p / 40_000) + 1e-4


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, text string")
    assert decode_pieces(encode_pieces(df, PATH), PATH).collect() == []
