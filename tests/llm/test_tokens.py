import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from methyloom.llm import tokens
from methyloom.session import scratch_path
from tests.conftest import data_root

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(4)
    parts = ["a", "don't", " ", "  ", "\n", "\t", "\x1c", " ", " ", "é", "中文", "12", "!?", "🙂", "<|endoftext|>", "\x00", "word"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(500)]


def test_files_hold_what_the_library_encodes(spark, monkeypatch):
    monkeypatch.setattr(tokens, "FILE_TOKENS", 3000)
    rows = [(i * 3, t) for i, t in enumerate(texts())] + [(1, None), (2, ""), (4, "long " * 50_000), (3, "twice"), (3, "twice"), (None, "no id")]
    df = spark.createDataFrame(rows, "id long, text string").repartition(7).selectExpr("*", "1 start", "2 before")
    files = tokens.write_tokens(df, scratch_path(spark, "tokens-test"), PATH, length=64)
    got = sorted(tokens.read_documents(files).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(PATH)
    start = 0
    for (doc, text), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0])), got, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        start += len(ids)
    sequences, masks = zip(*tokens.read_sequences(files.first().address))
    assert sequences[0].shape[1] == 64 and masks[0].dtype == bool


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, text string")
    assert tokens.read_documents(tokens.write_tokens(df, scratch_path(spark, "tokens-test"), PATH)).collect() == []


def test_all_documents(spark):
    root = data_root("sf0.001")
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(root + "/documents.parquet").collect())
    got = {r.doc_id: r for r in tokens.token_files(spark, root).collect()}
    plain, start = Tokenizer.from_file(PATH), 0
    for doc, text in docs:
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
