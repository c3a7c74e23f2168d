import base64
import hashlib
import random

import pytest

from methyloom.llm import warc
from methyloom.session import scratch_path


@pytest.mark.parametrize("least", [0, 10])
def test_round_trip(spark, monkeypatch, least):
    monkeypatch.setattr(warc, "FILE_BYTES", 50_000)
    rng = random.Random(0)
    body = lambda: "<html>" + " ".join(rng.choice(["<p>", "é", "word", "\r\n\r\n", "</p>"]) for _ in range(rng.randrange(400))) + "</html>"
    rows = [(i, f"http://a.example/{i}?q=\n é", body()) for i in range(300)]
    rows += [(1000 + i, None, rows[i % 7][2]) for i in range(50)]
    rows += [(2000, "u", None), (2001, "u", ""), (None, "u", ""), (None, None, "alone"), rows[5], (3000, "u", "x" * 3_000_000)]
    df = spark.createDataFrame(rows, "id long, url string, html string").selectExpr("id", "url", "cast(html as binary) payload", "1 digest")
    files = warc.write_archives(df, scratch_path(spark, "warc-test"), least)
    assert files.count() > 1
    first = {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= least:
            first[html or ""] = min(i, first.get(html or "", i))
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        to = first.get(html or "", i)
        expected.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if to == i else "revisit",
                         None if to == i else to, data if to == i else None))
    got = [(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))
           for r in warc.read_archives(files).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, url string, payload binary")
    assert warc.read_archives(warc.write_archives(df, scratch_path(spark, "warc-test"))).collect() == []
