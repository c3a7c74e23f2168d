import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from methyloom.llm import personal
from tests.conftest import data_root

PATTERNS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def passes(kind, some):
    digits = [int(c) for c in some if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in some.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    """The usual spellings by one plain expression each."""
    return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS) for m in re.finditer(p, text) if passes(kind, m[0]))


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="0012.- +@a_()é", max_size=60))
def test_strict_spans_equal_plain_expressions(text):
    assert personal.strict_spans(text) == plain(text)


def test_long_runs_take_no_longer_than_they_are():
    for part in ("1", "1.", "a", "a@", "+1 ", "1 ", "+", "a."):
        personal.strict_spans(part * 300_000 + "@")


# All numbers and names below are made up for the test.
GOOD = ["please call me, phone (030) 555-{:04d} tonight", "write to jo{} (at) mail.org soon", "mail ann{} at post dot com now",
        "my card 4556.7375.8689.{:04d} was charged"]
BAD = ["isbn 978-316-148{} is a book", "order 2020-555-{:04d} kg", "see page 12-345-{:04d} pages"]


@pytest.fixture(scope="module")
def found(spark):
    rng = np.random.default_rng(0)
    texts = [x.format(int(n)) for x in GOOD + BAD for n in rng.integers(1000, 9999, 60)]
    texts += ["reach me under +1 (212) 555-0123 or a.b@c.org"] * 40 + [None, "", "é" * 9 + " 8.8.8.8"]
    df = spark.createDataFrame([(i if i else None, x) for i, x in enumerate(texts)], "id long, text string").repartition(3)
    return texts, {r.id or 0: r.spans for r in personal.find_personal(df).collect()}


def test_unusual_spellings_are_judged_by_their_surroundings(found):
    texts, spans = found
    rates = [np.mean([bool(spans[60 * i + j]) for j in range(60)]) for i in range(7)]
    assert min(rates[:3]) > 0.95 and max(rates[4:]) < 0.05
    # Card numbers with a wrong check digit are refused.
    right = [passes("card", texts[i].split()[2].replace(".", "")) for i in range(180, 240)]
    assert [bool(spans[i]) for i in range(180, 240)] == right and any(right)


def test_offsets_are_code_points_and_odd_rows_return(found):
    texts, spans = found
    assert len(spans) == len(texts) and spans[len(texts) - 2] == spans[len(texts) - 3] == []
    assert [tuple(s) for s in spans[len(texts) - 1]] == [("ip", 10, 17, True)]
    assert texts[0][spans[0][0].start : spans[0][0].end].startswith("(030)")


def test_estimated_reliabilities(spark):
    """Votes drawn with known reliabilities give those back."""
    rng = np.random.default_rng(3)
    truth = rng.random(20000) < 0.3
    right = np.array([0.95, 0.8, 0.7, 0.9])
    votes = np.where(rng.random((20000, 4)) < right, truth[:, None], ~truth[:, None]) * 2 - 1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    p, rates = personal.reliabilities(patterns, np.zeros(len(patterns), int), counts)
    assert np.abs(rates[1, :, 2] - right).max() < 0.03 and np.abs(rates[0, :, 0] - right).max() < 0.03


def test_empty_table(spark):
    assert personal.find_personal(spark.createDataFrame([], "id long, text string")).collect() == []


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_all_documents(spark, sf):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(data_root(sf) + "/documents.parquet").collect()}
    got = personal.personal_data(spark, data_root(sf)).collect()
    assert {r.doc_id for r in got} == docs.keys()
    for r in got:
        want = plain(docs[r.doc_id])
        base = [f"{PATTERNS[k][0]}:{a}:{b}" for a, k, b in want]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in want) for i in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) or not base
