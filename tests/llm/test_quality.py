import random
import re
from collections import Counter

from methyloom.llm import quality


def measure(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counting(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a a a a a a", "x y z\nx y z\n\n \nx y z", "é ü # $ <b>| |",
             "\x0bq\x0cr\r\ns", "a b c a b c a b", "a\n" * 30000]
    texts += [" ".join(rng.choice("abc\n") for _ in range(rng.randrange(60))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "'en' lang", "'s' source", "1 n_words", "2 w")
    got = {r.doc_id: tuple(r)[3:] for r in quality.text_measures(df).collect()}
    assert got == {i: measure(t) for i, t in enumerate(texts)}


def test_limits_follow_the_group(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    rows = []
    for i in range(600):
        long_words = i % 2 == 0
        rows.append((i, " ".join(word(14 if long_words else 4) for _ in range(80)), "de" if long_words else "en", None))
    rows += [(1000, " ".join(word(14) for _ in range(80)), "en", None),  # usual in the other group only
             (1001, "too short", "en", None), (1002, " ".join(["a b c d"] * 30), "en", None), (1003, None, None, "s"),
             (1004, " ".join(word(5) for _ in range(80)), None, None)]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in quality.filter_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[i] == (False, True) for i in range(600))
    assert kept[1000] == (False, False)
    assert kept[1001] == kept[1002] == kept[1003] == (True, False)
    assert kept[1004] == (False, True)


def test_small_groups_have_their_own_limits(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(n)) for _ in range(80))
    rows = [(i, text(4), "en", "large") for i in range(300)] + [(i, text(14), "en", "small") for i in range(300, 320)]
    rows.append((320, text(4), "en", "small"))
    kept = {r.doc_id: r.kept for r in quality.filter_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {i: i < 320 for i in range(321)}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.filter_quality(none).collect() == []
