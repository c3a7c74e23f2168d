"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the usual spellings; what they find is always kept.  Looser patterns
find candidates that need a judgement: "jo (at) mail (dot) org", phone numbers without a
country code, card numbers with dots, long IP addresses.  No labels exist for those,
so several weak labelers vote on every candidate: regular expressions, word
and number lists, and the words around it.  Expectation-maximisation estimates how reliable each
labeler is, which turns votes into probabilities, and a logistic regression learns
from these to judge a candidate by its shape and surroundings (Ratner et al., data programming).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methyloom.llm.tables import in_small_batches, written
from methyloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SIGNS = 4096  # hashed features of the span classifier
TRAINING_ROWS = 200_000  # most candidates that the classifier is fitted on
Span = tuple[int, int, int]  # start, position in KINDS, end

# What an address may hold before its @, and after it.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
NUMERIC = re.compile(r"[0-9][0-9 ().-]*+")  # any stretch that can hold an IP address or a card number
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPELLED = re.compile(r"(?: ?[\[({]at[\])}] ?| at (?=[A-Za-z0-9-]+ dot ))[A-Za-z0-9-]+(?:(?:\.| dot | ?[\[({]dot[\])}] ?)[A-Za-z0-9-]+)+")
LONG_IP = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")
DOTTED_CARD = re.compile(r"(?<![0-9])[0-9]{4}(?:\.[0-9]{4}){3}(?![0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9])(?<![0-9][.-])(?:00[1-9][0-9]?[ .-])?(?:[0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![.-]?[0-9])")

# Endings of common mail domains.
ENDINGS = frozenset("com org net edu gov info io eu uk de fr es it nl ch at be pl us ca br mx jp cn in au".split())
# Leading digits of card issuers.
ISSUERS = ("2", "30", "34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "6")
# Words that announce personal data, and words that announce other numbers, in English, German, French and Spanish.
CUES = frozenset("""address adresse call card carte contact correo dirección email fax handy ip karte llame llamar mail mobile
    móvil phone rufen server serveur tarjeta tel telefon telefono teléfono téléphone whatsapp write""".split())
OTHER_CUES = frozenset("""article artikel chapter code doi figure invoice isbn issn item kapitel model no number nr order page
    part pedido página rechnung ref section seite serial version""".split())
UNITS = frozenset("% € $ £ cm dollars eur euro euros g gb kg km m mb mm pages pounds tons units usd".split())


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def small_parts(address: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in address.split("."))


def widened(text: str, at: int, floor: int) -> int:
    """Where the local part of an address that ends at ``at`` starts."""
    while at > floor and text[at - 1] in LOCAL:
        at -= 1
    return at


def strict_spans(text: str) -> list[Span]:
    """The usual spellings, leftmost first and without overlaps within a kind.
    The time grows in proportion to the text, whatever it holds."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = widened(text, at, done)
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for stretch in NUMERIC.finditer(text):
        start, end = stretch.span()
        if end - start >= 7:
            found += [(m.start(), 1, m.end()) for m in IP.finditer(text, start, end) if small_parts(m[0])]
        if end - start >= 14:
            for m in CARD.finditer(text, start, end):
                digits = digits_of(m[0]) if m.end() - m.start() < 40 else ""
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def loose_spans(text: str, strict: list[Span]) -> list[Span]:
    """Unusual spellings that may be personal data: leftmost first, without
    overlaps among themselves or with the strict ones."""
    found = []
    if any(x in text for x in ("at)", "at]", "at}", " dot ")):
        for m in SPELLED.finditer(text):
            start = widened(text, m.start(), 0)
            if start < m.start():
                found.append((start, 0, m.end()))
    if text.count(":") >= 7:
        found += [(m.start(), 1, m.end()) for m in LONG_IP.finditer(text)]
    for stretch in NUMERIC.finditer(text):
        start, end = stretch.span()
        if end - start >= 10:
            found += [(m.start(), 2, m.end()) for m in DOTTED_CARD.finditer(text, start, end) if luhn(digits_of(m[0]))]
            found += [(m.start() - (text[m.start() - 1 : m.start()] == "("), 3, m.end())
                      for m in LOCAL_PHONE.finditer(text, start, end)]
    kept, done, others = [], 0, iter([*strict, (len(text) + 1, 0, len(text) + 1)])
    other = next(others)
    for span in sorted(found):
        while other[2] <= span[0]:
            other = next(others)
        if span[0] >= done and span[2] <= other[0]:
            kept.append(span)
            done = span[2]
    return kept


def vote(text: str, span: Span, before: list[str], after: list[str]) -> list[int]:
    """What each weak labeler says about a span: 1 personal, -1 not, 0 nothing."""
    start, place, end = span
    kind, some = KINDS[place], text[start:end]
    digits = digits_of(some)
    if kind == "email":
        ending = re.split(r"[^a-z0-9]+", some.lower())[-1] or some.lower().rstrip(")]}").split()[-1]
        form, known = (1 if ending.isalpha() else -1), (1 if ending in ENDINGS else 0)
    elif kind == "ip":
        head = int(digits_of(some.split(".")[0])[:3] or 0) if "." in some else 1
        form, known = (1 if 0 < head < 224 else -1), (-1 if head in (0, 10, 127) else 0)
    elif kind == "card":
        form, known = (1 if len(digits) in (15, 16) else 0), (1 if digits.startswith(ISSUERS) else -1)
    else:
        form, known = (1 if 9 <= len(digits) <= 15 else -1), (1 if some[0] in "+(" or digits.startswith("0") else 0)
    return [
        form,
        known,
        -1 if len(set(digits)) == 1 or re.match(r"(19|20)[0-9]{2}[ .-]", some) else 0,  # filler and dates
        1 if CUES.intersection(before) else 0,
        -1 if OTHER_CUES.intersection(before) else 0,
        -1 if UNITS.intersection(after) else 0,
        -1 if text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum() else 0,  # part of something longer
    ]


def signs(text: str, span: Span, before: list[str], after: list[str]) -> list[str]:
    """What the span classifier sees: shape and surroundings of a span."""
    start, place, end = span
    some = text[start : min(end, start + 60)]
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "0", some))
    return [KINDS[place], f"shape {shape}", f"digits {len(digits_of(some))}", f"head {digits_of(some)[:2]}",
            f"left {text[max(start - 1, 0) : start]}", f"right {text[end : end + 1]}",
            *(f"before {w}" for w in before), *(f"after {w}" for w in after)]


FOUND = pa.schema([
    ("row", pa.int64()), ("id", pa.int64()),
    ("candidates", pa.list_(pa.struct([*((n, pa.int32()) for n in ("start", "place", "end")), ("strict", pa.bool_()),
                                       ("votes", pa.string()), ("signs", pa.list_(pa.string()))])))])


def _find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for part in parts:
        out = []
        for doc, text in zip(part["id"].to_pylist(), part["text"]):
            text, row, candidates = text.as_py() or "", row + 1, []
            strict = strict_spans(text)
            for i, span in enumerate([*strict, *loose_spans(text, strict)]):
                start, _, end = span
                before = re.findall(r"\w+|[%€$£]", text[max(0, start - 40) : start].lower())[-3:]
                after = re.findall(r"\w+|[%€$£]", text[end : end + 20].lower())[:1]
                candidates.append({"start": start, "place": span[1], "end": end, "strict": i < len(strict),
                                   "votes": " ".join(map(str, vote(text, span, before, after))),
                                   "signs": signs(text, span, before, after)})
            out.append({"row": row, "id": doc, "candidates": candidates})
        yield pa.RecordBatch.from_pylist(out, FOUND)


def reliabilities(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """(probabilities, rates) by expectation-maximisation over distinct vote patterns.

    ``votes`` has a row per pattern and a column per labeler, ``counts`` says how often
    each occurs.  ``rates[y, l, v + 1]`` is how often labeler l votes v when the truth is
    y.  Labelers count as independent given the truth.  The majority makes the
    first guess, and one vote of each kind is added to every rate."""
    p = 1 / (1 + np.exp(-votes.sum(1).astype(float)))
    for _ in range(rounds):
        truth = np.stack([1 - p, p]) * counts
        rates = np.stack([[[(t * (column == v)).sum() + 1 for v in (-1, 0, 1)] for column in votes.T] for t in truth])
        rates /= rates.sum(2, keepdims=True)
        prior = np.array([(np.array([(t * (kinds == k)).sum() for t in truth]) + 1) / ((counts * (kinds == k)).sum() + 2) for k in kinds])
        log = np.log(prior) + sum(np.log(rates[:, i, votes[:, i] + 1]).T for i in range(votes.shape[1]))
        new = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))
        if np.abs(new - p).max() < 1e-9:
            break
        p = new
    return p, rates


def judged(candidates: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Candidates with their ``probability`` of being personal data.

    Votes of all candidates are counted, which leaves one row per vote pattern for the
    estimation.  The classifier is fitted on at most about ``most`` candidates, drawn by
    a hash of their position."""
    spark = candidates.sparkSession
    patterns = candidates.groupBy("place", "votes").agg(F.count("*").alias("n")).orderBy("place", "votes").toPandas()
    votes = np.array([[int(v) for v in x.split()] for x in patterns["votes"]])
    p, _ = reliabilities(votes, patterns["place"].to_numpy(), patterns["n"].to_numpy())
    known = spark.createDataFrame([(int(k), v, float(x)) for k, v, x in zip(patterns["place"], patterns["votes"], p)],
                                  "place int, votes string, p double")
    drawn = F.pmod(F.xxhash64("row", "start"), F.lit(2**30)) < min(1.0, most / patterns["n"].sum()) * 2**30
    hashed = HashingTF(inputCol="signs", outputCol="features", numFeatures=SIGNS, binary=True)
    learned = hashed.transform(candidates.where(drawn)).join(F.broadcast(known), ["place", "votes"]).select(
        "features", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("weight")),
                                      F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("weight")))).alias("y")).select(
        "features", "y.label", "y.weight")
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(written(learned, "span-labels"))
    return model.transform(hashed.transform(candidates)).withColumn("probability", vector_to_array("probability")[1])


def find_personal(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Personal data in documents (id long, text string): id and ``spans``, an array of
    (kind, start, end, strict) by start, then kind, with offsets in code points.

    Strict spans are in the usual spellings and always kept.  Others need a probability of at
    least ``least`` and overlap no other span.  Null and empty texts have no spans; every row is
    judged by itself, so repeated rows and null ids return as they came.
    """
    found = written(in_small_batches(docs).select("id", "text").mapInArrow(
        _find, "row long, id long, candidates array<struct<start: int, place: int, end: int, strict: boolean, "
               "votes: string, signs: array<string>>>"), "personal-candidates")
    candidates = found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")

    def bare(c):
        return F.struct(*(c[n].alias(n) for n in ("start", "place", "end", "strict")))

    spans = found.select("row", "id", F.transform(F.filter("candidates", lambda c: c["strict"]), bare).alias("spans"))
    if not candidates.where("not strict").isEmpty():
        more = judged(candidates).where(~F.col("strict") & (F.col("probability") >= least))
        more = more.groupBy("row").agg(F.collect_list(F.struct("start", "place", "end", "strict")).alias("more"))
        spans = spans.join(more, "row", "left").withColumn(
            "spans", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "more"))))
    names = F.array(*map(F.lit, KINDS))
    return spans.select("id", F.transform("spans", lambda s: F.struct(
        names[s["place"]].alias("kind"), *(s[n].alias(n) for n in ("start", "end", "strict")))).alias("spans"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: how often each kind occurs in its usual
    spelling, and where."""
    found = find_personal(read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text"))

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    return found.select(
        F.col("id").alias("doc_id"),
        *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(text(strict), 256).alias("base_sha256"), text("spans").alias("spans"))
