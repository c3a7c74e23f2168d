"""From raw documents to sampled training pieces.

``STAGES`` lists the steps in order.  Each takes the documents that the step before it
left and returns those that go on, with the same columns; the last one returns the
pieces.  ``run`` writes every step's result to the shared scratch folder, so a
lost executor never costs more than the current step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methyloom.llm import lines, mixing, neardup, pieces, toxicity
from methyloom.llm.tables import written
from methyloom.sources.tables import read_table

TOXIC = 0.3  # documents with at least this score go


def packed(docs: DataFrame) -> DataFrame:
    """id, text and all other columns as one, so that no name clashes with those
    that the operators use."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select(F.col("doc_id").alias("id"), "text", F.struct(F.lit(0).alias("none"), *others).alias("others"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    own = {"doc_id": F.col("id"), "text": F.col("text")}
    return docs.select(*[(own[c] if c in own else F.col("others")[c]).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity limit.  The classifier learns from all labels.
    Null and empty texts are scored like any other, and repeated rows alike."""
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), "toxic")
    scored = toxicity.score(packed(docs), toxicity.fit(docs.select(F.col("doc_id").alias("id"), "text"), labels))
    return unpacked(scored.where(F.col("score") < TOXIC), docs.columns)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that resemble an earlier one.  Null texts stay null."""
    cut = unpacked(lines.remove_similar_lines(packed(docs)), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near-duplicates, and all others.  Documents
    without words resemble nothing and stay."""
    groups = neardup.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"))
    kept = written(groups.where("kept").select("id").distinct(), "kept-ids")
    return unpacked(packed(docs).alias("d").join(kept.alias("k"), F.col("d.id").eqNullSafe(F.col("k.id")), "left_semi"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them.  Documents without words go; a null
    source is a source like any other."""
    mixed = mixing.mix(docs.select("doc_id", "text", "source"), read_table(spark, root, "labels")).where("taken > 0")
    times = written(mixed.groupBy("id").agg(F.max(F.expr("taken div size")).cast("int").alias("times")), "mix-times")
    repeated = packed(docs).alias("d").join(times.alias("t"), F.col("d.id").eqNullSafe(F.col("t.id")))
    return unpacked(repeated.select("d.*", F.explode(F.sequence(F.lit(1), "times"))), docs.columns)


def sample_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sampled pieces of every document, and whether they decode to its text.  Null
    texts have null pieces."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.encode_pieces(docs.select(F.col("doc_id").alias("id"), "text", "lang", "source"), model, check=True)
    return found.select(F.col("id").alias("doc_id"), "lang", "source", "pieces", "lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_similar_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", sample_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents table in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
