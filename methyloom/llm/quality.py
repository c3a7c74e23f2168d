"""Quality rules whose thresholds come from the corpus itself.

Each document gets a few measures of its text.  Mergeable quantile sketches of
these measures are kept per language and source; a document is dropped when a
measure lies far outside the middle half of its own group.  All work is done
by Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methyloom.llm.tables import let, written
from methyloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GAPS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Each measure with the least spread that a group is taken to have, so that
# a very uniform group does not drop documents for small differences.
MEASURES = {"word_length": 1.0, "symbol_share": 0.05, "dup_line_share": 0.1, "repeat_share": 0.1}


def _repeated(words: Column, length: int = 3) -> Column:
    """How many words lie in a run of ``length`` words found more than once."""
    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        again = let(ordered, lambda s: F.filter(
            F.transform(s, lambda x, i: F.when(
                (x["run"] == F.get(s, i - 1)["run"]) | (x["run"] == F.get(s, i + 1)["run"]), x["at"])),
            lambda at: at.isNotNull()))
        return let(F.sort_array(again), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(length), F.coalesce(F.get(at, i + 1) - x, F.lit(length)))),
            F.lit(0), lambda total, x: total + x))

    def count(hashes: Column) -> Column:
        runs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, length))))
        return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts for every document (doc_id, text, lang, source).

    n_words; word_chars, the code points in words; n_symbols; n_lines, the lines
    with a word; n_dup_lines, those equal to an earlier line; n_repeat_words, the
    words in three-word runs that the text holds twice or more.  A null text
    counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
                lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    counts = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                 lambda w: F.struct(F.size(w).alias("n"), _repeated(w).alias("repeated")))
    return docs.select("doc_id", "lang", "source", counts.alias("w"), lines.alias("l"),
                       F.length(F.translate(text, GAPS, "")).cast("long").alias("word_chars"),
                       (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols")).select(
        "doc_id", "lang", "source", F.col("w.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.col("l.n").cast("long").alias("n_lines"), (F.col("l.n") - F.col("l.distinct")).cast("long").alias("n_dup_lines"),
        F.col("w.repeated").cast("long").alias("n_repeat_words"))


def _shares(measured: DataFrame) -> DataFrame:
    return measured.withColumns({
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words"),
    })


def group_sketches(measured: DataFrame) -> DataFrame:
    """One quantile sketch per measure for each language and source.  Sketches
    of separate deliveries can be merged, so thresholds follow a growing corpus."""
    return _shares(measured).groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))


def adaptive_limits(sketches: DataFrame, reach: float = 3.0) -> DataFrame:
    """The lowest and highest accepted value of each measure per group: the
    quartiles, moved out by ``reach`` times the distance between them."""
    limits = []
    for name, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(least)) * reach
        limits += [(low - spread).alias(f"{name}_low"), (high + spread).alias(f"{name}_high")]
    return sketches.select("lang", "source", *limits)


def filter_quality(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    The base rules reject texts of fewer than ``least_words`` words or with more
    than ``most_repeated`` percent of their words in repeated runs.  Documents
    that pass them set the limits of their group and are kept if all their
    measures lie within.  Null languages and sources are groups like any other;
    repeated rows are judged alike.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = written(text_measures(docs).withColumn("base_failed", failed), "quality-measures")
    limits = written(adaptive_limits(group_sketches(measured.where(~F.col("base_failed")))), "quality-limits")
    within = F.lit(True)
    for name in MEASURES:
        within &= F.coalesce(F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    return (
        _shares(measured).alias("d")
        .join(limits.alias("g"), F.col("d.lang").eqNullSafe(F.col("g.lang"))
              & F.col("d.source").eqNullSafe(F.col("g.source")), "left")
        .select("d.*", (~F.col("base_failed") & within).alias("kept"))
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and verdict for all documents."""
    return filter_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
